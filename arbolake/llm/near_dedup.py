"""Near-duplicate detection with LSH banding of SetSketch registers and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes whose registers match across a
whole band share a bucket. Buckets are never exploded into row pairs; edges are found in two passes:

1. Each node is compared with one leader, the highest-centrality node it shares a bucket with.
   This resolves a cluster of near-duplicates of any size with one comparison per member.
2. Buckets whose nodes did not all match the same leader are split into bounded-size tiles. Tasks
   compare the nodes in each tile that are not yet known to be connected, so no edge is lost.
   Oversized buckets are first pruned of nodes that provably have no edge in them, such as
   documents that only share a passage and copies with too many unique edits.

Each comparison runs a likelihood test on the registers first and fetches texts only if it passes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from arbolake.llm import ragged, setsketch
from arbolake.llm.blocks import BLOCK_BYTES, Columns, select_columns, map_blocks
from arbolake.llm.components import connected_components
from arbolake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    annotate,
    get_distinct_texts,
    doc_id_from_key,
    select_one_per_key,
)
from arbolake.llm.steps import Step, steps, materialize
from arbolake.llm.words import SHINGLE_WORDS, mix64, split_words
from arbolake.operators.joins import shuffle_lookup_join
from arbolake.operators.newest import first_per_key

# A 128-bit digest of a shingle set.
_SET_HASH_COLUMNS = ["set_high", "set_low"]
# Skip exact verification if a pair's registers are e**14 times more likely for a non-match.
_LOG_ODDS_TO_REJECT = 14.0
_SKETCH_BYTES = 1 << 20
_BATCH_MEMBERS = 1 << 13
_BATCH_PAIRS = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        shingle_words: Number of words per shingle.
        n_bands, band_registers: A pair with similarity s is missed with a probability of about
            (1 - s**band_registers) ** n_bands: one in a million at 75%, two in a billion at 80%.
        tile_side: Approximate number of nodes per bucket slice. A tile compares two slices.
        crowded_slices: A bucket is oversized if the nodes outside its most common label need more
            than this many slices, or if that label itself needs more than one.
    """

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    n_bands: int = 50
    band_registers: int = 5
    tile_side: int = 128
    crowded_slices: int = 32


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words never match.

    Returns:
        `docs` with `n_shingles`, `component_id` (the smallest `doc_id` in the component) and `kept`
        (whether that is the row's own id). Duplicate rows get the same result. `component_id` is
        null only if the component has no non-null id.
    """
    component_id = doc_id_from_key(col("first.id"))
    return annotate(
        docs,
        _group(docs, similarity),
        n_shingles=col("n_shingles"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, taken from its first document."""
    return select_one_per_key(
        docs, _group(docs, similarity).where(struct(*DOC_KEY) == col("first"))
    )


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    words = split_words(texts)
    shingles, offsets = words.shingles(size)
    is_short = (words.counts > 0) & (words.counts < size)
    if is_short.any():
        short_words = split_words(texts.filter(is_short))
        positional_hashes = mix64(
            short_words.hashes()
            + ragged.concat_ranges(0, short_words.counts).view(np.uint64)
        )
        text_hashes = ragged.reduce(np.add, positional_hashes, short_words.offsets)
        shingles = np.insert(shingles, offsets[:-1][is_short], text_hashes)
        offsets = offsets + ragged.lengths_to_offsets(is_short)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][words.counts > 0]] = True
    return shingles[is_new], ragged.lengths_to_offsets(ragged.count(is_new, offsets))


def _group(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `DOC_KEY`, `n_shingles` and its component's smallest key as `first`."""
    with steps(docs.sparkSession) as step:
        texts = get_distinct_texts(docs, step)
        sketches = step(_compute_sketches(texts, similarity))
        nodes = step(
            first_per_key(
                sketches.where("n_shingles > 0"), _SET_HASH_COLUMNS, *DOC_KEY
            ).withColumn("node", monotonically_increasing_id())
        )
        roots = connected_components(_find_links(nodes, texts, similarity, step), step)

        doc_key = struct(*DOC_KEY)
        components = step(
            nodes.join(roots, "node", "left").select(
                *_SET_HASH_COLUMNS,
                *DOC_KEY,
                "node",
                coalesce("root", "node").alias("root"),
            )
        )
        first_keys = step(components.groupBy("root").agg(F.min(doc_key).alias("first")))
        first_by_set = shuffle_lookup_join(
            components, first_keys, ["root"], "inner", "node"
        ).select(*_SET_HASH_COLUMNS, "first")
        return materialize(
            shuffle_lookup_join(
                sketches.withColumn("salt", doc_key),
                first_by_set,
                _SET_HASH_COLUMNS,
                "left",
                "salt",
            ).select(*DOC_KEY, "n_shingles", coalesce("first", doc_key).alias("first"))
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_registers = similarity.n_bands * similarity.band_registers

    def sketch_block(block: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(block["text"], similarity.shingle_words)
        registers = setsketch.build_sketches(shingles, offsets, n_registers).ravel()
        return select_columns(block, DOC_KEY) | {
            "set_high": ragged.reduce(np.add, shingles, offsets).view(np.int64),
            "set_low": ragged.reduce(np.add, mix64(shingles), offsets).view(np.int64),
            "n_shingles": np.diff(offsets),
            "registers": ragged.to_binary(
                registers, np.arange(len(block) + 1) * n_registers
            ),
        }

    schema = f"{DOC_KEY_SCHEMA}, set_high bigint, set_low bigint, n_shingles bigint, registers binary"
    return map_blocks(texts, sketch_block, schema, limit=_SKETCH_BYTES)


def _find_links(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, step: Step
) -> DataFrame:
    """Return edges (`a`, `b`) that yield the same connected components as the full edge set."""
    members = step(_find_shared_buckets(nodes, similarity, step))
    node_data = step(
        nodes.join(members.select("node").distinct(), "node")
        .join(texts, DOC_KEY)
        .select("node", "n_shingles", "registers", "text")
    )
    leader_edges = _compare_tiles(
        step(_build_leader_tiles(members, step)), node_data, similarity, step
    )
    leaders = leader_edges.select(
        col("tile").alias("node"), expr("if(a = tile, b, a)").alias("label")
    )
    labelled = step(
        members.join(leaders, "node", "left").select(
            "node", "band", "bucket", coalesce("label", "node").alias("label")
        )
    )
    mixed = step(_find_mixed_buckets(labelled, similarity.tile_side))
    oversized = mixed.where(
        f"stray_slices > {similarity.crowded_slices} OR main_slices > 1"
    )
    if not oversized.isEmpty():
        labelled = step(
            _prune_low_overlap_nodes(labelled, oversized, node_data, similarity, step)
        )
        mixed = step(_find_mixed_buckets(labelled, similarity.tile_side))
    tiles = step(_bucket_tiles(labelled, mixed))
    return leader_edges.unionByName(_compare_tiles(tiles, node_data, similarity, step))


def _find_shared_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, step: Step
) -> DataFrame:
    """Return members of non-singleton buckets, with each node's summed bucket sizes as `centrality`."""
    band_width = 2 * similarity.band_registers
    band_values = substring("registers", col("band") * band_width + 1, band_width)
    bands = explode(sequence(lit(0), lit(similarity.n_bands - 1)))
    members = nodes.withColumn("band", bands).select(
        "node", "band", xxhash64("band", band_values).alias("bucket")
    )
    bucket_sizes = step(members.groupBy("bucket").count().where("count > 1"))
    return (
        shuffle_lookup_join(members, bucket_sizes, ["bucket"], "inner", "node")
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("node")))
        .drop("count")
    )


def _build_leader_tiles(members: DataFrame, step: Step) -> DataFrame:
    """Pair each node that has a leader with that leader in a tile keyed by the node id."""
    rank_key = struct("centrality", "node")
    leaders = step(members.groupBy("bucket").agg(F.max(rank_key).alias("leader")))
    return (
        shuffle_lookup_join(members, leaders, ["bucket"], "inner", "node")
        .groupBy(col("node").alias("tile"))
        .agg(F.max("leader").getField("node").alias("leader"))
        .where("tile != leader")
        .select("tile", explode(array("tile", "leader")).alias("node"))
        .withColumns({"band": lit(0), "label": col("node"), "side": col("node")})
    )


def _find_mixed_buckets(members: DataFrame, tile_side: int) -> DataFrame:
    """Return buckets with multiple labels, with slice counts for the main label and the rest."""
    size, n_main = F.sum("count"), F.max("count")
    n_other = when(size <= tile_side, size).otherwise(size - n_main)
    return (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("n_labels"),
            when(size > tile_side, max_by("label", "count")).alias("main_label"),
            ceil(n_other / tile_side).alias("stray_slices"),
            ceil((size - n_other) / tile_side).alias("main_slices"),
        )
        .where("n_labels > 1")
    )


def _prune_low_overlap_nodes(
    members: DataFrame,
    oversized: DataFrame,
    node_data: DataFrame,
    similarity: SimilarityConfig,
    step: Step,
) -> DataFrame:
    """Remove nodes from oversized buckets if they share too few shingles with other labels.

    A match needs `min_percent` of a node's shingles in one other node, and hence in all combined.
    The overlap must also reach that share of the union, lower-bounded using the bucket's smallest node.
    """

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(block["text"], similarity.shingle_words)
        node_columns = select_columns(
            block, ["node", "label", "n_shingles"], ragged.parent_indices(offsets)
        )
        return node_columns | {"shingle": shingles.view(np.int64)}

    flagged = shuffle_lookup_join(members, oversized, ["bucket"], "left", "node")
    is_oversized = col("stray_slices").isNotNull()
    nodes = flagged.where(is_oversized).select("node", "label").distinct()
    schema = "node bigint, label bigint, n_shingles bigint, shingle bigint"
    shingles = step(
        map_blocks(
            nodes.join(node_data.drop("registers"), "node"), explode_shingles, schema
        )
    )
    shared_shingles = step(
        shingles.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("is_shared"))
        .where("is_shared")
    )
    candidate_nodes = step(
        shuffle_lookup_join(shingles, shared_shingles, ["shingle"], "inner", "node")
        .groupBy("node", "n_shingles")
        .count()
        .where(100 * col("count") >= similarity.min_percent * col("n_shingles"))
    )
    candidate_members = step(
        flagged.where(is_oversized)
        .select(*members.columns)
        .join(candidate_nodes, "node")
    )
    min_sizes = candidate_members.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest")
    )
    retained = shuffle_lookup_join(
        candidate_members, min_sizes, ["bucket"], "inner", "node"
    ).where(
        f"100 * count >= {similarity.min_percent} * (n_shingles + smallest - count)"
    )
    return (
        flagged.where(~is_oversized)
        .select(*members.columns)
        .union(retained.select(*members.columns))
    )


def _bucket_tiles(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Build tiles that cover every differently labelled node pair in a bucket, on different sides.

    Each bucket is hash-partitioned into slices. Slices of the most common label come last and are
    never paired with each other, so a few outliers in a large cluster cost one pass over it.
    """

    def assign_slice(n_slices: Column) -> Column:
        return pmod(xxhash64("node"), n_slices)

    is_main = col("label") == col("main_label")
    other_slices = col("stray_slices")
    main_slices = col("main_slices")
    n_paired_slices = when(is_main, other_slices).otherwise(other_slices + main_slices)
    return (
        shuffle_lookup_join(members, mixed, ["bucket"], "inner", "node")
        .withColumn(
            "own",
            when(is_main, other_slices + assign_slice(main_slices)).otherwise(
                assign_slice(other_slices)
            ),
        )
        .withColumn("met", explode(sequence(lit(0), n_paired_slices - 1)))
        .select(
            xxhash64("bucket", least("own", "met"), greatest("own", "met")).alias(
                "tile"
            ),
            "node",
            "band",
            "label",
            expr("if(own = met, node, own)").alias("side"),
        )
    )


def _compare_tiles(
    tiles: DataFrame, node_data: DataFrame, similarity: SimilarityConfig, step: Step
) -> DataFrame:
    """Return enough edges between labels `a` and `b` to connect all similar nodes in each `tile`."""

    def collect_members(df: DataFrame, *columns: str) -> DataFrame:
        enriched = shuffle_lookup_join(
            df, node_data.select("node", *columns), ["node"], "inner", "tile"
        )
        member = struct(*enriched.columns)
        return (
            enriched.groupBy("tile")
            .agg(collect_list(member).alias("members"))
            .drop("tile")
        )

    candidates = map_blocks(
        collect_members(tiles, "n_shingles", "registers"),
        lambda block: _screen_candidates(block["members"], similarity),
        "tile bigint, node bigint, label bigint, partners array<bigint>",
        "members",
        _BATCH_MEMBERS,
    )
    edges = map_blocks(
        collect_members(step(candidates), "text"),
        lambda block: _verify_candidates(block["members"], similarity),
        "tile bigint, a bigint, b bigint",
        "members",
        _BATCH_MEMBERS,
    )
    return step(edges)


def _screen_candidates(tiles: pa.Array, similarity: SimilarityConfig) -> Columns:
    """Return the members of pairs that pass the likelihood test, each with its later `partners`."""
    members = pa.RecordBatch.from_struct_array(tiles.flatten())
    node, band, label, side, size = (
        members[name].to_numpy()
        for name in ["node", "band", "label", "side", "n_shingles"]
    )
    registers = (
        ragged.from_binary(members["registers"])[0]
        .view("<u2")
        .reshape(len(members), -1)
    )
    offsets = ragged.lengths_to_offsets(ragged.get_lengths(tiles))
    rows = np.arange(len(members))
    n_later = offsets[1:][ragged.parent_indices(offsets)] - rows - 1

    def screen_pairs(chunk: slice) -> np.ndarray:
        later_rows = ragged.concat_ranges(rows[chunk] + 1, n_later[chunk])
        pairs = np.stack([np.repeat(rows[chunk], n_later[chunk]), later_rows])
        pairs = pairs[:, np.not_equal(*label[pairs]) & np.not_equal(*side[pairs])]
        # A pair that shares several buckets is compared only in the first of them.
        register_matches = np.equal(*registers[pairs]).reshape(
            -1, similarity.n_bands, similarity.band_registers
        )
        pairs = pairs[:, register_matches.all(axis=2).argmax(axis=1) >= band[pairs[0]]]
        estimate = setsketch.JointEstimate(*registers[pairs], *size[pairs])
        return pairs[
            :, estimate.may_reach(similarity.min_percent / 100, _LOG_ODDS_TO_REJECT)
        ]

    left, right = np.hstack(
        [screen_pairs(chunk) for chunk in ragged.iter_chunks(n_later, _BATCH_PAIRS)]
    )
    candidate_rows = np.union1d(left, right)
    partners = ragged.to_lists(
        node[right], np.searchsorted(left, np.append(candidate_rows, len(rows)))
    )
    return select_columns(members, ["tile", "node", "label"], candidate_rows) | {
        "partners": partners
    }


def _verify_candidates(tiles: pa.Array, similarity: SimilarityConfig) -> Columns:
    text_bytes = ragged.get_lengths(tiles.flatten().field("text"))
    tile_bytes = ragged.reduce(
        np.add, text_bytes, ragged.lengths_to_offsets(ragged.get_lengths(tiles))
    )
    edges = []
    for chunk in ragged.iter_chunks(tile_bytes, BLOCK_BYTES):
        members = pa.RecordBatch.from_struct_array(tiles[chunk].flatten())
        edges += _find_spanning_links(members, similarity)
    return dict(zip(["tile", "a", "b"], np.array(edges, np.int64).reshape(-1, 3).T))


def _find_spanning_links(
    members: pa.RecordBatch, similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    """Verify pairs by exact Jaccard similarity, skipping those already connected in their tile."""
    shingles, offsets = build_shingle_sets(members["text"], similarity.shingle_words)
    tiles, nodes, labels = (
        members[name].to_pylist() for name in ["tile", "node", "label"]
    )
    node_lookup = dict(zip(nodes, zip(labels, np.split(shingles, offsets[1:-1]))))
    parents, edges = {}, []

    def find_root(item: tuple[int, int]) -> tuple[int, int]:
        while item in parents:
            parents[item] = parents.get(parents[item], parents[item])
            item = parents[item]
        return item

    for tile, node, partners in zip(tiles, nodes, members["partners"].to_pylist()):
        label, node_shingles = node_lookup[node]
        for other_label, other_shingles in map(node_lookup.get, partners):
            root = find_root((tile, label))
            other_root = find_root((tile, other_label))
            if root == other_root:
                continue
            n_common = len(
                np.intersect1d(node_shingles, other_shingles, assume_unique=True)
            )
            if 100 * n_common >= similarity.min_percent * (
                len(node_shingles) + len(other_shingles) - n_common
            ):
                parents[other_root] = root
                edges.append((tile, label, other_label))
    return edges
