"""Generate near-duplicate candidates among earlier excerpts without an all-pairs comparison.

An excerpt's anchors are its rarest previously seen shingles. Enough are selected that the remaining
shingles cannot form a similar passage containing an undeleted word, so sources without any anchor
can be pruned. An excerpt that only shares a frequent line or an already deleted passage needs no
anchors and produces no candidates.

Shingles that occur in the same excerpts, such as those of one line, are grouped into a phrase and
looked up once. Where two frequent lines are adjacent, even the rarest phrase matches many sources.
Such an anchor is intersected with each of its witnesses: secondary phrases, at least one of which
a matching source must also contain.

Near duplicates look up the same sources through the same anchors. Excerpts are therefore batched
into probe groups (`team`) by their cluster key (`kin`), and each source is sent once per group.
Sources are sorted by the same key, and posting lists are stored as 64-bit bitmaps, which a cluster
fills densely. This avoids one row per anchor and source.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    exists,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
)

from arbolake.llm import ragged
from arbolake.llm.blocks import (
    Columns,
    select_columns,
    map_blocks,
    map_cogroups,
    map_groups,
    map_partitions,
)
from arbolake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from arbolake.llm.repeats import Items, map_duplicates, take
from arbolake.llm.steps import Step
from arbolake.llm.words import SHINGLE_WORDS, mix64, split_words
from arbolake.operators.joins import lookup_join

TILE_KEY = ["team", "slice"]

_TEAM_SIZE = 256
_SLICE_SIZE = 1024
_FREQUENT_COUNT = 64
_MAX_WITNESSES = 16
_ROUNDING_TOLERANCE = 1e-3
_SHARD_WORDS = 16
# The low bits of `monotonically_increasing_id` hold the row number within a partition.
_ROW_BITS = 33
_CHUNK_PAIRS = 1 << 18
_SEEN_SHINGLE_DTYPE = np.dtype(
    [("position", "<i4"), ("count", "<i8"), ("phrase", "<i8")]
)
_EXCERPT_COLUMNS = [
    *DOC_KEY,
    "start",
    "end",
    "excerpt",
    "text",
    "kin",
    "seen",
    "may_repeat",
]
_EXCERPT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start int, end int, excerpt bigint, text binary, kin bigint, seen binary, "
    "may_repeat boolean"
)
_ANCHORED_EXCERPT_SCHEMA = (
    f"{_EXCERPT_SCHEMA}, min_shared int, leads array<bigint>, witnesses array<bigint>"
)


def index_shingles(excerpts: DataFrame, min_length: int, step: Step) -> DataFrame:
    """Build a shingle index over `text`. The `excerpt` ids must increase in document order.

    Returns:
        The excerpts that share shingles with others. `n_shared` counts those shingles and `phrases`
        lists their distinct phrases. `seen` holds the `position`, global `count` and `phrase` of
        those found in an earlier excerpt. It is empty unless `may_repeat` is set, meaning that the
        excerpt could contain a duplicate passage of `min_length` shingles. The cluster key `kin` is
        the median of the shared shingles' earliest excerpt ids, and equal for most near duplicates.
    """
    columns = [*DOC_KEY, "start", "end", "excerpt", "text"]

    def extract_shingles(block: pa.RecordBatch) -> Items:
        shingles, offsets = split_words(block["text"]).shingles()
        row = ragged.parent_indices(offsets)
        excerpt_ids = block["excerpt"].to_numpy()
        return {
            "signature": shingles.view(np.int64),
            "excerpt": excerpt_ids[row],
            "checksum": mix64(~excerpt_ids.view(np.uint64)).astype(np.int32)[row],
            "row": row,
            "position": ragged.concat_ranges(0, np.diff(offsets)).astype(np.int32),
        }

    def build_index_rows(
        block: pa.RecordBatch, shared: Items, totals: Items
    ) -> Columns:
        first_excerpt = totals["excerpt"]
        row = shared["row"]
        # A hash collision only merges two phrases, so it cannot cause false negatives.
        phrase = (
            mix64(first_excerpt.view(np.uint64)).view(np.int64) + totals["checksum"]
        )
        rows, n_shared = np.unique(row, return_counts=True)
        offsets = ragged.lengths_to_offsets(n_shared)
        is_seen = shared["excerpt"] > first_excerpt
        fields = {
            "position": shared["position"],
            "count": totals["count"],
            "phrase": phrase,
        }
        bounds = ragged.lengths_to_offsets(ragged.count(is_seen, offsets))
        run_rows, _, _ = _find_long_runs(
            shared["position"][is_seen], bounds, min_length
        )
        may_repeat = np.bincount(run_rows, minlength=len(rows)) > 0
        is_seen &= np.repeat(may_repeat, n_shared)
        seen = take(fields, np.flatnonzero(is_seen))
        bounds = ragged.lengths_to_offsets(is_seen)[offsets]
        phrases = ragged.sort(phrase, offsets)
        sorted_first_excerpts = ragged.sort(first_excerpt, offsets)
        is_new = phrases != np.roll(phrases, 1)
        is_new[offsets[:-1]] = True
        return select_columns(block, columns, rows) | {
            "n_shared": n_shared,
            "kin": sorted_first_excerpts[offsets[:-1] + n_shared // 2],
            "phrases": ragged.to_binary(
                phrases[is_new], ragged.lengths_to_offsets(is_new)[offsets]
            ),
            "seen": ragged.to_records(seen, _SEEN_SHINGLE_DTYPE, bounds),
            "may_repeat": may_repeat,
        }

    schema = f"{_EXCERPT_SCHEMA}, n_shared int, phrases binary"
    order_columns = {"excerpt": "bigint"}
    sum_columns = {"checksum": "int"}
    return map_duplicates(
        excerpts,
        extract_shingles,
        build_index_rows,
        schema,
        step,
        order_columns,
        sum_columns,
    )


def find_anchors(
    excerpts: DataFrame,
    deleted_spans: DataFrame,
    min_length: int,
    min_similarity: float,
    use_witnesses: bool,
) -> DataFrame:
    """Return the excerpts that have anchors, with the minimum shingle overlap a source needs.

    An anchor pairs a phrase in `leads` with the phrase at the same index in `witnesses`. The two
    may be equal.

    Args:
        excerpts: A subset of the output of `index_shingles`.
        deleted_spans: The byte `spans` already marked for deletion, per `DOC_KEY`.
        min_length: Minimum passage length in shingles.
        use_witnesses: Whether to search for witnesses. Only worthwhile when many sources match.
    """

    def select_anchor_pairs(
        shingles, counts, phrases, is_kept
    ) -> tuple[np.ndarray, int]:
        anchors, min_shared = choose_anchors(
            shingles, counts, is_kept, min_length, min_similarity
        )
        if len(anchors) == 0:
            return np.zeros((0, 2), np.int64), min_shared
        anchor_phrases = np.unique(phrases[np.isin(shingles, anchors)])
        if not use_witnesses:
            return np.column_stack([anchor_phrases, anchor_phrases]), min_shared
        can_prune = build_pruning_predicate(
            shingles, is_kept, min_length, min_similarity
        )
        return (
            add_witnesses(anchor_phrases, phrases, counts, can_prune, min_length),
            min_shared,
        )

    def find_block_anchors(block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"])
        shingles, offsets = words.shingles()
        (seen, bounds), spans = (
            ragged.from_records(block["seen"], _SEEN_SHINGLE_DTYPE),
            block["spans"].flatten(),
        )
        counts, phrases = np.zeros((2, len(shingles)), np.int64)
        positions = np.repeat(offsets[:-1], np.diff(bounds)) + seen["position"]
        counts[positions], phrases[positions] = seen["count"], seen["phrase"]
        byte_offsets = np.repeat(words.origins, ragged.get_lengths(block["spans"]))
        n_started, n_ended = (
            np.searchsorted(
                byte_offsets + spans.field(name).to_numpy(), words.starts, "right"
            )
            for name in ["start", "end"]
        )
        is_kept = n_started == n_ended
        rows = []
        anchors = []
        min_shared = []
        run_rows, first, last = _find_long_runs(seen["position"], bounds, min_length)
        n_kept = ragged.lengths_to_offsets(is_kept)
        base = words.offsets[run_rows]
        for row in np.unique(
            run_rows[n_kept[base + last + SHINGLE_WORDS] > n_kept[base + first]]
        ):
            shingle_slice, word_slice = (
                slice(*edges[row : row + 2]) for edges in (offsets, words.offsets)
            )
            pairs, n_shared = select_anchor_pairs(
                shingles[shingle_slice],
                counts[shingle_slice],
                phrases[shingle_slice],
                is_kept[word_slice],
            )
            if len(pairs):
                rows.append(row)
                anchors.append(pairs)
                min_shared.append(n_shared)
        leads, witnesses = np.concatenate([np.zeros((0, 2), np.int64), *anchors]).T
        bounds = ragged.lengths_to_offsets(np.fromiter(map(len, anchors), np.int64))
        return select_columns(block, _EXCERPT_COLUMNS, np.array(rows, np.int64)) | {
            "min_shared": min_shared,
            "leads": ragged.to_lists(leads, bounds),
            "witnesses": ragged.to_lists(witnesses, bounds),
        }

    start, end = col("start"), col("end")
    relative_spans = transform(
        F.filter("spans", lambda span: (span.start < end) & (span.end > start)),
        lambda span: struct(
            (greatest(span.start, start) - start).alias("start"),
            (least(span.end, end) - start).alias("end"),
        ),
    )
    is_fully_deleted = exists(
        "spans", lambda span: (span.start <= start) & (end <= span.end)
    )
    candidates = (
        excerpts.where("may_repeat")
        .join(deleted_spans.hint("merge"), DOC_KEY, "left")
        .where(~is_fully_deleted.eqNullSafe(True))
        .select(*_EXCERPT_COLUMNS, relative_spans.alias("spans"))
    )
    return map_blocks(candidates, find_block_anchors, _ANCHORED_EXCERPT_SCHEMA)


def choose_anchors(
    shingles: np.ndarray,
    counts: np.ndarray,
    is_kept: np.ndarray,
    min_length: int,
    min_similarity: float,
) -> tuple[np.ndarray, int]:
    """Return one text's anchors and a lower bound on the shingle overlap of a similar passage.

    Args:
        counts: Frequency of each shingle, or 0 if no earlier text contains it.
        is_kept: Mask of the words that have not been deleted yet.
    """
    can_prune = build_pruning_predicate(shingles, is_kept, min_length, min_similarity)
    seen = np.flatnonzero(counts)
    if can_prune(seen):
        return shingles[:0], 0
    # Any order is correct, but rare shingles near undeleted words yield the fewest candidates.
    nearest_kept = _last_kept_index(is_kept).take(seen + min_length, mode="clip")
    order = seen[
        np.lexsort([counts[seen], nearest_kept < np.maximum(seen - min_length, 0)])
    ]
    n_anchors = bisect_left(range(len(order)), True, key=lambda n: can_prune(order[n:]))
    cumulative_distinct = ragged.lengths_to_offsets(_is_first_occurrence(shingles))
    n_distinct = (
        cumulative_distinct[min_length:] - cumulative_distinct[:-min_length]
    ).min()
    return np.unique(shingles[order[:n_anchors]]), int(min_similarity * n_distinct)


def build_pruning_predicate(
    shingles: np.ndarray, is_kept: np.ndarray, min_length: int, min_similarity: float
) -> Callable[[np.ndarray], bool]:
    """Build a predicate that checks whether a source can be pruned, given its shared positions.

    It returns True if no source sharing only those shingles could cause another word to be deleted.
    """
    losses = np.where(_is_first_occurrence(shingles), -min_similarity, 0.0)
    cumulative_loss = losses.cumsum()
    gains = 1 - min_similarity - losses
    positions = np.arange(len(shingles))
    last_kept = _last_kept_index(is_kept)[positions + SHINGLE_WORDS - 1]
    latest_start = np.minimum(positions - min_length + 1, last_kept)

    def can_prune(shared: np.ndarray) -> bool:
        shared = np.sort(shared)
        if len(shared) == 0 or latest_start[shared[-1]] < shared[0]:
            return True
        # A similar passage has a non-negative total weight and never spans a wide gap.
        weights = gains[shared]
        weights[1:][_is_wide_gap(shared, min_length)] = -2 * len(shingles)
        prefix_sums = weights.cumsum() + cumulative_loss[shared]
        n_starts = shared.searchsorted(latest_start[shared], "right")
        first_end = n_starts.searchsorted(1)
        best_scores = (
            prefix_sums[first_end:]
            - np.minimum.accumulate(prefix_sums)[n_starts[first_end:] - 1]
        )
        return bool(best_scores.max() + 1 - min_similarity < -_ROUNDING_TOLERANCE)

    return can_prune


def add_witnesses(
    anchors: np.ndarray,
    phrases: np.ndarray,
    counts: np.ndarray,
    can_prune: Callable[[np.ndarray], bool],
    min_length: int,
) -> np.ndarray:
    """Return (anchor phrase, witness) pairs to use as lookup keys.

    Every source that causes another word to be deleted contains both phrases of at least one pair.
    An anchor is its own witness if it is rare, is sufficient alone or needs too many witnesses.
    """
    seen = np.flatnonzero(counts)
    phrase_ids, first_indices, phrase_indices = np.unique(
        phrases[seen], return_index=True, return_inverse=True
    )
    frequency = counts[seen[first_indices]]
    is_anchor = np.isin(phrase_ids, anchors)
    by_frequency = np.argsort(frequency, kind="stable")
    # A passage is found through its first anchor, so later anchors can ignore that phrase.
    is_eligible = ~is_anchor | (frequency > _FREQUENT_COUNT)

    def find_witnesses(anchor: int) -> list[int]:
        anchor_positions = seen[phrase_indices == anchor]

        def can_prune_phrases(phrase_mask: np.ndarray) -> bool:
            shared = seen[phrase_mask[phrase_indices]]
            is_wide = _is_wide_gap(shared, min_length)
            if is_wide.any():
                run_ids = ragged.lengths_to_offsets(is_wide)
                has_anchor = np.zeros(run_ids[-1] + 1, bool)
                has_anchor[run_ids[shared.searchsorted(anchor_positions)]] = True
                shared = shared[has_anchor[run_ids]]
            return can_prune(shared)

        phrase_mask, found = np.arange(len(phrase_ids)) == anchor, []
        if not can_prune_phrases(phrase_mask):
            return [anchor]
        pending = [by_frequency[is_eligible[by_frequency]]]
        while pending and len(found) <= _MAX_WITNESSES:
            candidates = pending.pop()
            extended_mask = phrase_mask.copy()
            extended_mask[candidates] = True
            if can_prune_phrases(extended_mask):
                phrase_mask = extended_mask
            elif len(candidates) == 1:
                found.append(candidates[0])
            else:
                mid = (len(candidates) + 1) // 2
                pending += [candidates[:mid], candidates[mid:]]
        return found

    witnesses = {anchor: [anchor] for anchor in np.flatnonzero(is_anchor)}
    for anchor in by_frequency[(is_anchor & is_eligible)[by_frequency]]:
        is_eligible[anchor] = False
        found = find_witnesses(anchor)
        if len(found) > _MAX_WITNESSES:
            break
        witnesses[anchor] = found
    pairs = [
        (anchor, witness) for anchor, found in witnesses.items() for witness in found
    ]
    return phrase_ids[np.array(pairs, np.int64).reshape(-1, 2)]


def assign_probe_groups(probes: DataFrame, step: Step) -> DataFrame:
    """Assign the materialized output of `find_anchors` to probe groups (`team`) of bounded size.

    Also adds `anchors`, the hashes of the (lead, witness) pairs. If a group already needs every
    source of a phrase, that phrase's witnesses are dropped: in a cluster of near duplicates, each
    would match nearly all of the same sources again.
    """

    def deduplicate_anchors(group: pa.Table) -> Iterator[Columns]:
        [block] = group.combine_chunks().to_batches()
        leads, offsets = ragged.from_lists(block["leads"])
        witnesses = ragged.from_lists(block["witnesses"])[0]
        row = ragged.parent_indices(offsets)
        witnesses = np.where(
            np.isin(leads, leads[leads == witnesses]), leads, witnesses
        )
        list_columns = {
            "leads": leads,
            "witnesses": witnesses,
            "anchors": _digest(leads, witnesses),
        }
        distinct_indices = np.sort(
            np.unique(_digest(row, list_columns["anchors"]), return_index=True)[1]
        )
        bounds = np.searchsorted(distinct_indices, offsets)
        yield select_columns(block, [*_EXCERPT_COLUMNS, "min_shared", "team"]) | {
            name: ragged.to_lists(values[distinct_indices], bounds)
            for name, values in list_columns.items()
        }

    group_id = expr(f"slot div {_TEAM_SIZE}")
    members = _assign_slots(probes, "excerpt", step).withColumn("team", group_id)
    schema = f"{_ANCHORED_EXCERPT_SCHEMA}, team bigint, anchors array<bigint>"
    return map_groups(members, ["team"], deduplicate_anchors, schema)


def explode_member_anchors(members: DataFrame) -> DataFrame:
    """Explode the output of `assign_probe_groups` to one row per excerpt and `anchor`."""
    explode_expr = (
        "inline(arrays_zip(leads, witnesses, anchors)) AS (phrase, witness, anchor)"
    )
    return members.selectExpr("team", "excerpt", "min_shared", explode_expr)


def assign_source_slots(index: DataFrame, step: Step) -> DataFrame:
    """Return each excerpt as a `source` with a consecutive `slot`, ordered by cluster key."""
    sources = index.selectExpr(
        "excerpt AS source", "kin", *DOC_KEY, "n_shared", "text", "phrases"
    )
    return _assign_slots(sources, "source", step).drop("kin")


def build_postings(sources: DataFrame) -> DataFrame:
    """Build a bitmap posting list for each `phrase`. Bit n of `bits` is slot 64 * `word` + n."""

    def build_bitmaps(block: pa.RecordBatch) -> Columns:
        data, bounds = ragged.from_binary(block["phrases"])
        phrases = data.view(np.int64)
        slots = block["slot"].to_numpy()[ragged.parent_indices(bounds // 8)]
        order = np.argsort(_digest(slots >> 6, phrases))
        phrases = phrases[order]
        words = slots[order] >> 6
        bits = 1 << (slots[order] & 63)
        group_starts = np.flatnonzero(
            np.diff(words, prepend=-1) | (phrases != np.roll(phrases, 1))
        )
        bits = ragged.reduce(np.bitwise_or, bits, np.append(group_starts, len(bits)))
        return {
            "phrase": phrases[group_starts],
            "word": words[group_starts],
            "bits": bits,
        }

    schema = "phrase bigint, word bigint, bits bigint"
    return map_blocks(
        sources.select("slot", "phrases"), build_bitmaps, schema, "phrases"
    )


def find_holders(
    sources: DataFrame, postings: DataFrame, anchors: DataFrame, n_due: int, step: Step
) -> DataFrame:
    """Return the earliest source containing each `anchor` and a sample of about `n_due` others.

    Sources are encoded as one bitmap (`bits`) per `word`. `earliest` is the lowest source id in the
    bitmap, and `has_more` is true if sampling dropped any source from it.
    """

    def intersect_postings(shard: _SourceShard, bitmaps: Items) -> Iterator[Columns]:
        leads = np.flatnonzero(bitmaps["partners"])
        witnesses = np.flatnonzero(bitmaps["follows"])
        words = bitmaps["word"]
        low, high = (
            np.searchsorted(words[witnesses], words[leads], side)
            for side in ["left", "right"]
        )

        def intersect_pairs(lead: np.ndarray, witness: np.ndarray) -> Columns:
            bits = bitmaps["bits"][lead] & bitmaps["bits"][witness]
            rows, offsets = shard.rows_of(words[lead], bits)
            min_shared = np.repeat(bitmaps["min_shared"][lead], np.diff(offsets))
            bits, first_source = shard.bits_of(
                rows, offsets, shard.column("n_shared")[rows] >= min_shared
            )
            anchor = _digest(bitmaps["phrase"][lead], bitmaps["phrase"][witness])
            columns = {
                "anchor": anchor,
                "word": words[lead],
                "bits": bits,
                "first": first_source,
            }
            return take(columns, np.flatnonzero(bits))

        yield intersect_pairs(*[np.flatnonzero(bitmaps["is_bare"])] * 2)
        for chunk in ragged.iter_chunks(high - low, _CHUNK_PAIRS):
            lead = np.repeat(leads[chunk], high[chunk] - low[chunk])
            witness = witnesses[
                ragged.concat_ranges(low[chunk], high[chunk] - low[chunk])
            ]
            has_overlap = (bitmaps["bits"][lead] & bitmaps["bits"][witness] != 0) & (
                lead != witness
            )
            lead, witness = lead[has_overlap], witness[has_overlap]
            in_bloom_filter = (
                bitmaps["partners"][lead] >> (bitmaps["phrase"][witness] & 63) & 1 != 0
            )
            yield intersect_pairs(lead[in_bloom_filter], witness[in_bloom_filter])

    def sample_sources(shard: _SourceShard, bitmaps: Items) -> Iterator[Columns]:
        for chunk in ragged.iter_chunks(_count_bits(bitmaps["bits"]), _CHUNK_PAIRS):
            batch = take(bitmaps, chunk)
            rows, offsets = shard.rows_of(batch["word"], batch["bits"])
            first_source, count = (
                np.repeat(batch[name], np.diff(offsets)) for name in ["first", "count"]
            )
            is_first = shard.column("source")[rows] == first_source
            is_sampled = is_first | (shard.draws[rows] * count <= n_due)
            bits, earliest = shard.bits_of(rows, offsets, is_sampled)
            yield batch | {
                "bits": bits,
                "earliest": earliest,
                "has_more": bits != batch["bits"],
            }

    # `partners` is a small Bloom filter of a phrase's witnesses.
    bloom_bit_expr = (
        "if(witness = phrase, 0L, shiftleft(1L, int(witness & 63))) AS partners"
    )
    lead_exprs = [
        "phrase",
        "witness = phrase AS is_bare",
        bloom_bit_expr,
        "false AS follows",
        "min_shared",
    ]
    witness_exprs = ["witness", "false", "0L", "true", "NULL"]
    phrase_roles = step(
        anchors.selectExpr(*lead_exprs)
        .union(anchors.where("witness != phrase").selectExpr(*witness_exprs))
        .groupBy("phrase")
        .agg(
            *(F.max(name).alias(name) for name in ["is_bare", "follows"]),
            bit_or("partners").alias("partners"),
            expr("nvl(min(min_shared), 0) AS min_shared"),
        )
    )
    phrase_postings = lookup_join(postings, phrase_roles, ["phrase"], "inner", "word")
    schema = "anchor bigint, word bigint, bits bigint"
    anchor_postings = step(
        _map_shards(
            sources, phrase_postings, intersect_postings, f"{schema}, first bigint"
        )
    )
    anchor_stats = step(
        anchor_postings.selectExpr(
            "anchor", "first", "bit_count(bits) AS count", "false AS is_wanted"
        )
        .union(anchors.selectExpr("anchor", "NULL", "0", "true"))
        .groupBy("anchor")
        .agg(
            *map(
                expr,
                ["min(first) first", "sum(count) count", "max(is_wanted) is_wanted"],
            )
        )
        .where("is_wanted AND count > 0")
        .drop("is_wanted")
    )
    requested_postings = lookup_join(
        anchor_postings.drop("first"), anchor_stats, ["anchor"], "inner", "word"
    )
    schema = f"{schema}, earliest bigint, has_more boolean"
    return step(_map_shards(sources, requested_postings, sample_sources, schema))


def collect_source_anchors(sources: DataFrame, holders: DataFrame) -> DataFrame:
    """Invert the `holders` bitmaps into a list of `anchors` per source `slot`."""

    def invert_postings(shard: _SourceShard, bitmaps: Items) -> Iterator[Columns]:
        rows, offsets = shard.rows_of(bitmaps["word"], bitmaps["bits"])
        anchors = np.repeat(bitmaps["anchor"], np.diff(offsets))[np.argsort(rows)]
        rows, counts = np.unique(rows, return_counts=True)
        list_columns = {
            "anchors": ragged.to_lists(anchors, ragged.lengths_to_offsets(counts))
        }
        yield {"slot": shard.column("slot")[rows]} | list_columns

    anchor_postings = holders.select("anchor", "word", "bits")
    return _map_shards(
        sources, anchor_postings, invert_postings, "slot bigint, anchors array<bigint>"
    )


def pair_up(anchors: DataFrame, holders: DataFrame) -> DataFrame:
    """Return distinct (`team`, source `slot`) candidates, each in a `slice` of bounded size."""
    n_sources = F.sum(bit_count("bits")).over(
        Window.partitionBy("team").orderBy("word")
    )
    slots = "filter(sequence(64 * word, 64 * word + 63), n -> bit_get(bits, int(n % 64)) = 1)"
    return (
        anchors.groupBy("anchor", "team")
        .agg(F.max("excerpt").alias("latest"))
        .join(holders, "anchor")
        .where("earliest < latest")
        .groupBy("team", "word")
        .agg(bit_or("bits").alias("bits"))
        .withColumn("slice", ceil(n_sources / _SLICE_SIZE))
        .selectExpr(*TILE_KEY, f"explode({slots}) AS slot")
    )


def find_candidate_pairs(
    members: pa.RecordBatch, sources: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each group member with the sources in earlier documents that share one of its `anchors`.

    Returns the member and source row indices of the pairs, sorted by source row.
    """
    member_anchors, offsets = ragged.from_lists(members["anchors"])
    source_anchors, bounds = ragged.from_lists(sources["anchors"])
    anchors, member_codes = np.unique(member_anchors, return_inverse=True)
    source_codes = np.searchsorted(anchors, source_anchors)
    is_match = anchors.take(source_codes, mode="clip") == source_anchors
    byte, bit = np.divmod(ragged.parent_indices(bounds)[is_match], 8)
    bitmaps = np.zeros((len(anchors), len(sources) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bitmaps, (source_codes[is_match], byte), (128 >> bit).astype(np.uint8)
    )
    candidates = [
        np.bitwise_or.reduce(bitmaps[codes])
        for codes in np.split(member_codes, offsets[1:-1])
    ]

    def compare_columns(
        operation: np.ufunc, source_col: str, member_col: str
    ) -> np.ndarray:
        return operation.outer(
            sources[source_col].to_numpy(), members[member_col].to_numpy()
        )

    source_rows, member_rows = np.nonzero(
        np.unpackbits(np.array(candidates), axis=1, count=len(sources)).T
        & compare_columns(np.less, "source", "excerpt")
        & compare_columns(np.greater_equal, "n_shared", "min_shared")
        & np.any(
            [compare_columns(np.not_equal, name, name) for name in DOC_KEY], axis=0
        )
    )
    return member_rows, source_rows


class _SourceShard:
    """The sources in a range of bitmap words, with conversions between row indices and bitmaps."""

    def __init__(self, sources: pa.Table):
        self._sources = sources.sort_by("slot").combine_chunks()
        self.draws = np.abs(self.column("digest") / 2.0**63)

    def column(self, name: str) -> np.ndarray:
        return self._sources[name].to_numpy()

    def rows_of(
        self, words: np.ndarray, bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode each bitmap to a list of source row indices, returned as values and offsets."""
        flags = np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
        positions = np.flatnonzero(flags.view(bool))
        rows = np.searchsorted(
            self.column("slot"), words[positions >> 6] << 6 | positions & 63
        )
        return rows, ragged.lengths_to_offsets(_count_bits(bits))

    def bits_of(
        self, rows: np.ndarray, offsets: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter each list from `rows_of` by `mask` and return its bitmap and lowest source id."""
        bits = np.where(mask, 1 << (self.column("slot")[rows] & 63), 0)
        sources = np.where(mask, self.column("source")[rows], np.iinfo(np.int64).max)
        first_source = ragged.reduce(np.minimum, sources, offsets)
        return ragged.reduce(np.bitwise_or, bits, offsets), first_source


def _map_shards(
    sources: DataFrame,
    bitmaps: DataFrame,
    function: Callable[[_SourceShard, Items], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each source shard and its bitmaps, which are sorted by `word`."""

    def process_shard(
        source_table: pa.Table, bitmap_table: pa.Table
    ) -> Iterator[Columns]:
        bitmap_table = bitmap_table.sort_by("word")
        return function(
            _SourceShard(source_table),
            {n: bitmap_table[n].to_numpy() for n in bitmap_table.column_names},
        )

    shard_expr = f"slot div {64 * _SHARD_WORDS} AS shelf"
    sharded_sources = sources.selectExpr(
        shard_expr, "slot", "source", "digest", "n_shared"
    )
    sharded_bitmaps = bitmaps.selectExpr(f"word div {_SHARD_WORDS} AS shelf", "*")
    return map_cogroups(
        sharded_sources, sharded_bitmaps, ["shelf"], process_shard, schema, small=True
    )


def _count_bits(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64)).astype(np.int64)


def _digest(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(~first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


def _assign_slots(df: DataFrame, number: str, step: Step) -> DataFrame:
    """Add a global row index `slot`, ordered by `kin` and then by the `number` column.

    Slots are consecutive, so partition boundaries do not cut probe groups or bitmap words short.
    """

    def count_partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sizes = Counter()
        for batch in batches:
            sizes.update(dict(zip(*np.unique(batch["part"], return_counts=True))))
        yield {"part": list(sizes), "size": list(sizes.values())}

    sorted_df = step(
        df.orderBy("kin", number).withColumn("slot", monotonically_increasing_id())
    )
    partition_id = shiftright("slot", _ROW_BITS)
    sizes = map_partitions(
        sorted_df.select(partition_id.alias("part")),
        count_partition_rows,
        "part bigint, size bigint",
    )
    partition_ids, counts = np.array(sizes.collect(), np.int64).reshape(-1, 2).T
    offsets = ragged.lengths_to_offsets(
        np.bincount(partition_ids, counts).astype(np.int64)
    )
    partition_offset = get(lit(offsets), partition_id.cast("int"))
    return sorted_df.withColumn(
        "slot", partition_offset + col("slot") % (1 << _ROW_BITS)
    )


def _find_long_runs(
    positions: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Find runs of `positions` that span at least `min_length` without a wide gap.

    Returns an array with three rows: each run's list index, first position and last position.
    """
    rows = ragged.parent_indices(offsets)
    is_run_start = np.diff(rows, prepend=-1) != 0
    is_run_start[1:] |= _is_wide_gap(positions, min_length)
    runs = np.stack(
        [
            rows[is_run_start],
            positions[is_run_start],
            positions[np.roll(is_run_start, -1)],
        ]
    )
    return runs[:, runs[2] + 1 - runs[1] >= min_length]


def _is_wide_gap(positions: np.ndarray, min_length: int) -> np.ndarray:
    return positions[1:] - positions[:-1] > (min_length + 1) // 2


def _is_first_occurrence(shingles: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(shingles), bool)
    is_first[np.unique(shingles, return_index=True)[1]] = True
    return is_first


def _last_kept_index(is_kept: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(is_kept, np.arange(len(is_kept)), -1))
