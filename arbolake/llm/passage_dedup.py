"""Remove exact and near-duplicate passages using compact min-hash windows.

1. Each compact window is joined to the first window with the same min-hash, so a passage shared by
   many documents costs one row per occurrence.
2. An interval join finds regions whose windows collide with one source under enough hash functions.
3. Those regions are extracted from both texts and verified on their shingle sets.
4. The first window with a min-hash is not necessarily the one a later window duplicates. For windows
   that remain uncovered, all word n-grams with their min-hash are therefore grouped by content.
   This guarantees that every exact duplicate is found.
5. A near-duplicate may likewise match only a later occurrence of its min-hashes. Regions with words
   remaining are therefore verified against all earlier, distinct excerpts with those min-hashes,
   except those that provably add no matches. Comparisons run in bounded-size tiles, so excerpt
   pairs are never materialised as rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    substring,
    when,
    xxhash64,
)

from arbolake.llm import ragged
from arbolake.llm.anchors import (
    TILE_KEY,
    find_anchors,
    find_holders,
    assign_probe_groups,
    index_shingles,
    assign_source_slots,
    collect_source_anchors,
    build_postings,
    explode_member_anchors,
    find_candidate_pairs,
    pair_up,
)
from arbolake.llm.blocks import (
    Columns,
    select_columns,
    map_blocks,
    map_cogroups,
    split_table,
)
from arbolake.llm.collisions import (
    LOCATION_FIELDS,
    find_shared_windows,
    find_uncovered_windows,
    find_unresolved_spans,
)
from arbolake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    annotate,
    get_distinct_texts,
    doc_id_from_key,
)
from arbolake.llm.repeats import Items, map_duplicates
from arbolake.llm.similarity import ShingleLists
from arbolake.llm.spans import collect_spans, let, map_gaps, merge_spans, total_length
from arbolake.llm.steps import Step, steps, materialize
from arbolake.llm.words import SHINGLE_WORDS, split_words
from arbolake.operators.joins import (
    filter_possible_matches,
    shuffle_lookup_join,
    sparse_lookup_join,
)
from arbolake.operators.newest import first_per_key

_PASSAGE_COLUMNS = [*DOC_KEY, "start", "end", "source_id"]
_PASSAGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, source_id bigint"
_SOURCES_FACTOR = 16
_EXCERPTS_PER_FILE = 4096


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_similarity: float = 0.75,
    n_hashes: int = 6,
    min_collisions: int = 2,
) -> DataFrame:
    """Remove passages of at least `min_words` words that duplicate earlier text.

    Text is split on ASCII whitespace, and A-Z is lowercased. Exact duplicates of text in an earlier
    document, or of an earlier non-overlapping span in the same one, are always removed. A near-duplicate
    is removed if its five-word shingles have a Jaccard similarity of at least `min_similarity` with
    a passage in an earlier document, provided that `min_collisions` of `n_hashes` min-hashes collide.
    With the defaults, recall is 99.5% for minimum-length passages exactly at the threshold.
    Any earlier document can be a source, even if the passage is also removed from it.
    Null text stays null. Duplicate rows count as one document; a null `doc_id` sorts last.

    Returns:
        `docs` with the remaining `text`, the removed `passages` as UTF-8 byte spans with their
        earliest matching `source_id`, and their total length as `n_removed_bytes`.
    """
    if min_words < SHINGLE_WORDS:
        raise ValueError(f"min_words must be at least {SHINGLE_WORDS}")
    with steps(docs.sparkSession) as step:
        texts = get_distinct_texts(docs, step)
        with steps(docs.sparkSession) as temp_step:
            windows = find_shared_windows(
                texts, min_words, n_hashes, min_collisions, temp_step
            )
            regions = windows.select(*DOC_KEY, inline("regions"))
            regions = temp_step(
                regions.withColumn("region", monotonically_increasing_id())
            )
            near_matches = temp_step(
                _verify_regions(regions, texts, min_words, min_similarity)
            )
            uncovered_windows = find_uncovered_windows(windows, near_matches, temp_step)
            exact_matches = _find_exact_repeats(
                uncovered_windows, texts, min_words, temp_step
            )
            passages = step(
                _merge_overlapping_passages(near_matches.unionByName(exact_matches))
            )
            spans = find_unresolved_spans(windows, passages, min_collisions, step)
        if not spans.isEmpty():
            excerpts = _deduplicate_excerpts(spans, texts, step)
            passages = _add_cross_document_matches(
                passages, excerpts, min_words, min_similarity, step
            )
        source_id = doc_id_from_key(F.min("source_id")).alias("source_id")
        spans_by_doc = materialize(collect_spans(passages, DOC_KEY, source_id))

    spans = col("spans")
    remaining = let(
        col("text").cast("binary"),
        lambda data: map_gaps(
            spans, F.length(data), lambda pos, length: substring(data, pos, length)
        ),
    )
    return annotate(
        docs,
        spans_by_doc,
        text=coalesce(array_join(remaining.cast("array<string>"), ""), "text"),
        passages=coalesce(spans, array()),
        n_removed_bytes=total_length(spans),
    )


def similar_passages(
    shingles: np.ndarray, source: np.ndarray, min_length: int, min_similarity: float
) -> Iterator[tuple[int, int]]:
    """Run `ShingleLists.similar_passages` on one pair and yield the sorted spans of `shingles`."""
    offsets = ragged.lengths_to_offsets(np.array([len(shingles), len(source)]))
    shingle_lists = ShingleLists(np.append(shingles, source), offsets)
    _, starts, ends = shingle_lists.similar_passages(
        *np.array([[0], [1]]), min_length, min_similarity
    )
    yield from sorted(zip(starts.tolist(), ends.tolist()))


def _verify_regions(
    regions: DataFrame, texts: DataFrame, min_words: int, min_similarity: float
) -> DataFrame:
    """Return the passages in each region that reach `min_similarity` with their source."""
    span_columns = [*DOC_KEY, "start", "end"]
    targets = regions.select("region", lit(True).alias("is_own"), *span_columns)
    sources = regions.select(
        "region", lit(False), *(f"source_{name}" for name in span_columns)
    )
    # Concatenate both excerpts into one value: target first, then source.
    pair_text = concat(
        *(
            F.max(when(col("is_own") == is_target, col("text")))
            for is_target in (True, False)
        )
    )
    pairs = (
        _with_excerpts(targets.union(sources), texts, "region")
        .groupBy("region")
        .agg(pair_text.alias("text"))
        .join(regions.select("region", *_PASSAGE_COLUMNS), "region")
    )
    return _compare_pairs(pairs, min_words, min_similarity)


def _compare_pairs(
    pairs: DataFrame, min_words: int, min_similarity: float
) -> DataFrame:
    """Find similar passages in rows whose `text` is the target excerpt followed by its source."""

    def verify_block(block: pa.RecordBatch) -> Columns:
        data, offsets = ragged.from_binary(block["text"])
        start = block["start"].to_numpy()
        end = block["end"].to_numpy()
        split_offsets = np.insert(
            offsets, np.arange(1, len(offsets)), offsets[:-1] + end - start
        )
        texts = ragged.to_binary(data, split_offsets)
        target = 2 * np.arange(len(block))
        spans = block.select(_PASSAGE_COLUMNS)
        # A region identical to its source matches in full and needs no similarity search.
        is_exact = pc.equal(texts.take(target), texts.take(target + 1)).to_numpy(
            zero_copy_only=False
        )
        inexact_idx = np.flatnonzero(np.repeat(~is_exact, 2))
        target = target[: len(inexact_idx) // 2]
        source_ids = block["source_id"].filter(~is_exact)
        search_args = (
            spans.take(inexact_idx // 2),
            texts.take(inexact_idx),
            target,
            target + 1,
            source_ids,
        )
        matches = _find_similar_passages(*search_args, min_words, min_similarity)
        return {
            name: np.append(matches[name], spans[name].filter(is_exact))
            for name in _PASSAGE_COLUMNS
        }

    return map_blocks(pairs, verify_block, _PASSAGE_SCHEMA)


def _compare_tiles(
    members: DataFrame, sources: DataFrame, min_words: int, min_similarity: float
) -> DataFrame:
    """Cogroup members and sources by `TILE_KEY` and return member passages similar to a source."""

    def verify_tile(
        tile_members: pa.Table, tile_sources: pa.Table
    ) -> Iterator[Columns]:
        for target_batch, source_batch in product(
            split_table(tile_members), split_table(tile_sources)
        ):
            target, source = find_candidate_pairs(target_batch, source_batch)
            if len(target):
                target_rows, target = np.unique(target, return_inverse=True)
                source_rows, source = np.unique(source, return_inverse=True)
                target_batch = target_batch.take(target_rows)
                source_batch = source_batch.take(source_rows)
                texts = pa.concat_arrays([target_batch["text"], source_batch["text"]])
                source_ids = source_batch["id"].take(source)
                source = len(target_batch) + source
                yield _find_similar_passages(
                    target_batch,
                    texts,
                    target,
                    source,
                    source_ids,
                    min_words,
                    min_similarity,
                )

    return map_cogroups(
        members, sources, TILE_KEY, verify_tile, _PASSAGE_SCHEMA, small=True
    )


def _find_similar_passages(
    spans: pa.RecordBatch,
    texts: pa.Array,
    target: np.ndarray,
    source: np.ndarray,
    source_ids: pa.Array,
    min_words: int,
    min_similarity: float,
) -> Columns:
    """Find and merge similar passages in pairs of `texts`. `spans` locates each `target` text."""
    words = split_words(texts)
    pair, first, stop = ShingleLists(*words.shingles()).similar_passages(
        target, source, min_words - SHINGLE_WORDS + 1, min_similarity
    )
    word_offset = words.offsets[target[pair]]
    order = np.argsort(word_offset + first)
    pair = pair[order]
    starts = words.starts[word_offset + first][order]
    running_max_end = np.maximum.accumulate(
        words.ends[word_offset + stop + SHINGLE_WORDS - 2][order]
    )
    bounds = np.append(
        np.flatnonzero(starts > np.append(-1, running_max_end)[:-1]), len(pair)
    )
    row = target[pair[bounds[:-1]]]
    shift = spans["start"].to_numpy()[row] - words.origins[row]
    return select_columns(spans, DOC_KEY, row) | {
        "start": starts[bounds[:-1]] + shift,
        "end": running_max_end[bounds[1:] - 1] + shift,
        "source_id": ragged.reduce(np.minimum, source_ids.to_numpy()[pair], bounds),
    }


def _find_exact_repeats(
    windows: DataFrame, texts: DataFrame, min_words: int, step: Step
) -> DataFrame:
    """Find n-grams of `min_words` words in the windows that duplicate an earlier, non-overlapping one.

    A duplicate passage yields an n-gram per word, so overlapping ones in a window merge into one row.
    """

    def explode_ngrams(block: pa.RecordBatch) -> Items:
        words = split_words(block["text"])
        hashes, offsets = words.shingles(min_words)
        row = ragged.parent_indices(offsets)
        word_idx = ragged.concat_ranges(words.offsets[:-1], np.diff(offsets))
        shift = (block["start"].to_numpy() - words.origins)[row]
        return {name: block[name].to_numpy()[row] for name in DOC_KEY} | {
            "signature": hashes.view(np.int64),
            "row": row,
            "start": words.starts[word_idx] + shift,
            "end": words.ends[word_idx + min_words - 1] + shift,
        }

    def merge_duplicates(
        block: pa.RecordBatch, ngrams: Items, first_seen: Items
    ) -> Columns:
        is_cross_document = np.any(
            [ngrams[name] != first_seen[name] for name in DOC_KEY], axis=0
        )
        is_duplicate = is_cross_document | (ngrams["start"] > first_seen["end"])
        row, start, end = (
            ngrams[name][is_duplicate] for name in ["row", "start", "end"]
        )
        is_run_start = (np.diff(row, prepend=-1) != 0) | (start > np.roll(end, 1))
        bounds = np.append(np.flatnonzero(is_run_start), len(row))
        return select_columns(block, DOC_KEY, row[is_run_start]) | {
            "start": start[is_run_start],
            "end": end[bounds[1:] - 1],
            "source_id": ragged.reduce(
                np.minimum, first_seen["id"][is_duplicate], bounds
            ),
        }

    excerpts = step(
        _with_excerpts(windows.select(*DOC_KEY, "start", "end"), texts, None)
    )
    return map_duplicates(
        excerpts,
        explode_ngrams,
        merge_duplicates,
        _PASSAGE_SCHEMA,
        step,
        LOCATION_FIELDS,
    )


def _deduplicate_excerpts(spans: DataFrame, texts: DataFrame, step: Step) -> DataFrame:
    """Keep the first span for each distinct `text`, with `excerpt` ids assigned in document order."""
    ordered = spans.orderBy(*DOC_KEY, "start")
    numbered = step(ordered.withColumn("excerpt", monotonically_increasing_id()))
    excerpts = _with_excerpts(numbered, texts, None).withColumn(
        "content", xxhash64("text")
    )
    return step(first_per_key(excerpts, ["content"], "excerpt").drop("content"))


def _add_cross_document_matches(
    passages: DataFrame,
    excerpts: DataFrame,
    min_words: int,
    min_similarity: float,
    step: Step,
) -> DataFrame:
    """Add passages where an excerpt is similar to any excerpt from an earlier document.

    The first pass checks a few sources per anchor, resolving most of a large near-duplicate cluster.
    The limit then grows geometrically until an excerpt has no anchors or unchecked sources left.
    """
    min_length = min_words - SHINGLE_WORDS + 1
    with steps(excerpts.sparkSession) as temp_step:
        index = step(index_shingles(excerpts, min_length, temp_step))
    sources = assign_source_slots(index, step)
    postings = step(build_postings(sources))
    # Small inputs do not justify one task and one file per shuffle partition.
    n_cores = excerpts.sparkSession.sparkContext.defaultParallelism
    n_files = max(2 * n_cores, index.count() // _EXCERPTS_PER_FILE)
    pending, source_limit = index, 1
    while not pending.isEmpty():
        removed_spans = collect_spans(passages, DOC_KEY)
        probes = find_anchors(
            pending, removed_spans, min_length, min_similarity, source_limit > 1
        )
        source_limit *= _SOURCES_FACTOR
        with steps(excerpts.sparkSession) as temp_step:
            temp_step = partial(_coalesce_and_materialize, temp_step, n_files)
            probes = temp_step(probes)
            if probes.isEmpty():
                break
            members = temp_step(assign_probe_groups(probes, temp_step))
            anchors = explode_member_anchors(members)
            anchor_sources = find_holders(
                sources, postings, anchors, source_limit, temp_step
            )
            active_sources = anchor_sources.where("bits != 0")
            pairs = temp_step(pair_up(anchors, active_sources))
            tiles = _build_tiles(members, sources, active_sources, pairs)
            matches = _compare_tiles(*tiles, min_words, min_similarity)
            passages = passages.unionByName(step(matches.coalesce(n_files)))
            pending_anchors = (
                anchor_sources.where("has_more").select("anchor").distinct()
            )
            deferred = anchors.join(pending_anchors, "anchor")
            pending = members.join(deferred.hint("merge"), "excerpt", "left_semi")
            pending = step(pending.coalesce(n_files))
    return _merge_overlapping_passages(passages)


def _coalesce_and_materialize(step: Step, n_files: int, rows: DataFrame) -> DataFrame:
    return step(rows.coalesce(n_files))


def _build_tiles(
    members: DataFrame, sources: DataFrame, anchor_sources: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members and sources for each `TILE_KEY`, with their `anchors` and `text`."""
    members = members.select(
        "team", "excerpt", "min_shared", "anchors", *DOC_KEY, "start", "text"
    )
    paired_sources = sparse_lookup_join(
        sources.drop("phrases"), pairs.select("slot"), ["slot"], "left_semi"
    )
    tile_sources = (
        collect_source_anchors(sources, anchor_sources)
        .join(paired_sources.hint("merge"), "slot")
        .join(pairs, "slot")
    )
    return members.join(pairs.select(*TILE_KEY).distinct(), "team"), tile_sources


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge each run of overlapping passages into one row, keeping the earliest source."""
    return merge_spans(passages, DOC_KEY, F.min("source_id").alias("source_id"))


def _with_excerpts(spans: DataFrame, texts: DataFrame, salt: str | None) -> DataFrame:
    """Add the bytes of each span as `text`."""
    length = col("end") - col("start")
    excerpt = substring(col("text"), col("start") + 1, length)
    candidate_texts = filter_possible_matches(texts, spans, ["id"])
    binary_texts = candidate_texts.withColumn("text", col("text").cast("binary")).hint(
        "merge"
    )
    return shuffle_lookup_join(spans, binary_texts, DOC_KEY, "inner", salt).withColumn(
        "text", excerpt
    )
