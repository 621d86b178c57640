import random

import numpy as np
import pytest

from arbolake.llm import anchors as anchor_search
from arbolake.llm import passage_dedup, ragged, repeats
from arbolake.llm.anchors import add_witnesses, choose_anchors, build_pruning_predicate
from arbolake.llm.compact_windows import CartesianTrees
from arbolake.llm.passage_dedup import remove_repeated_passages, similar_passages
from arbolake.llm.similarity import ShingleLists
from arbolake.llm.steps import steps
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_words,
    make_df,
    sort_distinct_documents,
    jaccard,
    generate_text,
    shingles,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import session_settings

PASSAGE = words("shared", 120)


def remove_exact_repeats(rows, min_words):
    """Remove exact duplicate passages by brute force and return each document's remaining words."""
    first_occurrences, remaining = {}, {}
    for doc_id, text in sort_distinct_documents(rows):
        tokens, removed = split(text), set()
        for start in range(len(tokens) - min_words + 1):
            ngram = tuple(tokens[start : start + min_words])
            first_doc, first_start = first_occurrences.setdefault(
                ngram, (doc_id, start)
            )
            if first_doc != doc_id or start >= first_start + min_words:
                removed.update(range(start, start + min_words))
        remaining[doc_id] = [word for n, word in enumerate(tokens) if n not in removed]
    return remaining


def find_passages_brute_force(target, source, min_length, matches=None):
    """Return the spans of target shingles similar to the source (reference implementation)."""
    if matches is None:
        source_shingles = set(source)
        matches = [n for n, shingle in enumerate(target) if shingle in source_shingles]
    if not matches or matches[-1] + 1 - matches[0] < min_length:
        return []
    span_shingles = set(target[matches[0] : matches[-1] + 1])
    gaps = np.diff(matches) - 1
    best_score = 0
    best_span = slice(0)
    start = 0
    score = 0
    for end, shingle in enumerate(source, 1):
        score += 4 if shingle in span_shingles else -3
        if score > best_score:
            best_score, best_span = score, slice(start, end)
        elif score < 0:
            start, score = end, 0
    if (
        2 * gaps.max() < min_length
        and jaccard(span_shingles, set(source[best_span])) >= 0.75
    ):
        return [(matches[0], matches[-1] + 1)]
    parts = (
        [matches[: gaps.argmax() + 1], matches[gaps.argmax() + 1 :]]
        if gaps.any()
        else []
    )
    return [
        span
        for part in parts
        for span in find_passages_brute_force(target, source, min_length, part)
    ]


@pytest.mark.parametrize("n_values", [1, 4, 10**9])
def test_each_long_span_maps_to_one_node_with_its_min_hash(n_values):
    offsets = np.array([0, 60, 60, 64, 69, 150])
    width = 5
    hashes = np.random.default_rng(0).integers(0, n_values, 150).astype(np.uint64) << 32
    text_indices, left, centre, right = CartesianTrees(offsets, width).wide_nodes(
        hashes
    )
    for text_index, (low, high) in enumerate(zip(offsets, offsets[1:])):
        for start in range(low, high):
            for end in range(start + width, high + 1):
                covers_span = (
                    (left <= start)
                    & (start <= centre)
                    & (centre < end)
                    & (end <= right)
                )
                assert text_indices[covers_span].tolist() == [text_index]
                assert hashes[centre[covers_span]] == hashes[start:end].min()


def test_single_repeated_word_produces_few_windows():
    nodes = CartesianTrees(np.array([0, 100_000]), 50).wide_nodes(
        np.zeros(100_000, np.uint64)
    )
    assert nodes.shape[1] < 3 * 100_000 / 50


def test_verification_excludes_inserted_text_and_rejects_weak_matches():
    source = np.arange(200)
    with_insertion = np.r_[0:60, 1000:1030, 60:200]
    assert list(similar_passages(with_insertion, source, 46, 0.75)) == [
        (0, 60),
        (90, 230),
    ]
    weak_match = np.where(source % 20 < 5, -1 - source, source)
    assert list(similar_passages(weak_match, source, 46, 0.75)) == []


@pytest.mark.parametrize("paths", ["spark", "huge_data_paths"])
def test_removes_exact_duplicates_when_near_duplicate_search_finds_nothing(
    request, spark, paths
):
    request.getfixturevalue(paths)
    rng = random.Random(2)
    phrases = [generate_text(n, rng.randint(3, 9)) for n in range(6)]
    rows = [
        (n, " ".join([f"own{n}", *rng.choices(phrases, k=n % 9)])) for n in range(70)
    ]
    result = remove_repeated_passages(
        make_df(spark, rows), 14, n_hashes=1, min_collisions=2
    )
    actual = {row.doc_id: split(row.text) for row in result.collect()}
    assert actual == remove_exact_repeats(rows, 14)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    def wrap_in_unique_text(n, passage):
        return f"é{n} {generate_text(n, 70)} a{n} {passage} z{n} {generate_text(1000 + n, 70)}"

    full_passage = " ".join(PASSAGE)
    removed = {
        n: replace_words(PASSAGE, 30 + n % 9, 75 + n % 7, mark=f"m{n}-")
        for n in range(10, 40)
    }
    removed |= {
        2: full_passage.upper().replace(" ", "\n "),
        3: " ".join(PASSAGE[20:70]),
    }
    retained = {
        1: full_passage,
        4: " ".join(PASSAGE[20:69]),
        5: replace_words(PASSAGE, *range(0, 120, 10)),
    }
    rows = [
        (n, wrap_in_unique_text(n, passage))
        for n, passage in (removed | retained).items()
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    }
    for doc_id, text in rows:
        row = result[doc_id]
        if doc_id in retained:
            assert (row.text, row.passages, row.n_removed_bytes) == (text, [], 0)
        else:
            [(start, end, source_id)] = row.passages
            assert (text.encode()[start:end].decode(), source_id) == (
                removed[doc_id],
                1,
            )
            assert (row.text, row.n_removed_bytes) == (
                wrap_in_unique_text(doc_id, ""),
                end - start,
            )


@pytest.mark.parametrize("paths", ["spark", "huge_data_paths"])
def test_dedup_of_incrementally_edited_variants_matches_brute_force(
    request, spark, paths
):
    request.getfixturevalue(paths)
    # Synthetic variants, each differing by one word from a random earlier variant.
    rng = random.Random(3)
    variants = [words("drift", 70)]
    for n in range(200):
        parent = rng.choice(variants)
        variants.append(
            replace_words(parent, rng.randrange(21, 49), mark=f"m{n}-").split()
        )
    rows = [(n, " ".join(variant)) for n, variant in enumerate(variants)]
    sets = [shingles(variant) for variant in variants]
    expected = {
        n: (
            ""
            if any(jaccard(sets[n], earlier) >= 0.75 for earlier in sets[:n])
            else text
        )
        for n, text in rows
    }
    result = remove_repeated_passages(make_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in result} == expected
    assert all(
        passage.source_id < row.doc_id for row in result for passage in row.passages
    )


@pytest.mark.parametrize("n_values", [30, 10**9])
def test_every_source_matching_retained_words_contains_an_anchor(n_values):
    rng, n_matches = np.random.default_rng(4), 0
    for _ in range(1500):
        target, is_kept = rng.integers(0, n_values, 40), rng.random(44) < 0.1
        source = target[rng.random(40) < rng.uniform(0.4, 0.9)]
        counts = rng.integers(2, 9, 40) * (
            np.isin(target, source) | (rng.random(40) < 0.3)
        )
        anchors, min_shared = choose_anchors(target, counts, is_kept, 12, 0.75)
        if any(
            is_kept[start : end + 4].any()
            for start, end in similar_passages(target, source, 12, 0.75)
        ):
            n_matches += 1
            assert np.isin(anchors, source).any()
            assert len(source) >= min_shared
    assert n_matches > 500


def test_frequent_lines_and_removed_passages_need_no_anchors():
    target, positions = np.arange(200), np.arange(204)
    for n_shingles, is_kept in [(40, positions >= 0), (100, positions >= 104)]:
        anchors, _ = choose_anchors(
            target, 1000 * (target < n_shingles), is_kept, 46, 0.75
        )
        assert len(anchors) == 0


def test_every_source_matching_retained_words_contains_an_anchor_witness_pair():
    rng = np.random.default_rng(5)
    target = np.arange(60)
    n_matches = 0
    n_with_witness = 0
    for _ in range(1000):
        phrases, is_kept = np.cumsum(rng.random(60) < 0.2) % 10, rng.random(64) < 0.1
        in_source = rng.random(10) < 0.6
        counts = (rng.choice([3, 100, 900], 10) * (in_source | (rng.random(10) < 0.5)))[
            phrases
        ]
        spans = similar_passages(
            target, np.append(target[in_source[phrases]], -1), 12, 0.75
        )
        if any(is_kept[start : end + 4].any() for start, end in spans):
            anchors = phrases[choose_anchors(target, counts, is_kept, 12, 0.75)[0]]
            can_prune = build_pruning_predicate(target, is_kept, 12, 0.75)
            pairs = add_witnesses(anchors, phrases, counts, can_prune, 12)
            assert in_source[pairs].all(axis=1).any()
            n_matches += 1
            n_with_witness += np.not_equal(*pairs.T).any()
    assert n_matches > 500 and n_with_witness > 200


def test_adjacent_frequent_lines_pair_only_with_documents_containing_both(
    spark, monkeypatch
):
    pair_counts = []
    original_pair_up = passage_dedup.pair_up

    def spy_pair_up(anchors, postings):
        pairs = original_pair_up(anchors, postings)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(passage_dedup, "pair_up", spy_pair_up)
    lines = [generate_text(f"line{n}", 40) for n in range(8)]
    texts = [
        f"{generate_text(n, 20)} a{n} {lines[n % 8]} z{n} {generate_text(-n - 5000, 20)}"
        for n in range(1200)
    ]
    texts += [f"{lines[a]} {lines[b]}" for a in range(8) for b in range(a)]
    rows = list(enumerate([*texts, f"{lines[1]} and {lines[0]}"]))
    result = remove_repeated_passages(make_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [*texts, ""]
    assert sum(pair_counts) < len(rows)


@pytest.mark.parametrize("n_values", [4, 30, 10**9])
def test_batched_passage_search_matches_per_pair_brute_force(n_values):
    rng = np.random.default_rng(6)
    base = np.repeat(rng.integers(0, n_values, 60), rng.choice([1, 1, 1, 5], 60))
    noise = rng.integers(0, 3 * n_values, (20, len(base)))
    variants = np.where(rng.random(noise.shape) < 0.15, noise, base)
    texts = [np.roll(text, n % 3 * 20)[n:] for n, text in enumerate(variants)] + [
        base[:0]
    ]
    source_ids, target_ids = np.divmod(np.arange(len(texts) ** 2), len(texts))
    shingle_lists = ShingleLists(
        np.concatenate(texts), ragged.lengths_to_offsets(list(map(len, texts)))
    )
    expected = [
        [pair_index, *span]
        for pair_index, (a, b) in enumerate(zip(target_ids, source_ids))
        for span in find_passages_brute_force(texts[a].tolist(), texts[b].tolist(), 12)
    ]
    assert (
        sorted(
            shingle_lists.similar_passages(target_ids, source_ids, 12, 0.75).T.tolist()
        )
        == expected
    )
    assert len(expected) > 100


def test_cluster_near_threshold_is_fully_compared_without_a_row_per_pair(
    spark, monkeypatch
):
    row_counts = []
    original_pair_up = passage_dedup.pair_up

    def spy_pair_up(anchors, postings):
        pairs = original_pair_up(anchors, postings)
        row_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(passage_dedup, "pair_up", spy_pair_up)
    # Lower the size limits to force multiple batches, groups and slices, as in a large corpus.
    monkeypatch.setattr(repeats, "_BATCH_BYTES", 20_000)
    monkeypatch.setattr(anchor_search, "_TEAM_SIZE", 64)
    monkeypatch.setattr(anchor_search, "_SLICE_SIZE", 64)
    # Synthetic copies with enough edits that few pairs reach the similarity threshold.
    rng = random.Random(7)
    texts = [
        replace_words(PASSAGE, *rng.sample(range(10, 110), 6), mark=f"m{n}-")
        for n in range(150)
    ]
    shingle_lists = [
        [" ".join(split(text)[n : n + 5]) for n in range(116)] for text in texts
    ]
    spans = [(n, n, 0, len(text), n, text.encode()) for n, text in enumerate(texts)]
    span_schema = "id bigint, digest bigint, start int, end int"
    excerpts = spark.createDataFrame(
        spans, f"{span_schema}, excerpt bigint, text binary"
    )
    empty_matches = spark.createDataFrame([], f"{span_schema}, source_id bigint")
    with steps(spark) as step:
        matches = passage_dedup._add_cross_document_matches(
            empty_matches, excerpts, 50, 0.75, step
        ).collect()
    expected = {
        (n, word_index)
        for n, target in enumerate(shingle_lists)
        for source in shingle_lists[:n]
        for start, end in find_passages_brute_force(target, source, 46)
        for word_index in range(start, end + 4)
    }
    assert expected == {
        (n, word_index)
        for n, _, start, end, _ in matches
        for word_index in range(
            len(split(texts[n][:start])), len(split(texts[n][:end]))
        )
    }
    assert len(expected) > 1000 and 0 < sum(row_counts) < 6 * len(texts)


def test_cluster_does_not_produce_a_row_per_anchor_and_document(spark, monkeypatch):
    rows_per_anchor = []
    original_find_holders = passage_dedup.find_holders

    def spy_find_holders(*args):
        postings = original_find_holders(*args)
        rows_per_anchor.extend(
            n for _, n in postings.groupBy("anchor").count().collect()
        )
        return postings

    monkeypatch.setattr(passage_dedup, "find_holders", spy_find_holders)
    # Synthetic copies: any given phrase of the passage appears in most of them.
    rng = random.Random(8)
    texts = [
        replace_words(PASSAGE, *rng.sample(range(120), 6), mark=f"m{n}-")
        for n in range(240)
    ]
    result = remove_repeated_passages(make_df(spark, list(enumerate(texts))))
    assert result.where("n_removed_bytes > 0").count() > 100
    assert 0 < max(rows_per_anchor) < len(texts) / 20


def test_slots_are_contiguous_across_partitions(spark):
    df = spark.range(300).selectExpr("id % 7 AS kin", "id AS source")
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_settings), steps(spark) as step:
        actual = sorted(anchor_search._assign_slots(df, "source", step).collect())
    assert [row.slot for row in actual] == list(range(300))


def test_materialized_items_are_computed_once_and_matched_across_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_BATCH_BYTES", 100)
    n_processed = spark.sparkContext.accumulator(0)
    texts = [str(n % 70) for n in range(100)]

    def extract_items(block):
        n_processed.add(len(block))
        return {
            "row": np.arange(len(block)),
            "signature": block["text"].cast("int64").to_numpy(),
        }

    def build_output(_, items, totals):
        return {"id": items["id"], "first": totals["id"], "n": totals["count"]}

    rows = [(n, -n, text) for n, text in enumerate(texts)]
    docs = make_df(spark, rows, "id bigint, digest bigint, text string").repartition(3)
    dtype = np.dtype([("signature", "<i8")])
    schema = "id bigint, first bigint, n bigint"
    with steps(spark) as step:
        location_fields = {"id": "bigint"}
        result = repeats.map_materialized_duplicates(
            docs, extract_items, dtype, build_output, schema, step, location_fields
        )
        assert sorted(result.collect()) == [
            (n, n % 70, 2) for n in range(100) if n % 70 < 30
        ]
    assert n_processed.value == len(texts)


def test_consecutive_duplicate_ngrams_merge_into_one_span(spark):
    first = " ".join(PASSAGE[:60])
    second = " ".join(PASSAGE[60:])
    rows = [(1, 1, first), (2, 2, f"{first} {second}"), (3, 3, f"{first} new {second}")]
    texts = spark.createDataFrame(rows, "id bigint, digest bigint, text string")
    windows = texts.selectExpr(
        "id", "digest", "0 AS start", "octet_length(text) AS end"
    )
    with steps(spark) as step:
        actual = passage_dedup._find_exact_repeats(windows, texts, 50, step).collect()
    last_span = (3, 3, len(f"{first} new "), len(rows[2][2]), 2)
    assert sorted(actual) == [
        (2, 2, 0, len(first), 1),
        (3, 3, 0, len(first), 1),
        last_span,
    ]


def test_handles_edge_case_rows(spark):
    passage = " ".join(PASSAGE)
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (3, "other"),
        (4, long_text),
        (5, f"{long_text} end"),
    ]
    rows += [(6, "a " * 5000), (None, passage)]
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "0 AS passages"
    )
    result = remove_repeated_passages(docs).orderBy("doc_id", "text").collect()
    assert_conflicting_columns_preserved(result)
    expected = [
        "",
        None,
        "",
        *sorted([passage, passage, "other"]),
        long_text,
        " end",
        "a " * 50 + " ",
    ]
    assert [row.text for row in result] == expected
