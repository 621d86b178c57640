import random
from itertools import combinations

import numpy as np
import pytest

from arbolake.llm import near_dedup, ragged, setsketch
from arbolake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from arbolake.llm.words import mix64
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_words,
    make_df,
    generate_text,
    shingles,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows_of

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def sketches(*ranges):
    elements = mix64(
        np.concatenate([np.array(values, np.uint64) for values in ranges]) + 1
    )
    return setsketch.build_sketches(
        elements, ragged.lengths_to_offsets(list(map(len, ranges))), 250
    )


def find_near_duplicates_brute_force(rows):
    sets = {doc_id: shingles(split(text)) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (n, len(sets[n]), min(components[n]), n == min(components[n])) for n in sets
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(
        range(700), range(400, 900), range(900), range(0)
    )
    assert (setsketch.merge(left, right) == union).all()
    assert (setsketch.merge(left, empty) == left).all()


@pytest.mark.parametrize(
    ("size", "other_size", "n_common"), [(350, 350, 300), (300, 400, 300)]
)
def test_joint_estimate_is_unbiased_with_no_false_negatives(size, other_size, n_common):
    starts = range(0, 500_000, 1000)
    shift = size - n_common
    left = sketches(*(range(n, n + size) for n in starts))
    right = sketches(*(range(n + shift, n + shift + other_size) for n in starts))
    estimate = setsketch.JointEstimate(
        left, right, np.full(500, size), np.full(500, other_size)
    )
    assert estimate.similarity().mean() == pytest.approx(0.75, abs=0.005)
    assert estimate.similarity().std() < 0.032
    assert estimate.may_reach(0.75, 14).all() and not estimate.may_reach(0.95, 14).any()


def test_components_near_threshold_match_brute_force(spark, huge_data_paths):
    rng = random.Random(6)
    original = words("original", 100)
    chain = words("chain", 400)
    texts = [
        replace_words(
            original,
            *rng.sample(range(100), rng.choice([0, 1, 2, 3, 3, 4])),
            mark=f"m{n}-",
        )
        for n in range(120)
    ]
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, rng.randint(8, 30))}"
        for n in range(50)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_duplicates(
        make_df(spark, rows), SimilarityConfig(tile_side=8, crowded_slices=1)
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), find_near_duplicates_brute_force(rows)
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    slice_counts = []
    original_bucket_tiles = near_dedup._bucket_tiles

    def spy_bucket_tiles(members, mixed_buckets):
        slice_counts.extend(row.stray_slices for row in mixed_buckets.collect())
        return original_bucket_tiles(members, mixed_buckets)

    monkeypatch.setattr(near_dedup, "_bucket_tiles", spy_bucket_tiles)
    rows = [
        (n, f"{generate_text('passage', 74)} own{n} {generate_text(n, 29)}")
        for n in range(600)
    ]
    result = find_near_duplicates(
        make_df(spark, rows), SimilarityConfig(tile_side=8, crowded_slices=2)
    )
    assert result.where("NOT kept").isEmpty() and max(slice_counts, default=0) <= 2


def test_heavily_edited_copies_do_not_cause_row_explosion(spark, monkeypatch):
    replication_factors = []
    original_bucket_tiles = near_dedup._bucket_tiles

    def spy_bucket_tiles(members, mixed_buckets):
        tiles = original_bucket_tiles(members, mixed_buckets)
        replication_factors.append(tiles.count() / members.count())
        return tiles

    monkeypatch.setattr(near_dedup, "_bucket_tiles", spy_bucket_tiles)
    # Synthetic copies: 100 with one edit, and 200 whose six edits put them just below the threshold.
    original = words("original", 150)
    rows = [(n, replace_words(original, 20 + n, mark=f"m{n}-")) for n in range(100)]
    for n in range(100, 300):
        rows.append(
            (n, replace_words(original, *range(5 + n % 20, 125, 20), mark=f"m{n}-"))
        )
    result = find_near_duplicates(make_df(spark, rows), SimilarityConfig(tile_side=16))
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), find_near_duplicates_brute_force(rows)
    )
    assert replication_factors[0] < 2


def test_similarity_threshold_is_exact_and_inclusive(spark):
    first, second = words(1, 404), words(2, 404)
    texts = [first, first[:304], second, second[:303]]
    result = find_near_duplicates(make_df(spark, enumerate(map(" ".join, texts))))
    assert rows_of(result, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_handles_edge_case_rows(spark):
    long_doc = words(7, 100_000)
    cases = [
        ((1, None), (0, 1, True)),
        ((2, " \n"), (0, 2, True)),
        ((3, " \n"), (0, 3, True)),
        ((4, "One two"), (1, 4, True)),
        ((4, "One two"), (1, 4, True)),
        ((5, "one\tTWO "), (1, 4, False)),
        ((5, "two one"), (1, 5, True)),
        ((6, "la " * 50), (1, 6, True)),
        ((7, "la " * 4), (1, 7, True)),
        ((9, " ".join(long_doc)), (99_996, -8, False)),
        ((-8, replace_words(long_doc, 99_999)), (99_996, -8, True)),
        ((None, "one two"), (1, 4, False)),
        ((None, "alone"), (1, None, True)),
    ]
    docs = with_conflicting_columns(make_df(spark, [row for row, _ in cases]))
    result = find_near_duplicates(docs.selectExpr("*", "'old' AS kept"))
    assert_conflicting_columns_preserved(result.collect())
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(),
        [(row[0], *output) for row, output in cases],
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {row for row, (_, _, is_kept) in cases if is_kept}
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)
