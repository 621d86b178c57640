import math

import numpy as np
import pytest

from arbolake.llm.neighbours import Tile, find_nearest_neighbours
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_tile(vectors):
    return Tile.quantize(np.arange(len(vectors)), np.arange(len(vectors)), vectors)


@pytest.mark.parametrize("length", [2, 64, 1536])
def test_cosine_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(0).normal(size=(300, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = make_tile(vectors * 1e200).cosine_bounds(make_tile(vectors))
    cosines = unit_vectors @ unit_vectors.T
    assert (lower <= cosines).all() and (cosines <= upper).all()
    assert (upper - lower).max() < 0.06


@pytest.mark.parametrize("block_bytes", [10_000, 1 << 20])
def test_neighbours_match_brute_force_with_clusters_and_duplicates(spark, block_bytes):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))[rng.integers(0, 20, 7500)]
    vectors = (centres + rng.normal(scale=0.02, size=centres.shape)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_f64 = vectors.astype(np.float64)
    norms = np.sqrt((vectors_f64 * vectors_f64).sum(axis=1))
    expected = []
    for query_id in range(0, len(vectors_f64), 50):
        scores = (vectors_f64 * vectors_f64[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        top_k = [
            int(n) for n in np.argsort(-scores, kind="stable")[:6] if n != query_id
        ][:5]
        expected += [
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(top_k, 1)
        ]
    df = make_df(spark, reversed(list(enumerate(vectors))), VECTORS_SCHEMA)
    result = find_nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5, block_bytes)
    assert_same_rows(result.collect(), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [-2.0, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA)).selectExpr(
        "*", "0 AS score"
    )
    result = find_nearest_neighbours(
        vectors, vectors.where("nvl(vec_id, 9) NOT IN (1, 2)"), 5
    )
    assert_same_rows(
        result.collect(), [(0, 1, 1, 0.6), (0, 2, 1, 0.6), (0, 3, 2, -1.0)]
    )
