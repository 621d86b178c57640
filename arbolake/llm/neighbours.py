"""Nearest neighbours by cosine similarity, using a block matrix join on int8-quantised vectors.

A block of queries is broadcast, and each task multiplies it tile by tile with its local vectors.
The quantisation error of each vector is known, which bounds every cosine. Only pairs whose upper
bound reaches a query's current top-k threshold are scored exactly, so no neighbour is missed.
Each task keeps a heap per query and emits its top `k`; the vectors are never shuffled.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, row_number, size

from arbolake.llm import ragged
from arbolake.llm.blocks import Columns, map_partitions
from arbolake.llm.broadcasts import BROADCAST_BYTES, map_broadcast_blocks

_QUERY_TILE_SIZE = 512
_VECTOR_TILE_SIZE = 2048
_EXACT_COMPONENTS = 1 << 20
_QUANTIZATION_LEVELS = 127
# Allows for float32 rounding error when computing the cosine bounds.
_SCORE_TOLERANCE = 1e-5


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, block_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each query's top `k` vectors by cosine similarity, or all if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Rows with a null id and
    vectors that are null, zero or contain a null or non-finite component are skipped. A query is
    compared only with vectors of the same dimension and a different id. Queries are deduplicated,
    but a duplicate vector can be returned once per occurrence. Ties go to the smaller id.

    Args:
        block_bytes: Size of the query block broadcast for each pass over the vectors.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and the double-precision cosine similarity as `score`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates = _filter_valid_vectors(vectors)
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )

    def search_block(block: Broadcast) -> DataFrame:
        schema = "query int, query_id bigint, vec_id bigint, score double"
        return (
            map_partitions(candidates, partial(_search, block, k), schema)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(col("rank") <= k)
        )

    row_bytes = 8 * size("embedding") + 16
    return map_broadcast_blocks(
        _filter_valid_vectors(queries).distinct(), row_bytes, block_bytes, search_block
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("bigint"), "embedding"
    )


@dataclass(frozen=True)
class Tile:
    """Vectors of equal dimension. `errors` bounds each unit vector's distance from `codes * scales`."""

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantize(cls, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / _QUANTIZATION_LEVELS).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
            np.float32
        )
        return cls(rows, ids, vectors, norms, codes, scales, errors)

    def cosine_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine similarity of every pair."""
        # NumPy has no int8 matmul kernel, so use a float dtype that keeps the dot products exact.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 1 << 24
            else np.float64
        )
        estimates = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates *= np.outer(self.scales, other.scales)
        margins = np.outer(1 + self.errors, 1 + other.errors) - (1 - _SCORE_TOLERANCE)
        return estimates - margins, estimates + margins

    def cosines(
        self, indices: np.ndarray, other: "Tile", other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of the given pairs in double precision."""
        dot_products = np.zeros(len(indices))
        for chunk in ragged.iter_chunks(
            np.full(len(indices), self.codes.shape[1]), _EXACT_COMPONENTS
        ):
            dot_products[chunk] = (
                self.vectors[indices[chunk]] * other.vectors[other_indices[chunk]]
            ).sum(axis=1)
        return dot_products / (self.norms[indices] * other.norms[other_indices])


def _iter_quantized_tiles(
    table: pa.Table | pa.RecordBatch, tile_size: int
) -> Iterator[Tile]:
    values, offsets = ragged.from_lists(table["embedding"])
    ids = table["vec_id"].to_numpy()
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        same_dim_rows = np.flatnonzero(dims == dim)
        for rows in np.split(
            same_dim_rows, range(tile_size, len(same_dim_rows), tile_size)
        ):
            yield Tile.quantize(
                rows, ids[rows], values[offsets[rows, None] + np.arange(dim)]
            )


def _search(
    block: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    query_tiles = list(_iter_quantized_tiles(block.value, _QUERY_TILE_SIZE))
    heaps = [[] for _ in range(len(block.value))]
    thresholds = np.full(len(heaps), -np.inf)
    for tile in (
        tile
        for batch in batches
        for tile in _iter_quantized_tiles(batch, _VECTOR_TILE_SIZE)
    ):
        for queries in query_tiles:
            if queries.codes.shape[1] != tile.codes.shape[1]:
                continue
            for query_idx, score, vec_id in _find_top_k_pairs(
                queries, tile, thresholds[queries.rows], k
            ):
                heap = heaps[query_idx]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, -vec_id)
                )
                if len(heap) == k:
                    thresholds[query_idx] = heap[0][0]

    query_idx = np.repeat(
        np.arange(len(heaps)), np.array([len(heap) for heap in heaps], int)
    )
    yield {
        "query": query_idx,
        "query_id": block.value["vec_id"].to_numpy()[query_idx],
        "vec_id": [-negated_id for heap in heaps for _, negated_id in heap],
        "score": [score for heap in heaps for score, _ in heap],
    }


def _find_top_k_pairs(
    queries: Tile, tile: Tile, thresholds: np.ndarray, k: int
) -> Iterator[tuple[int, float, int]]:
    """Return (query row, score, vector id) for each query's top `k` in the tile, pruned by threshold."""
    lower, upper = queries.cosine_bounds(tile)
    is_self_match = queries.ids[:, None] == tile.ids
    if len(tile.ids) >= k:
        lower[is_self_match] = -np.inf
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    query_idx, vector_idx = np.nonzero((upper >= thresholds[:, None]) & ~is_self_match)
    scores = queries.cosines(query_idx, tile, vector_idx)
    order = np.lexsort([tile.ids[vector_idx], -scores, query_idx])
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    columns = queries.rows[query_idx[top_k]], scores[top_k], tile.ids[vector_idx[top_k]]
    return zip(*(column.tolist() for column in columns))
