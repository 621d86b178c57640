"""Broadcast from a table of any size, either its hot keys only or one block at a time."""

from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, pmod, xxhash64

from arbolake.llm.steps import materialize
from arbolake.sources.scratch import new_scratch_path

BROADCAST_BYTES = 32 << 20

_BUCKETS_PER_DOUBLING = 8


def hot_key_filter(
    df: DataFrame, frequency: Column, row_size: Column, limit: int, share: float = 1
) -> Column:
    """Return a filter for the rows with the most lookups per byte, up to `limit` bytes in total.

    Broadcasting these rows keeps most lookups, including the hot keys, out of a shuffle join.
    Selection stops once the fraction `share` of all lookups is covered, since rarely used rows are
    not worth broadcasting.
    """
    bucket = floor(log2(frequency / row_size) * _BUCKETS_PER_DOUBLING)
    histogram = sorted(
        df.groupBy(bucket).agg(F.sum(frequency), F.sum(row_size)).collect(),
        reverse=True,
    )
    remaining_lookups = share * sum(
        bucket_lookups for _, bucket_lookups, _ in histogram
    )
    for bucket_id, bucket_lookups, bucket_size in histogram:
        if remaining_lookups <= 0 or bucket_size > limit:
            return bucket > bucket_id
        remaining_lookups = remaining_lookups - bucket_lookups
        limit = limit - bucket_size
    return lit(True)


def map_broadcast_blocks(
    queries: DataFrame,
    row_size: Column,
    limit: int,
    function: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast distinct `queries` in blocks, apply `function` to each and materialize the results.

    Each block is an Arrow table whose measured size is at most `limit` plus the largest row's size.
    """
    output_path = new_scratch_path(queries.sparkSession, "answers")
    row_hash = xxhash64(*queries.columns)
    n_blocks = _count_blocks(queries, row_hash, row_size, limit)
    for block_id in range(n_blocks):
        table = (
            queries.where(pmod(row_hash, n_blocks) == block_id)
            .toArrow()
            .combine_chunks()
        )
        block = queries.sparkSession.sparkContext.broadcast(table)
        results = materialize(function(block), output_path, "append")
        block.destroy()
    return results


def _count_blocks(
    queries: DataFrame, row_hash: Column, row_size: Column, limit: int
) -> int:
    n_blocks = 1
    while True:
        max_block_size, max_row_size = (
            queries.groupBy(pmod(row_hash, n_blocks))
            .agg(F.sum(row_size).alias("block"), F.max(row_size).alias("row"))
            .agg(F.max("block"), F.max("row"))
            .first()
        )
        if max_block_size is None or max_block_size <= limit + max_row_size:
            return n_blocks
        n_blocks = n_blocks * max_block_size // limit + 1
