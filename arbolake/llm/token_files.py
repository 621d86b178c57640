"""Compressed token id files, stored in document order and decodable in parallel.

A token folder contains three Parquet tables, so Spark commits them safely on any file system:

    frequencies  the shared rANS frequency table, computed over all tokens
    blocks       one row per block of whole documents: their ids, lengths and a binary `rans` frame
    shards       the start offset of each write task's blocks in the token stream; written last
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from arbolake.llm import ragged, token_ids
from arbolake.llm.blocks import Columns, map_blocks, map_partitions, split_batches
from arbolake.llm.rans import FrequencyTable, decode_frame, encode_frame
from arbolake.llm.steps import steps, materialize

BLOCK_TOKENS = 1 << 20

_FREQUENCIES_SCHEMA = "id int, frequency bigint"
_BLOCKS_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>, "
    "frame binary"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_files(
    tokens_df: DataFrame,
    path: str,
    vocabulary_size: int,
    block_tokens: int = BLOCK_TOKENS,
    end_id: int | None = None,
) -> None:
    """Write each row's `ids` (packed or array) to a new folder in ascending `doc_id` order.

    Null `doc_id` values sort last. Rows with a duplicate `doc_id` are all written, ordered by a
    hash of their ids. Null `ids` are treated as empty. Other columns are ignored.

    Args:
        vocabulary_size: Every id must be in the range [0, vocabulary_size).
        block_tokens: Maximum tokens per block, unless a single document exceeds it.
        end_id: Optional end-of-document token id to append to every document.
    """
    spark = tokens_df.sparkSession
    id_type = np.min_scalar_type(vocabulary_size - 1)
    downcast_df = map_blocks(
        tokens_df.select(col("doc_id").cast("bigint"), "ids"),
        partial(_downcast_ids, vocabulary_size, id_type, end_id),
        "doc_id bigint, ids binary",
        sized_by="ids",
    ).withColumns({"digest": xxhash64("ids"), "row": monotonically_increasing_id()})
    with steps(spark) as step:
        downcast_df = step(downcast_df)
        table = FrequencyTable.from_counts(
            _count_ids(downcast_df, vocabulary_size, id_type)
        )
        frequencies = {"id": np.arange(vocabulary_size), "frequency": table.frequencies}
        materialize(
            spark.createDataFrame(pa.table(frequencies), _FREQUENCIES_SCHEMA),
            f"{path}/frequencies",
        )

        sort_keys = [asc_nulls_last("doc_id"), "digest", "row"]
        sorted_df = (
            downcast_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("shard"), "doc_id", "ids")
        )
        encode = partial(
            _encode_shard, spark.sparkContext.broadcast(table), id_type, block_tokens
        )
        blocks = materialize(
            map_partitions(sorted_df, encode, _BLOCKS_SCHEMA), f"{path}/blocks"
        )

    shard_sizes = sorted(
        blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).collect()
    )
    shard_starts = accumulate((row.n_tokens for row in shard_sizes), initial=0)
    shards = [(row.shard, start) for row, start in zip(shard_sizes, shard_starts)]
    materialize(
        spark.createDataFrame(shards, _SHARDS_SCHEMA).coalesce(1), f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, `start` in the token stream, and `ids` (binary if `packed`).

    A corrupt frame fails the job with `CorruptFrameError`.
    """
    table, blocks = _open_token_files(spark, path)

    def decode(block: pa.RecordBatch) -> Columns:
        offsets = ragged.lengths_to_offsets(block["lengths"][0].values.to_numpy())
        ids = decode_frame(block["frame"][0].as_py(), table.value)
        return {
            "doc_id": block["doc_ids"][0].values,
            "start": block["start"][0].as_py() + offsets[:-1],
            "ids": token_ids.to_column(ids, offsets, packed),
        }

    schema = f"doc_id bigint, start bigint, ids {token_ids.column_type(packed)}"
    return map_blocks(blocks, decode, schema, "frame", 0)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read positions [start, stop) of the token stream as one (`start`, `ids`) row per block."""
    table, blocks = _open_token_files(spark, path)

    def decode(block: pa.RecordBatch) -> Columns:
        block_start = block["start"][0].as_py()
        frame = block["frame"][0].as_py()
        slice_start = max(start, block_start)
        ids = decode_frame(
            frame, table.value, slice_start - block_start, stop - block_start
        )
        return {"start": [slice_start], "ids": [ids]}

    overlapping_blocks = blocks.where(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    schema = "start bigint, ids array<int>"
    return map_blocks(
        overlapping_blocks.select("start", "frame"), decode, schema, "frame", 0
    )


def _open_token_files(spark: SparkSession, path: str) -> tuple[Broadcast, DataFrame]:
    """Return the broadcast frequency table and the blocks with their global `start` offsets.

    Both broadcasts are bounded: frequencies by vocabulary size, and shards by partition count.
    """
    frequencies = (
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    table = FrequencyTable(frequencies.sort_by("id")["frequency"].to_numpy())
    blocks = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(
            broadcast(spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")),
            "shard",
        )
        .withColumn("start", col("shard_start") + col("offset"))
    )
    return spark.sparkContext.broadcast(table), blocks


def _downcast_ids(
    vocabulary_size: int, id_type: np.dtype, end_id: int | None, block: pa.RecordBatch
) -> Columns:
    ids, offsets = token_ids.from_column(block["ids"])
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= vocabulary_size:
        raise ValueError(f"a token id lies outside a vocabulary of {vocabulary_size}")
    return {
        "doc_id": block["doc_id"],
        "ids": ragged.to_binary(ids.astype(id_type), offsets),
    }


def _count_ids(
    downcast_df: DataFrame, vocabulary_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(vocabulary_size, np.int64)
        for block in split_batches(batches, "ids"):
            data, _ = ragged.from_binary(block["ids"])
            totals += np.bincount(data.view(id_type), minlength=vocabulary_size)
        yield {"id": np.flatnonzero(totals), "count": totals[totals > 0]}

    table = (
        map_partitions(
            downcast_df.select("ids"), count_partition, "id int, count bigint"
        )
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[table["id"].to_numpy()] = table["count"].to_numpy()
    return counts


def _encode_shard(
    table: Broadcast,
    id_type: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    offset = 0
    for block in split_batches(batches, "ids", block_tokens * id_type.itemsize):
        data, byte_offsets = ragged.from_binary(block["ids"])
        ids = data.view(id_type)
        yield {
            "shard": block["shard"][:1],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": [block["doc_id"].to_pylist()],
            "lengths": [(np.diff(byte_offsets) // id_type.itemsize).tolist()],
            "frame": [encode_frame(ids, table.value)],
        }
        offset += len(ids)
