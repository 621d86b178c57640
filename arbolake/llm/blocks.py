"""Apply NumPy functions to a DataFrame in blocks of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arbolake.llm import ragged
from arbolake.session import expose_package

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, set to the upper limits of glibc's dynamic adjustment.
_MALLOC_OPTIONS = {-1: 64 << 20, -3: 32 << 20}

Columns = dict[str, object]


def map_blocks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `function` to each block of rows produced by `split_batches`."""
    return map_partitions(
        df,
        lambda batches: map(function, split_batches(batches, sized_by, limit)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of NumPy or Arrow columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _enable_memory_reuse()
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    small: bool = False,
) -> DataFrame:
    """Apply `function` to each group, as in `map_partitions`. Groups must be of bounded size.

    Args:
        small: Whether each group is only a few megabytes. If so, memory is reused between groups
            instead of being released.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    prepare_workers(df.sparkSession)
    return df.groupBy(*group_keys).applyInArrow(
        lambda group: _collect_to_table(function(group), arrow_schema, small), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_keys: list[str],
    function: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    small: bool = False,
) -> DataFrame:
    """Apply `function` to each cogroup whose key exists on both sides. See `map_groups`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        results = (
            function(left_table, right_table)
            if len(left_table) and len(right_table)
            else []
        )
        return _collect_to_table(results, arrow_schema, small)

    prepare_workers(left.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*group_keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_cogroup, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size if it is unset.

    Sending a batch to Python creates several off-heap copies, so at Spark's default of 64 MiB
    a few tasks can exhaust an executor's memory overhead.
    """
    expose_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with at most `limit` bytes or elements in `sized_by`, or one oversized row."""
    for batch in batches:
        for row_slice in ragged.iter_chunks(ragged.get_lengths(batch[sized_by]), limit):
            yield batch[row_slice]


def split_table(table: pa.Table, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split an Arrow table into blocks by the size of its `text` column. See `split_batches`."""
    return split_batches(table.combine_chunks().to_batches(), limit=limit)


def select_columns(
    block: pa.RecordBatch, names: Iterable[str], indices=None
) -> Columns:
    """Return the named columns as a dict, optionally taking only the rows at `indices`."""
    return {
        name: block[name] if indices is None else block[name].take(indices)
        for name in names
    }


def _collect_to_table(
    results: Iterable[Columns], schema: pa.Schema, small: bool
) -> pa.Table:
    _enable_memory_reuse()
    batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in results]
    if not small:
        _release_memory()
    return pa.Table.from_batches(batches, schema)


def _enable_memory_reuse() -> None:
    """Configure glibc to reuse freed memory between blocks, since allocating new pages is slow."""
    if platform.libc_ver()[0] == "glibc":
        for option, value in _MALLOC_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, value)


def _release_memory() -> None:
    """Return freed memory to the OS so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
