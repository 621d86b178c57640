"""Raw file index: look up each file's header and line count without scanning its lines.

`lake.raw_files` aggregates the raw lines up to a line id watermark, stored in its `delivery` label.
Lines above the watermark are counted at read time, so results stay correct after a failure or when
lines are imported or appended by other means.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from arbolake.functions import csv_text
from arbolake.operators import lines
from arbolake.operators.joins import lookup_join
from arbolake.schema import RAW_FILE_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.partitions import Partition
from arbolake.sources.scratch import materialize
from arbolake.sources.table import Table


def describe_files(lake: Lake, file_keys_df: DataFrame) -> DataFrame:
    """Given distinct file keys, return `header_id` and `data_lines` for the files that exist."""
    return _describe(lake, file_keys_df, lake.raw_lines.partitions_of(file_keys_df))


def open_files(lake: Lake, file_keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the files' materialized metadata and data lines, reading only their partitions."""
    partitions = lake.raw_lines.partitions_of(file_keys_df)
    files_df = materialize(_describe(lake, file_keys_df, partitions))
    return files_df, lines.get_data_lines_for_files(
        lake.raw_lines.read(partitions), files_df
    )


def filter_data_lines(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Return only the data lines from a subset of the lake's raw lines."""
    files_df = materialize(
        describe_files(lake, lines_df.select(*RAW_FILE_KEY).distinct())
    )
    return lines.get_data_lines_for_files(lines_df, files_df)


def filter_lines_after(lines_df: DataFrame, line_id: int | None) -> DataFrame:
    """Return lines after `line_id`, or all if None. The literal enables Parquet predicate pushdown."""
    return lines_df if line_id is None else lines_df.where(col("line_id") > line_id)


def append_lines(
    lake: Lake,
    new_lines_df: DataFrame,
    at: datetime | None = None,
    delivery: str | None = None,
    position: Column | None = None,
) -> DataFrame:
    """Assign ids with `Table.numbered`, append and index the lines, and return the written rows."""
    raw_table = lake.raw_lines.pinned()
    is_index_current = raw_table.current().highest == _get_index_watermark(
        lake.raw_files
    )
    appended_df = raw_table.append(
        raw_table.numbered(new_lines_df, "line_id", position), at, delivery
    )
    _update_index(
        lake.raw_files, raw_table, at, appended_df if is_index_current else None
    )
    return appended_df


def _update_index(
    index: Table, raw_table: Table, at: datetime | None, unindexed_df: DataFrame | None
) -> None:
    """Aggregate unindexed lines into the index, rewriting the affected year partitions."""
    index = index.pinned()
    max_line_id = raw_table.current().highest
    watermark = _get_index_watermark(index)
    if max_line_id != watermark:
        new_lines_df = (
            filter_lines_after(raw_table.read(), watermark)
            if unindexed_df is None
            else unindexed_df
        )
        partitions = index.partitions_of(new_lines_df) if index.exists() else []
        aggregated_df = _sum_up(
            index.read(partitions).union(_to_index_entries(new_lines_df))
        )
        index.replace_partitions(
            partitions, aggregated_df, at, delivery=str(max_line_id)
        )


def _describe(
    lake: Lake, file_keys_df: DataFrame, partitions: list[Partition]
) -> DataFrame:
    raw_table = lake.raw_lines.pinned()
    index = lake.raw_files.pinned()
    entries_df = index.read(
        sorted({partition[: len(index.partition_by)] for partition in partitions})
    )
    if raw_table.current().highest != (watermark := _get_index_watermark(index)):
        entries_df = entries_df.union(
            _to_index_entries(filter_lines_after(raw_table.read(partitions), watermark))
        )
    matched_df = lookup_join(
        entries_df,
        file_keys_df.select(*RAW_FILE_KEY),
        RAW_FILE_KEY,
        "left_semi",
        salt="header_id",
    )
    return _sum_up(matched_df).selectExpr(
        *RAW_FILE_KEY, "header_id", "greatest(n_lines - 1, 0) AS data_lines"
    )


def _get_index_watermark(index: Table) -> int | None:
    label = index.current().last_delivery
    return None if label is None else int(label)


def _to_index_entries(lines_df: DataFrame) -> DataFrame:
    is_non_blank = csv_text.is_non_blank()
    header_id = when(is_non_blank, col("line_id"))
    n_lines = is_non_blank.cast("bigint")
    return lines_df.select("disease", "cod_municipio", "ano", header_id, n_lines)


def _sum_up(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(*RAW_FILE_KEY).agg(
        F.min("header_id").alias("header_id"), F.sum("n_lines").alias("n_lines")
    )
