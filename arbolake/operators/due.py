"""Checkpoint-based selection of the files and rows to ingest.

A checkpoint is due if it is in an earlier year or exactly at the period's week. A checkpoint at an
earlier week of the same year indicates an incomplete collection, so its rows are deferred to the
next run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from arbolake.functions.columns import municipality_code, raw_file_path
from arbolake.functions.periods import Period
from arbolake.operators.checkpoints import WEEK, YEAR
from arbolake.operators.joins import lookup_join
from arbolake.schema import MUNICIPALITY_DISEASE_KEY, RAW_FILE_KEY

NOT_DUE = "not_due"


def due_reason(period: Period) -> Column:
    """Return the reason a checkpoint is due, or `NOT_DUE`."""
    return (
        when(col(YEAR) < period.year, "earlier_year")
        .when((col(YEAR) == period.year) & (col(WEEK) == period.week), "current_week")
        .otherwise(NOT_DUE)
    )


def due_files(
    checkpoints: DataFrame, period: Period, diseases: Sequence[str]
) -> DataFrame:
    """Return the raw file key for each due checkpoint, using the checkpoint's year."""
    is_due = col("disease").isin(*diseases) & (due_reason(period) != NOT_DUE)
    return checkpoints.where(is_due).select(
        *MUNICIPALITY_DISEASE_KEY, col(YEAR).alias("ano")
    )


def locate_files(files: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Return each file with its `path`, a `present` flag and its `data_lines` count."""
    return files.join(existing_files, RAW_FILE_KEY, "left").select(
        "disease",
        "cod_municipio",
        "ano",
        raw_file_path().alias("path"),
        col("data_lines").isNotNull().alias("present"),
        coalesce("data_lines", lit(0)).alias("data_lines"),
    )


def filter_due_rows(
    df: DataFrame, sequence_col: str, checkpoints: DataFrame, period: Period
) -> DataFrame:
    """Keep rows whose id and disease have a due checkpoint or no checkpoint, adding the `reason`.

    `sequence_col` is the column that numbers the rows in arrival order.
    """
    due_reasons = checkpoints.select(
        col("cod_municipio").alias("id_code"),
        "disease",
        due_reason(period).alias("reason"),
    )
    keyed = df.withColumn("id_code", municipality_code())
    return (
        lookup_join(
            keyed, due_reasons, ["id_code", "disease"], "left", salt=sequence_col
        )
        .fillna({"reason": "no_checkpoint"})
        .where(col("reason") != NOT_DUE)
        .selectExpr(*df.columns, "reason")
    )


def drop_not_due_rows(
    df: DataFrame, sequence_col: str, checkpoints: DataFrame, period: Period
) -> DataFrame:
    """Like `filter_due_rows` without `reason`, so only the few not-due checkpoints are joined."""
    not_due = checkpoints.where(due_reason(period) == NOT_DUE)
    not_due_keys = not_due.selectExpr("cod_municipio AS id_code", "disease")
    keyed = df.withColumn("id_code", municipality_code())
    return lookup_join(
        keyed, not_due_keys, ["id_code", "disease"], "left_anti", salt=sequence_col
    ).drop("id_code")
