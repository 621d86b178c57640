"""Validity periods and retention for tables that keep every version of a row."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from arbolake.functions.columns import timestamp_ntz_literal
from arbolake.operators.newest import latest_per_key
from arbolake.operators.running import min_after
from arbolake.schema import ROW_KEY


def get_retained_versions(
    versions: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    tiebreak_col: str,
    cutoff: datetime,
) -> DataFrame:
    """Return the versions needed for point-in-time reads from `cutoff` on, with `superseded_at`.

    A version is superseded when the next one for its key is written, so the latest is always kept.
    """
    order_by = [timestamp_col, tiebreak_col]
    superseded_at = col("superseded_at")
    history = min_after(versions, key, order_by, col(timestamp_col), "superseded_at")
    return history.where(
        superseded_at.isNull() | (superseded_at >= timestamp_ntz_literal(cutoff))
    )


def deduplicate_model_versions(staged: DataFrame) -> DataFrame:
    """Keep the last staged row per key and model version, dropping null ids and versions.

    Versions are dates, so this leaves at most one row per key and day, which bounds the size of
    any window partitioned by key.
    """
    versioned = staged.where("id IS NOT NULL AND versao_modelo IS NOT NULL")
    return latest_per_key(versioned, [*ROW_KEY, "versao_modelo"], ["stage_id"])


def build_revision_periods(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's case count and alert level, by model version."""
    version_window = Window.partitionBy(*ROW_KEY).orderBy("versao_modelo")
    tracked_values = struct("casos", "nivel")
    return (
        deduplicate_model_versions(staged)
        .withColumn("before", lag(tracked_values).over(version_window))
        .where(~tracked_values.eqNullSafe(col("before")))
        .select(
            "disease",
            "id",
            row_number().over(version_window).alias("revision_no"),
            "casos",
            "nivel",
            col("versao_modelo").alias("valid_from"),
            lead("versao_modelo").over(version_window).alias("valid_to"),
        )
    )
