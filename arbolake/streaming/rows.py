"""Streaming jobs over typed rows: national weekly totals and alert escalation notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from arbolake.functions.columns import (
    valid_cases,
    is_high_alert,
    is_valid_alert,
    is_low_alert,
    municipality_code,
    total,
)
from arbolake.operators.joins import lookup_join
from arbolake.operators.merge import MergeRule, newer_version_condition
from arbolake.operators.newest import latest_per_key, latest_per_id
from arbolake.operators.running import max_before
from arbolake.plans.writes import merge_into
from arbolake.schema import ROW_KEY, SERIES_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialized
from arbolake.streaming.deliveries import build_foreach_batch_writer

TOTALS_INPUT_COLUMNS = [
    *ROW_KEY,
    "versao_modelo",
    "stage_id",
    "data_ini_se",
    "se",
    "casos",
    "nivel",
]
NOTICES_INPUT_COLUMNS = [
    *ROW_KEY,
    "versao_modelo",
    "stage_id",
    "data_ini_se",
    "localidade_id",
    "nivel",
]

_RECENCY_COLUMNS = ["data_ini_se", "versao_modelo", "stage_id"]


def total_weeks(lake: Lake, stream: DataFrame) -> DataStreamWriter:
    """Incrementally aggregate the latest version of each ID into `lake.weekly_totals`.

    `lake.counted_rows` stores each ID's contribution. A micro-batch retracts the previous
    contributions of its IDs and adds their latest versions. Totals are committed first, with the
    batch label, so a retry skips them. The merge into `lake.counted_rows` is idempotent.
    """

    def update_totals(batch_df: DataFrame, batch_label: str) -> None:
        with materialized(latest_per_id(batch_df, "stage_id")) as updates_df:
            previous_df = lookup_join(
                lake.counted_rows.read(),
                updates_df.select(*ROW_KEY),
                ROW_KEY,
                "left_semi",
            )
            latest_df = latest_per_id(
                updates_df.unionByName(previous_df.select(*TOTALS_INPUT_COLUMNS)),
                "stage_id",
            )
            totals = (
                lake.weekly_totals.read()
                .unionByName(_compute_signed_deltas(latest_df, +1))
                .unionByName(_compute_signed_deltas(previous_df, -1))
                .groupBy("disease", "se")
                .agg(
                    *[total(name).alias(name) for name in ("n_ids", "casos", "n_alert")]
                )
            )
            lake.weekly_totals.overwrite(
                totals.where(col("n_ids") > 0), delivery=batch_label
            )
            merge_into(
                lake.counted_rows,
                updates_df,
                MergeRule(only_if=newer_version_condition("stage_id")),
            )

    tables = [lake.weekly_totals, lake.counted_rows]
    return build_foreach_batch_writer(
        stream.select(*TOTALS_INPUT_COLUMNS), lake, "total_weeks", update_totals, tables
    )


def notify_escalations(
    lake: Lake, stream: DataFrame, municipalities: DataFrame
) -> DataStreamWriter:
    """Append to `lake.alert_notices` whenever a series goes from a low alert level to a high one.

    Micro-batches must arrive in `stage_id` order. `lake.alert_levels` stores the latest row per
    series, and `municipalities` has one `municipio` per code. Notices are committed first, with
    the batch label, so each is written exactly once even after a failure.
    """
    municipality_names = municipalities.select("cod_municipio", "municipio")
    readings = (
        stream.dropna(subset=["id", "localidade_id", "data_ini_se"])
        .where(is_valid_alert())
        .withColumn("cod_municipio", municipality_code())
        .select(*SERIES_KEY, *_RECENCY_COLUMNS, "nivel")
    )

    def update_alerts(batch_df: DataFrame, batch_label: str) -> None:
        combined_df = lake.alert_levels.read().unionByName(batch_df)
        notices = lookup_join(
            detect_escalations(combined_df),
            municipality_names,
            ["cod_municipio"],
            "left",
            salt="stage_id",
        )
        lake.alert_notices.append(notices, delivery=batch_label)
        lake.alert_levels.overwrite(
            latest_per_key(combined_df, SERIES_KEY, _RECENCY_COLUMNS)
        )

    tables = [lake.alert_notices, lake.alert_levels]
    return build_foreach_batch_writer(
        readings, lake, "notify_escalations", update_alerts, tables
    )


def detect_escalations(readings: DataFrame) -> DataFrame:
    """Return the high-alert rows that supersede a low-alert row as the latest in their series.

    The previous state of a series is the running maximum of its preceding rows, which avoids
    scanning an entire series in a single task.
    """
    reading = struct(*_RECENCY_COLUMNS, "nivel")
    return (
        max_before(readings, SERIES_KEY, ["stage_id"], reading, "remembered")
        .withColumn("previous_nivel", col("remembered.nivel"))
        .where(
            (reading > col("remembered"))
            & is_low_alert("previous_nivel")
            & is_high_alert()
        )
        .drop("remembered")
    )


def _compute_signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    return df.where(col("se").isNotNull()).select(
        "disease",
        "se",
        lit(sign).alias("n_ids"),
        (sign * valid_cases()).alias("casos"),
        when(is_high_alert(), sign).alias("n_alert"),
    )
