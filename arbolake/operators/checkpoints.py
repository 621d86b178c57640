"""Checkpoint updates. A checkpoint tracks collection progress per municipality and disease."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct, when

from arbolake.functions.columns import is_successful_response, timestamp_ntz_literal
from arbolake.operators.newest import first_per_key, latest_per_key
from arbolake.schema import MUNICIPALITY_DISEASE_KEY

YEAR = "ano_ultima_coleta"
WEEK = "semana_ultima_coleta"
CHANGED_AT = "data_ultima_coleta"


def merge_checkpoints(
    checkpoints: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert each pair's latest successful week and return all checkpoints with the `action` taken.

    An existing row is updated only if its year or week differs, ignoring null comparisons. This
    keeps its last-modified timestamp meaningful and leaves manually nulled rows unchanged.
    """
    latest_fetched = (
        responses.where(is_successful_response())
        .groupBy(*MUNICIPALITY_DISEASE_KEY)
        .agg(
            F.max(struct(col("ano").alias(YEAR), col("ew_end").alias(WEEK))).alias(
                "new"
            )
        )
    )
    existing = checkpoints.select(
        *MUNICIPALITY_DISEASE_KEY, struct(YEAR, WEEK, CHANGED_AT).alias("old")
    )
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "keep")
        .when(old.isNull(), "insert")
        .when((old[YEAR] != new[YEAR]) | (old[WEEK] != new[WEEK]), "update")
        .otherwise("noop")
    )
    timestamped = new.withField(CHANGED_AT, timestamp_ntz_literal(run_time))
    checkpoint = when(col("action").isin("insert", "update"), timestamped).otherwise(
        old
    )
    merged = existing.join(latest_fetched, MUNICIPALITY_DISEASE_KEY, "full").withColumn(
        "action", action
    )
    return merged.withColumn("mark", checkpoint).select(
        *MUNICIPALITY_DISEASE_KEY, "mark.*", "action"
    )


def merge_checkpoints_monotonic(
    checkpoints: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each pair's latest stored or fetched week and the time it was first reached.

    The merge is idempotent and independent of response order, so it is suitable for streaming.
    """
    fetched = responses.where(is_successful_response()).selectExpr(
        *MUNICIPALITY_DISEASE_KEY,
        f"ano AS {YEAR}",
        f"ew_end AS {WEEK}",
        f"fetched_at AS {CHANGED_AT}",
    )
    order_by = [
        desc_nulls_last(YEAR),
        desc_nulls_last(WEEK),
        asc_nulls_last(CHANGED_AT),
    ]
    return first_per_key(
        checkpoints.unionByName(fetched), MUNICIPALITY_DISEASE_KEY, *order_by
    )


def plan_restore(
    history: DataFrame, checkpoints: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each pair's state at `as_of` and the `action` needed to restore it."""
    committed = history.where(col("committed_at") <= timestamp_ntz_literal(as_of))
    snapshot = latest_per_key(
        committed, MUNICIPALITY_DISEASE_KEY, ["committed_at", "version_id"]
    )
    current = checkpoints.select(
        *MUNICIPALITY_DISEASE_KEY, struct(YEAR, WEEK).alias("current")
    )
    action = (
        when(col("committed_at").isNull(), "delete")
        .when(col("current").isNull(), "insert")
        .when(col("current") == struct(YEAR, WEEK), "same")
        .otherwise("revert")
    )
    joined = snapshot.join(current, MUNICIPALITY_DISEASE_KEY, "full")
    return joined.select(
        *MUNICIPALITY_DISEASE_KEY, YEAR, WEEK, "committed_at", action.alias("action")
    )
