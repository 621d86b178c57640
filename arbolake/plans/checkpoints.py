"""Advance and restore checkpoints, and record and prune their history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from arbolake.functions.columns import timestamp_ntz_literal
from arbolake.functions.periods import RETENTION
from arbolake.operators.checkpoints import (
    CHANGED_AT,
    WEEK,
    YEAR,
    merge_checkpoints,
    plan_restore,
)
from arbolake.operators.joins import anti_join
from arbolake.operators.newest import latest_per_key
from arbolake.operators.versions import get_retained_versions
from arbolake.schema import MUNICIPALITY_DISEASE_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialize
from arbolake.sources.table import Table

_EPOCH = datetime(1970, 1, 1)


def advance_checkpoints(
    table: Table, responses_df: DataFrame, at: datetime
) -> DataFrame:
    """Merge successful responses into the checkpoint table in one commit, creating it if needed.

    Returns the resulting checkpoints with the `action` applied to each.
    """
    table = table.pinned()
    merged_df = materialize(merge_checkpoints(table.read(), responses_df, at))
    table.overwrite(merged_df, at)
    return merged_df


def record_checkpoint_history(lake: Lake, snapshot: Table, now: datetime) -> None:
    """Add unrecorded checkpoint versions to the history and prune it in the same write.

    `snapshot` is the checkpoint table pinned at the start of the run. Its checkpoints may have been
    imported or set by a stream, and are also recorded so the run can always be rolled back.
    A checkpoint without a timestamp uses the snapshot's commit time, and is skipped if it matches
    the latest history entry. If its municipality-disease pair has no history, it uses the epoch.
    """
    table = lake.checkpoint_history
    history_df = table.read()
    checkpoints_df = (
        snapshot.read()
        .union(lake.checkpoints.read())
        .dropna(subset=CHANGED_AT)
        .distinct()
    )
    versions_df = checkpoints_df.withColumnRenamed(CHANGED_AT, "committed_at")
    new_versions_df = anti_join(
        versions_df, history_df, [*MUNICIPALITY_DISEASE_KEY, "committed_at"]
    )
    changes_df = _get_undated_versions(snapshot, history_df).unionByName(
        new_versions_df
    )
    retained_df = _apply_retention(
        history_df.unionByName(changes_df, allowMissingColumns=True), now
    )
    table.overwrite(table.numbered(retained_df, "version_id"), now)
    table.expire(now)


def prune_checkpoint_history(lake: Lake, now: datetime) -> DataFrame:
    """Delete checkpoint versions superseded before the retention period and return the rest."""
    table = lake.checkpoint_history
    return table.overwrite(_apply_retention(table.read(), now), now)


def restore_checkpoints(lake: Lake, as_of: datetime, now: datetime) -> DataFrame:
    """Restore the checkpoints to `as_of` and return the action for each municipality and disease.

    `as_of` must be within the retention period because older history is incomplete.
    """
    if as_of < now - RETENTION:
        raise ValueError(
            f"checkpoints can be restored to {now - RETENTION} at the earliest"
        )
    history_df = lake.checkpoint_history.read()
    current_df = lake.checkpoints.read()
    restore_plan_df = materialize(plan_restore(history_df, current_df, as_of))
    restored_df = restore_plan_df.where(col("action") != "delete")
    lake.checkpoints.overwrite(
        restored_df.withColumnRenamed("committed_at", CHANGED_AT), now
    )
    return restore_plan_df


def _get_undated_versions(checkpoints: Table, history_df: DataFrame) -> DataFrame:
    watermark = struct(YEAR, WEEK)
    latest_df = latest_per_key(
        history_df, MUNICIPALITY_DISEASE_KEY, ["committed_at", "version_id"]
    ).select(*MUNICIPALITY_DISEASE_KEY, watermark.alias("last"))
    committed_at = when(col("last").isNull(), timestamp_ntz_literal(_EPOCH))
    return (
        checkpoints.read()
        .where(col(CHANGED_AT).isNull())
        .join(latest_df, MUNICIPALITY_DISEASE_KEY, "left")
        .where(~watermark.eqNullSafe(col("last")))
        .withColumn(
            "committed_at",
            committed_at.otherwise(timestamp_ntz_literal(checkpoints.current().time)),
        )
        .drop(CHANGED_AT, "last")
    )


def _apply_retention(history_df: DataFrame, now: datetime) -> DataFrame:
    return get_retained_versions(
        history_df,
        MUNICIPALITY_DISEASE_KEY,
        "committed_at",
        "version_id",
        now - RETENTION,
    )
