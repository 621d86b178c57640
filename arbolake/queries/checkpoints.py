"""Queries that advance, audit, prune and restore checkpoints for municipality-disease pairs."""

from pyspark.sql import DataFrame, SparkSession

from arbolake.functions.periods import RETENTION
from arbolake.operators.responses import year_marks
from arbolake.plans.checkpoints import (
    advance_checkpoints,
    prune_checkpoint_history,
    restore_checkpoints,
)
from arbolake.quality.checkpoints import audit_checkpoints, find_untracked_pairs
from arbolake.sources.snapshot import Snapshot


def checkpoint_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all logged successful responses into the checkpoints and return each with its action.

    Each pair is set to its highest successful year and week ('insert' or 'update'). Unchanged pairs
    are 'noop', and pairs with no success are 'keep'; both preserve the last-modified timestamp.
    """
    snapshot = Snapshot(spark, folder)
    table = snapshot.new_lake("checkpoints").checkpoints
    return advance_checkpoints(table, snapshot.read("api_responses"), snapshot.run.time)


def checkpoint_year_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Build watermarks per pair and year, so a success in one year cannot mask a failure in another.

    `requested_through` is the last week covered by a successful request, and `observed_through` is
    the last week actually received. A gap means the service did not have that data yet.
    """
    snapshot = Snapshot(spark, folder)
    watermarks = year_marks(snapshot.read("api_responses"))
    return snapshot.new_lake().year_marks.overwrite(watermarks, snapshot.run.time)


def checkpoint_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Prune the checkpoint history and return the retained versions.

    A version expires once its successor is more than 240 hours old, so every pair keeps its latest
    version and can be restored to any point in the retention window.
    """
    snapshot = Snapshot(spark, folder)
    return prune_checkpoint_history(
        snapshot.new_lake("checkpoint_history"), snapshot.run.time
    )


def checkpoint_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the checkpoints to the start of the retention window and return them.

    `action` is the effect on each pair: 'revert', 'same', 'insert' for a checkpoint that has since
    been removed, or 'delete' for one that did not exist at the restore point.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoint_history", "checkpoints")
    return restore_checkpoints(lake, snapshot.run.time - RETENTION, snapshot.run.time)


def checkpoint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report checkpoints that cause a municipality to be skipped, and raw files with no checkpoint.

    A checkpoint that is null, ahead of the run, behind within the year or misspelt raises no error,
    but its data stops arriving. The result has one row per pair and problem.
    """
    snapshot = Snapshot(spark, folder)
    return audit_checkpoints(
        snapshot.read("checkpoints"),
        snapshot.read("raw_lines"),
        snapshot.read("municipality_sheet"),
        snapshot.run,
    )


def untracked_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the municipality-disease pairs in the staged rows that have no checkpoint.

    Their rows are loaded but are not kept up to date. If `listed` is false, the municipality is
    also missing from the sheet.
    """
    read_table = Snapshot(spark, folder).read
    return find_untracked_pairs(
        read_table("staged_rows"),
        read_table("checkpoints"),
        read_table("municipality_sheet"),
    )
