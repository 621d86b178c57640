"""Fault injection for recovery testing: crash a job mid-write and restart from persisted state."""

from collections.abc import Callable
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from arbolake.plans.batches import BatchLog, list_batch_numbers, merge_batches
from arbolake.sources.lake import Lake
from arbolake.sources.table import Table, Version

Job = Callable[[Lake], object]


class _SimulatedCrash(RuntimeError):
    """Raised to simulate a job crash."""


class _FailingCommitTable(Table):
    def commit(
        self, new_version: Version, at: datetime | None, delivery: str | None = None
    ) -> None:
        raise _SimulatedCrash(f"stopped before committing {self.root}")


def crash_before_commit(lake: Lake, table_name: str, job: Job) -> bool:
    """Run a job and crash it after it writes a table's data files but before it commits them.

    Returns whether the job crashed. A job with nothing to write to the table completes normally.
    """
    failing_lake = Lake(lake.spark, lake.root, lake.locations)
    table = getattr(lake, table_name)
    table_kwargs = {field.name: getattr(table, field.name) for field in fields(table)}
    setattr(failing_lake, table_name, _FailingCommitTable(**table_kwargs))
    try:
        job(failing_lake)
    except _SimulatedCrash:
        return True
    return False


def crash_and_restart(lake: Lake, table_name: str, job: Job) -> None:
    """Crash a job before it commits to a table, then rerun it using only persisted state."""
    crash_before_commit(lake, table_name, job)
    job(Lake(lake.spark, lake.root, lake.locations))


def crash_before_logging(lake: Lake, staged_df: DataFrame, n_batches: int) -> bool:
    """Merge up to `n_batches` batches and crash before the last one is logged.

    Returns whether the job crashed, which is true unless there are no batches.
    """
    failing_batches = list_batch_numbers(staged_df)[:n_batches][-1:]

    class FailingLog(BatchLog):
        def record(self, batch_no: int, at: datetime) -> None:
            if batch_no in failing_batches:
                raise _SimulatedCrash(f"stopped before logging batch {batch_no}")
            super().record(batch_no, at)

    try:
        merge_batches(
            staged_df, lake.batch_rows, FailingLog(lake.spark, lake.batch_log)
        )
    except _SimulatedCrash:
        return True
    return False
