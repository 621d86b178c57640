"""Merge numbered batches in order, using a commit log to resume after a failure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arbolake.functions.periods import utc_now
from arbolake.operators.merge import MergeRule
from arbolake.operators.newest import latest_per_key
from arbolake.plans.writes import merge_into
from arbolake.schema import ROW_KEY
from arbolake.sources.files import Folder
from arbolake.sources.scratch import materialized
from arbolake.sources.table import Table

# Incoming rows overwrite existing rows, even newer versions. A replayed batch is counted once.
_LAST_BATCH_WINS = MergeRule(
    assign={
        "first_batch": "least(first_batch, new_batch_no)",
        "n_batches": "n_batches + int(new_batch_no <> batch_no)",
    }
)


class BatchLog:
    """Commit log stored as a directory with one marker file per merged batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def has(self, batch_no: int) -> bool:
        return self._folder.has(f"batch-{batch_no}")

    def record(self, batch_no: int, at: datetime) -> None:
        self._folder.publish(f"batch-{batch_no}", at.isoformat())


def list_batch_numbers(staged_df: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ascending order."""
    return sorted(
        row.batch_no for row in staged_df.select("batch_no").distinct().collect()
    )


def merge_batches(
    staged_df: DataFrame, target: Table, log: BatchLog, at: datetime | None = None
) -> list[int]:
    """Merge unlogged batches in ascending order and return their batch numbers.

    A batch is logged only after its merge commits. If the job fails in between, the next run
    replays that batch, which is safe because the merge is idempotent.
    """
    pending = [
        batch_no for batch_no in list_batch_numbers(staged_df) if not log.has(batch_no)
    ]
    if not pending:
        return []
    valid_df = staged_df.where(col("batch_no").isin(pending) & col("id").isNotNull())
    latest_df = latest_per_key(
        valid_df, [*ROW_KEY, "batch_no"], ["versao_modelo", "stage_id"]
    )
    with materialized(latest_df, "batch_no") as materialized_df:
        batches_df = materialized_df.selectExpr(
            "*", "batch_no AS first_batch", "1L AS n_batches"
        )
        for batch_no in pending:
            merge_into(
                target,
                batches_df.where(col("batch_no") == batch_no),
                _LAST_BATCH_WINS,
                at,
            )
            log.record(batch_no, at or utc_now())
    return pending
