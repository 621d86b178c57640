"""Queries that replay a snapshot through the streaming jobs and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession

from arbolake.operators.dimension import get_unique_municipalities
from arbolake.schema import FIELDS
from arbolake.sources.scratch import materialized
from arbolake.sources.snapshot import Snapshot
from arbolake.streaming import lines, responses, rows
from arbolake.streaming.deliveries import replay


def stream_raw_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw lines into bronze and return the latest well-formed row per id.

    Lines are upserted as they arrive, and invalid ones are quarantined. The result is independent
    of delivery order and restarts.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    replay(
        snapshot.read("raw_lines"),
        "line_id",
        lambda stream: lines.ingest_lines(lake, stream),
    )
    return lake.bronze_rows.read().selectExpr("disease", *FIELDS, "line_id")


def stream_checkpoint_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the responses and return the resulting collection checkpoints.

    A checkpoint holds its pair's latest successfully fetched week and the time it was first
    reached, so a late response never moves it back.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    response_log = snapshot.read("api_responses").drop("body")
    replay(
        response_log,
        "response_id",
        lambda stream: responses.track_checkpoints(lake, stream),
    )
    return lake.checkpoints.read()


def stream_failure_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and failures and flag outages over 30-minute sliding windows.

    The slide interval is ten minutes. A window is an outage if more than half of its requests got
    no response, were throttled or returned a server error.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    response_log = snapshot.read("api_responses").drop("body")
    replay(
        response_log,
        "response_id",
        lambda stream: responses.watch_failures(lake, stream),
    )
    return lake.failure_windows.read()


def stream_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return national totals per disease and week after streaming all revisions.

    Each id is counted once, using its latest version. A revision retracts the previous version's
    contribution, even if that was in a different week.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    staged_rows = snapshot.read("staged_rows").select(*rows.TOTALS_INPUT_COLUMNS)
    replay(staged_rows, "stage_id", lambda stream: rows.total_weeks(lake, stream))
    return lake.weekly_totals.read()


def stream_alert_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notices emitted when streamed rows escalate a series from low to high alert.

    Late rows for an earlier week or version do not trigger a notice. Each notice is written exactly
    once, even across stream restarts.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    staged_rows = snapshot.read("staged_rows").select(*rows.NOTICES_INPUT_COLUMNS)
    with materialized(
        get_unique_municipalities(snapshot.read("municipality_sheet"))
    ) as municipalities:
        replay(
            staged_rows,
            "stage_id",
            lambda stream: rows.notify_escalations(lake, stream, municipalities),
        )
    return lake.alert_notices.read()
