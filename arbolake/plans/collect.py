"""Weekly incremental collection: fetch new data, store it and advance the checkpoints."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from arbolake.functions.columns import is_successful_response, timestamp_ntz_literal
from arbolake.functions.csv_text import data_line_count
from arbolake.operators.planning import plan_requests, get_state_pairs
from arbolake.operators.responses import get_lines_to_append, plan_retries
from arbolake.plans.checkpoints import advance_checkpoints, record_checkpoint_history
from arbolake.plans.raw_files import append_lines, describe_files
from arbolake.run import Run
from arbolake.schema import RAW_FILE_KEY, REQUEST_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialized
from arbolake.sources.service import Service
from arbolake.sources.table import Table

logger = logging.getLogger(__name__)


def collect(
    lake: Lake, municipalities_df: DataFrame, service: Service, run: Run
) -> DataFrame:
    """Update the raw files and checkpoints, and return the outcome of every request.

    Checkpoints advance only after the lines are stored. If the job fails in between, a restart
    resends the requests. This may duplicate lines, which ingestion deduplicates, but never skips
    a week. Checkpoint versions past the retention period are deleted at the end.
    """
    lake.checkpoints.create_if_absent(run.time)
    snapshot = lake.checkpoints.pinned()
    outcomes_df = download(
        lake,
        _plan_run_requests(municipalities_df, snapshot.read(), run),
        service,
        run.time,
    )
    advance_checkpoints(lake.checkpoints, outcomes_df, run.time)
    record_checkpoint_history(lake, snapshot, run.time)
    lake.checkpoints.expire(run.time)
    return outcomes_df


def download(
    lake: Lake, requests_df: DataFrame, service: Service, at: datetime
) -> DataFrame:
    """Send requests and append the responses to the raw files without advancing checkpoints.

    Failed or unanswered requests do not block the others. Returns each request's `status` and
    `data_lines` count, which are also written to `lake.request_log` for planning retries.
    """
    log = lake.request_log
    with materialized(_send_requests(requests_df, service, at)) as responses_df:
        append_bodies(lake, responses_df.where(is_successful_response()), at)
        line_counts_df = responses_df.groupBy(*REQUEST_KEY, "status", "fetched_at").agg(
            F.sum(when(is_successful_response(), data_line_count())).alias("data_lines")
        )
        outcomes_df = _append_to_log(log, line_counts_df, at)
    if n_failed := outcomes_df.where(~is_successful_response()).count():
        logger.warning("%d requests did not succeed: see %s", n_failed, log.root)
    return outcomes_df


def retry_failed_requests(lake: Lake, service: Service, at: datetime) -> DataFrame:
    """Download the weeks that have a failed request in the log and no successful one."""
    return download(lake, plan_retries(lake.request_log.read()), service, at)


def fetch(
    lake: Lake, municipalities_df: DataFrame, service: Service, run: Run
) -> DataFrame:
    """Send the planned requests and only log the responses, for the landing or streaming jobs."""
    requests_df = _plan_run_requests(municipalities_df, lake.checkpoints.read(), run)
    return _append_to_log(
        lake.api_responses, _send_requests(requests_df, service, run.time), run.time
    )


def append_bodies(
    lake: Lake, responses_df: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Append the bodies of distinct responses to their raw files, creating files as needed.

    Lines are stored as rows, so a body without a trailing newline is never concatenated with the
    next. The file index records which files have a header, avoiding a scan of existing lines.
    `responses_df` is read several times and should be materialized. Returns the appended lines.
    """
    files_df = describe_files(lake, responses_df.select(*RAW_FILE_KEY).distinct())
    return append_lines(
        lake,
        get_lines_to_append(responses_df, files_df.where("header_id IS NOT NULL")),
        at,
    )


def _plan_run_requests(
    municipalities_df: DataFrame, checkpoints_df: DataFrame, run: Run
) -> DataFrame:
    pairs_df = get_state_pairs(municipalities_df, run.state, run.diseases)
    return plan_requests(pairs_df, checkpoints_df, run.period)


def _send_requests(requests_df: DataFrame, service: Service, at: datetime) -> DataFrame:
    responses_df = service.answer(requests_df)
    return responses_df.withColumn(
        "fetched_at", coalesce("fetched_at", timestamp_ntz_literal(at))
    )


def _append_to_log(log: Table, responses_df: DataFrame, at: datetime) -> DataFrame:
    """Append responses to the log with new ids, since service ids are unique only within a run."""
    return log.append(log.numbered(responses_df.drop("response_id"), "response_id"), at)
