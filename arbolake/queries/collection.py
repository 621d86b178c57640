"""Collection queries: plan and fetch requests, land responses and append them to raw files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, when

from arbolake.functions import csv_text
from arbolake.functions.columns import is_successful_response
from arbolake.functions.periods import Period
from arbolake.operators import lines, planning, responses
from arbolake.operators.checkpoints import WEEK, YEAR
from arbolake.operators.dimension import get_unique_municipalities, parse_municipalities
from arbolake.operators.repair import realign_columns
from arbolake.plans import collect, drills, landing
from arbolake.plans.municipalities import load_municipalities
from arbolake.plans.raw_files import describe_files
from arbolake.quality import responses as response_checks
from arbolake.quality.checkpoints import flag_skipped_requests
from arbolake.quality.sheet import validate_sheet
from arbolake.schema import FIELDS, MUNICIPALITY_DISEASE_KEY, RAW_FILE_KEY, REQUEST_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialized
from arbolake.sources.service import (
    HttpService,
    MirroredService,
    RecordedService,
    Service,
)
from arbolake.sources.snapshot import Snapshot

SERVICE_URL_SETTING = "spark.arbolake.serviceUrl"

# A New Year's Day in ISO week 1, one in week 53, and the first run after a complete week 1.
YEAR_BOUNDARY_DATES = (date(2026, 1, 1), date(2027, 1, 1), date(2027, 1, 13))


def get_service(snapshot: Snapshot) -> Service:
    """Return the live service if a URL is configured, else one that replays recorded responses."""
    url = snapshot.spark.conf.get(SERVICE_URL_SETTING, None)
    return HttpService(url) if url else RecordedService(snapshot.read("api_responses"))


def get_mirror_service(snapshot: Snapshot) -> Service:
    """Like `get_service`, but fall back to the snapshot's service export, which has every week."""
    if url := snapshot.spark.conf.get(SERVICE_URL_SETTING, None):
        return HttpService(url)
    return MirroredService(
        snapshot.read("service_years"), snapshot.read("service_weeks")
    )


def municipality_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the municipality dimension from the sheet and return it.

    The preamble and rows without a numeric code are dropped. Names are not normalized and
    duplicate codes are kept; `sheet_audit` reports the duplicates.
    """
    snapshot = Snapshot(spark, folder)
    target = snapshot.new_lake().municipalities
    return load_municipalities(
        snapshot.read("municipality_sheet"), target, snapshot.run.time
    )


def sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sheet rows that the dimension load drops or that make the dimension ambiguous.

    A municipality whose row is dropped is never collected, so run this on every new sheet.
    """
    return validate_sheet(Snapshot(spark, folder).read("municipality_sheet"))


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the API parameters of the requests planned up to the ISO week before the run date's.

    Plans one request per municipality in the state, disease and year, starting at the checkpoint
    year. A municipality-disease pair without a valid checkpoint gets a five-year backfill.
    """
    snapshot = Snapshot(spark, folder)
    run = snapshot.run
    pairs = planning.get_state_pairs(
        _read_municipalities(snapshot), run.state, run.diseases
    )
    period = Period.by_calendar_year(run.time)
    requests = planning.plan_requests(pairs, snapshot.read("checkpoints"), period)
    return requests.select(*planning.service_parameters())


def request_plan_year_turn(spark: SparkSession, folder: str) -> DataFrame:
    """Plan requests for the missing weeks of all states on run dates around the year boundary.

    Each date is planned independently from the same checkpoints, up to the last complete ISO week.
    No request includes week 0, a future week or an already collected week.
    """
    snapshot = Snapshot(spark, folder)
    pairs = planning.get_state_pairs(
        _read_municipalities(snapshot), None, snapshot.run.diseases
    )
    return planning.plan_missing_weeks(
        pairs, snapshot.read("checkpoints"), YEAR_BOUNDARY_DATES
    )


def collection_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collection progress per disease for every municipality in the sheet.

    `update_needed` is false only for a checkpoint that has reached the run's week in the run's
    year. A pair without a valid checkpoint defaults to the start of the backfill period.
    """
    snapshot = Snapshot(spark, folder)
    municipalities = get_unique_municipalities(snapshot.read("municipality_sheet"))
    pairs = planning.explode_diseases(
        municipalities.select("cod_municipio", "cod_uf"), snapshot.run.diseases
    )
    return planning.with_collection_status(
        pairs, snapshot.read("checkpoints"), snapshot.run.period
    )


def collect_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a weekly collection and return each pair's checkpoint and count of new data lines.

    The missing weeks are fetched and appended to the raw files, then each checkpoint advances to
    the latest week fetched successfully. Failures are logged and do not block the run.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines")
    line_counts = (
        _collect(snapshot, lake)
        .groupBy(*MUNICIPALITY_DISEASE_KEY)
        .agg(F.sum("data_lines").alias("lines_added"))
    )
    return (
        lake.checkpoints.read()
        .join(line_counts, MUNICIPALITY_DISEASE_KEY, "left")
        .fillna({"lines_added": 0})
    )


def collect_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Run a weekly collection and return its failed requests, flagging those the next run skips.

    `passed_over` marks a failure whose pair has a checkpoint in a later year. Those weeks can only
    be recovered by a retry.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines")
    failed_requests = _collect(snapshot, lake).where(~is_successful_response())
    return flag_skipped_requests(failed_requests, lake.checkpoints.read())


def collect_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Collect into an empty lake and return each request with its resulting file and checkpoint.

    This runs the regular collection, which creates its tables as needed. `data_lines` is null for a
    failed request, and the checkpoint is null if all of the pair's requests failed.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    outcomes = _collect(snapshot, lake).drop("data_lines")
    data_line_count = when(is_successful_response(), coalesce("data_lines", lit(0)))
    return (
        outcomes.join(describe_files(lake, outcomes), RAW_FILE_KEY, "left")
        .join(lake.checkpoints.read(), MUNICIPALITY_DISEASE_KEY, "left")
        .select(
            *RAW_FILE_KEY, "status", data_line_count.alias("data_lines"), YEAR, WEEK
        )
    )


def collect_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw file line counts and checkpoints after a simulated crash and restart.

    The crash occurs between the raw append and the checkpoint update. `distinct_lines` and the
    checkpoint match an uninterrupted run. `stored_lines` includes the restart's duplicates.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines")
    drills.crash_and_restart(
        lake, "checkpoints", lambda attempt_lake: _collect(snapshot, attempt_lake)
    )
    return (
        lines.data_lines(lake.raw_lines.read())
        .groupBy(*RAW_FILE_KEY)
        .agg(
            count_distinct("line").alias("distinct_lines"),
            count("*").alias("stored_lines"),
        )
        .join(lake.checkpoints.read(), MUNICIPALITY_DISEASE_KEY, "left")
        .select(
            "disease",
            "cod_municipio",
            "ano",
            "distinct_lines",
            "stored_lines",
            YEAR,
            WEEK,
        )
    )


def response_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the response log and return the resulting typed rows.

    Only well-formed lines with an id are loaded. `line_no` is the position among the data lines of
    the response body, so a gap indicates a quarantined line.
    """
    snapshot = Snapshot(spark, folder)
    return landing.land(
        snapshot.new_lake(), snapshot.read("api_responses"), snapshot.run.time
    )


def raw_file_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all successful responses to the raw files and return the files' lines.

    Bodies are appended after the existing lines in log order, and a header is written only to an
    empty file. `line_no` numbers the non-blank lines of a file.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("raw_lines")
    with materialized(
        responses.get_successful_bodies(snapshot.read("api_responses"))
    ) as bodies:
        collect.append_bodies(lake, bodies, snapshot.run.time)
    numbered_lines = lines.number_lines(lake.raw_lines.read())
    return numbered_lines.select("disease", "cod_municipio", "ano", "line_no", "line")


def retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimal set of requests needed to backfill the weeks that failed.

    A checkpoint advances when a later year succeeds, so the weekly plan skips these weeks.
    Each row is a contiguous range of weeks in one year that no successful request covers.
    """
    return responses.plan_retries(Snapshot(spark, folder).read("api_responses"))


def collect_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Retry failed requests and return each with its count of added lines and its file's total.

    The responses are appended and logged, so only requests that fail again are replanned.
    Checkpoints are not updated.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines")
    response_log = snapshot.read("api_responses").withColumn("data_lines", lit(None))
    lake.request_log.append(response_log, snapshot.run.time)
    outcomes = collect.retry_failed_requests(
        lake, get_mirror_service(snapshot), snapshot.run.time
    )
    file_stats = describe_files(lake, outcomes.select(*RAW_FILE_KEY).distinct())
    return (
        outcomes.withColumnRenamed("data_lines", "lines_added")
        .join(
            file_stats.withColumnRenamed("data_lines", "file_lines"),
            RAW_FILE_KEY,
            "left",
        )
        .join(lake.checkpoints.read(), MUNICIPALITY_DISEASE_KEY, "left")
        .select(*REQUEST_KEY, "status", "lines_added", "file_lines", YEAR, WEEK)
        .fillna(0, ["lines_added", "file_lines"])
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by comparing response headers with the expected columns.

    Extracts are parsed by position. A `verdict` other than 'match' or 'empty' means that values may
    have been loaded into the wrong fields, starting at `first_difference`.
    """
    return response_checks.detect_header_drift(
        Snapshot(spark, folder).read("api_responses")
    )


def header_realignment(spark: SparkSession, folder: str) -> DataFrame:
    """Parse responses with reordered or extra columns into typed rows, matching by header name.

    This recovers the responses that `header_drift` flags, provided the header has all 30 fields.
    """
    response_log = Snapshot(spark, folder).read("api_responses")
    bodies = response_log.where(is_successful_response()).select(
        "response_id", *RAW_FILE_KEY, "body"
    )
    parsed_rows = lines.parse_well_formed_fields(
        realign_columns(bodies).distinct().where(csv_text.is_loadable())
    )
    return parsed_rows.selectExpr(
        "response_id", "line_no", "disease", "cod_municipio", "ano", *FIELDS
    )


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize request outcomes per day and disease.

    A low `success_rate` suggests an outage if failure streaks are long, or problems with individual
    municipalities if they are short. Many empty responses mean that the service had no data yet.
    """
    return response_checks.summarize_fetch_health(
        Snapshot(spark, folder).read("api_responses")
    )


def _read_municipalities(snapshot: Snapshot) -> DataFrame:
    return parse_municipalities(snapshot.read("municipality_sheet"))


def _collect(snapshot: Snapshot, lake: Lake) -> DataFrame:
    return collect.collect(
        lake, _read_municipalities(snapshot), get_service(snapshot), snapshot.run
    )
