"""Compare each exact query with its DuckDB reference SQL on sample, adversarial and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from arbolake.operators.dimension import parse_municipalities
from arbolake.plans.collect import fetch
from arbolake.queries import (
    bronze,
    bronze_sql,
    checkpoints,
    checkpoints_sql,
    collection,
    collection_sql,
    raw,
    raw_sql,
    streams,
    streams_sql,
    surveillance,
    surveillance_sql,
)
from arbolake.sources.snapshot import Snapshot
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, session_settings

SQL_BY_QUERY = {
    collection.municipality_load: collection_sql.MUNICIPALITIES,
    collection.sheet_audit: collection_sql.SHEET_PROBLEMS,
    collection.request_plan: collection_sql.PLANNED_REQUESTS,
    collection.request_plan_year_turn: collection_sql.YEAR_BOUNDARY_REQUESTS,
    collection.collection_status: collection_sql.COLLECTION_STATUS,
    collection.collect_run: collection_sql.CHECKPOINTS_AFTER_COLLECTION,
    collection.collect_retry: collection_sql.RETRY_OUTCOMES,
    collection.collect_failures: collection_sql.FAILED_REQUESTS,
    collection.collect_cold_start: collection_sql.FIRST_COLLECTION,
    collection.collect_restart: collection_sql.FILES_AFTER_RESTART,
    collection.response_landing: collection_sql.LANDED_ROWS,
    collection.raw_file_append: collection_sql.LINES_AFTER_APPEND,
    collection.retry_plan: collection_sql.RETRIES,
    collection.header_drift: collection_sql.HEADER_DRIFT,
    collection.header_realignment: collection_sql.REALIGNED_ROWS,
    collection.fetch_health: collection_sql.FETCH_HEALTH,
    checkpoints.checkpoint_advance: checkpoints_sql.ADVANCED_CHECKPOINTS,
    checkpoints.checkpoint_year_marks: checkpoints_sql.YEAR_WATERMARKS,
    checkpoints.checkpoint_retention: checkpoints_sql.RETAINED_VERSIONS,
    checkpoints.checkpoint_restore: checkpoints_sql.RESTORED_CHECKPOINTS,
    checkpoints.checkpoint_audit: checkpoints_sql.CHECKPOINT_PROBLEMS,
    checkpoints.untracked_series: checkpoints_sql.UNTRACKED_SERIES,
    raw.due_files: raw_sql.DUE_FILES,
    raw.raw_scan: raw_sql.TYPED_LINES,
    raw.raw_quarantine: raw_sql.INVALID_LINES,
    raw.glued_line_repair: raw_sql.SPLIT_ROWS,
    raw.misfiled_lines: raw_sql.MISFILED_LINES,
    raw.raw_compaction: raw_sql.COMPACTION_COUNTS,
    bronze.weekly_refresh: bronze_sql.BRONZE_AFTER_REFRESH,
    bronze.bronze_ingest: bronze_sql.BRONZE_AFTER_INGEST,
    bronze.bronze_first_load: bronze_sql.BRONZE_AFTER_FIRST_LOAD,
    bronze.bronze_restart: bronze_sql.INVENTORY_AFTER_INGEST,
    bronze.ingest_dry_run: bronze_sql.INGEST_COUNTS,
    bronze.bronze_catch_up: bronze_sql.BRONZE_AFTER_CATCH_UP,
    bronze.bronze_history_backfill: bronze_sql.BACKFILLED_ROWS,
    bronze.glued_row_recovery: bronze_sql.RECOVERED_ROWS,
    bronze.incremental_filter: bronze_sql.DUE_STAGED_ROWS,
    bronze.newest_per_id: bronze_sql.LATEST_STAGED_ROWS,
    bronze.refetch_run: bronze_sql.BRONZE_AFTER_REFETCH,
    bronze.bronze_upsert: bronze_sql.BRONZE_AFTER_UPSERT,
    bronze.bronze_year_rewrite: bronze_sql.FOLDERS_AFTER_UPSERT,
    bronze.batch_log_merge: bronze_sql.MERGED_BATCHES,
    bronze.bronze_change_feed: bronze_sql.CHANGES,
    bronze.revision_history: bronze_sql.REVISION_PERIODS,
    bronze.revision_retention: bronze_sql.RETENTION_COUNTS,
    bronze.bronze_key_repair: bronze_sql.REMOVED_ROWS,
    bronze.bronze_validation: bronze_sql.VIOLATIONS,
    bronze.bronze_profile: bronze_sql.FIELD_PROFILES,
    bronze.raw_bronze_reconciliation: bronze_sql.RECONCILIATION,
    surveillance.clean_weekly_table: surveillance_sql.CLEAN_WEEKS,
    surveillance.missing_week_ranges: surveillance_sql.MISSING_WEEKS,
    surveillance.refetch_plan: surveillance_sql.REFETCH_REQUESTS,
    surveillance.weekly_gap_fill: surveillance_sql.FILLED_WEEKS,
    surveillance.state_weekly_incidence: surveillance_sql.STATE_INCIDENCE,
    surveillance.neighbour_pressure: surveillance_sql.NEIGHBOUR_INCIDENCE,
    surveillance.annual_case_rollup: surveillance_sql.ANNUAL_CASES,
    surveillance.top_incidence: surveillance_sql.TOP_MUNICIPALITIES,
    surveillance.disease_cocirculation: surveillance_sql.COCIRCULATION,
    surveillance.current_alert_board: surveillance_sql.ALERT_BOARD,
    surveillance.alert_episodes: surveillance_sql.ALERT_EPISODES,
    surveillance.case_trends: surveillance_sql.FOUR_WEEK_SUMS,
    surveillance.endemic_channel: surveillance_sql.ENDEMIC_CHANNEL,
    surveillance.weather_lag_correlation: surveillance_sql.WEATHER_CORRELATIONS,
    surveillance.nowcast_accuracy: surveillance_sql.NOWCAST_ACCURACY,
    surveillance.outbreak_baseline: surveillance_sql.OUTBREAK_BASELINES,
    surveillance.cusum_alarms: surveillance_sql.CUSUM_ALARMS,
    streams.stream_raw_to_bronze: streams_sql.STREAMED_ROWS,
    streams.stream_checkpoint_advance: streams_sql.FURTHEST_CHECKPOINTS,
    streams.stream_failure_windows: streams_sql.FAILURE_WINDOWS,
    streams.stream_weekly_totals: streams_sql.WEEKLY_TOTALS,
    streams.stream_alert_escalations: streams_sql.ESCALATIONS,
}

# The adversarial snapshot uses the large-data plans and a time zone with a 45-minute offset.
SETTINGS_BY_SNAPSHOT = {
    "sample_snapshot": {},
    "hostile_snapshot": LARGE_DATA_SETTINGS
    | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_snapshot": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_SNAPSHOT)
def comparisons(request, spark):
    """Return a completed future per selected query. Comparisons run concurrently to keep Spark busy."""
    snapshot = request.getfixturevalue(request.param)
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if "query" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in test_cases if case.get("comparisons") == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, snapshot), snapshot, SQL_BY_QUERY[query])

    with session_settings(
        spark, SETTINGS_BY_SNAPSHOT[request.param]
    ), ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


def test_fetch_logs_every_planned_request_with_unique_id(spark, hostile_snapshot):
    snapshot = Snapshot(spark, hostile_snapshot)
    lake = snapshot.new_lake("checkpoints")
    service = collection.get_service(snapshot)
    municipalities_df = parse_municipalities(snapshot.read("municipality_sheet"))
    responses_df = fetch(lake, municipalities_df, service, snapshot.run)
    assert_matches_sql(
        responses_df.drop("response_id"),
        hostile_snapshot,
        collection_sql.REQUEST_OUTCOMES,
    )
    assert (
        responses_df.select("response_id").dropna().distinct().count()
        == responses_df.count()
    )
