"""Tests for the physical plan properties required to scale to large tables."""

import os
import re

import pytest

from arbolake.operators.joins import BROADCAST_BYTES_SETTING
from arbolake.queries import bronze, collection, raw, raw_sql, surveillance
from tests.support import assert_matches_sql, get_physical_plan, session_settings

AUTO_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "Python",
)


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    ("report", "n_shuffles"),
    [
        (collection.request_plan, 1),
        (raw.raw_scan, 0),
        (raw.glued_line_repair, 0),
        (bronze.incremental_filter, 0),
        (bronze.bronze_validation, 0),
        (bronze.revision_history, 2),
        (surveillance.alert_episodes, 2),
        (surveillance.weekly_gap_fill, 2),
        (surveillance.cusum_alarms, 2),
        (surveillance.weather_lag_correlation, 2),
        (surveillance.top_incidence, 3),
    ],
)
def test_reports_have_expected_shuffles_and_no_unscalable_operators(
    spark, sample_snapshot, report, n_shuffles
):
    plan = get_physical_plan(report(spark, sample_snapshot))
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_scan_prunes_columns_and_pushes_down_year_filter(spark, sample_snapshot):
    plan = get_physical_plan(surveillance.endemic_channel(spark, sample_snapshot))
    required_columns = {
        "row_id",
        "disease",
        "se",
        "casos",
        "localidade_id",
        "id",
        "versao_modelo",
    }
    assert get_scanned_columns(plan) == [required_columns]
    assert "GreaterThanOrEqual(se,202200)" in plan


def test_raw_scan_avoids_full_shuffle_when_headers_exceed_broadcast_limit(
    spark, sample_snapshot
):
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: "1000", AUTO_BROADCAST_SETTING: "0"}
    ):
        scanned_df = raw.raw_scan(spark, sample_snapshot)
        plan = get_physical_plan(scanned_df)
        assert_matches_sql(scanned_df, sample_snapshot, raw_sql.TYPED_LINES)
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin", "SortMergeJoin"]


def test_each_line_is_parsed_once(spark, sample_snapshot):
    assert (
        get_physical_plan(raw.raw_scan(spark, sample_snapshot)).count("from_csv(") == 1
    )


def test_spark_job_count_does_not_grow_with_municipality_count(spark, data_folder):
    def count_jobs(scale_factor):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", scale_factor)
        bronze.weekly_refresh(spark, os.path.join(data_folder, scale_factor))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(scale_factor))

    # Disable AQE, which would skip or add stages depending on which side of a join finishes first.
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false", AUTO_BROADCAST_SETTING: "0"}
    ):
        assert count_jobs("sf0.1") == pytest.approx(count_jobs("sf0.001"), abs=3)
