"""Compare approximate aggregates with exact results and evaluate models on held-out weeks."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, log1p, substring, when

from arbolake import schema
from arbolake.analytics import models
from arbolake.analytics.series import SERIES_COLUMNS
from arbolake.queries import raw, raw_sql, surveillance, surveillance_sql
from arbolake.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_sql,
    make_df,
    numbered,
    rows_of,
    run_sql,
    make_week_row,
)

TEST_START_DATE = date(2026, 1, 4)
PEAK_WEEKS = [10, 25, 40]


def mean_squared_log_error(forecasts_df, prediction_col):
    return forecasts_df.agg(
        avg((log1p(prediction_col) - log1p("actual")) ** 2)
    ).first()[0]


def area_under_roc_curve(warnings_df):
    """Return the fraction of (escalated, non-escalated) week pairs that are ranked correctly."""
    warnings_pdf = warnings_df.toPandas()
    positive_scores = warnings_pdf.probability[warnings_pdf.escalated].to_numpy()
    return (
        positive_scores[:, None]
        > warnings_pdf.probability[~warnings_pdf.escalated].to_numpy()
    ).mean()


@pytest.fixture(params=["sample_snapshot", "hostile_snapshot", "empty_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def test_distinct_ids_are_estimated_within_five_percent(spark, snapshot):
    exact = sorted(run_sql(snapshot, raw_sql.EXACT_ID_COUNTS)[1])
    estimated = rows_of(raw.distinct_id_estimates(spark, snapshot))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.05, 2
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, snapshot):
    exact = sorted(run_sql(snapshot, surveillance_sql.SORTED_INCIDENCES)[1])
    estimated = rows_of(surveillance.incidence_quantiles(spark, snapshot))
    assert [row[:3] for row in estimated] == [
        (*group_key, len(values)) for *group_key, values in exact
    ]
    for row, (_, _, values) in zip(estimated, exact):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = np.flatnonzero(np.array(values) == value) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_every_labelled_week_has_finite_non_negative_forecast(spark, snapshot):
    forecasts_df = surveillance.case_forecast(spark, snapshot)
    assert_matches_sql(
        forecasts_df.drop("predicted"), snapshot, surveillance_sql.FORECAST_OUTCOMES
    )
    assert all(
        0 <= predicted < np.inf for (predicted,) in rows_of(forecasts_df, "predicted")
    )


def test_forecast_outperforms_naive_baseline(spark, sample_snapshot):
    forecasts_df = surveillance.case_forecast(spark, sample_snapshot)
    assert mean_squared_log_error(forecasts_df, "predicted") < mean_squared_log_error(
        forecasts_df, "casos"
    )


def test_every_labelled_low_alert_week_has_valid_probability(spark, snapshot):
    warnings_df = surveillance.alert_early_warning(spark, snapshot)
    assert_matches_sql(
        warnings_df.drop("probability"), snapshot, surveillance_sql.WARNING_OUTCOMES
    )
    assert all(
        0 <= probability <= 1 for (probability,) in rows_of(warnings_df, "probability")
    )


def test_early_warning_meets_minimum_auc(spark, sample_snapshot):
    assert (
        area_under_roc_curve(surveillance.alert_early_warning(spark, sample_snapshot))
        >= 0.75
    )


@pytest.mark.parametrize("model", [models.forecast_cases, models.warn_of_escalation])
def test_predictions_do_not_leak_future_data(spark, sample_snapshot, model):
    bronze_df = Snapshot(spark, sample_snapshot).read("bronze_rows")
    is_future = col("data_ini_se") > TEST_START_DATE + timedelta(weeks=1)
    outbreak_values = {
        "casos": 9999,
        "casos_est": 9999.0,
        "nivel": 4,
        "p_inc100k": 9999.0,
    }
    altered_df = bronze_df.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in outbreak_values.items()
        }
    )

    def get_predictions(df):
        return {
            row[:4]: row[-1]
            for row in rows_of(model(df, TEST_START_DATE).where(~is_future))
        }

    expected = get_predictions(bronze_df)
    actual = get_predictions(altered_df)
    assert expected and expected == {key: actual[key] for key in expected}


def compute_season_distances(spark, snapshot):
    """Return squared distances: as reported, recomputed to each centroid, and to the global mean."""
    columns, rows = run_sql(snapshot, surveillance_sql.SEASON_SHAPES)
    clusters_pdf = surveillance.season_shape_clusters(spark, snapshot).toPandas()
    seasons = clusters_pdf.merge(
        pd.DataFrame(rows, columns=columns), on=[*SERIES_COLUMNS, "ano", "casos"]
    )
    assert len(seasons) == len(clusters_pdf) == len(rows)
    assert set(seasons.cluster_no) <= {0, 1, 2}
    shapes = seasons.filter(like="share_")
    within_cluster = (
        (shapes - shapes.groupby(seasons.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    return (
        list(seasons.distance),
        list(within_cluster),
        list(((shapes - shapes.mean()) ** 2).sum(axis=1)),
    )


def test_distances_are_measured_to_cluster_centroid(spark, snapshot):
    reported, recomputed, _ = compute_season_distances(spark, snapshot)
    assert reported == pytest.approx(recomputed)


def test_season_clusters_explain_at_least_40_percent_of_variance(
    spark, sample_snapshot
):
    _, within_cluster, overall = compute_season_distances(spark, sample_snapshot)
    assert sum(within_cluster) <= 0.6 * sum(overall)


def test_identical_seasons_form_single_cluster(spark):
    codes = (3100104, 3100203)
    week_rows = [
        make_week_row(code, se, casos=2)
        for code in codes
        for se in range(202401, 202453)
    ]
    clusters_df = models.cluster_seasons(
        make_df(spark, schema.BRONZE_ROWS, numbered("row_id", week_rows))
    )
    assert rows_of(clusters_df, "cluster_no", "distance") == [(0, 0.0), (0, 0.0)]


@pytest.fixture(scope="module")
def planted_seasons(spark):
    """Build noisy series with one of three annual peak weeks, plus rows the models must ignore."""
    rng, rows = np.random.default_rng(0), []
    years, weeks = range(2022, 2027), range(1, 53)
    for peak_week, municipality_index, year, week in product(
        PEAK_WEEKS, range(4), years, weeks
    ):
        mean_cases = 1 + 60 * np.exp(-(((week - peak_week) / 4) ** 2))
        cases = int(rng.poisson(mean_cases))
        level = 1 + (cases > 4) + (cases > 15)
        row = make_week_row(
            f"31{peak_week:02d}00{municipality_index}",
            year * 100 + week,
            casos=cases,
            nivel=level,
        )
        rows.append(row | {"casos_est": float("nan"), "p_inc100k": float("inf")})
    outliers = [row | {"casos": 10**9, "nivel": 4} for row in rows[::7]]
    null_key_rows = [
        row | {name: None} for row in outliers for name in ("id", "localidade_id")
    ]
    return make_df(
        spark,
        schema.BRONZE_ROWS,
        numbered("row_id", [*outliers, *rows, *null_key_rows]),
    )


def test_forecast_captures_annual_seasonality(planted_seasons):
    forecasts_df = models.forecast_cases(planted_seasons, TEST_START_DATE)
    assert mean_squared_log_error(
        forecasts_df, "predicted"
    ) < 0.5 * mean_squared_log_error(forecasts_df, "casos")


def test_early_warning_predicts_seasonal_escalation(planted_seasons):
    assert (
        area_under_roc_curve(
            models.warn_of_escalation(planted_seasons, TEST_START_DATE)
        )
        > 0.9
    )


def test_clustering_groups_seasons_by_peak_week(planted_seasons):
    clusters_df = models.cluster_seasons(planted_seasons)
    pairs = set(rows_of(clusters_df, substring("cod_municipio", 3, 2), "cluster_no"))
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2]
    assert sorted(int(peak_week) for peak_week, _ in pairs) == PEAK_WEEKS
