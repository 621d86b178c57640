"""Analytics tests using small series with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from arbolake import schema
from arbolake.analytics import alerts, gaps, incidence, outbreaks, trends
from arbolake.functions.periods import Period
from tests.support import make_df, numbered, rows_of, make_week_row

MUNICIPALITY_CODE = 3100104


def get_week_start(se):
    return make_week_row(MUNICIPALITY_CODE, se)["data_ini_se"]


def make_series(first_se, code=MUNICIPALITY_CODE, **columns):
    """Build rows for consecutive weeks of one year from the given column values."""
    weeks = enumerate(zip(*columns.values()), first_se)
    return [
        make_week_row(code, se, **dict(zip(columns, values))) for se, values in weeks
    ]


@pytest.fixture
def bronze(spark):
    return lambda *row_lists: make_df(
        spark, schema.BRONZE_ROWS, numbered("row_id", sum(row_lists, []))
    )


def test_alert_episode_spans_year_boundary_but_ends_at_missing_week(bronze):
    bronze_df = bronze(
        make_series(202552, nivel=[3, 4], casos=[7, -1]),
        make_series(202601, nivel=[3], casos=[7]),
        make_series(202603, nivel=[3, 2], casos=[None, 1]),
    )
    actual = rows_of(
        alerts.find_high_alert_episodes(bronze_df),
        "first_week",
        "n_weeks",
        "casos",
        "peak_week",
    )
    assert actual == [
        (get_week_start(202552), 3, 14, get_week_start(202552)),
        (get_week_start(202603), 1, 0, None),
    ]


def test_alert_summary_uses_revised_level(bronze):
    original_rows = make_series(
        202601, nivel=[1, 3, 3, 1], versao_modelo=[date(2026, 2, 1)] * 4
    )
    revised_rows = make_series(202604, nivel=[3], versao_modelo=[date(2026, 2, 8)])
    summary_df = alerts.get_alert_summary(
        bronze(revised_rows, original_rows), get_week_start(202606)
    )
    assert rows_of(summary_df, "nivel", "weeks_behind", "weeks_at_level") == [(3, 2, 3)]


def test_baseline_keeps_value_equal_to_outbreak_threshold(bronze):
    at_threshold = make_series(202601, casos=[0] * 9 + [2**31 - 1])
    with_outliers = make_series(202601, code=3100203, casos=[1] * 30 + [10, 1000, 1000])
    baselines_df = outbreaks.compute_baselines(bronze(at_threshold, with_outliers))
    expected = [(10, 0, 0, pytest.approx(2**31 - 1)), (33, 3, 2, 1.0)]
    assert (
        rows_of(baselines_df, "n_weeks", "n_outbreak_weeks", "n_rounds", "upper_limit")
        == expected
    )


def test_cusum_accumulates_excess_and_resets_after_alarm(bronze):
    alarms_df = outbreaks.detect_cusum_alarms(
        bronze(make_series(202601, casos=[0] * 7 + [11, 2, 11, 2]))
    )
    actual = rows_of(alarms_df, "data_ini_se", "baseline", "excess_sum")
    assert actual == [(get_week_start(202609), 0, 11), (get_week_start(202611), 0, 11)]


def test_fill_gaps_imputes_temperature_and_population_but_not_cases(bronze):
    bronze_df = bronze(
        make_series(
            202601, tempmed=[20.0, float("nan")], pop=[500.0, 0.0], casos=[1, 2]
        ),
        make_series(202604, tempmed=[26.0, None], pop=[600.0, None], casos=[4, 5]),
    )
    filled_rows = rows_of(
        gaps.fill_gaps(bronze_df),
        "data_ini_se",
        "casos",
        "pop",
        "tempmed",
        "temp_filled",
    )
    assert [row[1:] for row in filled_rows] == [
        (1, 500.0, 20.0, False),
        (2, 500.0, 22.0, True),
        (None, 500.0, 24.0, True),
        (4, 600.0, 26.0, False),
        (5, 600.0, None, False),
    ]


def test_refetch_plan_merges_missing_and_provisional_weeks_and_splits_by_year(bronze):
    def make_published_week(se, lag_weeks):
        return make_series(
            se, versao_modelo=[get_week_start(se) + timedelta(weeks=lag_weeks)]
        )

    too_recent_to_refetch = [make_published_week(se, 1) for se in range(202604, 202609)]
    older_weeks = [
        make_published_week(202552, 4),
        make_published_week(202602, 5),
        make_published_week(202603, 1),
    ]
    bronze_df = bronze(*older_weeks, *too_recent_to_refetch)
    plan_df = gaps.build_refetch_plan(bronze_df, get_week_start(202608)).drop(
        "cod_municipio", "disease"
    )
    assert rows_of(plan_df) == [
        (2025, 52, 53, 1, 1),
        (2026, 1, 1, 1, 0),
        (2026, 3, 3, 0, 1),
    ]


def test_endemic_channel_interpolates_quartiles(bronze):
    cases_by_year = {2021: 999, 2022: 0, 2023: 10, 2024: 20, 2025: 50, 2026: 27}
    bronze_df = bronze(
        *[
            make_series(year * 100 + 5, casos=[cases])
            for year, cases in cases_by_year.items()
        ]
    )
    channel_df = trends.compute_endemic_channel(bronze_df, Period(2026, 23))
    assert rows_of(channel_df, "n_years", "q1", "q2", "q3", "zone") == [
        (4, 7.5, 15.0, 27.5, "alert")
    ]


def test_weather_correlation_detects_lagged_temperature_effect(bronze):
    temperatures = [20 + week * week % 7 for week in range(20)]
    bronze_df = bronze(
        make_series(
            202601,
            tempmed=temperatures,
            umidmed=[70.1] * 20,
            casos=[None] * 3 + temperatures,
        )
    )
    correlation_df = trends.compute_weather_correlation(bronze_df).where(
        "lag_weeks = 3"
    )
    expected = [("tempmed", 17, pytest.approx(1)), ("umidmed", 17, None)]
    assert (
        rows_of(correlation_df, "weather_field", "n_points", "correlation") == expected
    )


def test_neighbour_incidence_uses_other_municipalities_in_region(spark, bronze):
    municipalities = [
        ("A", 1, 1),
        ("A", 10, 3),
        ("A", 30, 4),
        ("B", 5, 4),
        (None, 9, 4),
    ]
    sheet_rows, week_rows = [], []
    for code, (region, cases, level) in enumerate(municipalities, 3100001):
        sheet_rows.append(
            {"row_no": code, "codigo_completo": str(code), "regiao": region}
        )
        week_rows.append(make_week_row(code, 202601, casos=cases, nivel=level, pop=1e5))
    sheet_df = make_df(spark, schema.MUNICIPALITY_SHEET, sheet_rows)
    incidence_df = incidence.compute_neighbour_incidence(bronze(week_rows), sheet_df)
    assert rows_of(
        incidence_df, "cod_municipio", "neighbours_on_alert", "neighbour_incidence"
    ) == [
        ("3100001", 2, 20.0),
        ("3100002", 1, 15.5),
        ("3100003", 1, 5.5),
        ("3100004", 0, None),
    ]
