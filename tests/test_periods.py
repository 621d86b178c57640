from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from arbolake.functions.columns import epidemiological_week
from arbolake.functions.periods import Period, latest_sunday, season_start
from tests.support import make_df, rows_of


@pytest.mark.parametrize(
    ("day", "by_calendar_year", "last_complete"),
    [
        (date(2026, 6, 10), (2026, 23), (2026, 23)),
        (date(2025, 12, 30), (2025, 0), (2025, 52)),
        (date(2026, 1, 1), (2026, 0), (2025, 52)),
        (date(2027, 1, 1), (2027, 52), (2026, 52)),
        (date(2027, 1, 6), (2027, 0), (2026, 53)),
        (date(2027, 1, 13), (2027, 1), (2027, 1)),
    ],
)
def test_week_rules(day, by_calendar_year, last_complete):
    assert Period.by_calendar_year(day) == Period(*by_calendar_year)
    assert Period.last_complete(day) == Period(*last_complete)


def test_week_rules_differ_only_at_year_boundary():
    for offset in range(28 * 366):
        day = date(2020, 1, 1) + timedelta(days=offset)
        if (1, 12) <= (day.month, day.day) <= (12, 28):
            assert Period.by_calendar_year(day) == Period.last_complete(day)


def test_history_spans_five_years():
    assert Period(2026, 23).first_year == 2022


def test_week_starts_on_sunday():
    assert (
        latest_sunday(date(2026, 6, 7))
        == latest_sunday(date(2026, 6, 13))
        == date(2026, 6, 7)
    )


def test_epidemiological_weeks_are_numbered_from_season_start(spark):
    weeks = [
        (sunday, year, week)
        for year in range(2019, 2033)
        for week in range(1, 54)
        if (sunday := season_start(year) + timedelta(weeks=week - 1))
        < season_start(year + 1)
    ]
    sundays_df = make_df(spark, "sunday date", [week[:1] for week in weeks])
    assert rows_of(sundays_df, "sunday", *epidemiological_week(col("sunday"))) == weeks
    assert (date(2025, 12, 28), 2025, 53) in weeks
