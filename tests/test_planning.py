from datetime import date

import pytest

from arbolake import schema
from arbolake.functions.periods import Period
from arbolake.operators import due, planning
from arbolake.operators.responses import plan_retries
from tests.support import NOW, make_df, make_response, rows_of

BACKFILL_RANGES = [
    (2022, 1, 53),
    (2023, 1, 53),
    (2024, 1, 53),
    (2025, 1, 53),
    (2026, 1, 23),
]

# Expected requests as (year, first week, last week), keyed by run date and then by checkpoint.
EXPECTED_PLANS = {
    date(2026, 6, 10): {
        None: BACKFILL_RANGES,
        (None, None): BACKFILL_RANGES,
        (2026, None): BACKFILL_RANGES,
        (2019, 10): BACKFILL_RANGES,
        (2026, 20): [(2026, 21, 23)],
        (2026, 23): [],
        (2026, 40): [],
        (2025, 10): [(2025, 11, 53), (2026, 1, 23)],
        (2025, 30): [(2025, 1, 53), (2026, 1, 23)],
        (2025, 53): [(2025, 1, 53), (2026, 1, 23)],
        (2027, 1): [],
    },
    date(2025, 12, 30): {(2025, 51): []},
    date(2026, 1, 1): {(2025, 53): [(2025, 1, 53), (2026, 1, 0)]},
    date(2027, 1, 1): {(2026, 52): [(2026, 1, 53), (2027, 1, 52)], (2027, 52): []},
}


def make_pairs_and_checkpoints(spark, watermarks):
    """Build dengue pairs and checkpoints, using each stringified watermark as a municipality code."""
    codes_df = make_df(
        spark, "cod_municipio string", [(str(watermark),) for watermark in watermarks]
    )
    checkpoint_rows = [
        (str(watermark), "dengue", *watermark, NOW)
        for watermark in watermarks
        if watermark
    ]
    return planning.explode_diseases(codes_df, ["dengue"]), make_df(
        spark, schema.CHECKPOINTS, checkpoint_rows
    )


@pytest.mark.parametrize("day", EXPECTED_PLANS, ids=str)
def test_requests_are_planned_from_checkpoint(spark, day):
    pairs_df, checkpoints_df = make_pairs_and_checkpoints(spark, EXPECTED_PLANS[day])
    requests_df = planning.plan_requests(
        pairs_df, checkpoints_df, Period.by_calendar_year(day)
    )
    expected = [
        (str(watermark), *request)
        for watermark, plan in EXPECTED_PLANS[day].items()
        for request in plan
    ]
    assert rows_of(requests_df.drop("disease")) == sorted(expected)


def test_missing_weeks_exclude_week_zero_and_future_weeks(spark):
    pairs_df, checkpoints_df = make_pairs_and_checkpoints(
        spark, [(2025, 50), (2025, 52), (2026, 1)]
    )
    requests_df = planning.plan_missing_weeks(
        pairs_df, checkpoints_df, [date(2026, 1, 1)]
    )
    assert rows_of(requests_df.drop("run_date", "disease")) == [
        ("(2025, 50)", 2025, 51, 52)
    ]


def test_pairs_are_deduplicated_and_filtered_by_state(spark):
    rows = [(31, "A", 3100104, "a"), (31, "A", 3100104, "b"), (33, "B", 3300100, "c")]
    municipalities_df = make_df(spark, schema.MUNICIPALITIES, rows)
    state_pairs_df = planning.get_state_pairs(
        municipalities_df, 31, ["zika", "dengue", "zika"]
    )
    assert rows_of(state_pairs_df) == [("3100104", "dengue"), ("3100104", "zika")]
    assert planning.get_state_pairs(municipalities_df, None, ["zika"]).count() == 2


def test_retries_cover_only_weeks_without_successful_response(spark):
    responses = [
        make_response(1, 1, 2025, 1, 53, status=503),
        make_response(1, 1, 2025, 1, 53, status=503),
        make_response(2, 1, 2025, 10, 20),
        make_response(3, 1, 2025, 50, 60, status=None),
        make_response(4, 1, 2026, 5, 4, status=500),
    ]
    retries_df = plan_retries(make_df(spark, schema.API_RESPONSES, responses))
    expected = [(2025, 1, 9, 1), (2025, 21, 53, 2)]
    assert rows_of(retries_df, "ano", "ew_start", "ew_end", "n_failures") == expected


@pytest.fixture
def checkpoints_in_week_48(spark):
    checkpoint_rows = [
        ("3100104", "dengue", 2026, 48),
        ("3100203", "dengue", 2026, 10),
        ("3100302", "dengue", 2025, 53),
        ("3100401", "dengue", None, None),
        ("3100500", "zika", 2026, 48),
        ("3100609", "dengue", 2027, 1),
    ]
    return make_df(spark, schema.CHECKPOINTS, checkpoint_rows)


def test_filter_keeps_rows_with_missing_or_due_checkpoint(
    spark, checkpoints_in_week_48
):
    codes = [3100104, 3100203, 3100302, 3100401, 3100500, 3100609, 3999999]
    rows = [
        (0, None, "dengue"),
        *[(code, code * 10**6 + 202601, "dengue") for code in codes],
    ]
    staged_df = make_df(spark, "stage_id bigint, id bigint, disease string", rows)
    due_df = due.filter_due_rows(
        staged_df, "stage_id", checkpoints_in_week_48, Period(2026, 48)
    )
    assert rows_of(due_df, "stage_id", "reason") == [
        (0, "no_checkpoint"),
        (3100104, "current_week"),
        (3100302, "earlier_year"),
        (3100500, "no_checkpoint"),
        (3999999, "no_checkpoint"),
    ]


def test_due_files_match_checkpoint_year(checkpoints_in_week_48):
    files_df = due.due_files(checkpoints_in_week_48, Period(2026, 48), ["dengue"])
    assert rows_of(files_df) == [
        ("3100104", "dengue", 2026),
        ("3100302", "dengue", 2025),
    ]
