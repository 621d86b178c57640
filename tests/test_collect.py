"""Tests for the collection jobs. Municipalities, URLs and API responses are synthetic."""

import io
from datetime import date, datetime, timedelta
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from arbolake import schema
from arbolake.functions.periods import Period
from arbolake.operators.responses import plan_retries
from arbolake.plans import drills
from arbolake.plans.checkpoints import restore_checkpoints
from arbolake.plans.collect import collect, download, fetch, retry_failed_requests
from arbolake.plans.refetch import refetch
from arbolake.run import Run
from arbolake.sources.service import HttpService, MirroredService, RecordedService
from tests.support import (
    HEADER,
    NOW,
    corrupt_files,
    append_rows,
    make_df,
    numbered,
    raw_lines,
    make_response,
    rows_of,
    make_week_line,
    make_week_row,
)

MUNICIPALITY_CODE = "3100104"
RUN = Run(NOW, diseases=["dengue"])


@pytest.fixture(scope="module")
def municipalities(spark):
    rows = [
        (31, "Serra", int(MUNICIPALITY_CODE), "Alta"),
        (33, "Costa", 3300100, "Baixa"),
    ]
    return make_df(spark, schema.MUNICIPALITIES, rows)


def make_recorded_service(spark, *responses):
    return RecordedService(make_df(spark, schema.API_RESPONSES, responses))


def make_mirrored_service(spark, status_by_year, *weeks):
    """Build a service from per-year statuses and (year, week, text) lines, in two-line chunks."""
    year_rows = [
        (MUNICIPALITY_CODE, "dengue", *year_status)
        for year_status in status_by_year.items()
    ]
    week_rows = [
        (index, "dengue", MUNICIPALITY_CODE, *week) for index, week in enumerate(weeks)
    ]
    return MirroredService(
        make_df(spark, schema.SERVICE_YEARS, year_rows),
        make_df(spark, schema.SERVICE_WEEKS, week_rows),
        2,
    )


def read_raw_file_lines(lake, year):
    lines_df = lake.raw_lines.read([("dengue", year)])
    return [line for _, line in rows_of(lines_df, "line_id", "line")]


def read_checkpoint(lake):
    [(_, _, *checkpoint)] = rows_of(lake.checkpoints.read())
    return tuple(checkpoint)


def test_initial_collection_continues_after_failed_requests(
    spark, lake, municipalities, caplog
):
    service = make_recorded_service(
        spark,
        make_response(1, MUNICIPALITY_CODE, 2022, 1, 53, "a"),
        make_response(2, MUNICIPALITY_CODE, 2023, 1, 53, "superseded answer"),
        make_response(3, MUNICIPALITY_CODE, 2023, 1, 53, status=503),
        make_response(4, MUNICIPALITY_CODE, 2026, 1, 23, "b", "c"),
    )
    outcomes_df = collect(lake, municipalities, service, RUN)

    expected = [(2022, 200), (2023, 503), (2024, None), (2025, None), (2026, 200)]
    assert rows_of(outcomes_df, "ano", "status") == expected
    assert rows_of(lake.request_log.read()) == rows_of(outcomes_df)
    assert "3 requests did not succeed" in caplog.text
    assert (read_raw_file_lines(lake, 2023), read_raw_file_lines(lake, 2026)) == (
        [],
        [HEADER, "b", "c"],
    )
    assert read_checkpoint(lake) == (2026, 23, NOW)

    same_week_run = Run(NOW + timedelta(days=1), diseases=["dengue"])
    assert collect(lake, municipalities, service, same_week_run).isEmpty()
    assert read_checkpoint(lake) == (2026, 23, NOW)


def test_retry_fetches_failed_periods_before_checkpoint(spark, lake, municipalities):
    collect(
        lake,
        municipalities,
        make_recorded_service(
            spark, make_response(1, MUNICIPALITY_CODE, 2026, 1, 23, "a")
        ),
        RUN,
    )
    recovered_service = make_recorded_service(
        spark, make_response(1, MUNICIPALITY_CODE, 2024, 1, 53, "b")
    )
    download(lake, plan_retries(lake.request_log.read()), recovered_service, NOW)

    assert read_raw_file_lines(lake, 2024) == [HEADER, "b"]
    assert read_checkpoint(lake) == (2026, 23, NOW)
    assert rows_of(plan_retries(lake.request_log.read()), "ano") == [
        (2022,),
        (2023,),
        (2025,),
    ]


def test_chunked_response_is_appended_in_order_and_logged_once(
    spark, lake, municipalities
):
    collect(lake, municipalities, make_recorded_service(spark), RUN)
    weeks = [(2026, week, str(week)) for week in (9, 1, 24, 23, 5, 5)] + [
        (2024, 1, "refused")
    ]
    service = make_mirrored_service(
        spark, {2023: None, 2024: 500, 2025: 200, 2026: 200}, *weeks
    )
    assert rows_of(
        retry_failed_requests(lake, service, NOW), "ano", "status", "data_lines"
    ) == [
        (2022, 404, None),
        (2023, None, None),
        (2024, 500, None),
        (2025, 200, 0),
        (2026, 200, 5),
    ]
    assert read_raw_file_lines(lake, 2026) == [HEADER, "9", "1", "23", "5", "5"]
    assert rows_of(plan_retries(lake.request_log.read()), "ano") == [
        (2022,),
        (2023,),
        (2024,),
    ]
    assert lake.checkpoints.read().isEmpty()


def test_refetch_upserts_only_refetched_lines_and_ignores_stale_versions(spark, lake):
    old_version = date(2026, 3, 20)
    new_version = date(2026, 6, 1)
    existing_rows = [
        make_week_row(MUNICIPALITY_CODE, se, casos=0, versao_modelo=old_version)
        for se in (202610, 202611)
    ]
    append_rows(lake.bronze_rows, numbered("row_id", existing_rows))
    append_rows(
        lake.raw_lines,
        raw_lines(
            {
                ("dengue", MUNICIPALITY_CODE, 2025): [
                    HEADER,
                    make_week_line(MUNICIPALITY_CODE, 202613),
                ]
            }
        ),
    )
    response_lines = [
        (
            2026,
            10,
            make_week_line(
                MUNICIPALITY_CODE, 202610, casos=7, versao_modelo=new_version
            ),
        ),
        (
            2026,
            11,
            make_week_line(MUNICIPALITY_CODE, 202611, casos=8, versao_modelo=None),
        ),
        (2026, 12, make_week_line(MUNICIPALITY_CODE, 202612, casos=9)),
        (2026, 13, "cut"),
    ]
    refetch(lake, make_mirrored_service(spark, {2026: 200}, *response_lines), NOW)
    actual = rows_of(lake.bronze_rows.read(), "se", "casos")
    assert actual == [(202610, 7), (202611, 0), (202612, 9)]
    assert rows_of(lake.raw_quarantine.read(), "line") == [("cut",)]
    assert not lake.checkpoints.exists()


def test_append_does_not_read_existing_lines(spark, lake, municipalities):
    responses = make_response(1, MUNICIPALITY_CODE, 2026, 1, 22, "a"), make_response(
        2, MUNICIPALITY_CODE, 2026, 23, 23, "b"
    )
    service = make_recorded_service(spark, *responses)
    collect(
        lake,
        municipalities,
        service,
        Run(NOW - timedelta(weeks=1), diseases=["dengue"]),
    )
    corrupt_files(lake.raw_lines)
    collect(lake, municipalities, service, RUN)
    assert rows_of(lake.raw_files.read(), "ano", "n_lines") == [(2026, 3)]


def test_rerun_after_crash_before_checkpoint_duplicates_lines_but_not_header(
    spark, lake, municipalities
):
    append_rows(lake.checkpoints, [(MUNICIPALITY_CODE, "dengue", 2026, 20, None)])
    append_rows(
        lake.raw_lines, raw_lines({("dengue", MUNICIPALITY_CODE, 2026): ["  "]})
    )
    service = make_recorded_service(
        spark, make_response(1, MUNICIPALITY_CODE, 2026, 21, 23, "a", "b")
    )

    def run_collect(target_lake):
        collect(target_lake, municipalities, service, RUN)

    assert drills.crash_before_commit(lake, "checkpoints", run_collect)
    assert (read_raw_file_lines(lake, 2026), read_checkpoint(lake)) == (
        ["  ", HEADER, "a", "b"],
        (2026, 20, None),
    )
    run_collect(lake)
    assert read_raw_file_lines(lake, 2026) == ["  ", HEADER, "a", "b", "a", "b"]
    assert read_checkpoint(lake) == (2026, 23, NOW)


def test_checkpoint_does_not_advance_before_lines_are_committed(
    spark, lake, municipalities
):
    service = make_recorded_service(
        spark, make_response(1, MUNICIPALITY_CODE, 2026, 1, 23, "a")
    )
    assert drills.crash_before_commit(
        lake,
        "raw_lines",
        lambda target_lake: collect(target_lake, municipalities, service, RUN),
    )
    assert lake.checkpoints.exists()
    assert lake.checkpoints.read().isEmpty() and lake.raw_lines.read().isEmpty()


@pytest.mark.parametrize(
    ("week_rule", "expected"),
    [
        (Period.last_complete, [(2026, 52, 52)]),
        (Period.by_calendar_year, [(2026, 52, 53), (2027, 1, 52)]),
    ],
    ids=["last_complete", "by_calendar_year"],
)
def test_week_rule_determines_requested_weeks_on_new_years_day(
    spark, lake, municipalities, week_rule, expected
):
    append_rows(lake.checkpoints, [(MUNICIPALITY_CODE, "dengue", 2026, 51, None)])
    run = Run(datetime(2027, 1, 1), diseases=["dengue"], week_rule=week_rule)
    responses_df = fetch(lake, municipalities, make_recorded_service(spark), run)
    assert rows_of(responses_df, "ano", "ew_start", "ew_end") == expected


def test_weekly_runs_keep_240_hours_of_checkpoint_history(spark, lake, municipalities):
    append_rows(
        lake.checkpoints,
        [(MUNICIPALITY_CODE, "dengue", 2026, 19, None)],
        NOW - timedelta(weeks=4),
    )
    service = make_recorded_service(
        spark,
        *[
            make_response(w, MUNICIPALITY_CODE, 2026, w, w, str(w))
            for w in range(20, 24)
        ],
    )
    for weeks_ago in (3, 2, 1, 0):
        run = Run(NOW - timedelta(weeks=weeks_ago), diseases=["dengue"])
        collect(lake, municipalities, service, run)

    assert read_raw_file_lines(lake, 2026) == [HEADER, "20", "21", "22", "23"]
    assert rows_of(lake.checkpoint_history.read(), "semana_ultima_coleta") == [
        (21,),
        (22,),
        (23,),
    ]
    with pytest.raises(LookupError):
        lake.checkpoints.read_as_of(NOW - timedelta(weeks=3))
    with pytest.raises(ValueError):
        restore_checkpoints(lake, NOW - timedelta(hours=241), NOW)
    restore_checkpoints(lake, NOW - timedelta(hours=240), NOW)
    assert read_checkpoint(lake) == (2026, 21, NOW - timedelta(weeks=2))


def test_imported_checkpoints_can_be_restored_after_first_run(
    spark, lake, municipalities
):
    imported_checkpoint = (2026, 22, NOW - timedelta(weeks=30))
    append_rows(lake.checkpoints, [(MUNICIPALITY_CODE, "dengue", *imported_checkpoint)])
    collect(
        lake,
        municipalities,
        make_recorded_service(
            spark, make_response(1, MUNICIPALITY_CODE, 2026, 23, 23, "a")
        ),
        RUN,
    )
    rollback_df = restore_checkpoints(lake, NOW - timedelta(hours=1), NOW)
    assert (rows_of(rollback_df, "action"), read_checkpoint(lake)) == (
        [("revert",)],
        imported_checkpoint,
    )


def test_checkpoint_with_null_timestamp_can_be_restored_after_collect(
    spark, lake, municipalities
):
    append_rows(lake.checkpoints, [(MUNICIPALITY_CODE, "dengue", 2026, 22, None)])
    service = make_recorded_service(
        spark, make_response(1, MUNICIPALITY_CODE, 2026, 23, 23, "a")
    )
    collect(lake, municipalities, service, RUN)
    rollback_df = restore_checkpoints(lake, NOW - timedelta(hours=1), NOW)
    assert (rows_of(rollback_df, "action"), read_checkpoint(lake)[:2]) == (
        [("revert",)],
        (2026, 22),
    )

    manual_checkpoint_df = make_df(
        spark, schema.CHECKPOINTS, [(MUNICIPALITY_CODE, "dengue", 2026, 5, None)]
    )
    lake.checkpoints.overwrite(manual_checkpoint_df, NOW + timedelta(hours=2))
    second_run_time = NOW + timedelta(hours=4)
    collect(lake, municipalities, service, Run(second_run_time, diseases=["dengue"]))
    for hours, expected_week in [(3, 5), (1, 23)]:
        restore_checkpoints(lake, NOW + timedelta(hours=hours), second_run_time)
        assert read_checkpoint(lake)[1] == expected_week


def answer_without_network(address, timeout):
    """Stub `urlopen`: raise a 404 for 2022, time out for 2023 and echo the URL otherwise."""
    year = dict(parse_qsl(urlsplit(address).query))["ey_start"]
    if year == "2022":
        raise HTTPError(address, 404, "Not Found", {}, io.BytesIO(b"no data"))
    if year == "2023":
        raise URLError("timed out")
    return addinfourl(io.BytesIO(f"ação {address}".encode()), {}, address, 200)


def test_http_fetch_is_rate_limited_and_logs_every_response(lake, municipalities):
    url = "https://extracts.invalid/weekly"
    pause = timedelta(milliseconds=100)
    service = HttpService(
        url, 1, pause.total_seconds(), open_url=answer_without_network
    )
    responses = rows_of(
        fetch(lake, municipalities, service, RUN), "fetched_at", "status", "body"
    )

    query = "geocode=3100104&disease=dengue&format=csv&ew_start=1&ew_end=23"
    assert [status for _, status, _ in responses] == [404, None, 200, 200, 200]
    assert responses[0][2] == "no data"
    assert responses[-1][2] == f"ação {url}?{query}&ey_start=2026&ey_end=2026"
    assert all(
        current[0] - previous[0] >= pause
        for previous, current in zip(responses, responses[1:])
    )
    assert (HttpService(url).connections, HttpService(url).pause_seconds) == (1, 2)

    fetch(lake, municipalities, service, RUN)
    assert lake.api_responses.read().select("response_id").distinct().count() == 10
