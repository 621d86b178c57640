"""Tests for streaming recovery after a failure between commits or a redelivered batch."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from arbolake import schema
from arbolake.plans.maintenance import MAX_FOLDERS_SETTING
from arbolake.sources.table import Table
from arbolake.streaming import lines, responses, rows
from arbolake.streaming.deliveries import run_available_now, read_inbox
from tests.support import (
    HEADER,
    NOW,
    make_df,
    raw_lines,
    make_response,
    rows_of,
    session_settings,
    make_week_line,
    make_week_row,
)

MUNICIPALITY_CODE = "3100104"
EARLY, LATE = date(2026, 2, 1), date(2026, 3, 1)


@pytest.fixture
def deliver(spark, lake, tmp_path, monkeypatch):
    """Return a function that appends a batch to the inbox and runs a streaming job.

    If `crash_after` is set, the job fails right after committing that table and is restarted.
    """
    inbox_path = str(tmp_path / "inbox")
    original_commit = Table.commit

    def run_batch(job, input_schema, batch, crash_after=None):
        make_df(spark, input_schema, batch).write.mode("append").parquet(inbox_path)
        if crash_after:

            def commit_and_crash(table, *args):
                original_commit(table, *args)
                if table.root == crash_after.root:
                    raise RuntimeError("made-up crash")

            with monkeypatch.context() as patch:
                patch.setattr(Table, "commit", commit_and_crash)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    run_available_now(
                        job(lake, read_inbox(spark, inbox_path, input_schema))
                    )
        run_available_now(job(lake, read_inbox(spark, inbox_path, input_schema)))

    return run_batch


def test_stale_line_does_not_overwrite_newer_version(lake, deliver):
    def make_batch(first_id, *texts):
        return [
            (n, "dengue", MUNICIPALITY_CODE, 2026, text)
            for n, text in enumerate(texts, first_id)
        ]

    newer_line = make_week_line(MUNICIPALITY_CODE, 202601, casos=2, versao_modelo=LATE)
    stale_lines = [
        make_week_line(MUNICIPALITY_CODE, 202601, casos=1, versao_modelo=version)
        for version in (EARLY, None)
    ]
    deliver(
        lines.ingest_lines, schema.RAW_LINES, make_batch(1, HEADER, newer_line, " ")
    )
    late_batch = make_batch(
        4,
        *stale_lines,
        "a made-up bad line",
        make_week_line(MUNICIPALITY_CODE, 202602, casos=3),
    )
    deliver(
        lines.ingest_lines, schema.RAW_LINES, late_batch, crash_after=lake.bronze_rows
    )

    assert rows_of(lake.bronze_rows.read(), "line_id", "casos") == [(2, 2), (7, 3)]
    assert rows_of(lake.raw_quarantine.read(), "line_id") == [(6,)]


def test_header_is_dropped_unless_concatenated_with_data(lake, deliver):
    malformed_lines = [
        HEADER + make_week_line(MUNICIPALITY_CODE, 202601),
        f"{HEADER}2026-01-04",
        "<html>",
    ]
    texts = [HEADER, HEADER.upper(), "data_ini_se,semana,2a_dose", *malformed_lines]
    deliver(
        lines.ingest_lines,
        schema.RAW_LINES,
        raw_lines({("dengue", MUNICIPALITY_CODE, 2026): texts}),
    )
    assert rows_of(lake.raw_quarantine.read(), "line") == sorted(zip(malformed_lines))


def test_folder_count_stays_within_limit_across_batches(spark, lake, deliver):
    with session_settings(spark, {MAX_FOLDERS_SETTING: "2"}):
        for week in range(10, 14):
            numbered_lines = enumerate(
                [
                    make_week_line(MUNICIPALITY_CODE, 202600 + week),
                    "a made-up bad line",
                ],
                2 * week,
            )
            batch = [
                (line_id, "dengue", MUNICIPALITY_CODE, 2026, text)
                for line_id, text in numbered_lines
            ]
            deliver(lines.ingest_lines, schema.RAW_LINES, batch)
    for table in (lake.bronze_rows, lake.raw_quarantine):
        assert len(table.current().folders) <= 2 and table.read().count() == 4


def test_checkpoints_never_move_backward(lake, deliver):
    yesterday = NOW - timedelta(days=1)
    job = responses.track_checkpoints
    input_schema = schema.API_RESPONSES
    deliver(job, input_schema, [make_response(1, MUNICIPALITY_CODE, 2026, 1, 23)])
    late_batch = [
        make_response(2, MUNICIPALITY_CODE, 2025, 1, 53),
        make_response(3, MUNICIPALITY_CODE, 2026, 23, 23, at=yesterday),
        make_response(4, MUNICIPALITY_CODE, 2026, 24, 24, status=500),
    ]
    deliver(job, input_schema, late_batch, crash_after=lake.checkpoints)
    assert rows_of(lake.checkpoints.read()) == [
        (MUNICIPALITY_CODE, "dengue", 2026, 23, yesterday)
    ]


def test_responses_are_deduplicated_within_and_across_batches(lake, deliver):
    job = responses.watch_failures
    input_schema = schema.API_RESPONSES
    statuses = enumerate([200, 503, None])
    success, server_error, no_response = [
        make_response(n, MUNICIPALITY_CODE, 2026, 1, 2, status=status)
        for n, status in statuses
    ]
    deliver(job, input_schema, [success, success])
    deliver(
        job, input_schema, [success, server_error], crash_after=lake.failure_windows
    )
    assert set(rows_of(lake.failure_windows.read(), "n_requests", "outage")) == {
        (2, False)
    }
    deliver(job, input_schema, [server_error, no_response])
    window_starts = [NOW - timedelta(minutes=minutes) for minutes in (20, 10, 0)]
    assert rows_of(lake.failure_windows.read()) == [
        (start, 3, 2, 2, True) for start in window_starts
    ]


@pytest.mark.parametrize("table", ["weekly_totals", "counted_rows"])
def test_revision_retracts_previous_counts_even_when_week_changes(lake, deliver, table):
    job = rows.total_weeks
    input_schema = schema.STAGED_ROWS
    week1_row = make_week_row(
        MUNICIPALITY_CODE, 202601, stage_id=1, casos=5, nivel=3, versao_modelo=EARLY
    )
    week2_row = make_week_row(
        MUNICIPALITY_CODE, 202602, stage_id=2, casos=1, nivel=1, versao_modelo=LATE
    )
    deliver(job, input_schema, [week1_row, week2_row])
    assert rows_of(lake.weekly_totals.read(), "se", "casos") == [
        (202601, 5),
        (202602, 1),
    ]

    revised_row = week1_row | {
        "stage_id": 3,
        "se": 202602,
        "casos": 7,
        "versao_modelo": LATE,
    }
    stale_row = week2_row | {"stage_id": 4, "casos": 100, "versao_modelo": EARLY}
    deliver(
        job, input_schema, [revised_row, stale_row], crash_after=getattr(lake, table)
    )
    assert rows_of(lake.weekly_totals.read()) == [("dengue", 202602, 2, 8, 1)]


@pytest.mark.parametrize("table", ["alert_notices", "alert_levels"])
def test_escalation_notices_are_emitted_exactly_once(spark, lake, deliver, table):
    municipalities_df = make_df(
        spark, "cod_municipio string, municipio string", [(MUNICIPALITY_CODE, "Alta")]
    )

    def job(lake, stream_df):
        return rows.notify_escalations(lake, stream_df, municipalities_df)

    def make_level_rows(*readings):
        return [
            make_week_row(MUNICIPALITY_CODE, se, stage_id=n, nivel=nivel)
            for n, se, nivel in readings
        ]

    deliver(job, schema.STAGED_ROWS, make_level_rows((1, 202602, 1)))
    second_batch = make_level_rows((2, 202601, 4), (3, 202603, 3), (4, 202603, 2))
    deliver(job, schema.STAGED_ROWS, second_batch, crash_after=getattr(lake, table))
    deliver(job, schema.STAGED_ROWS, make_level_rows((5, 202604, 4)))
    notices = rows_of(
        lake.alert_notices.read(), "stage_id", "municipio", "previous_nivel", "nivel"
    )
    assert notices == [(3, "Alta", 1, 3), (5, "Alta", 2, 4)]
