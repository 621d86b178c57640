"""CLI tests covering the data lake lifecycle. Municipalities and API responses are synthetic."""

import re
from pathlib import Path

import pytest

from arbolake import schema
from arbolake.cli import main
from arbolake.commands import QUERIES
from arbolake.functions.periods import utc_now
from arbolake.sources.snapshot import RUN_TIME_SETTING, RUN_TIME_VARIABLE, Snapshot
from tests.support import (
    HEADER,
    make_df,
    make_response,
    rows_of,
    session_settings,
    make_week_line,
    make_week_row,
)

MUNICIPALITY_CODE = "3100104"
RUN_TIME = "2026-06-10T09:00-03:00"
SHEET = (
    "\n" * 6
    + f"UF,Nome_UF,Código Município Completo,Nome_Município\n31,Serra,{MUNICIPALITY_CODE},Alta\n"
)


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(*args):
        main([*map(str, args), "--lake", lake.root, "--run-time", RUN_TIME], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def sheet(tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(SHEET, encoding="utf-8")
    return path


@pytest.fixture
def service(spark, tmp_path):
    """Provide a factory that records one response for the given weeks and returns its CLI args."""

    def make_service_args(name, year, start_week, end_week, *weeks):
        response = make_response(
            1,
            MUNICIPALITY_CODE,
            year,
            start_week,
            end_week,
            *[make_week_line(MUNICIPALITY_CODE, se) for se in weeks],
        )
        make_df(spark, schema.API_RESPONSES, [response]).write.parquet(
            str(tmp_path / name)
        )
        return "--responses", tmp_path / name

    return make_service_args


def test_commands_build_complete_history_from_empty_lake(
    spark, lake, run, sheet, service
):
    def read_bronze_weeks():
        lake.create_views()
        return [se for (se,) in rows_of(spark.sql("SELECT se FROM bronze_rows"))]

    run("refresh", "--sheet", sheet, *service("weekly", 2026, 1, 23, 202621, 202623))
    assert read_bronze_weeks() == [202621, 202623]

    run("refetch", *service("gap", 2026, 22, 22, 202622))
    assert read_bronze_weeks() == [202621, 202622, 202623]
    assert "nothing to ingest" in run("ingest", "--files", "unmerged")

    run("retry", *service("retried", 2025, 1, 53, 202510))
    assert "inserted 1 rows" in run("backfill")
    assert read_bronze_weeks() == [202510, 202621, 202622, 202623]
    assert "removed 0 rows" in run("repair")
    assert run("consolidate") == run("expire") == ""


def test_fetch_and_land_do_not_write_checkpoints(lake, run, sheet, service):
    run("load-municipalities", "--sheet", sheet)
    run("fetch", "--diseases", "dengue", *service("weekly", 2026, 1, 23, 202623))
    assert "landed 1 rows" in run("land")
    assert lake.api_responses.read().count() == 5
    assert not lake.checkpoints.exists()


def test_collect_filters_by_state_and_checkpoints_can_be_restored(
    lake, run, sheet, service
):
    run("load-municipalities", "--sheet", sheet)
    service_args = service("weekly", 2026, 1, 23, 202623)
    run("collect", "--state", 33, *service_args)
    assert lake.checkpoints.read().isEmpty()
    run("collect", "--all-states", *service_args)
    assert lake.checkpoints.read().count() == 1
    assert "delete" in run("restore-checkpoints", "--to", "2026-06-09")
    assert lake.checkpoints.read().isEmpty()


def test_imported_files_can_be_compacted(lake, run, tmp_path):
    disease_dir = tmp_path / "raw" / "zika"
    disease_dir.mkdir(parents=True)
    (disease_dir / f"{MUNICIPALITY_CODE}-2026.csv").write_text(
        "\n".join([HEADER, *[make_week_line(MUNICIPALITY_CODE, 202601)] * 2])
    )
    assert "imported 3 lines" in run("import-raw", "--folder", disease_dir.parent)
    assert "true" not in run("dry-run")
    run("compact")
    assert rows_of(lake.compacted_rows.read(), "disease", "se") == [("zika", 202601)]


def test_refresh_publishes_views_and_supports_read_only_queries(
    spark, lake, run, sheet, service, lasting_catalog
):
    run(
        "refresh",
        "--sheet",
        sheet,
        "--database",
        "weekly",
        *service("new", 2026, 1, 23, 202621),
    )
    assert rows_of(spark.table("weekly.bronze_dengue"), "se") == [(202621,)]
    assert "Alta" in run("query", "clean_weekly_table")
    assert f"dengue/{MUNICIPALITY_CODE}-2026.csv|true" in run("query", "due_files")
    assert "202621" in run("query", "bronze_ingest")
    assert lake.bronze_rows.current().number == 1 and not lake.clean_weeks.exists()


def test_raw_folder_ingest_uses_checkpoints_imported_from_catalog(
    spark, lake, run, tmp_path
):
    checkpoints_df = make_df(
        spark, schema.CHECKPOINTS, [(MUNICIPALITY_CODE, "zika", 2026, 23)]
    )
    checkpoints_df.write.saveAsTable("earlier_checkpoints")
    location_args = "--location", "checkpoints", tmp_path / "elsewhere"
    run("import-table", "earlier_checkpoints", "--into", "checkpoints", *location_args)
    (tmp_path / "zika").mkdir()
    (tmp_path / "zika" / f"{MUNICIPALITY_CODE}-2026.csv").write_text(
        f"{HEADER}\n{make_week_line(MUNICIPALITY_CODE, 202601)}"
    )
    assert "merged 1 rows" in run("ingest", "--raw-folder", tmp_path, *location_args)
    assert list(lake.tables()) == ["bronze_rows"]


def test_query_run_time_defaults_to_now_unless_overridden(spark, tmp_path, monkeypatch):
    with session_settings(spark, {RUN_TIME_SETTING: ""}):
        monkeypatch.setenv(RUN_TIME_VARIABLE, "2001-02-03")
        assert Snapshot(spark, str(tmp_path)).run.time.year == 2001
        monkeypatch.delenv(RUN_TIME_VARIABLE)
        assert utc_now() <= Snapshot(spark, str(tmp_path)).run.time <= utc_now()


def test_collect_requires_municipality_dimension(run):
    with pytest.raises(SystemExit, match="load-municipalities"):
        run("collect", "--service-url", "https://extracts.invalid/weekly")


def test_stream_looks_up_names_in_municipality_dimension(
    spark, lake, run, sheet, tmp_path
):
    assert "loaded 1 municipalities" in run("load-municipalities", "--sheet", sheet)
    escalating_rows = [
        make_week_row(MUNICIPALITY_CODE, 202600 + level, stage_id=level, nivel=level)
        for level in (2, 3)
    ]
    make_df(spark, schema.STAGED_ROWS, escalating_rows).write.parquet(
        str(tmp_path / "inbox")
    )
    run("stream", "escalations", "--inbox", tmp_path / "inbox")
    assert rows_of(lake.alert_notices.read(), "municipio", "nivel") == [("Alta", 3)]


def test_query_uses_run_time_option_and_writes_output(spark, sample_snapshot, tmp_path):
    output_path = str(tmp_path / "result")
    args = [
        "--snapshot",
        sample_snapshot,
        "--run-time",
        "2026-07-01",
        "--output",
        output_path,
    ]
    with session_settings(spark, {RUN_TIME_SETTING: "2000-01-01"}):
        main(["query", "request_plan", *args], spark)
    end_weeks_df = (
        spark.read.parquet(output_path)
        .where("ey_end = '2026'")
        .select("ew_end")
        .distinct()
    )
    assert rows_of(end_weeks_df) == [("26",)]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )
