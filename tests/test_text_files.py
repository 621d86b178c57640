"""Tests for reading CSV files from disk. Municipalities and malformed lines are synthetic."""

from collections import defaultdict

import pytest

from arbolake.operators.dimension import parse_municipalities
from arbolake.operators.lines import number_lines
from arbolake.plans.ingest import ingest_folder
from arbolake.queries import bronze_sql, raw, raw_sql
from arbolake.schema import FIELDS
from arbolake.sources.snapshot import Snapshot
from arbolake.sources.text_files import read_sheet
from tests.support import (
    HEADER,
    RUN,
    assert_matches_sql,
    append_rows,
    rows_of,
    run_sql,
    session_settings,
    make_week_line,
)

SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "500"}


def write_file(folder, disease, code, year, lines, newline="\n"):
    (folder / disease).mkdir(exist_ok=True, parents=True)
    (folder / disease / f"{code}-{year}.csv").write_bytes(newline.join(lines).encode())


@pytest.fixture(scope="module")
def sample_folder(sample_snapshot, tmp_path_factory):
    lines_by_file = defaultdict(list)
    folder = tmp_path_factory.mktemp("raw")
    for _, *file_key, line in run_sql(
        sample_snapshot, "FROM raw_lines ORDER BY line_id"
    )[1]:
        lines_by_file[tuple(file_key)].append(line)
    for file_key, lines in lines_by_file.items():
        write_file(folder, *file_key, lines)
    return str(folder)


def test_folder_scan_matches_parsed_raw_lines_table(
    spark, sample_snapshot, sample_folder
):
    assert_matches_sql(
        raw.raw_scan(spark, sample_folder), sample_snapshot, raw_sql.TYPED_LINES
    )


def test_scan_drops_only_headers_when_file_partitioning_changes(spark, tmp_path):
    for code in range(3100000, 3100040):
        lines = [make_week_line(code, se) for se in range(202601, 202606)]
        write_file(tmp_path, "zika", code, 2026, [HEADER, *lines])
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "4"}):
        scanned_df = raw.raw_scan(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "2"}):
        assert rows_of(scanned_df, "well_formed") == [(True,)] * 200


def test_folder_ingest_matches_table_ingest(spark, sample_snapshot, sample_folder):
    lake = Snapshot(spark, sample_snapshot).new_lake("checkpoints", "bronze_rows")
    ingest_folder(lake, sample_folder, RUN)
    bronze_df = lake.bronze_rows.read().select("disease", *FIELDS)
    assert_matches_sql(bronze_df, sample_snapshot, bronze_sql.BRONZE_AFTER_INGEST)


def test_folder_ingest_skips_missing_files_and_records_lineage(lake, tmp_path):
    folder, code = tmp_path / "raw", "3100104"
    assert ingest_folder(lake, str(folder), RUN).isEmpty() and not lake.tables()

    append_rows(
        lake.checkpoints, [(code, "zika", 2026, 23), (code, "dengue", 2026, 23)]
    )
    lines = [
        " ",
        HEADER,
        make_week_line(code, 202601, casos=1),
        "",
        "cut",
        make_week_line(code, 202601),
    ]
    write_file(folder, "zika", code, 2026, lines)
    write_file(folder, "zika", code, 2025, [HEADER, make_week_line(code, 202501)])
    merged_df = ingest_folder(lake, str(folder), RUN)
    assert rows_of(merged_df, "source_path", "source_line") == [
        (f"zika/{code}-2026.csv", 3)
    ]
    assert rows_of(lake.bronze_rows.read(), "se", "casos") == [(202601, None)]
    assert rows_of(lake.folder_quarantine.read(), "source_line", "line") == [(2, "cut")]


def test_read_sheet_resolves_columns_by_header(spark, tmp_path, huge_data_paths):
    header = "Nome_Município;Notes;UF;Código Município Completo;Nome_UF"
    data_lines = [f'"Vila ""{n}""; Sul";;31;{3100000 + n};Serra' for n in range(200)]
    preamble = ["Register", "", "1;2;31;3199999;5", "", "", ""]
    path = tmp_path / "sheet.csv"
    path.write_text(
        "\n".join([*preamble, header, *data_lines, "", "Footnote"]), encoding="utf-8"
    )
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        municipalities_df = parse_municipalities(read_sheet(spark, str(path), ";"))
        actual = rows_of(
            municipalities_df, "row_no", "cod_uf", "cod_municipio", "municipio"
        )
    assert actual == [(8 + n, 31, 3100000 + n, f'Vila "{n}"; Sul') for n in range(200)]


def test_read_sheet_raises_on_missing_headers(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("UF,Nome_UF\n31,Serra")
    with pytest.raises(ValueError, match="lacks the headings"):
        read_sheet(spark, str(tmp_path / "sheet.csv"))
