"""Tests for three audit queries, using synthetic data and hand-calculated expected results."""

from arbolake.queries import collection, raw
from tests.support import (
    HEADER,
    raw_lines,
    make_response,
    rows_of,
    make_week_line,
    write_snapshot,
)

CODE, OTHER = "3100104", "3100203"


def sheet(*rows):
    return [
        {"row_no": row_no, "uf": state, "codigo_completo": code, "nome_municipio": name}
        for row_no, (state, code, name) in enumerate(rows, 7)
    ]


def test_sheet_audit_reports_each_issue_type(spark, tmp_path):
    sheet_rows = sheet(
        ("UF", "Código", "Nome"),
        ("31", CODE, "Alta"),
        (" 31", f"{CODE} ", "Alta"),
        ("31", CODE, "ALTA"),
        ("--", "123", "Curta"),
        ("31", "n/d", "Perdida"),
        (None, None, None),
        ("A footnote", None, " "),
    )
    snapshot_dir = write_snapshot(tmp_path, municipality_sheet=sheet_rows)
    assert rows_of(collection.sheet_audit(spark, snapshot_dir)) == [
        (9, 3100104, "Alta", "repeated_row"),
        (10, 3100104, "ALTA", "conflicting_row"),
        (11, 123, "Curta", "code_length"),
        (11, 123, "Curta", "unreadable_state"),
        (12, None, "Perdida", "unreadable_code"),
    ]


def test_failed_request_is_marked_skipped_only_if_later_year_succeeds(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        municipality_sheet=sheet(("UF", "Código", "Nome"), ("31", CODE, "Alta")),
        checkpoints=[
            (CODE, "dengue", 2025, 10),
            (CODE, "zika", 2025, 10),
            (CODE, "chikungunya", 2026, 23),
        ],
        api_responses=[
            make_response(1, CODE, 2025, 11, 53, status=503),
            make_response(2, CODE, 2026, 1, 23),
            make_response(3, CODE, 2025, 11, 53, disease="zika"),
        ],
    )
    assert rows_of(collection.collect_failures(spark, snapshot_dir)) == [
        (CODE, "dengue", 2025, 11, 53, 503, True),
        (CODE, "zika", 2026, 1, 23, None, False),
    ]


def test_misfiled_lines_reports_only_well_formed_data_lines(spark, tmp_path):
    lines = [
        HEADER,
        make_week_line(CODE, 202610),
        make_week_line(OTHER, 202610),
        make_week_line(CODE, 202552),
        make_week_line(CODE, 202552, id=None),
        make_week_line(OTHER, 202610, casos="5.0"),
        make_week_line(CODE, 202610, id=None),
    ]
    files = {
        ("zika", CODE, 2026): lines,
        ("zika", CODE, 2025): [make_week_line(OTHER, 202610)],
    }
    snapshot_dir = write_snapshot(tmp_path, raw_lines=raw_lines(files))
    assert rows_of(raw.misfiled_lines(spark, snapshot_dir)) == [
        (3, "zika", CODE, 2026, OTHER, 2026),
        (4, "zika", CODE, 2026, CODE, 2025),
        (5, "zika", CODE, 2026, None, 2025),
    ]
