"""Tests for repairing malformed CSV text. All inputs are synthetic."""

from arbolake.operators.repair import realign_columns, split_concatenated_lines
from arbolake.schema import FIELDS
from tests.support import HEADER, make_df, rows_of, make_week_line

CSV_LINES = [
    make_week_line(3100104, 202600 + week, casos=week, notif_accum_year=week)
    for week in (1, 2, 3)
]


def test_line_is_split_only_if_every_row_boundary_has_iso_date(spark):
    day_first_line = CSV_LINES[2].replace("2026-01-18", "18/01/2026")
    lines = [
        "".join(CSV_LINES),
        CSV_LINES[0],
        CSV_LINES[0] + CSV_LINES[1] + day_first_line,
        "".join(CSV_LINES) + ",",
    ]
    split_df = split_concatenated_lines(
        make_df(spark, "line_id bigint, line string", enumerate(lines))
    )
    assert rows_of(split_df) == [
        (0, position, row) for position, row in enumerate(CSV_LINES, 1)
    ]


def test_columns_are_realigned_if_header_contains_all_fields(spark):
    def reorder_fields(line, extra_field):
        return ",".join([extra_field, *reversed(line.split(","))])

    reordered = [
        reorder_fields(HEADER.upper(), "note"),
        reorder_fields(CSV_LINES[0], "x"),
        CSV_LINES[1],
    ]
    renamed = [HEADER.replace(FIELDS[5], "cases"), CSV_LINES[0]]
    bodies = enumerate(
        "\n".join(lines) for lines in (reordered, renamed, [HEADER, CSV_LINES[0]], [])
    )
    assert rows_of(
        realign_columns(make_df(spark, "response_id bigint, body string", bodies))
    ) == [(0, 1, CSV_LINES[0])]
