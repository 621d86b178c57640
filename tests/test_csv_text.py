"""Compare CSV parsing with a pure Python reference implementation. Malformed input is synthetic."""

import itertools
import re
from datetime import date

import numpy as np
import pytest

from arbolake.functions import csv_text
from arbolake.schema import FIELD_TYPES, FIELDS
from tests.hostile import EDGE_CASE_LINES, EDGE_CASE_TEXTS
from tests.support import make_csv_line, make_df, make_week_line

INTEGER_BITS = {"int": 31, "bigint": 63}
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_value_reference(text, dtype):
    if dtype in INTEGER_BITS and re.fullmatch("[+-]?[0-9]+", text):
        return (
            int(text)
            if -(2 ** INTEGER_BITS[dtype]) <= int(text) < 2 ** INTEGER_BITS[dtype]
            else None
        )
    if dtype == "float" and re.fullmatch(DECIMAL_PATTERN, text):
        in_range = abs(float(text)) <= float(np.finfo("float32").max)
        return float(np.float32(text)) if in_range else None
    if dtype == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None
    return None


def parse_line_reference(line):
    raw_values = dict(zip(FIELDS, line.split(",")))
    values = {
        name: parse_value_reference(raw_values.get(name, ""), dtype)
        for name, dtype in FIELD_TYPES.items()
    }
    invalid_field = next(
        (name for name in raw_values if raw_values[name] and values[name] is None), None
    )
    return values, invalid_field, line.count(",") == 29 and not invalid_field


@pytest.fixture(scope="module")
def lines(spark):
    field_names = ["data_ini_se", "se", "casos_est", "id", "notif_accum_year"]
    raw_values = [
        *EDGE_CASE_TEXTS,
        "9223372036854775807",
        "0" * 40 + "1",
        "1" * 45,
        "1e-60",
        "\\",
        "\0",
    ]
    raw_values += [
        "".join(chars) for n in (2, 3) for chars in itertools.product("1-+.e", repeat=n)
    ]
    date_strings = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (1900, 2000, 2025)
        for month in range(14)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ]
    valid_line = make_week_line(3100104, 202601, casos=5, pop=1234.5)
    csv_lines = [
        *[make_csv_line(**{name: text}) for name in field_names for text in raw_values],
        *[make_csv_line(versao_modelo=date_string) for date_string in date_strings],
        *[
            valid_line,
            valid_line + ",",
            valid_line[:-1],
            valid_line * 2,
            valid_line * 5000,
            *EDGE_CASE_LINES,
        ],
    ]
    return make_df(spark, "line string", [(line,) for line in csv_lines])


def test_parses_all_fields_by_position(lines):
    parsed_df = lines.select(
        "line", csv_text.parse_fields(), csv_text.parse_and_validate_fields()
    )
    for line, fields, validated_fields in parsed_df.collect():
        values, _, well_formed = parse_line_reference(line)
        assert fields.asDict() == values, line
        assert validated_fields.asDict() == values | {"well_formed": well_formed}, line


def test_well_formed_lines_parse_without_revalidation(lines):
    parsed_df = lines.where(csv_text.well_formed()).select(
        "line",
        csv_text.parse_validated_fields(),
        *map(csv_text.read_checked_field, FIELDS),
    )
    for line, parsed_struct, *field_values in parsed_df.collect():
        assert (
            list(parsed_struct)
            == field_values
            == list(parse_line_reference(line)[0].values())
        ), line


def test_single_field_parsing_matches_full_line_parsing(lines):
    for line, *values in lines.select(
        "line", *map(csv_text.read_field, FIELDS)
    ).collect():
        assert values == list(parse_line_reference(line)[0].values()), line


def test_validation_detects_malformed_lines(lines):
    checks = [
        csv_text.first_invalid_field(),
        csv_text.well_formed(),
        csv_text.is_loadable(),
    ]
    for line, *actual in lines.select(
        "line", *checks, csv_text.field_count()
    ).collect():
        values, invalid_field, well_formed = parse_line_reference(line)
        loadable = well_formed and values["id"] is not None
        assert actual == [
            invalid_field,
            well_formed,
            loadable,
            line.count(",") + 1,
        ], line


def test_bodies_split_at_lf_and_crlf_only(spark):
    short_bodies = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("a \r\n", repeat=n)
    ]
    bodies = [
        None,
        *short_bodies,
        "a b\x85c\n\t",
        " \r\n" * 50_000 + "a\r" * 50_000 + "\nb",
    ]
    parsed_df = make_df(spark, "body string", [(body,) for body in bodies]).select(
        "body",
        csv_text.body_lines(),
        csv_text.body_header(),
        csv_text.data_line_count(),
    )
    for body, *actual in parsed_df.collect():
        expected = [line for line in re.split("\r?\n", body or "") if line.strip(" ")]
        assert actual == [expected, "".join(expected[:1]), len(expected[1:])], repr(
            body
        )
