"""Test helpers for building small inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from arbolake.functions.periods import season_start
from arbolake.operators.hot_groups import SLICE_ROWS_SETTING
from arbolake.run import Run
from arbolake.schema import FIELDS
from arbolake.sources.snapshot import SCHEMAS

NOW = datetime(2026, 6, 10, 12)
RUN = Run(NOW)
HEADER = ",".join(FIELDS)
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "16",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_snapshot(snapshot_dir, **tables):
    """Write a Parquet snapshot, leaving any unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{snapshot_dir}/{name}.parquet",
        )
    return str(snapshot_dir)


def make_csv_line(**values):
    return ",".join(
        "" if values.get(name) is None else str(values[name]) for name in FIELDS
    )


def make_week_id(code, se, district=0):
    return int(f"{code}{se}{district:05d}")


def make_week_row(code, se, **overrides):
    """Build a dengue record for a municipality and epidemiological week."""
    week_start = season_start(se // 100) + timedelta(weeks=se % 100 - 1)
    key = {"disease": "dengue", "id": make_week_id(code, se), "localidade_id": 0}
    return key | {"se": se, "data_ini_se": week_start} | overrides


def make_week_line(code, se, **overrides):
    return make_csv_line(**make_week_row(code, se, **overrides))


def numbered(column, rows):
    return [row | {column: row_number} for row_number, row in enumerate(rows, 1)]


def raw_lines(files):
    """Flatten raw files given as {(disease, code, year): lines} into numbered rows."""
    lines = [
        (*file_key, line)
        for file_key, file_lines in files.items()
        for line in file_lines
    ]
    return [(row_number, *line) for row_number, line in enumerate(lines, 1)]


def make_response(
    response_id,
    code,
    year,
    first_week,
    last_week,
    *lines,
    status=200,
    disease="dengue",
    at=NOW,
):
    """Build a response log row. On success, the body has a CSV header and no trailing newline."""
    body = "\n".join([HEADER, *lines]) if status == 200 else None
    return (
        response_id,
        disease,
        str(code),
        year,
        first_week,
        last_week,
        status,
        body,
        at,
    )


def append_rows(table, rows, at=NOW):
    table.append(make_df(table.spark, table.schema, rows), at)


def corrupt_files(table, subdir=""):
    """Corrupt a table's Parquet files, optionally only in `subdir`, to verify they are not read."""
    paths = [
        path for path in Path(table.root).rglob("*.parquet") if subdir in str(path)
    ]
    assert paths
    for path in paths:
        path.write_text("made-up damage that fails any read")


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(snapshot_dir, sql):
    """Run a DuckDB query against a snapshot and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def rows_of(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert all(map(_values_match, found, wanted)), f"found {found}, wanted {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, snapshot_dir, sql):
    columns, expected = run_sql(snapshot_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row):
    """Sort by non-float values first so that floating-point error does not change the row order."""
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
