"""Header detection, validation and parsing for raw files stored as a table of lines.

A raw file consists of the lines that share a disease, municipality and year, in `line_id` order.
Its first non-blank line is always treated as the header; the other non-blank lines are data lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, min_by, when

from arbolake.functions import csv_text
from arbolake.operators.joins import fits_broadcast, lookup_join
from arbolake.operators.newest import latest_per_key
from arbolake.operators.running import sum_before
from arbolake.schema import RAW_FILE_KEY, ROW_KEY
from arbolake.sources.scratch import materialize

_MERGE_KEY_FIELDS = ("id", "versao_modelo")


def raw_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `data_lines` count and its `header_id`, if any.

    `usual_header` is false if that line does not look like a header, as in a headerless file.
    """
    non_blank_id = when(csv_text.is_non_blank(), col("line_id"))
    return lines.groupBy(*RAW_FILE_KEY).agg(
        greatest(count(non_blank_id) - 1, lit(0)).alias("data_lines"),
        F.min(non_blank_id).alias("header_id"),
        min_by(csv_text.starts_like_header(), non_blank_id).alias("usual_header"),
    )


def data_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the data lines of all files. Pass `files` to reuse a materialized `raw_files` result.

    Headers are found by aggregation and removed by their unique line id, so no file is sorted or
    collected into a single task. If there are too many headers to broadcast, only the few
    header-like lines are shuffled; the rest are anti-joined against the rare unusual headers.
    """
    if files is None:
        files = materialize(raw_files(lines).select("header_id", "usual_header"))
    non_blank = drop_blank_lines(lines)
    header_id = col("header_id").alias("line_id")
    headers = files.select(header_id)
    unusual_headers = files.where("NOT usual_header").select(header_id)
    if fits_broadcast(headers):
        return non_blank.join(broadcast(headers), "line_id", "left_anti")
    is_header_like = csv_text.starts_like_header()
    regular_lines = lookup_join(
        non_blank.where(~is_header_like), unusual_headers, ["line_id"], "left_anti"
    )
    return regular_lines.unionByName(
        non_blank.where(is_header_like).join(headers, "line_id", "left_anti")
    )


def get_data_lines_for_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the data lines of `files`, which must have one row per file with its `header_id`."""
    joined = lookup_join(
        lines,
        files.select(*RAW_FILE_KEY, "header_id"),
        RAW_FILE_KEY,
        "inner",
        salt="line_id",
    )
    return (
        drop_blank_lines(joined)
        .where(col("line_id") > col("header_id"))
        .drop("header_id")
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines.where(csv_text.is_non_blank())


def number_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines with a 1-based `line_no` within each file."""
    numbered = sum_before(
        lines, RAW_FILE_KEY, ["line_id"], csv_text.is_non_blank().cast("int"), "line_no"
    )
    return drop_blank_lines(numbered).withColumn("line_no", col("line_no") + 1)


def with_fields(lines: DataFrame) -> DataFrame:
    """Replace the `line` column with the 30 typed fields. Unparseable values become null."""
    return _expand_fields(lines, csv_text.parse_fields())


def parse_well_formed_fields(lines: DataFrame) -> DataFrame:
    """Like `with_fields`, but faster, for lines that are known to be well-formed."""
    return _expand_fields(lines, csv_text.parse_validated_fields())


def with_merge_key(lines: DataFrame) -> DataFrame:
    """Add the merge key fields `id` and `versao_modelo` without parsing the other fields."""
    return lines.withColumns(
        {name: csv_text.read_field(name) for name in _MERGE_KEY_FIELDS}
    )


def get_latest_valid_lines(lines: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest well-formed line per disease and id, by version and then append order.

    Lines are deduplicated as text, so only the retained ones need a full parse. `then_by` breaks
    any remaining ties.
    """
    merge_key = {name: csv_text.read_checked_field(name) for name in _MERGE_KEY_FIELDS}
    keyed = lines.where(csv_text.is_loadable()).withColumns(merge_key)
    return latest_per_key(keyed, ROW_KEY, ["versao_modelo", "line_id", *then_by])


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line permissively into the 30 fields and add a `well_formed` flag."""
    return _expand_fields(data_lines(lines), csv_text.parse_and_validate_fields())


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are malformed or lack an id, with `reason`, `n_fields` and `bad_field`."""
    n_fields = col("n_fields")
    reason = (
        when(n_fields < csv_text.EXPECTED_FIELD_COUNT, "too_few_fields")
        .when(n_fields > csv_text.EXPECTED_FIELD_COUNT, "too_many_fields")
        .when(col("bad_field").isNotNull(), "unreadable_value")
        .otherwise("missing_id")
    )
    bad_field = when(
        n_fields == csv_text.EXPECTED_FIELD_COUNT, csv_text.first_invalid_field()
    )
    return (
        lines.where(~csv_text.is_loadable())
        .withColumn("n_fields", csv_text.field_count())
        .withColumn("bad_field", bad_field)
        .withColumn("reason", reason)
    )


def _expand_fields(lines: DataFrame, fields: Column) -> DataFrame:
    parsed = lines.withColumn("fields", fields).drop("line", *_MERGE_KEY_FIELDS)
    return parsed.select("*", "fields.*").drop("fields")
