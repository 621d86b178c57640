"""Repairs for CSV text that breaks positional parsing: concatenated lines and reordered columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    concat_ws,
    floor,
    forall,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    right,
    sequence,
    size,
    split,
    transform,
    when,
)

from arbolake.functions import csv_text
from arbolake.operators.responses import explode_data_lines
from arbolake.schema import FIELDS

_DATE_LENGTH = len("yyyy-MM-dd")


def split_concatenated_lines(lines: DataFrame) -> DataFrame:
    """Split concatenated lines into one `row_text` per `piece_no`. Other lines are dropped.

    Appending without a newline joins the last field of one row to the date that starts the next.
    A line is split only if every such boundary field ends in a date, so the split is lossless.
    """
    fields = col("fields")
    stride = csv_text.EXPECTED_FIELD_COUNT - 1
    n_rows = floor((size(fields) - 1) / stride).cast("int")

    def ends_in_date(boundary_no: Column) -> Column:
        return get(fields, boundary_no * stride).rlike(rf"{csv_text.DATE_PATTERN}\z")

    def extract_row_text(row_no: Column) -> Column:
        first = get(fields, (row_no - 1) * stride)
        last = get(fields, row_no * stride)
        return concat_ws(
            ",",
            when(row_no > 1, right(first, lit(_DATE_LENGTH))).otherwise(first),
            F.slice(fields, (row_no - 1) * stride + 2, stride - 1),
            when(row_no < n_rows, left(last, length(last) - _DATE_LENGTH)).otherwise(
                last
            ),
        )

    has_complete_rows = size(fields) == n_rows * stride + 1
    is_concatenated = has_complete_rows & forall(
        sequence(lit(1), n_rows - 1), ends_in_date
    )
    row_texts = when(
        is_concatenated, transform(sequence(lit(1), n_rows), extract_row_text)
    )
    return (
        lines.where(csv_text.field_count() > 2 * stride)
        .withColumn("fields", split("line", ","))
        .select("*", posexplode(row_texts).alias("piece_no", "row_text"))
        .withColumn("piece_no", col("piece_no") + 1)
        .drop("line", "fields")
    )


def realign_columns(bodies: DataFrame) -> DataFrame:
    """Return data lines in the expected field order for bodies with reordered or extra columns.

    A body qualifies if its header contains all 30 fields (case-insensitive) but differs from the
    expected header. For duplicate column names, the first occurrence is used. Lines whose field
    count differs from the header's are dropped.
    """
    names = col("names")
    expected_names = csv_text.field_names()
    cells = col("cells")
    header = csv_text.body_header()
    positions = transform(
        expected_names, lambda name: array_position(names, name).cast("int")
    )
    misaligned_bodies = (
        bodies.where(lower(header) != ",".join(FIELDS))
        .withColumn("names", csv_text.column_names(header))
        .where(size(array_except(expected_names, names)) == 0)
        .withColumns({"places": positions, "width": size(names)})
        .drop("names")
    )
    reordered_cells = transform("places", lambda position: get(cells, position - 1))
    return (
        explode_data_lines(misaligned_bodies)
        .withColumn("cells", split("line", ","))
        .where(size(cells) == col("width"))
        .withColumn("line", array_join(reordered_cells, ","))
        .drop("places", "width", "cells")
    )
