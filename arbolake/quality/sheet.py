"""Validation of the municipality sheet, which every request plan depends on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, min_by

from arbolake.functions.columns import CODE_LENGTH
from arbolake.functions.csv_text import is_non_blank
from arbolake.operators.dimension import parse_municipalities, parse_sheet_rows
from arbolake.operators.joins import lookup_join
from arbolake.quality.findings import explode_findings


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Return one row per sheet row and `problem`, ignoring non-municipality rows (blanks and footnotes)."""
    code = col("cod_municipio")
    row_no = col("row_no")
    attribute_cols = ("cod_uf", "uf", "municipio")
    first_rows = (
        parse_municipalities(sheet)
        .groupBy(code)
        .agg(
            *[
                min_by(name, row_no).alias(f"first_{name}")
                for name in ("row_no", *attribute_cols)
            ]
        )
    )
    is_duplicate = row_no > col("first_row_no")
    matches_first_row = expr(
        " AND ".join(f"{name} <=> first_{name}" for name in attribute_cols)
    )
    problems = {
        "unreadable_code": code.isNull() & is_non_blank("municipio"),
        "unreadable_state": code.isNotNull() & col("cod_uf").isNull(),
        "code_length": length(code.cast("string")) != CODE_LENGTH,
        "repeated_row": is_duplicate & matches_first_row,
        "conflicting_row": is_duplicate & ~matches_first_row,
    }
    joined = lookup_join(
        parse_sheet_rows(sheet), first_rows, ["cod_municipio"], "left", salt="row_no"
    )
    return explode_findings(joined, problems, "problem").select(
        row_no, code, "municipio", "problem"
    )
