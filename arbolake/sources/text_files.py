"""Readers for text files where line order matters, such as the exported municipality sheet."""

import csv

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from arbolake.operators.dimension import HEADER_ROW
from arbolake.operators.running import sum_before
from arbolake.sources.scratch import materialize

# Headers of the sheet columns used to build the municipality dimension.
_SHEET_HEADERS = {
    "uf": "UF",
    "nome_uf": "Nome_UF",
    "codigo_completo": "Código Município Completo",
    "nome_municipio": "Nome_Município",
}
REGION_HEADER = "Região Geográfica Imediata"


def read_sheet(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    region_header: str = REGION_HEADER,
) -> DataFrame:
    """Read the territorial register from a UTF-8 CSV with one record per line, adding row numbers.

    Columns are matched by header, so the export may have extra columns and use any column order.
    The region column is optional.
    """
    lines = materialize(read_lines(spark.read, path))
    numbered = sum_before(lines, ["path"], ["line_id"], lit(1), "before")
    df = numbered.select((col("before") + 1).alias("row_no"), "line")
    header_row = df.where(col("row_no") == HEADER_ROW).first()
    headers = (
        next(csv.reader([header_row.line], delimiter=separator)) if header_row else []
    )
    missing = [header for header in _SHEET_HEADERS.values() if header not in headers]
    if missing:
        raise ValueError(f"row {HEADER_ROW} of {path} lacks the headings {missing}")
    schema_ddl = ", ".join(f"c{index} string" for index in range(len(headers)))
    cells = from_csv("line", schema_ddl, {"sep": separator, "escape": '"'})

    def build_column_expr(header: str) -> str:
        return (
            f"cells.c{headers.index(header)}" if header in headers else "string(NULL)"
        )

    column_mapping = _SHEET_HEADERS | {"regiao": region_header}
    columns = [
        f"{build_column_expr(header)} AS {name}"
        for name, header in column_mapping.items()
    ]
    return df.withColumn("cells", cells).selectExpr("row_no", *columns)


def read_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Read lines with their file path and position. Large files are read in parallel, by split.

    Positions depend on how splits are packed into tasks, so materialize the result before reuse.
    """
    position = struct(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return reader.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        position.alias("line_id"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
