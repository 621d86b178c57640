"""The municipality dimension, built from the territorial register spreadsheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, trim, when

from arbolake.operators.newest import first_per_key

# Six rows of preamble precede the sheet's header.
HEADER_ROW = 7


def parse_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Parse the rows below the header into typed, renamed columns. Invalid numbers become null."""
    return sheet.where(col("row_no") > HEADER_ROW).select(
        "row_no",
        _parse_int("uf").alias("cod_uf"),
        col("nome_uf").alias("uf"),
        "regiao",
        _parse_int("codigo_completo").alias("cod_municipio"),
        col("nome_municipio").alias("municipio"),
    )


def parse_municipalities(sheet: DataFrame) -> DataFrame:
    """Parse the rows that have a code, excluding blank rows and footnotes. Duplicates are kept."""
    return parse_sheet_rows(sheet).where(col("cod_municipio").isNotNull())


def get_unique_municipalities(sheet: DataFrame) -> DataFrame:
    """Cast the code to string and keep the first row per code, so joins on it cannot fan out."""
    code = col("cod_municipio").cast("string")
    municipalities = parse_municipalities(sheet).withColumn("cod_municipio", code)
    return first_per_key(municipalities, ["cod_municipio"], asc("row_no"))


def get_names_by_code(municipalities: DataFrame) -> DataFrame:
    """Return the alphabetically first `municipio` for each code in the dimension table."""
    code = col("cod_municipio").cast("string").alias("cod_municipio")
    return municipalities.groupBy(code).agg(F.min("municipio").alias("municipio"))


def with_listed_flag(df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add a `listed` flag for codes present in the sheet. Assumes `df` has few rows per code."""
    codes = (
        parse_municipalities(sheet)
        .select(col("cod_municipio").cast("string"))
        .distinct()
    )
    listed_codes = codes.withColumn("listed", lit(True))
    return df.join(listed_codes, "cod_municipio", "left").fillna({"listed": False})


def _parse_int(col_name: str) -> Column:
    return when(
        col(col_name).rlike(r"^ *+[0-9]{1,9} *+\z"), trim(col_name).try_cast("int")
    )
