"""Helpers for building weekly time series from bronze rows.

A series tracks one disease in a municipality or one of its districts. Rows are deduplicated,
map-side first, before any window function or list aggregation. This leaves one row per week, so
a series' size is bounded by its number of weeks regardless of how many duplicates bronze holds.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_date, when

from arbolake.functions.columns import (
    valid_cases,
    is_valid_alert,
    municipality_code,
    valid_population,
    starts_on_sunday,
)
from arbolake.operators.dimension import get_unique_municipalities
from arbolake.operators.joins import lookup_join
from arbolake.operators.newest import latest_per_key
from arbolake.schema import SERIES_KEY

SERIES_COLUMNS = ["disease", "cod_municipio", "localidade_id"]
# When a week has multiple rows, deduplication keeps the one that sorts highest on these columns.
RECENCY_COLUMNS = ["versao_modelo", "row_id"]


def select_series_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows with a non-null `id` and `localidade_id`, and add `cod_municipio`."""
    series_rows = bronze.where("id IS NOT NULL AND localidade_id IS NOT NULL")
    return series_rows.withColumn("cod_municipio", municipality_code())


def deduplicate_by_week_start(bronze: DataFrame) -> DataFrame:
    """Keep the latest version per series and week start (Sunday), breaking ties by last write.

    Adds `week_no`, a sequential index that increases by one each week.
    """
    weeks = _deduplicate_by("data_ini_se", bronze.where(starts_on_sunday()))
    return weeks.withColumn("week_no", floor(unix_date("data_ini_se") / 7))


def deduplicate_by_week_number(bronze: DataFrame) -> DataFrame:
    """Keep the latest row per series and epidemiological week `se`, and add `ano` and `week`."""
    weeks = _deduplicate_by("se", bronze.where(col("se") > 0))
    return weeks.selectExpr(
        "*", "int(se div 100) AS ano", "int(se - se div 100 * 100) AS week"
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by week.

    Range frames are measured in weeks, so a missing week never extends the frame.
    """
    return Window.partitionBy(*SERIES_KEY).orderBy("week_no")


def value_at_week_offset(column: Column | str, offset: int) -> Column:
    """Return the value `offset` weeks later (earlier if negative), or null for a missing week."""
    return F.max(column).over(series_window().rangeBetween(offset, offset))


def with_municipality(
    bronze: DataFrame, municipality_sheet: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given municipality columns onto each series row, with nulls if unmatched."""
    municipalities = get_unique_municipalities(municipality_sheet).select(
        "cod_municipio", *columns
    )
    return lookup_join(
        select_series_rows(bronze),
        municipalities,
        ["cod_municipio"],
        "left",
        salt="row_id",
    )


def clean_weeks(bronze: DataFrame, municipality_sheet: DataFrame) -> DataFrame:
    """Return one row per series and week, with sentinel values nulled and location names added."""
    location_columns = ("cod_uf", "uf", "municipio")
    return deduplicate_by_week_start(
        with_municipality(bronze, municipality_sheet, *location_columns)
    ).select(
        *SERIES_COLUMNS,
        "data_ini_se",
        "se",
        *location_columns,
        valid_cases().alias("casos"),
        "casos_est",
        when(is_valid_alert(), col("nivel")).alias("nivel"),
        valid_population().alias("pop"),
        "versao_modelo",
    )


def _deduplicate_by(week_column: str, bronze: DataFrame) -> DataFrame:
    return latest_per_key(
        select_series_rows(bronze), [*SERIES_KEY, week_column], RECENCY_COLUMNS
    )
