"""Column expressions shared by operators, reports and analytics."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    dayofweek,
    dayofyear,
    format_string,
    lit,
    substring,
    when,
    year,
)

CODE_LENGTH = 7
HTTP_OK = 200


def municipality_code() -> Column:
    """Extract the municipality code from the first seven characters of `id`."""
    return substring(col("id").cast("string"), 1, CODE_LENGTH)


def raw_file_path() -> Column:
    """Build a raw file's path relative to the CSV root directory."""
    return format_string("%s/%s-%d.csv", "disease", "cod_municipio", "ano")


def is_successful_response() -> Column:
    """Check for HTTP 200. A missing response counts as a failure, so the result is never null."""
    return col("status").eqNullSafe(HTTP_OK)


def starts_on_sunday() -> Column:
    """Check whether a row's week starts on a Sunday, as every epidemiological week must."""
    return dayofweek("data_ini_se") == 1


def epidemiological_week(week_start: Column) -> tuple[Column, Column]:
    """Return the year and week number for a Sunday start date, using that week's Wednesday."""
    wednesday = date_add(week_start, 3)
    return year(wednesday), ceil(dayofyear(wednesday) / 7).cast("int")


def is_high_alert(level_col: str = "nivel") -> Column:
    """Check whether the alert level is 3 or 4."""
    return col(level_col).between(3, 4)


def is_low_alert(level_col: str = "nivel") -> Column:
    """Check whether the alert level is 1 or 2."""
    return col(level_col).between(1, 2)


def is_valid_alert(level_col: str = "nivel") -> Column:
    """Check whether the alert level is in the valid range of 1 to 4."""
    return col(level_col).between(1, 4)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def valid_population() -> Column:
    """Return the population if it is finite and positive, otherwise null."""
    return when(finite_or_null(col("pop")) > 0, col("pop"))


def valid_cases() -> Column:
    """Return the reported case count, or null for the negative sentinel value."""
    return when(col("casos") >= 0, col("casos"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
