"""Request planning for missing extracts across all municipalities and diseases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from arbolake.functions.periods import LAST_WEEK, Period
from arbolake.schema import MUNICIPALITY_DISEASE_KEY


def explode_diseases(municipalities: DataFrame, diseases: Sequence[str]) -> DataFrame:
    """Explode each municipality into one row per disease."""
    disease_names = lit(sorted(set(diseases))).cast("array<string>")
    return municipalities.withColumn("disease", explode(disease_names))


def get_state_pairs(
    municipalities: DataFrame, state: int | None, diseases: Sequence[str]
) -> DataFrame:
    """Return the distinct (cod_municipio, disease) pairs for `state`, or for all states if None."""
    if state is not None:
        municipalities = municipalities.where(col("cod_uf") == state)
    codes = municipalities.select(col("cod_municipio").cast("string")).distinct()
    return explode_diseases(codes, diseases)


def with_collection_status(
    pairs: DataFrame, checkpoints: DataFrame, period: Period
) -> DataFrame:
    """Add each pair's last collected year and week, and whether it needs an update for `period`."""
    last_year, last_week = _last_collected_year_week(lit(period.first_year))
    return _with_checkpoint(pairs, checkpoints).select(
        *MUNICIPALITY_DISEASE_KEY,
        *[name for name in pairs.columns if name not in MUNICIPALITY_DISEASE_KEY],
        col("has_checkpoint").isNotNull().alias("has_checkpoint"),
        last_year.alias("last_year"),
        last_week.alias("last_week"),
        ((last_year != period.year) | (last_week < period.week)).alias("update_needed"),
    )


def plan_requests(
    pairs: DataFrame, checkpoints: DataFrame, period: Period
) -> DataFrame:
    """Plan one request per pair and year, from the pair's checkpoint up to the period.

    The checkpoint's year resumes after its week only if that week number is below the period's.
    Otherwise the whole year is requested again, which also picks up its revised weeks.
    """
    year = col("ano")
    last_year = col("last_year")
    last_week = col("last_week")
    years = _explode_years(
        greatest(last_year, lit(period.first_year)), lit(period.year)
    )
    should_resume = (year == last_year) & (last_week < period.week)
    return (
        with_collection_status(pairs, checkpoints, period)
        .where("update_needed")
        .withColumn("ano", years)
        .select(
            *MUNICIPALITY_DISEASE_KEY,
            "ano",
            when(should_resume, last_week + 1).otherwise(1).alias("ew_start"),
            when(year == period.year, period.week).otherwise(LAST_WEEK).alias("ew_end"),
        )
    )


def plan_missing_weeks(
    pairs: DataFrame, checkpoints: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Plan exactly the weeks between each checkpoint and the last complete ISO week, per run date.

    Unlike `plan_requests`, this never requests week 0, future weeks or already collected weeks, so
    it is safe across year boundaries.
    """

    def build_run_struct(run_date: date) -> Column:
        period = Period.last_complete(run_date)
        return struct(
            lit(run_date).alias("run_date"),
            lit(period.first_year).alias("first_year"),
            lit(period.year).alias("year"),
            lit(period.week).alias("week"),
        )

    request_year = col("ano")
    first_year = col("first_year")
    last_year, last_week = _last_collected_year_week(first_year)
    collected_through = when(
        request_year == last_year, greatest(last_week, lit(0))
    ).otherwise(0)
    ew_end = when(request_year == col("year"), col("week")).otherwise(LAST_WEEK)
    return (
        _with_checkpoint(pairs, checkpoints)
        .select("*", inline(array(*map(build_run_struct, run_dates))))
        .withColumn("ano", _explode_years(greatest(last_year, first_year), col("year")))
        .where(collected_through < ew_end)
        .select(
            "run_date",
            *MUNICIPALITY_DISEASE_KEY,
            "ano",
            (collected_through + 1).alias("ew_start"),
            ew_end.alias("ew_end"),
        )
    )


def service_parameters() -> list[Column]:
    """Return the query parameters that the service expects for a planned request."""
    return [
        col("cod_municipio").cast("int").alias("geocode"),
        col("disease"),
        lit("csv").alias("format"),
        col("ew_start").cast("string").alias("ew_start"),
        col("ew_end").cast("string").alias("ew_end"),
        col("ano").cast("string").alias("ey_start"),
        col("ano").cast("string").alias("ey_end"),
    ]


def _with_checkpoint(pairs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    return pairs.join(
        checkpoints.withColumn("has_checkpoint", lit(True)),
        MUNICIPALITY_DISEASE_KEY,
        "left",
    )


def _last_collected_year_week(first_year: Column) -> tuple[Column, Column]:
    """Return the last collected year and week. A null in either is treated as no checkpoint."""
    year = col("ano_ultima_coleta")
    week = col("semana_ultima_coleta")
    is_complete = year.isNotNull() & week.isNotNull()
    return when(is_complete, year).otherwise(first_year), when(
        is_complete, week
    ).otherwise(0)


def _explode_years(first_year: Column, last_year: Column) -> Column:
    """Generate one row per year. The guard prevents `sequence` from counting downward."""
    return explode(when(first_year <= last_year, sequence(first_year, last_year)))
