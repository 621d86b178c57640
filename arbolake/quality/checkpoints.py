"""Checks for municipalities that collection or ingestion would silently skip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
)

from arbolake.functions.columns import municipality_code
from arbolake.operators.checkpoints import WEEK, YEAR
from arbolake.operators.dimension import with_listed_flag
from arbolake.quality.findings import explode_findings
from arbolake.run import Run
from arbolake.schema import MUNICIPALITY_DISEASE_KEY, REQUEST_KEY


def audit_checkpoints(
    checkpoints: DataFrame, raw_lines: DataFrame, sheet: DataFrame, run: Run
) -> DataFrame:
    """Return one row per municipality, disease and checkpoint `problem`, including missing checkpoints."""
    year = col(YEAR)
    week = col(WEEK)
    has_checkpoint = col("tracked")
    period = run.period
    is_current_year = year == period.year
    problems = {
        "null_mark": has_checkpoint & (year.isNull() | week.isNull()),
        "ahead": (year > period.year) | (is_current_year & (week > period.week)),
        "behind_in_year": is_current_year & (week < period.week),
        "unknown_disease": has_checkpoint & ~col("disease").isin(*run.diseases),
        "unlisted": has_checkpoint & ~col("listed"),
        "file_missing": year.isNotNull()
        & ~array_contains("years", year).eqNullSafe(True),
        "no_checkpoint": has_checkpoint.isNull(),
    }
    collected_years = raw_lines.groupBy(*MUNICIPALITY_DISEASE_KEY).agg(
        collect_set("ano").alias("years")
    )
    flagged_checkpoints = with_listed_flag(checkpoints, sheet).withColumn(
        "tracked", lit(True)
    )
    joined = flagged_checkpoints.join(collected_years, MUNICIPALITY_DISEASE_KEY, "full")
    return explode_findings(joined, problems, "problem").select(
        *MUNICIPALITY_DISEASE_KEY, "problem"
    )


def find_untracked_pairs(
    df: DataFrame, checkpoints: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return municipality-disease pairs with rows but no checkpoint, flagging those in the sheet."""
    pair_stats = (
        df.where(col("id").isNotNull())
        .groupBy(municipality_code().alias("cod_municipio"), "disease")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
            F.min("se").alias("first_se"),
            F.max("se").alias("last_se"),
        )
    )
    return with_listed_flag(
        pair_stats.join(checkpoints, MUNICIPALITY_DISEASE_KEY, "left_anti"), sheet
    ).select(
        "disease", "cod_municipio", "n_rows", "n_ids", "first_se", "last_se", "listed"
    )


def flag_skipped_requests(
    failed_requests: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Flag a run's failed requests that will not be retried because the checkpoint is in a later year."""
    is_skipped = (col(YEAR) > col("ano")) & col(WEEK).isNotNull()
    joined = failed_requests.join(checkpoints, MUNICIPALITY_DISEASE_KEY, "left")
    return joined.select(
        *REQUEST_KEY, "status", is_skipped.eqNullSafe(True).alias("passed_over")
    )
