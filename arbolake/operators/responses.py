"""Conversion of service responses into lines, per-year high-water marks and retry requests.

The response log may contain duplicates, which share the same `response_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from arbolake.functions import csv_text
from arbolake.functions.columns import is_successful_response
from arbolake.functions.periods import LAST_WEEK
from arbolake.functions.week_sets import explode_runs, week_range_mask, weeks_within_run
from arbolake.schema import RAW_FILE_KEY


def get_successful_bodies(responses: DataFrame) -> DataFrame:
    """Return the deduplicated successful responses with their body and raw file key."""
    bodies = responses.where(is_successful_response()).select(
        "response_id", *RAW_FILE_KEY, "body"
    )
    return bodies.dropDuplicates(["response_id"])


def explode_data_lines(bodies: DataFrame) -> DataFrame:
    """Explode each `body` into one row per data `line`, with a 1-based `line_no`."""
    return _explode_body_lines(bodies).where(col("line_no") > 0)


def get_lines_to_append(bodies: DataFrame, non_empty_files: DataFrame) -> DataFrame:
    """Return the lines to append to the raw files from deduplicated response bodies.

    A header is kept only if it becomes the first line of its file, so never for `non_empty_files`.
    Lines are sorted for numbering: by `response_id`, then by position in the body.
    """
    first_responses = (
        bodies.where(csv_text.body_header() != "")
        .groupBy(*RAW_FILE_KEY)
        .agg(F.min("response_id").alias("response_id"))
        .join(non_empty_files, RAW_FILE_KEY, "left_anti")
        .select("response_id", lit(True).alias("opens_file"))
    )
    sorted_bodies = (
        bodies.join(first_responses, "response_id", "left")
        .repartitionByRange("response_id")
        .sortWithinPartitions("response_id")
    )
    new_lines = _explode_body_lines(sorted_bodies).where(
        (col("line_no") > 0) | col("opens_file")
    )
    return new_lines.select(*RAW_FILE_KEY, "line")


def year_marks(responses: DataFrame) -> DataFrame:
    """Return the last week successfully requested and the last with data, per pair and year."""
    week = csv_text.read_checked_field("se") - col("ano").cast("bigint") * 100
    valid_week = when(col("week").between(1, LAST_WEEK), col("week"))
    observed = (
        explode_data_lines(responses.where(is_successful_response()))
        .where(csv_text.well_formed())
        .withColumn("week", week)
        .groupBy(*RAW_FILE_KEY)
        .agg(F.max(valid_week).cast("int").alias("observed_through"))
    )
    requested = (
        responses.drop("body")
        .distinct()
        .groupBy(*RAW_FILE_KEY)
        .agg(
            count("*").alias("n_requests"),
            count_if(is_successful_response()).alias("n_successes"),
            F.max(when(is_successful_response(), col("ew_end"))).alias(
                "requested_through"
            ),
            F.max(when(is_successful_response(), col("fetched_at"))).alias(
                "last_success_at"
            ),
        )
    )
    return requested.join(observed, RAW_FILE_KEY, "left")


def plan_retries(responses: DataFrame) -> DataFrame:
    """Plan one request per contiguous range of weeks covered only by failed responses.

    Responses are pre-aggregated by week range. A year has at most 1,431 distinct ranges,
    regardless of the number of requests.
    """
    first_week = greatest("ew_start", lit(1))
    last_week = least("ew_end", lit(LAST_WEEK))
    failed, weeks = col("failed"), col("weeks")
    week_ranges = (
        responses.where(first_week <= last_week)
        .withColumns(
            {
                "weeks": week_range_mask(first_week, last_week),
                "failed": ~is_successful_response(),
            }
        )
        .groupBy(*RAW_FILE_KEY, "weeks", "failed")
        .agg(
            count_distinct(when(failed, col("response_id"))).alias("n"),
            F.max("fetched_at").alias("at"),
        )
    )
    failed_mask = bit_or(when(failed, weeks))
    fetched_mask = bit_or(when(failed, 0).otherwise(weeks))
    gaps_by_year = week_ranges.groupBy(*RAW_FILE_KEY).agg(
        failed_mask.bitwiseAND(bitwise_not(fetched_mask)).alias("lost"),
        collect_list(when(failed, struct("weeks", "n", "at"))).alias("failures"),
    )
    gap_failures = F.filter(
        "failures", lambda failure: weeks_within_run(failure.weeks) != 0
    )
    return (
        gaps_by_year.where(col("lost") != 0)
        .select("*", explode_runs(col("lost")))
        .select(
            *RAW_FILE_KEY,
            "ew_start",
            "ew_end",
            aggregate(
                gap_failures.n, lit(0).cast("bigint"), lambda acc, x: acc + x
            ).alias("n_failures"),
            array_max(gap_failures.at).alias("last_failed_at"),
        )
    )


def _explode_body_lines(bodies: DataFrame) -> DataFrame:
    lines = posexplode(csv_text.body_lines()).alias("line_no", "line")
    return bodies.select("*", lines).drop("body")
