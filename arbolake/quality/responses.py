"""Header drift and API health checks based on the response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    to_date,
    when,
    zip_with,
)

from arbolake.functions import csv_text
from arbolake.functions.columns import is_successful_response
from arbolake.operators.running import sum_before
from arbolake.sources.scratch import materialize


def detect_header_drift(responses: DataFrame) -> DataFrame:
    """Compare each distinct header in successful responses with the 30 expected column names.

    Extracts are parsed by position, so reordered columns would silently load incorrect values.
    """
    headers = (
        responses.where(is_successful_response())
        .select("response_id", "fetched_at", csv_text.body_header().alias("header"))
        .groupBy("header")
        .agg(
            count_distinct("response_id").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    is_empty = col("header") == ""
    actual_names = csv_text.column_names("header")
    expected_names = csv_text.field_names()
    verdict = (
        when(is_empty, "empty")
        .when(actual_names == expected_names, "match")
        .when(size(actual_names) != csv_text.EXPECTED_FIELD_COUNT, "other_width")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("renamed")
    )
    name_matches = zip_with(
        actual_names,
        expected_names,
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    first_difference = when(
        ~is_empty & (actual_names != expected_names),
        array_position(name_matches, False),
    )
    return headers.select(
        "header",
        verdict.alias("verdict"),
        first_difference.cast("int").alias("first_difference"),
        "n_responses",
        "first_seen",
        "last_seen",
    )


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Summarize request outcomes and the longest failure streak per day and disease.

    Failures with the same number of preceding successes belong to the same streak. A single day
    accounts for a large share of the log, so the running count is computed in slices.
    """
    group_cols = ["fetch_date", "disease"]
    status = col("status")
    has_data = is_successful_response() & (csv_text.data_line_count() > 0)
    outcomes = materialize(
        responses.select(
            "response_id",
            "disease",
            "cod_municipio",
            "fetched_at",
            status,
            has_data.alias("data"),
        ).distinct()
    ).withColumn("fetch_date", to_date("fetched_at"))

    counts = outcomes.groupBy(*group_cols).agg(
        count("*").alias("n_requests"),
        count_if("data").alias("n_with_data"),
        count_if(is_successful_response() & ~col("data")).alias("n_empty"),
        count_if(~is_successful_response() & status.isNotNull()).alias("n_http_error"),
        count_if(status.isNull()).alias("n_no_answer"),
        (count_if(is_successful_response()) / count("*")).alias("success_rate"),
        count_distinct("cod_municipio").alias("n_municipalities"),
    )
    longest_streaks = (
        sum_before(
            outcomes,
            group_cols,
            ["fetched_at", "response_id"],
            is_successful_response().cast("int"),
            "run",
        )
        .where(~is_successful_response())
        .groupBy(*group_cols, "run")
        .count()
        .groupBy(*group_cols)
        .agg(F.max("count").alias("longest_failure_run"))
    )
    return counts.join(longest_streaks, group_cols, "left").fillna(
        {"longest_failure_run": 0}
    )
