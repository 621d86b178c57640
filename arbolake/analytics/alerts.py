"""Current alert status and historical high-alert episodes for each series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from arbolake.analytics.series import (
    SERIES_COLUMNS,
    deduplicate_by_week_start,
    series_window,
)
from arbolake.functions.columns import valid_cases, is_high_alert, is_valid_alert, total


def get_alert_summary(bronze: DataFrame, last_sunday: date) -> DataFrame:
    """Return each series' latest alert level, its age and duration, and the prior week's level."""
    week_start = col("data_ini_se")
    week_no = col("week_no")
    as_of_date = lit(last_sunday)
    is_consecutive = lag(week_no).over(series_window()) == week_no - 1
    is_new_level = ~col("nivel").eqNullSafe(col("previous_nivel"))
    running_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        deduplicate_by_week_start(bronze.where(week_start <= as_of_date))
        .where(is_valid_alert())
        .withColumn(
            "previous_nivel", when(is_consecutive, lag("nivel").over(series_window()))
        )
        .withColumns(
            {
                "since": F.max(when(is_new_level, week_no)).over(running_window),
                "is_latest": lead(week_no).over(series_window()).isNull(),
            }
        )
        .where("is_latest")
        .select(
            *SERIES_COLUMNS,
            week_start,
            "nivel",
            "casos",
            "casos_est",
            (datediff(as_of_date, week_start) / 7).cast("int").alias("weeks_behind"),
            "previous_nivel",
            (week_no - col("since") + 1).cast("int").alias("weeks_at_level"),
        )
    )


def find_high_alert_episodes(bronze: DataFrame) -> DataFrame:
    """Return each run of consecutive high-alert weeks with its length, total cases and peak."""
    peak_sort_key = when(
        valid_cases().isNotNull(), struct(-col("casos"), "data_ini_se")
    )
    return (
        deduplicate_by_week_start(bronze)
        .where(is_high_alert())
        .withColumn("episode", col("week_no") - row_number().over(series_window()))
        .groupBy(*SERIES_COLUMNS, "episode")
        .agg(
            F.min("data_ini_se").alias("first_week"),
            F.max("data_ini_se").alias("last_week"),
            count("*").cast("int").alias("n_weeks"),
            F.max("nivel").alias("max_nivel"),
            total(valid_cases()).alias("casos"),
            F.max(valid_cases()).alias("peak_casos"),
            min_by("data_ini_se", peak_sort_key).alias("peak_week"),
        )
        .drop("episode")
    )
