"""Case trends: rolling sums, endemic channels, weather correlation and nowcast accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    desc,
    expr,
    first,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from arbolake.analytics.series import (
    RECENCY_COLUMNS,
    SERIES_COLUMNS,
    deduplicate_by_week_start,
    series_window,
    select_series_rows,
)
from arbolake.functions.columns import finite_or_null
from arbolake.functions.periods import LAST_WEEK, SETTLING_WEEKS, Period
from arbolake.operators.versions import deduplicate_model_versions
from arbolake.schema import ROW_KEY, SERIES_KEY

WEATHER_FIELDS = ("tempmed", "umidmed")


def compute_four_week_sums(bronze: DataFrame) -> DataFrame:
    """Compute rolling four-week case sums at lags of 0, 4 and 52 weeks.

    A sum is null if any of its four weeks is missing.
    """

    def sum_four_weeks(lag_weeks: int) -> Column:
        frame = series_window().rangeBetween(-lag_weeks - 3, -lag_weeks)
        return when(count("*").over(frame) == 4, F.sum("casos").over(frame))

    return (
        deduplicate_by_week_start(bronze)
        .where(col("casos") >= 0)
        .select(
            *SERIES_COLUMNS,
            "data_ini_se",
            "casos",
            sum_four_weeks(0).alias("casos_4w"),
            sum_four_weeks(4).alias("previous_4w"),
            sum_four_weeks(52).alias("year_ago_4w"),
        )
        .withColumn("growth", try_divide("casos_4w", "previous_4w"))
    )


def compute_endemic_channel(bronze: DataFrame, period: Period) -> DataFrame:
    """Classify each week of the period's year against that week's quartiles from earlier years.

    The period spans only five years, so a single aggregation both deduplicates and pivots by year.
    """
    cases, history = col("casos"), col("history")
    in_period = col("se").between(
        period.first_year * 100, period.year * 100 + LAST_WEEK
    )
    earlier_years = range(period.first_year, period.year)

    def get_latest_cases(year: int) -> Column:
        row = when(expr("se div 100") == year, struct(*RECENCY_COLUMNS, "casos"))
        return when(F.max(row).casos >= 0, F.max(row).casos)

    def compute_quantile(probability: float) -> Column:
        position = probability * (size(history) - 1)
        lower = get(history, floor(position).cast("int"))
        upper = get(history, ceil(position).cast("int"))
        return lower + (upper - lower) * (position - floor(position))

    zone = (
        when(col("n_years") == 0, "no_history")
        .when(cases > col("q3"), "epidemic")
        .when(cases > col("q2"), "alert")
        .when(cases >= col("q1"), "usual")
        .otherwise("low")
    )
    return (
        select_series_rows(bronze.where(in_period & (col("se") % 100 >= 1)))
        .groupBy(*SERIES_KEY, (col("se") % 100 + period.year * 100).alias("se"))
        .agg(
            get_latest_cases(period.year).alias("casos"),
            sort_array(
                array_compact(array(*map(get_latest_cases, earlier_years)))
            ).alias("history"),
        )
        .where(cases.isNotNull())
        .select(
            *SERIES_COLUMNS,
            "se",
            "casos",
            size(history).alias("n_years"),
            *[
                compute_quantile(quartile / 4).alias(f"q{quartile}")
                for quartile in (1, 2, 3)
            ],
        )
        .withColumn("zone", zone)
    )


def compute_weather_correlation(
    bronze: DataFrame, max_lag: int = 8, min_points: int = 10
) -> DataFrame:
    """Correlate each series' cases with weather at lags of 0 to `max_lag` weeks."""
    weather = struct(
        col("week_no").alias("weather_week"),
        *[
            finite_or_null(col(name)).cast("double").alias(name)
            for name in WEATHER_FIELDS
        ],
    )
    recent_weather = collect_list(weather).over(
        series_window().rangeBetween(-max_lag, 0)
    )
    lagged_pairs = (
        deduplicate_by_week_start(bronze)
        .select(*SERIES_COLUMNS, "week_no", "casos", recent_weather.alias("recent"))
        .where(col("casos") >= 0)
        .select("*", inline("recent"))
        .withColumn("lag_weeks", (col("week_no") - col("weather_week")).cast("int"))
    )

    def compute_correlation(field: str) -> Column:
        paired_cases = when(col(field).isNotNull(), col("casos"))
        stddev_product = stddev_pop(field) * stddev_pop(paired_cases)
        # Rounding error can give a constant column a nonzero stddev, so compare min and max.
        has_variance = (F.min(field) < F.max(field)) & (
            F.min(paired_cases) < F.max(paired_cases)
        )
        return struct(
            lit(field).alias("weather_field"),
            count(field).alias("n_points"),
            when(
                has_variance, try_divide(covar_pop(field, "casos"), stddev_product)
            ).alias("correlation"),
        )

    return (
        lagged_pairs.groupBy(*SERIES_COLUMNS, "lag_weeks")
        .agg(array(*map(compute_correlation, WEATHER_FIELDS)).alias("measures"))
        .select("*", inline("measures"))
        .where(col("n_points") >= min_points)
        .select(
            *SERIES_COLUMNS, "weather_field", "lag_weeks", "n_points", "correlation"
        )
    )


def compute_nowcast_accuracy(
    staged: DataFrame, settled_after_weeks: int = SETTLING_WEEKS
) -> DataFrame:
    """Measure reporting completeness and nowcast accuracy against final counts, by reporting delay."""
    delay_weeks = floor(datediff("versao_modelo", "data_ini_se") / 7).cast("int")
    estimate = finite_or_null(col("casos_est")).cast("double")
    final_count = col("settled")
    version_window = Window.partitionBy(*ROW_KEY).orderBy(desc("versao_modelo"))
    newer_versions_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    count_if_settled = when(col("delay_weeks") >= settled_after_weeks, col("casos"))
    is_within_interval = final_count.between(col("cases_est_min"), col("cases_est_max"))
    return (
        deduplicate_model_versions(staged.dropna(subset="data_ini_se"))
        .withColumn("delay_weeks", delay_weeks)
        .where((col("delay_weeks") >= 0) & (col("casos") >= 0) & estimate.isNotNull())
        .withColumn("settled", first(count_if_settled).over(newer_versions_window))
        .where(final_count.isNotNull())
        .groupBy("disease", "delay_weeks")
        .agg(
            count("*").alias("n_rows"),
            try_divide(F.sum("casos"), F.sum(final_count)).alias("reported_share"),
            avg(F.abs(estimate - final_count)).alias("mean_abs_error"),
            (count_if(is_within_interval) / count("*")).alias("coverage"),
        )
    )
