"""Outbreak detection using sigma clipping and CUSUM.

Both algorithms are sequential, so each series is collected into an array and reduced with
`aggregate`. The array has one element per week, about 52 per year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from arbolake.analytics.series import (
    SERIES_COLUMNS,
    deduplicate_by_week_start,
    series_window,
)

OUTLIER_STDDEVS = 3
BASELINE_WEEKS = 7
CUSUM_ALLOWANCE = 1
CUSUM_THRESHOLD = 10

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_ALARM_SCHEMA = (
    "struct<data_ini_se: date, casos: int, baseline: int, excess_sum: bigint>"
)
_CHUNK_WEEKS = 128


def compute_baselines(bronze: DataFrame) -> DataFrame:
    """Compute each series' baseline by iteratively excluding weeks above mean + 3 stddev.

    The threshold check uses exact integer arithmetic, so a value equal to it is always kept.
    """
    cases = col("casos").cast("bigint")
    series = (
        deduplicate_by_week_start(bronze)
        .where(cases >= 0)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            sort_array(collect_list(cases), asc=False).alias("values"),
            _moments_struct(count("*"), F.sum(cases), F.sum(_squared(cases))).alias(
                "moments"
            ),
        )
        .withColumn("trimmed", _trim_outliers(col("values"), col("moments")))
    )
    trimmed_moments = col("trimmed.left")
    mean = trimmed_moments.sum / trimmed_moments.n
    stddev = sqrt(_scaled_variance(trimmed_moments).cast("double")) / trimmed_moments.n
    return series.select(
        *SERIES_COLUMNS,
        size("values").alias("n_weeks"),
        (size("values") - trimmed_moments.n).cast("int").alias("n_outbreak_weeks"),
        col("trimmed.passes").alias("n_rounds"),
        mean.alias("baseline_mean"),
        (mean + OUTLIER_STDDEVS * stddev).alias("upper_limit"),
    )


def detect_cusum_alarms(bronze: DataFrame) -> DataFrame:
    """Return weeks where a series' cumulative excess over its rolling median exceeds the threshold.

    The cumulative sum is floored at zero and resets after each alarm.
    """
    previous_cases = collect_list("casos").over(
        series_window().rowsBetween(-BASELINE_WEEKS, -1)
    )
    median = get(sort_array("before"), BASELINE_WEEKS // 2)
    week_struct = struct("data_ini_se", "casos", median.alias("baseline"))
    series = (
        deduplicate_by_week_start(bronze)
        .where(col("casos") >= 0)
        .withColumn("before", previous_cases)
        .where(size("before") == BASELINE_WEEKS)
        .groupBy(*SERIES_COLUMNS)
        .agg(sort_array(collect_list(week_struct)).alias("weeks"))
    )
    return series.select(*SERIES_COLUMNS, inline(_scan_for_alarms(col("weeks"))))


def _scan_for_alarms(weeks: Column) -> Column:
    """Scan an array of weeks and return those that trigger an alarm, each with its `excess_sum`.

    `aggregate` copies its accumulator at every step. Processing in chunks keeps the inner
    accumulator's alarm array small regardless of series length.
    """
    zero = lit(0).cast("bigint")
    no_alarms = array().cast(f"array<{_ALARM_SCHEMA}>")

    def make_state(cusum: Column, alarms: Column) -> Column:
        return struct(cusum.alias("carried"), alarms.alias("alarms"))

    def process_week(acc: Column, week: Column) -> Column:
        cusum = acc.carried + week.casos - week.baseline - CUSUM_ALLOWANCE
        threshold = CUSUM_THRESHOLD + 2 * week.baseline.cast("bigint")
        alarm_state = make_state(
            zero, array_append(acc.alarms, week.withField("excess_sum", cusum))
        )
        no_alarm_state = make_state(greatest(cusum, zero), acc.alarms)
        return when(cusum > threshold, alarm_state).otherwise(no_alarm_state)

    def process_chunk(acc: Column, chunk_start: Column) -> Column:
        return aggregate(
            F.slice(weeks, chunk_start, _CHUNK_WEEKS),
            make_state(acc.carried, no_alarms),
            process_week,
            lambda chunk_acc: make_state(
                chunk_acc.carried, concat(acc.alarms, chunk_acc.alarms)
            ),
        )

    chunk_starts = sequence(lit(1), size(weeks), lit(_CHUNK_WEEKS))
    return aggregate(chunk_starts, make_state(zero, no_alarms), process_chunk).alarms


def _trim_outliers(descending_values: Column, moments: Column) -> Column:
    """Iteratively remove outliers, returning the final moments (`left`) and pass count (`passes`).

    Each pass removes only the highest remaining values, so a single scan of the sorted values
    performs all passes. A value is removed in the current pass if it is an outlier relative to the
    moments at the start of that pass (`judged_by`). If it is an outlier only relative to the
    remaining values, it starts the next pass.
    """

    def make_state(
        pass_moments: Column, remaining: Column, n_passes: Column, done: bool
    ) -> Column:
        return struct(
            pass_moments.alias("judged_by"),
            remaining.alias("left"),
            n_passes.alias("passes"),
            lit(done).alias("done"),
        )

    def process_value(acc: Column, value: Column) -> Column:
        remaining = acc.left
        trimmed = _moments_struct(
            remaining.n - 1, remaining.sum - value, remaining.squares - _squared(value)
        )
        current_pass = greatest(acc.passes, lit(1))
        return (
            when(acc.done, acc)
            .when(
                _is_outlier(value, acc.judged_by),
                make_state(acc.judged_by, trimmed, current_pass, False),
            )
            .when(
                _is_outlier(value, remaining),
                make_state(remaining, trimmed, acc.passes + 1, False),
            )
            .otherwise(make_state(remaining, remaining, acc.passes, True))
        )

    return aggregate(
        descending_values, make_state(moments, moments, lit(0), False), process_value
    )


def _squared(value: Column) -> Column:
    return value.cast("decimal(19,0)") * value.cast("decimal(18,0)")


def _moments_struct(n: Column, total: Column, sum_of_squares: Column) -> Column:
    return struct(
        n.alias("n"),
        total.alias("sum"),
        sum_of_squares.cast(_EXACT_DECIMAL_TYPE).alias("squares"),
    )


def _scaled_variance(moments: Column) -> Column:
    """Return the population variance multiplied by n squared, which is always an integer."""
    return moments.n * moments.squares - _squared(moments.sum)


def _is_outlier(value: Column, moments: Column) -> Column:
    """Check whether value - mean > 3 stddev, with both sides multiplied by n and squared."""
    scaled_deviation = moments.n * value - moments.sum
    return (scaled_deviation > 0) & (
        _squared(scaled_deviation) > OUTLIER_STDDEVS**2 * _scaled_variance(moments)
    )
