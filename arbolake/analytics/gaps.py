"""Gap detection, gap filling and refetch planning for weekly series."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from arbolake.analytics.series import (
    SERIES_COLUMNS,
    deduplicate_by_week_start,
    series_window,
    select_series_rows,
)
from arbolake.functions.columns import (
    epidemiological_week,
    finite_or_null,
    valid_population,
    starts_on_sunday,
)
from arbolake.functions.periods import SETTLING_WEEKS
from arbolake.functions.week_sets import explode_runs, week_range_mask, weeks_within_run
from arbolake.schema import MUNICIPALITY_DISEASE_KEY, RAW_FILE_KEY, SERIES_KEY


def find_missing_weeks(bronze: DataFrame, last_sunday: date) -> DataFrame:
    """Return the ranges of missing weeks between each series' first week and `last_sunday`."""
    gap_start = col("first_missing")
    gap_end = col("last_missing")
    return (
        _get_stored_weeks(bronze, last_sunday)
        .select(
            *SERIES_COLUMNS, date_add("data_ini_se", 7).alias("first_missing"), gap_end
        )
        .where(gap_start <= gap_end)
        .withColumn("n_weeks", (datediff(gap_end, gap_start) / 7 + 1).cast("int"))
        .withColumn("open_ended", gap_end == lit(last_sunday))
    )


def build_refetch_plan(bronze: DataFrame, last_sunday: date) -> DataFrame:
    """Build the minimal set of requests covering missing or provisional weeks in bronze.

    Counts keep rising for several weeks, but the weekly collection fetches each week only once.
    A week is provisional if it should be final by `last_sunday` but all its versions predate the
    end of its settling period. A request covers all districts, so `n_missing` and `n_provisional`
    count the requested weeks that are missing or provisional, respectively, in any district.
    """
    stored_week = col("data_ini_se")
    refetch_week = col("sunday")
    is_early_version = datediff("versao_modelo", stored_week) < 7 * SETTLING_WEEKS
    is_provisional = is_early_version & (
        stored_week <= lit(last_sunday - timedelta(weeks=SETTLING_WEEKS))
    )
    refetch_start = when(is_provisional, stored_week).otherwise(
        date_add(stored_week, 7)
    )
    weeks_to_refetch = sequence(refetch_start, "last_missing", expr("INTERVAL 7 DAY"))
    year, week = epidemiological_week(refetch_week)
    yearly_masks = (
        _get_stored_weeks(bronze, last_sunday)
        .where(refetch_start <= col("last_missing"))
        .withColumn("sunday", explode(weeks_to_refetch))
        .withColumn("weeks", week_range_mask(week, week))
        .groupBy(*MUNICIPALITY_DISEASE_KEY, year.alias("ano"))
        .agg(
            bit_or(when(refetch_week > stored_week, col("weeks")).otherwise(0)).alias(
                "missing"
            ),
            bit_or(when(refetch_week == stored_week, col("weeks")).otherwise(0)).alias(
                "provisional"
            ),
        )
    )
    return yearly_masks.select(
        "*", explode_runs(col("missing").bitwiseOR(col("provisional")))
    ).select(
        *RAW_FILE_KEY,
        "ew_start",
        "ew_end",
        bit_count(weeks_within_run(col("missing"))).alias("n_missing"),
        bit_count(weeks_within_run(col("provisional"))).alias("n_provisional"),
    )


def fill_gaps(bronze: DataFrame) -> DataFrame:
    """Fill missing weeks in each series, interpolating temperature and forward-filling population.

    Neighbouring values are computed on the stored weeks, then each row is exploded to cover the
    gap that follows it.
    """
    temperature = finite_or_null(col("tempmed")).cast("double")
    reading = when(
        temperature.isNotNull(), struct("week_no", temperature.alias("value"))
    )
    running_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    last_week = coalesce(lead("week_no").over(series_window()) - 1, "week_no")
    # A preceding frame in descending order is O(n); an unbounded following frame would be O(n^2).
    descending_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("week_no"))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    stored_weeks = deduplicate_by_week_start(bronze).withColumns(
        {
            "pop": last(valid_population(), ignorenulls=True).over(running_window),
            "before": last(reading, ignorenulls=True).over(running_window),
            "last_week": last_week,
            "after": last(reading, ignorenulls=True).over(lookahead_window),
        }
    )

    week = col("week")
    prev_reading = col("before")
    next_reading = col("after")
    week_offset = (week - col("week_no")).cast("int")
    has_reading = week == prev_reading.week_no
    weight = try_divide(
        week - prev_reading.week_no, next_reading.week_no - prev_reading.week_no
    )
    interpolated = (
        prev_reading.value + (next_reading.value - prev_reading.value) * weight
    )
    return stored_weeks.withColumn(
        "week", explode(sequence("week_no", "last_week"))
    ).select(
        *SERIES_COLUMNS,
        date_add("data_ini_se", week_offset * 7).alias("data_ini_se"),
        (week_offset == 0).alias("observed"),
        when(week_offset == 0, col("casos")).alias("casos"),
        "pop",
        when(has_reading, prev_reading.value).otherwise(interpolated).alias("tempmed"),
        (interpolated.isNotNull() & ~has_reading).alias("temp_filled"),
    )


def _get_stored_weeks(bronze: DataFrame, last_sunday: date) -> DataFrame:
    """Return each series' stored weeks with their latest version and the end of the following gap.

    If no gap follows, `last_missing` equals the week's start date.
    """
    week_start = col("data_ini_se")
    end_date = lit(last_sunday)
    next_week_start = lead(week_start).over(
        Window.partitionBy(*SERIES_KEY).orderBy(week_start)
    )
    return (
        select_series_rows(bronze.where(starts_on_sunday() & (week_start <= end_date)))
        .groupBy(*SERIES_KEY, week_start)
        .agg(F.max("versao_modelo").alias("versao_modelo"))
        .withColumn("last_missing", coalesce(date_sub(next_week_start, 7), end_date))
    )
