"""Analytical tables, outbreak alarms and models for epidemiological surveillance."""

from pyspark.sql import DataFrame, SparkSession

from arbolake.analytics import (
    alerts,
    gaps,
    incidence,
    models,
    outbreaks,
    series,
    trends,
)
from arbolake.functions.periods import latest_sunday, season_start
from arbolake.sources.snapshot import Snapshot


def clean_weekly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned table with one row per series and week, including municipality names.

    Revisions are deduplicated, and negative case counts, unknown alert levels and invalid
    populations are set to null, so analysts need not handle them. Municipalities missing from the
    municipality sheet are retained with null names.
    """
    snapshot = Snapshot(spark, folder)
    weekly_df = series.clean_weeks(
        snapshot.read("bronze_rows"), snapshot.read("municipality_sheet")
    )
    return snapshot.new_lake().clean_weeks.overwrite(weekly_df, snapshot.run.time)


def missing_week_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive missing weeks in each series.

    A series is expected to have a row for every Sunday from its first week to the latest Sunday as
    of the run. An `open_ended` range means that the series has stopped reporting.
    """
    snapshot = Snapshot(spark, folder)
    return gaps.find_missing_weeks(
        snapshot.read("bronze_rows"), latest_sunday(snapshot.run.time)
    )


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the requests needed to backfill missing weeks and refresh provisional weeks in bronze.

    The weekly collection fetches each week once, while its case count is still rising. These
    requests fetch the final counts, by epidemiological year and week.
    """
    snapshot = Snapshot(spark, folder)
    return gaps.build_refetch_plan(
        snapshot.read("bronze_rows"), latest_sunday(snapshot.run.time)
    )


def weekly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps so that every series has a row for each consecutive week.

    This gives models and charts evenly spaced rows. Temperature is interpolated and population is
    forward-filled, but case counts are never imputed.
    """
    return gaps.fill_gaps(Snapshot(spark, folder).read("bronze_rows"))


def state_weekly_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cases and incidence per state and disease.

    Incidence is per 100,000 inhabitants and includes only series that reported both cases and
    population, so missing reports do not bias it downward.
    """
    snapshot = Snapshot(spark, folder)
    return incidence.compute_state_incidence(
        snapshot.read("bronze_rows"), snapshot.read("municipality_sheet")
    )


def neighbour_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each municipality's weekly incidence with that of the rest of its region.

    A low-incidence municipality with `neighbours_on_alert` is likely to see a rise next. Neighbour
    incidence is null when no other municipality in the region has reported.
    """
    read_table = Snapshot(spark, folder).read
    return incidence.compute_neighbour_incidence(
        read_table("bronze_rows"), read_table("municipality_sheet")
    )


def annual_case_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up annual cases to municipality, state and country level.

    Each row includes its peak week and its share of the parent level's cases. Municipalities
    missing from the municipality sheet are grouped under the state 'unknown'.
    """
    read_table = Snapshot(spark, folder).read
    return incidence.compute_annual_rollup(
        read_table("bronze_rows"), read_table("municipality_sheet")
    )


def top_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten municipalities with the highest incidence per disease and week.

    Districts are aggregated first, and municipalities without cases are excluded. Ties are broken
    by higher case count, then by lower municipality code.
    """
    return incidence.get_top_municipalities(Snapshot(spark, folder).read("bronze_rows"))


def disease_cocirculation(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot case counts into one column per disease for each municipality and week.

    The three diseases share a vector and symptoms, so areas where they co-circulate need more
    testing. The count for a disease with no report is null, not 0.
    """
    return incidence.compute_cocirculation(Snapshot(spark, folder).read("bronze_rows"))


def incidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of weekly incidence per disease and year, as a basis for thresholds.

    Percentiles are approximated with a sketch: each is an observed value, with a relative rank
    error of at most 0.0001.
    """
    return incidence.compute_incidence_quantiles(
        Snapshot(spark, folder).read("bronze_rows")
    )


def current_alert_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest alert level for each series.

    `weeks_behind` is the age of that report, and `weeks_at_level` is the number of consecutive
    weeks at that level.
    """
    snapshot = Snapshot(spark, folder)
    return alerts.get_alert_summary(
        snapshot.read("bronze_rows"), latest_sunday(snapshot.run.time)
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes of consecutive high-alert weeks.

    High alert is level 3 or 4. A lower level or a missing week ends an episode; a year boundary
    does not.
    """
    return alerts.find_high_alert_episodes(Snapshot(spark, folder).read("bronze_rows"))


def case_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rolling four-week case sums with those four weeks and one year earlier.

    A sum is null unless all four weeks have a count, so a missing week never looks like a decline.
    """
    return trends.compute_four_week_sums(Snapshot(spark, folder).read("bronze_rows"))


def endemic_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the current year's weekly cases against the quartiles of the previous four years.

    The `zone` is 'epidemic' above the upper quartile of the same week, 'alert' above the median,
    'low' below the lower quartile and otherwise 'usual'.
    """
    snapshot = Snapshot(spark, folder)
    return trends.compute_endemic_channel(
        snapshot.read("bronze_rows"), snapshot.run.period
    )


def weather_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate case counts with lagged temperature and humidity.

    A Pearson correlation is computed for each series, weather variable and lag of up to eight weeks
    with at least ten data points. The most strongly correlated lag is the lead time to prepare.
    """
    return trends.compute_weather_correlation(
        Snapshot(spark, folder).read("bronze_rows")
    )


def nowcast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of provisional counts and nowcast estimates against final counts.

    Earlier versions of a week are compared with its latest version, provided that version is dated
    at least five weeks after the week's start. `coverage` is the fraction of estimate intervals
    that contain the final count.
    """
    return trends.compute_nowcast_accuracy(Snapshot(spark, folder).read("staged_rows"))


def outbreak_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' baseline case count and upper limit, excluding outbreak weeks.

    Weeks above the mean plus three standard deviations are removed iteratively until none remain,
    since a large outbreak would otherwise mask smaller ones.
    """
    return outbreaks.compute_baselines(Snapshot(spark, folder).read("bronze_rows"))


def cusum_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks in which a sustained rise in cases triggers a CUSUM alarm.

    The excess over the median of the previous seven reports accumulates across weeks, which detects
    increases too gradual for a single-week threshold.
    """
    return outbreaks.detect_cusum_alarms(Snapshot(spark, folder).read("bronze_rows"))


def case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cases four weeks ahead for the current year, training on previous years.

    A forecast uses no data after its origin week, so comparing `predicted` with `actual` evaluates
    the model without data leakage.
    """
    snapshot = Snapshot(spark, folder)
    return models.forecast_cases(
        snapshot.read("bronze_rows"), season_start(snapshot.run.time.year)
    )


def alert_early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Predict escalation to high alert for the current year, training on previous years.

    Each low-alert week is scored with the probability of level 3 or 4 two weeks later. `escalated`
    holds the observed outcome.
    """
    snapshot = Snapshot(spark, folder)
    test_start_date = season_start(snapshot.run.time.year)
    return models.warn_of_escalation(snapshot.read("bronze_rows"), test_start_date)


def season_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster seasons by how their cases are distributed over the year.

    Only years with at least 48 reported weeks and 50 cases are included. A large `distance`
    indicates an outlier that fits none of the three clusters.
    """
    return models.cluster_seasons(Snapshot(spark, folder).read("bronze_rows"))
