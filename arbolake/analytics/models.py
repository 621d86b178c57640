"""Spark ML models trained across all series: forecasting, early warning and season clustering.

To prevent data leakage, features are backward-looking and training uses only examples whose
outcome was known before the test period began. Predictions are therefore point-in-time correct.
"""

import math
from datetime import date, timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    exp,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sin,
    try_divide,
    when,
)

from arbolake.analytics.series import (
    SERIES_COLUMNS,
    deduplicate_by_week_start,
    deduplicate_by_week_number,
    series_window,
    value_at_week_offset,
)
from arbolake.functions.columns import (
    valid_cases,
    finite_or_null,
    is_high_alert,
    is_valid_alert,
    is_low_alert,
    total,
)
from arbolake.functions.periods import LAST_WEEK
from arbolake.sources.scratch import materialize

FORECAST_WEEKS = 4
WARNING_WEEKS = 2
SEASON_TYPES = 3
SEASON_BINS = 13
MIN_SEASON_WEEKS = 48
MIN_SEASON_CASES = 50

_L2_PENALTY = 1e-3
# Task completion order is nondeterministic, so a fitted weight's last digits vary between runs.
_WEIGHT_DIGITS = 6


def forecast_cases(bronze: DataFrame, test_from: date) -> DataFrame:
    """Return four-week-ahead case forecasts and actuals for each week from `test_from` onward.

    A ridge regression predicts the change in log cases, so without usable training data the
    forecast falls back to the current count.
    """
    weeks = (
        deduplicate_by_week_start(bronze)
        .where(col("casos") >= 0)
        .withColumn("level", log1p("casos"))
    )
    log_cases = col("level")
    features = _build_trend_features()
    examples = _build_examples(weeks, features, "casos", FORECAST_WEEKS, keep=["casos"])
    examples = examples.withColumn("label", log1p("outcome") - log_cases)

    estimator = LinearRegression(solver="normal", regParam=_L2_PENALTY)
    log_change = _fit_linear_model(
        estimator,
        _select_training_examples(examples, test_from, FORECAST_WEEKS),
        list(features),
    )
    predicted = expm1(
        greatest(least(log_cases + log_change, lit(math.log(2**31))), lit(0.0))
    )
    return _select_test_examples(examples, test_from).select(
        *SERIES_COLUMNS,
        "data_ini_se",
        "casos",
        col("outcome").alias("actual"),
        predicted.alias("predicted"),
    )


def warn_of_escalation(bronze: DataFrame, test_from: date) -> DataFrame:
    """Predict high-alert probability two weeks after each low-alert week since `test_from`."""
    weeks = (
        deduplicate_by_week_start(bronze)
        .where(is_valid_alert())
        .withColumn(
            "level", coalesce(log1p(valid_cases()), _safe_log1p("casos_est"), lit(0.0))
        )
        .withColumn("incidence", _safe_log1p("p_inc100k"))
        .withColumn("high", is_high_alert().cast("double"))
    )
    features = _build_trend_features() | {
        "alert": col("nivel") - 1,
        "alert_lately": _rolling_mean("nivel", -4, 0) - 1,
        "high_lately": _rolling_mean("high", -4, -1),
        "high_usually": _rolling_mean("high", Window.unboundedPreceding, 0),
        "incidence_now": col("incidence"),
        "incidence_lately": _rolling_mean("incidence", -4, 0),
        "spreading": when(col("p_rt1").between(0, 1), col("p_rt1")),
        "receptive": col("receptivo") > 0,
        "transmitting": col("transmissao") > 0,
    }
    examples = _build_examples(weeks, features, "nivel", WARNING_WEEKS, keep=["nivel"])
    examples = examples.where(is_low_alert()).withColumn(
        "label", is_high_alert("outcome").cast("double")
    )

    estimator = LogisticRegression(regParam=_L2_PENALTY, maxIter=30, tol=1e-4)
    log_odds = _fit_linear_model(
        estimator,
        _select_training_examples(examples, test_from, WARNING_WEEKS),
        list(features),
    )
    return _select_test_examples(examples, test_from).select(
        *SERIES_COLUMNS,
        "data_ini_se",
        is_high_alert("outcome").alias("escalated"),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def cluster_seasons(bronze: DataFrame) -> DataFrame:
    """Cluster series-years with enough weeks and cases into three season types using k-means.

    A season's feature vector is its share of cases in each four-week bin of the year. `distance`
    is the squared Euclidean distance to its cluster centroid.
    """
    week_bin = least(floor((col("week") - 1) / 4), lit(SEASON_BINS - 1))
    cases = col("casos")
    shares = {
        f"share_{bin_index}": try_divide(
            total(when(week_bin == bin_index, cases)), total(cases)
        )
        for bin_index in range(SEASON_BINS)
    }
    seasons = materialize(
        deduplicate_by_week_number(bronze)
        .where((cases >= 0) & col("week").between(1, LAST_WEEK))
        .groupBy(*SERIES_COLUMNS, "ano")
        .agg(
            count("*").alias("n_weeks"),
            F.sum("casos").alias("casos"),
            *[share.alias(name) for name, share in shares.items()],
        )
        .where((col("n_weeks") >= MIN_SEASON_WEEKS) & (cases >= MIN_SEASON_CASES))
    )

    season_vectors = VectorAssembler(
        inputCols=list(shares), outputCol="features"
    ).transform(seasons)
    if season_vectors.isEmpty():
        clustered = season_vectors.withColumn("cluster_no", lit(0))
    else:
        # Unlike the default, the row solver handles having fewer distinct vectors than clusters.
        estimator = KMeans(
            k=SEASON_TYPES, predictionCol="cluster_no", seed=0, tol=1e-3, solver="row"
        )
        clustered = estimator.fit(season_vectors).transform(season_vectors)
    # One row per cluster, so it is small enough to broadcast.
    centroids = clustered.groupBy("cluster_no").agg(
        *[avg(n).alias(f"mean_{n}") for n in shares]
    )
    distance_sql = " + ".join(f"pow({name} - mean_{name}, 2)" for name in shares)
    return clustered.join(broadcast(centroids), "cluster_no").selectExpr(
        *SERIES_COLUMNS, "ano", "casos", "cluster_no", f"{distance_sql} AS distance"
    )


def _safe_log1p(column_name: str) -> Column:
    return when(finite_or_null(col(column_name)) >= 0, log1p(column_name))


def _rolling_mean(column_name: str, start_offset: int, end_offset: int) -> Column:
    """Return the mean over an inclusive range of week offsets relative to the current row."""
    return avg(column_name).over(series_window().rangeBetween(start_offset, end_offset))


def _build_trend_features() -> dict[str, Column]:
    """Build lag and rolling features from the log cases in `level`, plus seasonal harmonics."""
    log_cases = col("level")
    expanding_mean = _rolling_mean("level", Window.unboundedPreceding, 0)
    features = {
        "level": log_cases,
        "unreported": _safe_log1p("casos_est") - log_cases,
        "last_week": _rolling_mean("level", -1, -1) - log_cases,
        "last_month": _rolling_mean("level", -4, -2) - log_cases,
        "month_before": _rolling_mean("level", -8, -5) - log_cases,
        "usual": expanding_mean - log_cases,
        "change_a_year_ago": _rolling_mean("level", -50, -46)
        - _rolling_mean("level", -54, -50),
    }
    angle = dayofyear("data_ini_se") * (2 * math.pi / 365.25)
    for harmonic in (1, 2):
        for name, fourier_term in (
            ("sin", sin(angle * harmonic)),
            ("cos", cos(angle * harmonic)),
        ):
            features[f"{name}_{harmonic}"] = fourier_term
            features[f"usual_{name}_{harmonic}"] = fourier_term * expanding_mean
    return features


def _build_examples(
    weeks: DataFrame,
    features: dict[str, Column],
    target: str,
    horizon: int,
    keep: list[str],
) -> DataFrame:
    """Build a feature row for each week with a known `outcome`, filling null features with zero."""
    examples = weeks.select(
        *SERIES_COLUMNS,
        "data_ini_se",
        *keep,
        value_at_week_offset(target, horizon).alias("outcome"),
        *[value.cast("float").alias(name) for name, value in features.items()],
    )
    return materialize(
        examples.where(col("outcome").isNotNull()).fillna(0, list(features))
    )


def _select_training_examples(
    examples: DataFrame, test_from: date, horizon: int
) -> DataFrame:
    return examples.where(
        col("data_ini_se") < lit(test_from - timedelta(weeks=horizon))
    )


def _select_test_examples(examples: DataFrame, test_from: date) -> DataFrame:
    return examples.where(col("data_ini_se") >= lit(test_from))


def _fit_linear_model(
    estimator: Estimator, examples: DataFrame, feature_names: list[str]
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression.

    Returns zero if there are no training examples or all labels are equal.
    """
    (has_label_variance,) = examples.agg(F.min("label") < F.max("label")).first()
    if not has_label_variance:
        return lit(0.0)
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    weights = zip(
        [*feature_names, "1"], [*model.coefficients.toArray(), model.intercept]
    )
    return expr(
        " + ".join(f"{name} * {weight:.{_WEIGHT_DIGITS}f}D" for name, weight in weights)
    )
