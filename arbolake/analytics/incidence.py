"""Geographic aggregations of case counts and incidence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from arbolake.analytics.series import (
    deduplicate_by_week_start,
    deduplicate_by_week_number,
    with_municipality,
)
from arbolake.functions.columns import finite_or_null, is_high_alert, valid_population
from arbolake.operators.joins import lookup_join
from arbolake.schema import DISEASES
from arbolake.sources.scratch import materialize

INCIDENCE_SCALE = 100_000
_QUANTILE_ACCURACY = 10_000


def compute_state_incidence(
    bronze: DataFrame, municipality_sheet: DataFrame
) -> DataFrame:
    """Compute weekly cases, population and incidence per disease and state (code 0 if unknown)."""
    return (
        _get_valid_weeks(with_municipality(bronze, municipality_sheet, "cod_uf"))
        .fillna({"cod_uf": 0})
        .groupBy("disease", "cod_uf", "data_ini_se")
        .agg(
            count("*").alias("n_series"),
            *_incidence_aggregates(),
            count_if(is_high_alert()).alias("n_alert"),
        )
    )


def get_top_municipalities(bronze: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` municipalities by incidence for each disease and week.

    Spark applies the rank limit in each task before the shuffle, so no task has to gather all
    rows for a week.
    """
    rank_window = Window.partitionBy("data_ini_se", "disease").orderBy(
        desc("incidence"), desc("casos"), "cod_municipio"
    )
    return (
        _get_valid_weeks(bronze)
        .groupBy("disease", "data_ini_se", "cod_municipio")
        .agg(*_incidence_aggregates())
        .where(col("casos") > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select(
            "disease",
            "data_ini_se",
            "rank_no",
            "cod_municipio",
            "casos",
            "pop",
            "incidence",
        )
    )


def compute_neighbour_incidence(
    bronze: DataFrame, municipality_sheet: DataFrame
) -> DataFrame:
    """Compare each municipality's weekly incidence with that of the rest of its region.

    A low-alert municipality with high-alert neighbours is likely to escalate too. Neighbour metrics
    are the regional totals minus the municipality's own values, which avoids a pairwise self-join.
    """
    region_week_key = ["regiao", "data_ini_se", "disease"]
    rows_with_region = with_municipality(bronze, municipality_sheet, "regiao").where(
        "regiao IS NOT NULL"
    )
    municipality_totals = materialize(
        _get_valid_weeks(rows_with_region)
        .groupBy(*region_week_key, "cod_municipio")
        .agg(
            *_incidence_aggregates(),
            F.max(when(is_high_alert(), 1).otherwise(0)).alias("on_alert"),
        )
    )
    region_totals = materialize(
        municipality_totals.groupBy(*region_week_key).agg(
            count("*").alias("all_places"),
            *[
                F.sum(name).alias(f"all_{name}")
                for name in ("casos", "pop", "on_alert")
            ],
        )
    )
    return lookup_join(
        municipality_totals,
        region_totals,
        region_week_key,
        "inner",
        salt="cod_municipio",
    ).selectExpr(
        "disease",
        "cod_municipio",
        "data_ini_se",
        "regiao",
        "incidence",
        "all_places - 1 AS n_neighbours",
        "all_on_alert - on_alert AS neighbours_on_alert",
        f"try_divide({INCIDENCE_SCALE}D * (all_casos - casos), all_pop - pop) neighbour_incidence",
    )


def compute_annual_rollup(
    bronze: DataFrame, municipality_sheet: DataFrame
) -> DataFrame:
    """Roll up annual cases, peak week and share of parent by municipality, state and country."""
    year_key = ["disease", "ano"]
    yearly_totals = materialize(
        _compute_yearly_totals(with_municipality(bronze, municipality_sheet, "cod_uf"))
    ).selectExpr(
        *year_key,
        "nvl2(cod_municipio, 'municipality', nvl2(state, 'state', 'country')) AS grain",
        "coalesce(cod_municipio, state, 'all') AS place",
        "nvl2(cod_municipio, state, nvl2(state, 'all', NULL)) AS parent",
        "casos",
        "peak_se",
    )
    is_municipality = col("grain") == "municipality"
    municipalities = yearly_totals.where(is_municipality)
    parents = yearly_totals.where(~is_municipality)
    municipality_counts = (
        municipalities.selectExpr(*year_key, "explode(array(parent, 'all')) AS place")
        .groupBy(*year_key, "place")
        .agg(count("*").alias("n_municipalities"))
    )
    totals_with_counts = parents.join(
        municipality_counts, [*year_key, "place"]
    ).unionByName(municipalities.withColumn("n_municipalities", lit(1)))
    parent_totals = parents.selectExpr(
        *year_key, "place AS parent", "casos AS parent_casos"
    )
    parent_share = try_divide("casos", "parent_casos").alias("parent_share")
    return lookup_join(
        totals_with_counts, parent_totals, [*year_key, "parent"], "left", salt="place"
    ).select(
        *year_key,
        "grain",
        "place",
        "casos",
        "n_municipalities",
        "peak_se",
        parent_share,
    )


def compute_cocirculation(
    bronze: DataFrame, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Pivot cases by disease for each municipality and week, and identify the dominant disease."""
    disease = col("disease")
    pivoted = (
        deduplicate_by_week_start(bronze.where(disease.isin(*diseases)))
        .where(col("casos") >= 0)
        .groupBy("cod_municipio", "data_ini_se")
        .agg(
            *[
                F.sum(when(disease == name, col("casos"))).alias(name)
                for name in diseases
            ]
        )
    )
    max_cases = greatest(*diseases, lit(1))
    dominant = coalesce(
        *[when(col(name) == max_cases, name) for name in sorted(diseases)]
    )
    n_circulating = sum(when(col(name) > 0, 1).otherwise(0) for name in diseases)
    return pivoted.withColumns({"n_circulating": n_circulating, "dominant": dominant})


def compute_incidence_quantiles(bronze: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of weekly incidence per disease and year.

    Percentiles are approximated with a mergeable sketch, with a relative rank error of at most 1e-4.
    """
    percentiles = percentile_approx("p_inc100k", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        deduplicate_by_week_number(bronze)
        .where(finite_or_null(col("p_inc100k")).isNotNull())
        .groupBy("disease", "ano")
        .agg(count("*").alias("n_rows"), percentiles.alias("p"))
        .selectExpr(
            "disease", "ano", "n_rows", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def _compute_yearly_totals(bronze: DataFrame) -> DataFrame:
    """Compute annual cases and peak week at municipality, state and country grain.

    State rows have a null `cod_municipio`; country rows also have a null `state`.
    """
    location_key = ["state", "cod_municipio"]
    week_key = ["disease", "ano", "se"]
    return (
        deduplicate_by_week_number(bronze)
        .where(col("casos") >= 0)
        .withColumn("state", expr("nvl(string(cod_uf), 'unknown')"))
        .groupingSets(
            [[*week_key, *location_key], [*week_key, "state"], week_key],
            *week_key,
            *location_key,
        )
        .agg(F.sum("casos").alias("casos"))
        .groupBy("disease", "ano", *location_key)
        .agg(
            F.sum("casos").alias("casos"),
            # Week numbers within a year differ by less than 100, so `se` only breaks ties.
            max_by("se", col("casos") * 100 - col("se")).alias("peak_se"),
        )
    )


def _get_valid_weeks(bronze: DataFrame) -> DataFrame:
    return deduplicate_by_week_start(bronze).where(
        (col("casos") >= 0) & valid_population().isNotNull()
    )


def _incidence_aggregates() -> list[Column]:
    total_cases = F.sum("casos")
    total_population = F.sum("pop")
    incidence = total_cases.cast("double") * INCIDENCE_SCALE / total_population
    return [
        total_cases.alias("casos"),
        total_population.alias("pop"),
        incidence.alias("incidence"),
    ]
