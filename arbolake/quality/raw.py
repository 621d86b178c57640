"""Raw file checks for duplication caused by refetching and for lines stored in the wrong file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from arbolake.functions import csv_text
from arbolake.functions.columns import municipality_code, total
from arbolake.operators.lines import data_lines

# 2^15 HyperLogLog (HLL) registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def estimate_distinct_ids(raw_lines: DataFrame) -> DataFrame:
    """Return exact line counts and approximate distinct id counts per year, per disease and overall.

    A single scan builds an HLL sketch per disease and year; coarser grains merge those sketches.
    """
    yearly_sketches = (
        raw_lines.withColumn("id", csv_text.read_field("id"))
        .withColumn("key", when(col("id").isNotNull(), xxhash64("disease", "id")))
        .groupBy("disease", "ano")
        .agg(
            count("key").alias("n_lines"),
            hll_sketch_agg("key", _SKETCH_BITS).alias("ids"),
        )
        .where(col("n_lines") > 0)
    )
    grains = expr(
        "stack(3, 'year', disease, string(ano), 'disease', disease, 'all', 'total', 'all', 'all')"
    )
    empty_total = raw_lines.sparkSession.sql(
        "SELECT 'total' grain, 'all' disease, 'all' ano"
    )
    return (
        yearly_sketches.select(
            grains.alias("grain", "disease", "ano"), "n_lines", "ids"
        )
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "disease", "ano")
        .agg(
            total("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("ids", True)).alias("approx_ids"),
        )
    )


def find_misfiled_lines(raw_lines: DataFrame) -> DataFrame:
    """Return well-formed data lines whose id or week does not match the file's municipality or year.

    Ingestion selects files by name, so these lines are loaded late or not at all.
    """
    mismatch_condition = "row_municipio <> cod_municipio OR row_ano <> ano"
    return (
        data_lines(raw_lines)
        .withColumns({name: csv_text.read_field(name) for name in ("id", "se")})
        .withColumns(
            {"row_municipio": municipality_code(), "row_ano": expr("int(se div 100)")}
        )
        .where(expr(mismatch_condition) & csv_text.well_formed())
        .select(
            "line_id", "disease", "cod_municipio", "ano", "row_municipio", "row_ano"
        )
    )
