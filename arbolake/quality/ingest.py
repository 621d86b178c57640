"""Compute dry-run counts for an ingest without parsing full rows or writing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from arbolake.functions.columns import municipality_code, total
from arbolake.functions.csv_text import read_field
from arbolake.functions.periods import Period
from arbolake.operators import due
from arbolake.operators.merge import with_upsert_action
from arbolake.operators.planning import explode_diseases
from arbolake.operators.tally import sum_by_key
from arbolake.run import Run
from arbolake.schema import MUNICIPALITY_DISEASE_KEY, ROW_KEY


def compute_ingest_counts(
    existing_files: DataFrame,
    incoming_lines: DataFrame,
    checkpoints: DataFrame,
    bronze: DataFrame,
    run: Run,
) -> DataFrame:
    """Return counts of due files and data line outcomes for each disease in the run.

    `existing_files` lists the due files that exist, and `incoming_lines` contains their data lines.
    """
    due_files = due.due_files(checkpoints, run.period, run.diseases)
    counts = sum_by_key(
        ["disease"],
        explode_diseases(
            existing_files.sparkSession.range(1, numPartitions=1).select(), run.diseases
        ),
        due_files.selectExpr("disease", "1 AS files_due", "1 AS files_missing"),
        existing_files.selectExpr("disease", "-1 AS files_missing"),
        _count_line_outcomes(incoming_lines, checkpoints, bronze, run.period),
    )
    return counts.withColumn("will_write", col("updates") + col("inserts") > 0)


def _count_line_outcomes(
    incoming_lines: DataFrame, checkpoints: DataFrame, bronze: DataFrame, period: Period
) -> DataFrame:
    """Count line outcomes by id, then by municipality and disease, so each join sees one row per key."""
    has_id = col("id").isNotNull()
    action = col("action")
    id_counts = (
        incoming_lines.withColumn("id", read_field("id")).groupBy(*ROW_KEY).count()
    )
    pair_counts = (
        with_upsert_action(bronze, id_counts, ROW_KEY)
        .groupBy(municipality_code().alias("cod_municipio"), "disease")
        .agg(
            F.sum("count").alias("data_lines"),
            total(when(has_id, col("count"))).alias("keyed"),
            count_if(has_id & (action == "update")).alias("known"),
            count_if(has_id & (action == "insert")).alias("new"),
        )
    )
    not_due_flags = checkpoints.select(
        *MUNICIPALITY_DISEASE_KEY, (due.due_reason(period) == due.NOT_DUE).alias("held")
    )
    n_keyed_lines = col("keyed")
    n_existing_ids = col("known")
    n_new_ids = col("new")
    is_due = ~col("held").eqNullSafe(True)
    return pair_counts.join(not_due_flags, MUNICIPALITY_DISEASE_KEY, "left").select(
        "disease",
        "data_lines",
        (col("data_lines") - n_keyed_lines).alias("null_ids"),
        when(~is_due, n_keyed_lines).alias("filtered"),
        when(is_due, n_keyed_lines - n_existing_ids - n_new_ids).alias("superseded"),
        when(is_due, n_existing_ids).alias("updates"),
        when(is_due, n_new_ids).alias("inserts"),
    )
