"""Deduplication of repeated and revised rows to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, desc_nulls_last, max_by, row_number, struct

from arbolake.schema import ROW_KEY


def first_per_key(df: DataFrame, key: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row per key in the given order.

    Spark applies the rank limit within each task before the shuffle (a partial `WindowGroupLimit`
    in the plan), so even a heavily skewed key shuffles only one row per task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key, treating null as lowest."""
    return first_per_key(df, key, *map(desc_nulls_last, order_by))


def latest_per_id(df: DataFrame, sequence_col: str) -> DataFrame:
    """Return the latest row per disease and non-null id, by model version, then arrival order."""
    return latest_per_key(
        df.where("id IS NOT NULL"), ROW_KEY, ["versao_modelo", sequence_col]
    )


def latest_with_count_per_id(df: DataFrame, sequence_col: str) -> DataFrame:
    """Like `latest_per_id`, but also count each id's rows as `n_rows` in a single aggregation."""
    latest_row = max_by(
        struct(*df.drop(*ROW_KEY).columns), struct("versao_modelo", sequence_col)
    )
    return (
        df.where("id IS NOT NULL")
        .groupBy(*ROW_KEY)
        .agg(latest_row.alias("row"), count("*").alias("n_rows"))
        .select(*ROW_KEY, "row.*", "n_rows")
    )


def count_rows_per_id(df: DataFrame) -> DataFrame:
    """Count the rows per disease and non-null id as `n_rows`."""
    return df.where("id IS NOT NULL").groupBy(*ROW_KEY).agg(count("*").alias("n_rows"))
