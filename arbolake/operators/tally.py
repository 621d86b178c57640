"""Aggregation of report metrics across multiple tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from arbolake.functions.columns import total


def sum_by_key(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column by key across all DataFrames, defaulting to 0 for missing values.

    The inputs may have different columns. A single aggregation replaces a chain of outer joins.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sums = [total(name).alias(name) for name in combined.columns if name not in key]
    return combined.groupBy(*key).agg(*sums)
