"""Utilities for half-open [`start`, `end`) spans of lines, words or bytes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per group. A group should not cross documents."""
    window = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("_opening", merged_start)
        .withColumn("_opening", F.max("_opening").over(window))
        .groupBy(*group_cols, "_opening")
        .agg(F.max("end").alias("end"), *aggregates)
        .withColumnRenamed("_opening", "start")
    )


def collect_spans(
    spans: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each group's spans and collect them into a sorted `spans` array column."""
    merged = merge_spans(spans, group_cols, *aggregates)
    span = struct(*merged.drop(*group_cols).columns)
    return merged.groupBy(*group_cols).agg(
        sort_array(collect_list(span)).alias("spans")
    )


def total_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans, or 0 if the array is null."""
    total = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return coalesce(total, lit(0))


def map_gaps(
    spans: Column, end: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(start, length)` to the gaps before, between and after sorted spans.

    The start position passed to `func` is 1-based.
    """
    return zip_with(
        array_prepend(spans.getField("end"), 0),
        array_append(spans.getField("start"), end),
        lambda start, stop: func(start + 1, stop - start),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
