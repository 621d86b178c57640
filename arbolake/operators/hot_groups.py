"""Skew detection: find groups that are too large for one task and compute their slice boundaries.

Sampling only determines how these groups are split across tasks. The joins and running aggregates
that use the boundaries still process every row, so their results are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

SLICE_ROWS_SETTING = "spark.arbolake.minSliceRows"

_MIN_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SkewedGroups:
    """The skewed groups of a table and their slice boundaries.

    Attributes:
        cuts: The sorted lower boundaries of the slices. Stored as a literal, so they are identical
            across tasks and retries.
        n_cuts: The number of boundaries: a few per shuffle partition, regardless of table size.
        groups: Each skewed group's key as the struct `_group`, with its number of `_slices`. It has
            at most `n_cuts` rows and can therefore be broadcast.
    """

    cuts: Column
    n_cuts: int
    groups: DataFrame

    def slice_of(self, sort_key: Column) -> Column:
        """Return the number of boundaries at or below `sort_key`, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(self.cuts, index + step - 1) <= sort_key
            return when(can_advance, index + step).otherwise(index)

        steps = [1 << bit for bit in reversed(range(self.n_cuts.bit_length()))]
        return aggregate(lit(steps), lit(0), advance)


def find_skewed_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str] = ()
) -> SkewedGroups | None:
    """Return the groups larger than one slice, or None if there are none.

    Only the `group_by` and `order_by` columns are read. The sample and the result scale with the
    number of shuffle partitions, not with the data volume.
    """
    spark = df.sparkSession
    sort_keys = df.select(*group_by, *order_by)
    n_rows = sort_keys.count()
    max_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    rows_per_slice = max(min_slice_rows, _SAMPLES_PER_SLICE, n_rows // max_slices)
    if n_rows <= rows_per_slice:
        return None

    rank = row_number().over(
        Window.partitionBy(*group_by).orderBy(*group_by, *order_by)
    )
    n_boundaries, boundaries_json = (
        sort_keys.sample(_SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        .withColumn("_slice", floor(rank / _SAMPLES_PER_SLICE))
        .where(col("_slice") > 0)
        .groupBy(*group_by, "_slice")
        .agg(F.min(struct(*group_by, *order_by)).alias("cut"))
        .agg(count("*"), to_json(sort_array(collect_list("cut"))))
        .first()
    )
    if n_boundaries == 0:
        return None
    # JSON encodes the boundaries as a single literal, regardless of their column types.
    boundaries = from_json(lit(boundaries_json), ArrayType(sort_keys.schema))
    groups = (
        spark.range(1, numPartitions=1)
        .select(inline(boundaries))
        .groupBy(struct(*group_by).alias("_group"))
        .agg((count("*") + 1).alias("_slices"))
    )
    return SkewedGroups(boundaries, n_boundaries, groups)
