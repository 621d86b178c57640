"""Sets of weeks within a year, encoded as bitmasks so that `bit_or` computes their union."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    call_function,
    col,
    inline,
    lit,
    sequence,
)

from arbolake.functions.periods import LAST_WEEK


def week_range_mask(start_week: Column, end_week: Column) -> Column:
    """Build the bitmask for an inclusive week range. Both bounds must be between 1 and 53."""
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, end_week + 1) - call_function(
        "shiftleft", one, start_week
    )


def explode_runs(week_mask: Column) -> Column:
    """Explode a bitmask into one (`ew_start`, `ew_end`) row per maximal run of consecutive weeks."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            sequence(lit(1), lit(LAST_WEEK)),
            lambda week: bit_get(week_mask, week) > bit_get(week_mask, week + offset),
        )

    return inline(arrays_zip(find_boundaries(-1), find_boundaries(1))).alias(
        "ew_start", "ew_end"
    )


def weeks_within_run(week_mask: Column) -> Column:
    """Restrict a bitmask to the weeks from the row's `ew_start` to `ew_end`, inclusive."""
    return week_mask.bitwiseAND(week_range_mask(col("ew_start"), col("ew_end")))
