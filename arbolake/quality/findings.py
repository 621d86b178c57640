"""Convert named conditions into data quality findings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, when


def explode_findings(
    df: DataFrame, conditions: dict[str, Column], output_col: str
) -> DataFrame:
    """Return one row per input row and matching condition, with the condition's name in `output_col`."""
    findings = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    # Most rows match no condition, and filtering them out is much cheaper than exploding empty arrays.
    return df.where(reduce(or_, conditions.values())).withColumn(
        output_col, explode(findings)
    )
