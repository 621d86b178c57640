"""Load the municipality dimension."""

from datetime import datetime

from pyspark.sql import DataFrame

from arbolake.operators.dimension import parse_municipalities
from arbolake.sources.table import Table


def load_municipalities(
    sheet: DataFrame, target: Table, at: datetime | None = None
) -> DataFrame:
    """Overwrite the dimension table with the sheet's municipalities and return the written rows."""
    return target.overwrite(parse_municipalities(sheet), at)
