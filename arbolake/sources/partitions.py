"""Hive-style table partitioning by string or integer columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

Partition = tuple[str | int, ...]

# String values are URL-encoded in directory names. Spark may infer a value that does not start with
# a letter as null or numeric, so it is prefixed with `~`, which the encoding never produces.
_ENCODE_SQL_TEMPLATE = "IF({0} RLIKE '^[A-Za-z]', '', '~') || url_encode({0})"
_DECODE_SQL_TEMPLATE = "url_decode(trim(LEADING '~' FROM {0}))"

_SEPARATOR = "\x1f"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the non-null partition `columns` and their string-typed subset."""

    columns: tuple[str, ...]
    text_columns: tuple[str, ...]

    def of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in `df`, as one small tuple per partition directory."""
        return sorted(map(tuple, df.select(*self.columns).distinct().collect()))

    def among(self, partitions: Sequence[Partition]) -> Column:
        """Build a predicate that matches rows in the given partitions, enabling partition pruning.

        The partitions may all omit the same trailing columns, which then match any value.
        """
        if not partitions:
            return lit(False)
        keys = [_SEPARATOR.join(map(str, partition)) for partition in partitions]
        predicate = concat_ws(_SEPARATOR, *self.columns[: len(partitions[0])]).isin(
            keys
        )
        # These filters are logically redundant, but enable Parquet predicate pushdown for data that
        # is not stored in partition directories.
        for column, values in zip(self.columns, zip(*partitions)):
            predicate = col(column).isin(sorted(set(values))) & predicate
        return predicate

    def encoders(self) -> dict[str, str]:
        """Return SQL expressions that encode each string column for use in a directory name."""
        return {name: _ENCODE_SQL_TEMPLATE.format(name) for name in self.text_columns}

    def decoders(self) -> dict[str, str]:
        """Return SQL expressions that decode the values produced by `encoders`."""
        return {name: _DECODE_SQL_TEMPLATE.format(name) for name in self.text_columns}

    def of_folder(self, path: str) -> Partition:
        """The partition in a path that ends like `disease=zika/ano=2026`."""
        raw_values = dict(
            segment.split("=", 1) for segment in path.split("/") if "=" in segment
        )

        def parse_value(column: str) -> str | int:
            value = unquote(raw_values[column])
            return (
                unquote_plus(value.lstrip("~"))
                if column in self.text_columns
                else int(value)
            )

        return tuple(map(parse_value, self.columns))
