"""Upserts of source rows into a target table, and the resulting change feed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from arbolake.operators.joins import (
    anti_join,
    lookup_join,
    prepare_lookup_join,
    sparse_lookup_join,
)
from arbolake.operators.newest import latest_per_id
from arbolake.schema import FIELDS, ROW_KEY


@dataclass(frozen=True)
class MergeRule:
    """How an upsert updates a matched row. By default every column is copied from the source.

    SQL expressions refer to target columns by name and to source columns as `new_<name>`.

    Attributes:
        only_if: SQL condition that must be true for the row to be updated.
        assign: SQL expressions for the columns that are not copied directly from the source.
        row_number: For a table that allows duplicate keys, the column that distinguishes their
            rows. It is never updated.
    """

    only_if: str = "true"
    assign: Mapping[str, str] = field(default_factory=dict)
    row_number: str | None = None

    def new_value(self, name: str) -> str:
        """Return the SQL expression for a column's value after an update."""
        return name if name == self.row_number else self.assign.get(name, f"new_{name}")


UPDATE_ALL = MergeRule()


def newer_version_condition(sequence_col: str) -> str:
    """Return an `only_if` condition that keeps an id's latest version despite out-of-order data."""
    return f"(new_versao_modelo, new_{sequence_col}) > (versao_modelo, {sequence_col})"


def changed_columns_condition(columns: Sequence[str]) -> str:
    """Return an `only_if` condition that skips the update if none of `columns` would change."""
    return f"NOT ({' AND '.join(f'{name} <=> new_{name}' for name in columns)})"


class Merge:
    """A merge of a source with one row per key into a target with the same columns."""

    def __init__(
        self, source: DataFrame, key: Sequence[str], rule: MergeRule = UPDATE_ALL
    ):
        self._source = source
        self._key = list(key)
        self._rule = rule
        value_exprs = [
            f"{name} AS new_{name}" for name in source.columns if name not in key
        ]
        self._incoming = source.selectExpr(*key, "true AS _incoming", *value_exprs)

    def matched(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is in the source."""
        return self._join(target, "left_semi")

    def changes(self, target: DataFrame, *preimage_cols: str) -> DataFrame:
        """Return the updated rows, with their new values, and the inserted rows in a single join.

        For an update, `_replaces` is a hash of the target row, and the struct `_before` holds its
        key and the previous values of `preimage_cols`. Both are null for an insert.
        """

        def merge_expr(name: str) -> str:
            expr = f"IF(_stored, {self._rule.new_value(name)}, new_{name}) AS {name}"
            return name if name in self._key else expr

        flagged = target.withColumn("_stored", lit(True))
        preimage_sql = ", ".join(dict.fromkeys([*self._key, *preimage_cols]))
        return (
            sparse_lookup_join(
                flagged, self._incoming, self._key, "right", self._rule.row_number
            )
            .where(f"_stored IS NULL OR ({self._rule.only_if})")
            .selectExpr(
                f"IF(_stored, {self._digest(target)}, NULL) AS _replaces",
                f"IF(_stored, struct({preimage_sql}), NULL) AS _before",
                *map(merge_expr, target.columns),
            )
        )

    def spared(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the target rows not replaced by `changes`. Both inputs should be materialized."""
        updates = changes.where("_replaces IS NOT NULL")
        join_key = [*self._key, "_replaces"]
        hashed = target.withColumn("_replaces", F.expr(self._digest(target)))
        unchanged = sparse_lookup_join(
            hashed, updates.select(*join_key), join_key, "left_anti"
        )
        return unchanged.selectExpr(*target.columns)

    def updated(self, target: DataFrame) -> DataFrame:
        """Return all target rows with the updates applied."""

        def merge_expr(name: str) -> str:
            expr = f"IF(_updated, {self._rule.new_value(name)}, {name}) AS {name}"
            return name if name in self._key else expr

        return (
            self._join(target, "left")
            .withColumn("_updated", F.expr(f"_incoming AND ({self._rule.only_if})"))
            .selectExpr(*map(merge_expr, target.columns))
        )

    def inserted(self, target: DataFrame) -> DataFrame:
        """Return the source rows whose key is not in the target."""
        inserts = anti_join(self._source, self.matched(target), self._key)
        return inserts.selectExpr(*target.columns)

    def _digest(self, target: DataFrame) -> str:
        """Return SQL for a non-null hash that distinguishes target rows with the same key."""
        return f"xxhash64({self._rule.row_number or ', '.join(target.columns)})"

    @cached_property
    def _join(self) -> Callable[[DataFrame, str], DataFrame]:
        return prepare_lookup_join(
            self._incoming, self._key, salt=self._rule.row_number
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    rule: MergeRule = UPDATE_ALL,
) -> DataFrame:
    """Update the matched target rows and insert the unmatched source rows.

    `source` must have the same columns and one row per key. Source nulls overwrite target values.
    Duplicate keys in the target are preserved, and null keys never match.
    """
    merge = Merge(source, key, rule)
    return merge.updated(target).union(merge.inserted(target))


def with_upsert_action(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each source row with its upsert `action`: 'update' or 'insert'."""
    existing_keys = target.select(*key).distinct().withColumn("action", lit("update"))
    return source.join(existing_keys, list(key), "left").fillna({"action": "insert"})


def pack_fields(df: DataFrame, struct_name: str) -> DataFrame:
    """Select the row key and a struct of the 30 fields for null-safe and NaN-safe comparison."""
    return df.selectExpr(*ROW_KEY, f"struct({', '.join(FIELDS)}) AS {struct_name}")


def build_change_feed(bronze: DataFrame, source: DataFrame) -> DataFrame:
    """Return the inserts and updates from merging `source` (one row per key), excluding no-ops."""
    matched = lookup_join(
        bronze, source.select(*ROW_KEY), ROW_KEY, "left_semi", salt="row_id"
    )
    existing = pack_fields(latest_per_id(matched, "row_id"), "old")
    old, new = col("old"), col("new")
    changed_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in FIELDS
    )
    return (
        pack_fields(source, "new")
        .join(existing, ROW_KEY, "left")
        .where(~old.eqNullSafe(new))
        .select(
            "disease",
            "id",
            when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            when(old.isNotNull(), F.expr(f"concat_ws(',', {changed_sql})")).alias(
                "changed_fields"
            ),
            old.casos.alias("casos_before"),
            new.casos.alias("casos_after"),
            coalesce(new.versao_modelo < old.versao_modelo, lit(False)).alias(
                "goes_back"
            ),
        )
    )
