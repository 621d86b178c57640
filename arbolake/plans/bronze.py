"""Insert and upsert operations for the bronze table.

In addition to the 30 data fields, each row stores its `row_id`, the `line_id` of its source raw
line (if any), its last write time and its `last_action` (insert or update).
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from arbolake.functions.columns import timestamp_ntz_literal
from arbolake.functions.periods import utc_now
from arbolake.operators.joins import sparse_lookup_join
from arbolake.operators.merge import (
    MergeRule,
    changed_columns_condition,
    newer_version_condition,
)
from arbolake.plans.writes import merge_into
from arbolake.schema import FIELDS, ROW_KEY
from arbolake.sources.partitions import Partition
from arbolake.sources.table import Table, Version

# A row inserted and then updated in the same run keeps 'insert' as its last action.
_UPDATE_IF_CHANGED = MergeRule(
    only_if=changed_columns_condition([name for name in FIELDS if name not in ROW_KEY]),
    assign={"last_action": "IF(written_at = new_written_at, last_action, 'update')"},
    row_number="row_id",
)
_UPDATE_IF_NEWER = replace(
    _UPDATE_IF_CHANGED, only_if=newer_version_condition("line_id")
)
_NOT_OLDER = "(versao_modelo IS NULL OR new_versao_modelo >= versao_modelo)"
_UPDATE_UNLESS_OLDER = replace(
    _UPDATE_IF_CHANGED, only_if=f"{_NOT_OLDER} AND {_UPDATE_IF_CHANGED.only_if}"
)


def upsert_bronze(
    bronze: Table, source_df: DataFrame, at: datetime | None = None
) -> list[Partition]:
    """Upsert `source_df` by id, updating all fields of matched rows and inserting the rest."""
    return _upsert(bronze, source_df, _UPDATE_IF_CHANGED, at)


def upsert_newer(
    bronze: Table, source_df: DataFrame, at: datetime | None = None
) -> list[Partition]:
    """Like `upsert_bronze`, but update only from a newer version, breaking ties by `line_id`."""
    return _upsert(bronze, source_df, _UPDATE_IF_NEWER, at)


def upsert_unless_older(
    bronze: Table, source_df: DataFrame, at: datetime | None = None
) -> list[Partition]:
    """Like `upsert_bronze`, but skip source rows with an older version than the target row."""
    return _upsert(bronze, source_df, _UPDATE_UNLESS_OLDER, at)


def with_actions(
    bronze: Table, source_df: DataFrame, previous_version: Version
) -> DataFrame:
    """Return the bronze rows after an upsert, with an added `action` column.

    The action is 'insert' for new rows, 'update' for existing rows that now have the source
    version (even if no values changed), and 'keep' otherwise.
    """
    versions_df = source_df.select(*ROW_KEY, struct("versao_modelo").alias("merged"))
    is_existing = col("row_id") <= lit(previous_version.highest)
    existing_action = when(
        col("merged") == struct("versao_modelo"), "update"
    ).otherwise("keep")
    joined_df = sparse_lookup_join(
        bronze.read(), versions_df, ROW_KEY, "left", salt="row_id"
    )
    action = when(is_existing, existing_action).otherwise("insert")
    return joined_df.withColumn("action", action).drop("merged")


def insert_bronze(
    bronze: Table, df: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Append rows whose ids are known to be new and return the written rows."""
    return bronze.append(_with_insert_metadata(bronze, df, at), at)


def _upsert(
    bronze: Table, source_df: DataFrame, rule: MergeRule, at: datetime | None
) -> list[Partition]:
    bronze = bronze.pinned()
    return merge_into(bronze, _with_insert_metadata(bronze, source_df, at), rule, at)


def _with_insert_metadata(
    bronze: Table, df: DataFrame, at: datetime | None
) -> DataFrame:
    line_id_expr = "line_id" if "line_id" in df.columns else "bigint(NULL) AS line_id"
    inserts_df = df.selectExpr(
        "disease", *FIELDS, line_id_expr, "'insert' AS last_action"
    )
    return bronze.numbered(
        inserts_df.withColumn("written_at", timestamp_ntz_literal(at or utc_now())),
        "row_id",
    )
