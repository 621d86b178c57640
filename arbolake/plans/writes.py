"""Idempotent table writes: partition-pruned merges and appends that skip existing keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from arbolake.operators.joins import anti_join, fits_broadcast
from arbolake.operators.merge import Merge, MergeRule
from arbolake.schema import ROW_KEY
from arbolake.sources.partitions import Partition
from arbolake.sources.scratch import materialized
from arbolake.sources.table import Table


def append_new(
    table: Table, df: DataFrame, key_cols: Sequence[str], at: datetime | None = None
) -> DataFrame:
    """Append rows with new keys and return the written rows. `df` must have one row per key."""
    return table.append(
        anti_join(df, table.read(), key_cols) if table.exists() else df, at
    )


def merge_into(
    table: Table, source_df: DataFrame, rule: MergeRule, at: datetime | None = None
) -> list[Partition]:
    """Upsert by disease and id in a single commit and return the affected partitions.

    The source is joined once to the candidate target rows, and the changes are materialized. Only
    partitions with updated rows are rewritten; inserts are written alongside the existing files.
    Only the source's buckets are read. The table is created if missing, and a no-op merge commits
    nothing. `source_df` must have one row per key and should be materialized.
    """
    table = table.pinned()
    if not table.exists():
        return table.replace_partitions([], source_df, at)
    merge = Merge(table.with_derived(source_df), ROW_KEY, rule)
    target_df = table.read_buckets_of(source_df)
    keys_df = source_df.select(*ROW_KEY)
    if fits_broadcast(keys_df):
        # Only key columns are scanned in partitions without a match, such as earlier years.
        matched_df = target_df.join(broadcast(keys_df), ROW_KEY, "left_semi")
        target_df = table.read(table.partitions_of(matched_df))
    with materialized(merge.changes(target_df, *table.partition_by)) as changes_df:
        updated_partitions = table.partitions_of(
            changes_df.where("_replaces IS NOT NULL").select("_before.*")
        )
        unchanged_df = merge.spared(table.read(updated_partitions), changes_df)
        return table.replace_partitions(
            updated_partitions,
            changes_df.select(*target_df.columns),
            at,
            kept=unchanged_df,
        )
