"""Table maintenance jobs: retention, repair, quarantine and compaction."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from arbolake.functions.periods import RETENTION
from arbolake.operators import lines
from arbolake.operators.joins import lookup_join
from arbolake.operators.newest import latest_per_id
from arbolake.operators.tally import sum_by_key
from arbolake.operators.versions import get_retained_versions
from arbolake.plans.writes import append_new
from arbolake.quality.bronze import find_duplicate_keys
from arbolake.schema import FIELDS, ROW_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialize, materialized
from arbolake.sources.table import Table

MAX_FOLDERS_SETTING = "spark.arbolake.maxFolders"

_MAX_FOLDERS = 100


def prune_revisions(lake: Lake, now: datetime) -> DataFrame:
    """Delete row versions superseded before the retention period and return counts per batch.

    Rows with a null id are not versioned, so they are never superseded.
    """
    table = lake.staged_rows
    batch_key = ["disease", "batch_no"]
    before_df = table.read()
    valid_df = before_df.where("id IS NOT NULL")
    null_id_df = before_df.where("id IS NULL")
    retained_df = get_retained_versions(
        valid_df, ROW_KEY, "received_at", "stage_id", now - RETENTION
    )
    after_df = table.overwrite(retained_df.unionByName(null_id_df), now)
    counts_df = sum_by_key(
        batch_key,
        before_df.selectExpr(*batch_key, "1 AS n_before"),
        after_df.selectExpr(
            *batch_key, "1 AS n_after", "int(superseded_at IS NULL) AS n_current"
        ),
    )
    return counts_df.selectExpr(
        *batch_key,
        "n_current",
        "n_after - n_current AS n_retained",
        "n_before - n_after AS n_expired",
    )


def repair_bronze_keys(lake: Lake, at: datetime | None = None) -> DataFrame:
    """Deduplicate bronze by id and return the removed rows with `reason` and `kept_row_id`.

    Rows are written to `lake.bronze_quarantine` before deletion, so a failure loses no data.
    Only rows with duplicate keys are compared, and only partitions with deletions are rewritten.
    """
    bronze = lake.bronze_rows.pinned()
    bronze_df = bronze.read()
    with materialized(find_duplicate_keys(bronze_df)) as duplicate_keys_df:
        duplicates_df = lookup_join(
            bronze_df, duplicate_keys_df, ROW_KEY, "left_semi", salt="row_id"
        )
        with materialized(latest_per_id(duplicates_df, "row_id")) as latest_df:
            removed_df = materialize(_get_removed_rows(bronze_df, latest_df))
    append_new(lake.bronze_quarantine, removed_df, ["row_id"], at)
    affected_partitions = bronze.partitions_of(removed_df)
    if affected_partitions:
        retained_df = lookup_join(
            bronze.read(affected_partitions),
            removed_df.select("row_id"),
            ["row_id"],
            "left_anti",
        )
        bronze.replace_partitions(affected_partitions, retained_df, at)
    return removed_df


def quarantine_raw_lines(lake: Lake, at: datetime | None = None) -> DataFrame:
    """Append invalid data lines to `lake.raw_quarantine`, skipping those already quarantined.

    Returns the newly quarantined lines.
    """
    invalid_df = lines.find_invalid_lines(lines.data_lines(lake.raw_lines.read()))
    return append_new(lake.raw_quarantine, invalid_df, ["line_id"], at)


def compact_raw_lines(lake: Lake, at: datetime | None = None) -> DataFrame:
    """Rebuild `lake.compacted_rows` with one typed row per id and return reconciliation counts.

    `lake.compaction_quarantine` is overwritten with the invalid lines.
    """
    raw_df = lake.raw_lines.read()
    partition_cols = ["disease", "ano"]
    files_df = materialize(lines.raw_files(raw_df))
    data_lines_df = lines.data_lines(raw_df, files_df)
    quarantined_df = lake.compaction_quarantine.overwrite(
        lines.find_invalid_lines(data_lines_df), at
    )
    # Rebalance to write few files per partition while splitting oversized partitions.
    rebalanced_df = lines.get_latest_valid_lines(data_lines_df).hint(
        "rebalance", *partition_cols
    )
    compacted_df = lake.compacted_rows.overwrite(
        lines.parse_well_formed_fields(rebalanced_df), at
    )
    counts_df = sum_by_key(
        partition_cols,
        files_df.selectExpr(*partition_cols, "1 AS n_files", "data_lines"),
        quarantined_df.selectExpr(*partition_cols, "1 AS quarantined"),
        compacted_df.selectExpr(*partition_cols, "1 AS kept", "casos"),
    )
    return counts_df.selectExpr(
        *partition_cols,
        "n_files",
        "data_lines",
        "quarantined",
        "data_lines - quarantined - kept AS superseded",
        "kept",
        "casos",
    )


def compact_partitions(
    table: Table, at: datetime | None = None, max_folders: int | None = None
) -> bool:
    """Compact partitions that appends have fragmented across too many folders to list quickly.

    Returns whether any partition was compacted. `max_folders` defaults to the session config value.
    """
    table = table.pinned()
    limit = max_folders or int(
        table.spark.conf.get(MAX_FOLDERS_SETTING, str(_MAX_FOLDERS))
    )
    folder_counts = Counter(map(table.partitions.of_folder, table.current().folders))
    fragmented = [
        partition for partition, count in folder_counts.items() if count > limit
    ]
    if fragmented:
        df = table.read(fragmented if table.partition_by else None)
        rebalanced_df = df.hint("rebalance", *table.partition_by)
        if table.partition_by:
            table.replace_partitions(fragmented, rebalanced_df, at)
        else:
            table.overwrite(rebalanced_df, at)
    return bool(fragmented)


def _get_removed_rows(bronze_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return rows with a null id and all but the latest row for each duplicate key."""
    value_cols = [name for name in FIELDS if name not in ROW_KEY]
    retained_df = latest_df.selectExpr(
        *ROW_KEY, *[f"{n} AS kept_{n}" for n in ("row_id", *value_cols)]
    )
    is_exact_duplicate = expr(
        " AND ".join(f"{name} <=> kept_{name}" for name in value_cols)
    )
    has_null_id = col("id").isNull()
    reason = (
        when(has_null_id, "null_id")
        .when(is_exact_duplicate, "copy")
        .otherwise("superseded")
    )
    return (
        lookup_join(bronze_df, retained_df, ROW_KEY, "left", salt="row_id")
        .where(has_null_id | (col("row_id") != col("kept_row_id")))
        .withColumn("reason", reason)
        .selectExpr(*bronze_df.columns, "reason", "kept_row_id")
    )
