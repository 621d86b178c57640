"""Queries that load, merge, validate and repair the bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from arbolake.operators import merge, newest
from arbolake.operators.due import filter_due_rows
from arbolake.operators.joins import prepare_lookup_join
from arbolake.operators.tally import sum_by_key
from arbolake.operators.versions import build_revision_periods
from arbolake.plans import drills, ingest, maintenance
from arbolake.plans.batches import BatchLog, merge_batches
from arbolake.plans.bronze import with_actions
from arbolake.plans.refetch import refetch
from arbolake.plans.refresh import refresh
from arbolake.quality import bronze as checks
from arbolake.queries.collection import get_mirror_service, get_service
from arbolake.schema import FIELDS, ROW_KEY
from arbolake.sources.scratch import materialize
from arbolake.sources.snapshot import Snapshot

_ROW_COLUMNS = ["disease", *FIELDS]


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly pipeline (dimension load, collection and ingest) and return the bronze table.

    Each stage reads the previous stage's stored output. All stages share one run timestamp, so
    newly collected weeks are due and are loaded into bronze in the same run.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines", "bronze_rows")
    refresh(
        lake, snapshot.read("municipality_sheet"), get_service(snapshot), snapshot.run
    )
    return lake.bronze_rows.read().selectExpr(*_ROW_COLUMNS)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the due raw files into bronze and return the resulting table.

    The latest version of each id overwrites every field of the existing rows with that id. Rows for
    municipality-disease pairs with incomplete collection are deferred; other stored rows are kept.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines", "bronze_rows")
    ingest.ingest(lake, snapshot.run)
    return lake.bronze_rows.read().selectExpr(*_ROW_COLUMNS)


def bronze_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load from the due raw files and return the new bronze table.

    This is a regular ingest with no existing target table. It loads only each checkpoint's year;
    `bronze_history_backfill` loads the remaining years.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines")
    ingest.ingest(lake, snapshot.run)
    return lake.bronze_rows.read().selectExpr(*_ROW_COLUMNS)


def bronze_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a mid-write ingest crash, restart the ingest and return the bronze inventory.

    The first attempt writes its files but does not commit them. The statistics per disease and
    municipality match those of an uninterrupted ingest.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("checkpoints", "raw_lines", "bronze_rows")
    drills.crash_and_restart(
        lake,
        "bronze_rows",
        lambda attempt_lake: ingest.ingest(attempt_lake, snapshot.run),
    )
    return checks.build_inventory(lake.bronze_rows.read())


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the next ingest would do for each disease.

    Each data line in the due files is counted in exactly one category: null id, filtered by its
    checkpoint, superseded by another line, update or insert. No tables are modified.
    """
    snapshot = Snapshot(spark, folder)
    return ingest.dry_run(
        snapshot.as_lake("checkpoints", "raw_lines", "bronze_rows"), snapshot.run
    )


def bronze_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw lines in two catch-up runs, ignoring checkpoints, and return the bronze table.

    The first run processes half of the backlog, and the second resumes from its watermark. Unlike a
    backfill, this also updates existing rows, but never to an older version.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("raw_lines", "bronze_rows")
    median_line_id = (
        lake.raw_lines.read().agg(percentile_approx("line_id", 0.5)).first()[0]
    )
    ingest.catch_up(lake, snapshot.run, through=median_line_id)
    ingest.catch_up(lake, snapshot.run)
    return lake.bronze_rows.read().selectExpr(*_ROW_COLUMNS)


def bronze_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill bronze from the raw files for all years and return the inserted rows.

    The weekly ingest reads one year per municipality and disease, so it never loads the rest of an
    initial collection. Only well-formed lines are backfilled, and existing rows are unchanged.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("raw_lines", "bronze_rows")
    return ingest.backfill(lake, snapshot.run.time).selectExpr(*_ROW_COLUMNS)


def glued_row_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Split concatenated raw lines, load them into bronze and return the inserted rows.

    A regular read parses only the first row of a concatenated line. As in a backfill, existing rows
    are unchanged.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("raw_lines", "bronze_rows")
    return ingest.recover_concatenated_rows(lake, snapshot.run.time).selectExpr(
        *_ROW_COLUMNS
    )


def incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows that are new or due according to their checkpoint, with the reason.

    Rows join to checkpoints on disease and the municipality code in their id. A row is excluded if
    its checkpoint is blank, in the future, or in the run's year but at a different week.
    """
    snapshot = Snapshot(spark, folder)
    checkpoints = snapshot.read("checkpoints")
    return filter_due_rows(
        _read_staged_rows(snapshot), "stage_id", checkpoints, snapshot.run.period
    )


def newest_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest staged row for each id, with the id's row count before deduplication.

    A merge requires one row per key. The latest model version is kept even if an older version
    arrives after it. Ties are broken by keeping the last row to arrive.
    """
    latest_rows = newest.latest_with_count_per_id(
        _read_staged_rows(Snapshot(spark, folder)), "stage_id"
    )
    return latest_rows.selectExpr(*_ROW_COLUMNS, "stage_id", "n_rows")


def bronze_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged rows into bronze and return the table with each row's merge action.

    Matched rows take all fields, including nulls, from the latest staged row for their id
    ('update'). New ids are marked 'insert', and unmatched existing rows are marked 'keep'.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("bronze_rows")
    staged = snapshot.read("staged_rows")
    bronze_before = lake.bronze_rows.current()
    ingest.upsert_staged(lake, staged, snapshot.run.time)
    latest_versions = staged.groupBy(*ROW_KEY).agg(
        F.max("versao_modelo").alias("versao_modelo")
    )
    return with_actions(lake.bronze_rows, latest_versions, bronze_before).selectExpr(
        *_ROW_COLUMNS, "action"
    )


def refetch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refetch missing and provisional weeks and return bronze with each row's merge action.

    Rows matched by a response are marked 'update' unless the stored version is newer. New ids are
    marked 'insert', and all other rows are marked 'keep'.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake("raw_lines", "bronze_rows")
    bronze_before = lake.bronze_rows.current()
    _, source = refetch(lake, get_mirror_service(snapshot), snapshot.run.time)
    return with_actions(lake.bronze_rows, source, bronze_before).selectExpr(
        *_ROW_COLUMNS, "action"
    )


def bronze_year_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bronze's disease/year partitions before and after an upsert, flagging those touched.

    A partition is touched if it contains a source key before or after the upsert, so a date
    correction can touch two. Within those partitions, only buckets with changed rows are rewritten.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    staged = snapshot.read("staged_rows")
    partition_cols = ["disease", "ano"]
    bronze_before = lake.bronze_rows.overwrite(
        snapshot.read("bronze_rows"), snapshot.run.time
    )
    ingest.upsert_staged(lake, staged, snapshot.run.time)
    flag_touched = prepare_lookup_join(
        staged.selectExpr(*ROW_KEY, "1 AS touched").distinct(), ROW_KEY, "row_id"
    )
    bronze_after = flag_touched(lake.bronze_rows.read(), "left")
    counts = sum_by_key(
        partition_cols,
        flag_touched(bronze_before, "left").selectExpr(
            *partition_cols, "1 AS rows_before", "touched"
        ),
        bronze_after.selectExpr(
            *partition_cols, "1 AS rows_after", "casos AS casos_after", "touched"
        ),
    )
    return counts.selectExpr(*counts.drop("touched").columns, "touched > 0 AS touched")


def batch_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged batches in order, with one simulated crash and restart, and return the result.

    Each id keeps its row from the last batch that contains it. The batch replayed after the crash
    is counted only once in `n_batches`.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    staged = snapshot.read("staged_rows")
    drills.crash_before_logging(lake, staged, n_batches=2)
    merge_batches(staged, lake.batch_rows, BatchLog(spark, lake.batch_log))
    return lake.batch_rows.read().drop("ano")


def bronze_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids that merging the staged rows would insert or update, with the changed fields.

    Consumers can use this feed to refresh incrementally. `goes_back` flags updates that would
    replace a newer model version with an older one.
    """
    snapshot = Snapshot(spark, folder)
    source = materialize(newest.latest_per_id(_read_staged_rows(snapshot), "stage_id"))
    return merge.build_change_feed(snapshot.read("bronze_rows"), source)


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity period of each published case count and alert level.

    Upserts overwrite these values, so point-in-time queries need this history.
    `valid_to` is exclusive, and is null for current values.
    """
    return build_revision_periods(Snapshot(spark, folder).read("staged_rows"))


def revision_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Apply retention and count the current, retained and expired versions in each batch.

    A staged row expires once it has been superseded for more than 240 hours. The last row for each
    id is always kept.
    """
    snapshot = Snapshot(spark, folder)
    return maintenance.prune_revisions(
        snapshot.new_lake("staged_rows"), snapshot.run.time
    )


def bronze_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bronze to one row per id and return the removed rows.

    The latest version of each id is kept. The other rows are quarantined with reason 'copy' (exact
    duplicate of the kept row), 'superseded' (differs from it) or 'null_id' (missing id).
    """
    snapshot = Snapshot(spark, folder)
    removed = maintenance.repair_bronze_keys(
        snapshot.new_lake("bronze_rows"), snapshot.run.time
    )
    return removed.select("row_id", "disease", "id", "reason", "kept_row_id")


def bronze_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every validation rule violation for each bronze row.

    The rules cover null and duplicate ids, weeks that do not start on a Sunday, and invalid case
    counts, intervals, alert levels, populations and weather values. Valid rows are omitted.
    """
    return checks.find_violations(Snapshot(spark, folder).read("bronze_rows"))


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for all 30 fields per disease.

    Permissive parsing silently produces nulls when a format changes, which appears here as a spike
    in `n_null`. Sentinel values such as -999 appear as the minimum.
    """
    return checks.profile_fields(Snapshot(spark, folder).read("bronze_rows"))


def raw_bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ids that match, are missing or differ between the raw files and bronze.

    `only_raw` indicates that a backfill is needed, and `raw_newer` a catch-up. `conflicting` counts
    ids with the same model version but different values.
    """
    snapshot = Snapshot(spark, folder)
    return checks.reconcile(snapshot.read("raw_lines"), snapshot.read("bronze_rows"))


def _read_staged_rows(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("staged_rows").selectExpr("stage_id", *_ROW_COLUMNS)
