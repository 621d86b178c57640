"""Load raw files and staged rows into the bronze table."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from arbolake.functions.columns import raw_file_path
from arbolake.operators import due, lines
from arbolake.operators.joins import anti_join
from arbolake.operators.newest import latest_per_key, latest_per_id
from arbolake.operators.repair import split_concatenated_lines
from arbolake.plans.bronze import insert_bronze, upsert_bronze, upsert_newer
from arbolake.plans.raw_files import filter_data_lines, filter_lines_after, open_files
from arbolake.plans.writes import append_new
from arbolake.quality.ingest import compute_ingest_counts
from arbolake.run import Run
from arbolake.schema import RAW_FILE_KEY, ROW_KEY
from arbolake.sources.lake import Lake
from arbolake.sources.partitions import Partition
from arbolake.sources.raw_folder import numbered_raw_files
from arbolake.sources.scratch import materialize, materialized
from arbolake.sources.table import Table


def ingest(
    lake: Lake, run: Run, bronze: Mapping[str, Table] | None = None
) -> list[Partition]:
    """Upsert the raw files due for ingestion into bronze and return the changed partitions.

    Lines are parsed permissively, but those with a null id are written once to
    `lake.raw_quarantine`. All diseases are merged in a single pass and commit, unless `bronze` maps
    each to its own table. Diseases without changes are not written. Bronze versions past the
    retention period are then expired. The job is idempotent: a rerun writes nothing.
    """
    checkpoints_df = lake.checkpoints.read()
    _, incoming_df = open_files(
        lake, due.due_files(checkpoints_df, run.period, run.diseases)
    )
    with materialized(
        _deduplicate_keeping_rejects(
            _filter_due_lines(incoming_df, checkpoints_df, run)
        )
    ) as parsed_df:
        append_new(
            lake.raw_quarantine, _get_rejected_lines(parsed_df), ["line_id"], run.time
        )
        return _merge(lake, parsed_df.where("id IS NOT NULL"), run, bronze)


def ingest_folder(
    lake: Lake, folder: str, run: Run, bronze: Mapping[str, Table] | None = None
) -> DataFrame:
    """Like `ingest`, but read directly from a CSV directory, opening only the files that are due.

    Missing files are skipped. Version ties are broken by greatest path, then greatest line number.
    Lines with a null id go to `lake.folder_quarantine`. Returns all merged rows, changed or not,
    with their `source_path` and `source_line` (the position among that file's data lines).
    """
    checkpoints_df = lake.checkpoints.read()
    lineage_cols = ["source_path", "source_line"]
    files_df = due.due_files(checkpoints_df, run.period, run.diseases)
    source_position = struct(
        raw_file_path().alias(lineage_cols[0]),
        (col("line_no") - 1).alias(lineage_cols[1]),
    )
    with numbered_raw_files(folder, files_df) as raw_df:
        incoming_df = raw_df.where("line_no > 1").withColumn("line_id", source_position)
        deduplicated_df = _deduplicate_keeping_rejects(
            _filter_due_lines(incoming_df, checkpoints_df, run)
        )
        parsed_df = materialize(
            deduplicated_df.select("*", "line_id.*").drop("line_id")
        )
    append_new(
        lake.folder_quarantine, _get_rejected_lines(parsed_df), lineage_cols, run.time
    )
    valid_df = parsed_df.where("id IS NOT NULL").drop("rejected_text")
    _merge(lake, valid_df, run, bronze)
    return valid_df


def dry_run(lake: Lake, run: Run) -> DataFrame:
    """Count what `ingest` would read, drop, update and insert per disease, without changing the lake."""
    checkpoints_df = lake.checkpoints.read()
    files_df, incoming_df = open_files(
        lake, due.due_files(checkpoints_df, run.period, run.diseases)
    )
    return compute_ingest_counts(
        files_df, incoming_df, checkpoints_df, lake.bronze_rows.read(), run
    )


def catch_up(lake: Lake, run: Run, through: int | None = None) -> list[Partition]:
    """Merge the data lines appended since the last catch-up, up to line id `through` if given.

    Checkpoints are ignored, so this also loads earlier years, retried weeks and data collected in
    an earlier week. A line only overwrites an older version or line, so the result does not depend
    on how lines are split across runs. `lake.merge_log` stores the watermark for each disease.
    It is written last, so a failure only causes the upsert to be replayed.
    """
    unmerged_df = _read_unmerged_lines(lake, run)
    if through is not None:
        unmerged_df = unmerged_df.where(col("line_id") <= through)
    incoming_df = lines.with_merge_key(filter_data_lines(lake, unmerged_df))
    with materialized(_deduplicate_keeping_rejects(incoming_df)) as parsed_df:
        append_new(
            lake.raw_quarantine, _get_rejected_lines(parsed_df), ["line_id"], run.time
        )
        changed_partitions = upsert_newer(
            lake.bronze_rows, parsed_df.where("id IS NOT NULL"), run.time
        )
    watermarks_df = unmerged_df.groupBy("disease").agg(
        F.max("line_id").alias("last_line_id")
    )
    lake.merge_log.append(watermarks_df, run.time)
    lake.bronze_rows.expire(run.time)
    return changed_partitions


def backfill(lake: Lake, at: datetime | None = None) -> DataFrame:
    """Insert raw rows whose ids are missing from bronze and return the inserted rows.

    The weekly ingest reads only the file for each checkpoint's year, so this loads the historical
    data fetched by an initial collection. Existing rows are never updated.
    """
    return _insert_missing(
        lake, lines.get_latest_valid_lines(lines.data_lines(lake.raw_lines.read())), at
    )


def recover_concatenated_rows(lake: Lake, at: datetime | None = None) -> DataFrame:
    """Split concatenated lines, insert the ids missing from bronze and return the inserted rows.

    Permissive parsing recovers only the first row of such a line, and strict parsing recovers none.
    """
    split_df = split_concatenated_lines(
        lines.data_lines(lake.raw_lines.read())
    ).withColumnRenamed("row_text", "line")
    return _insert_missing(
        lake, lines.get_latest_valid_lines(split_df, then_by=["piece_no"]), at
    )


def upsert_staged(
    lake: Lake, staged_df: DataFrame, at: datetime | None = None
) -> list[Partition]:
    """Upsert the latest staged row per id into bronze and return the changed partitions.

    Rows with a null id are written once to `lake.staged_quarantine`.
    """
    append_new(lake.staged_quarantine, staged_df.where("id IS NULL"), ["stage_id"], at)
    with materialized(latest_per_id(staged_df, "stage_id")) as source_df:
        return upsert_bronze(lake.bronze_rows, source_df, at)


def _read_unmerged_lines(lake: Lake, run: Run) -> DataFrame:
    """Read the raw lines above each disease's merge watermark."""
    watermarks = dict(
        lake.merge_log.read().groupBy("disease").max("last_line_id").collect()
    )
    raw_df = lake.raw_lines.read()

    def filter_unmerged(disease: str) -> DataFrame:
        return filter_lines_after(
            raw_df.where(col("disease") == disease), watermarks.get(disease)
        )

    return reduce(DataFrame.union, map(filter_unmerged, run.diseases))


def _filter_due_lines(
    incoming_df: DataFrame, checkpoints_df: DataFrame, run: Run
) -> DataFrame:
    return due.drop_not_due_rows(
        lines.with_merge_key(incoming_df), "line_id", checkpoints_df, run.period
    )


def _deduplicate_keeping_rejects(incoming_df: DataFrame) -> DataFrame:
    """Return the latest line per id and every line with a null id, parsed into typed fields."""
    has_null_id = col("id").isNull()
    candidates_df = incoming_df.withColumn(
        "reject_id", when(has_null_id, col("line_id"))
    )
    latest_df = latest_per_key(
        candidates_df, [*ROW_KEY, "reject_id"], ["versao_modelo", "line_id"]
    )
    rejected_text = when(has_null_id, col("line")).alias("rejected_text")
    return lines.with_fields(
        latest_df.select("line_id", *RAW_FILE_KEY, "line", rejected_text)
    )


def _get_rejected_lines(df: DataFrame) -> DataFrame:
    return lines.find_invalid_lines(
        df.where("id IS NULL").withColumnRenamed("rejected_text", "line")
    )


def _merge(
    lake: Lake, source_df: DataFrame, run: Run, bronze: Mapping[str, Table] | None
) -> list[Partition]:
    targets = [(lake.bronze_rows, source_df)]
    if bronze is not None:
        targets = [
            (bronze[disease], source_df.where(col("disease") == disease))
            for disease in run.diseases
        ]
    changed_partitions = []
    for table, df in targets:
        changed_partitions += upsert_bronze(table, df, run.time)
        table.expire(run.time)
    return changed_partitions


def _insert_missing(lake: Lake, latest_df: DataFrame, at: datetime | None) -> DataFrame:
    bronze = lake.bronze_rows.pinned()
    missing_df = anti_join(latest_df, bronze.read(), ROW_KEY)
    return insert_bronze(bronze, lines.parse_well_formed_fields(missing_df), at)
