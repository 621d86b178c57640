"""Queries that read, validate, repair and compact the raw files."""

from pyspark.sql import DataFrame, SparkSession

from arbolake.functions import csv_text
from arbolake.operators import due, lines
from arbolake.operators.repair import split_concatenated_lines
from arbolake.plans import maintenance
from arbolake.plans.raw_files import describe_files
from arbolake.quality.raw import estimate_distinct_ids, find_misfiled_lines
from arbolake.schema import FIELDS
from arbolake.sources.raw_folder import read_raw_folder
from arbolake.sources.snapshot import Snapshot


def due_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw files due for the next ingest, including missing ones.

    A checkpoint at the run's week or in an earlier year makes the file for its year due. The ingest
    silently skips missing files, so use this query to find them.
    """
    snapshot = Snapshot(spark, folder)
    files = due.due_files(
        snapshot.read("checkpoints"), snapshot.run.period, snapshot.run.diseases
    )
    return due.locate_files(files, describe_files(snapshot.as_lake("raw_lines"), files))


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each data line into 30 typed fields. `folder` is a snapshot or a folder of raw CSVs.

    Only blank lines and each file's header are dropped. An unparseable field becomes null and sets
    `well_formed` to false.
    """
    snapshot = Snapshot(spark, folder)
    is_snapshot = snapshot.has("raw_lines")
    raw_lines = (
        snapshot.read("raw_lines") if is_snapshot else read_raw_folder(spark, folder)
    )
    return lines.parse_data_lines(raw_lines).selectExpr(
        "disease", "cod_municipio", "ano", *FIELDS, "well_formed"
    )


def raw_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid data lines and return them with the rejection reason.

    A line is invalid if it has too few or too many fields, an unparseable value (see `bad_field`)
    or no id. The original text is kept so that it can be corrected.
    """
    snapshot = Snapshot(spark, folder)
    return maintenance.quarantine_raw_lines(
        snapshot.new_lake("raw_lines"), snapshot.run.time
    )


def glued_line_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover rows from lines that were concatenated without a line break.

    Each `row_text` is one original line. Joining the segments in order reproduces the concatenated
    line exactly. Lines with an ambiguous record boundary are not split.
    """
    return split_concatenated_lines(
        lines.data_lines(Snapshot(spark, folder).read("raw_lines"))
    ).select(
        "line_id",
        "piece_no",
        "disease",
        "row_text",
        csv_text.read_field("id", "row_text").alias("id"),
        csv_text.read_field("notif_accum_year", "row_text").alias("notif_accum_year"),
        csv_text.well_formed("row_text").alias("well_formed"),
    )


def misfiled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data lines whose municipality or year does not match their file.

    The ingest selects files by name, so these lines are loaded late or not at all.
    """
    return find_misfiled_lines(Snapshot(spark, folder).read("raw_lines"))


def raw_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw files and return line counts by outcome for each disease and year.

    The compacted table holds the latest well-formed row per id. Every data line is counted once,
    under its source file, as quarantined, superseded or kept.
    """
    snapshot = Snapshot(spark, folder)
    return maintenance.compact_raw_lines(
        snapshot.new_lake("raw_lines"), snapshot.run.time
    )


def distinct_id_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return line counts and approximate distinct id counts for the raw files.

    The difference estimates the duplicates from repeated fetches. Sketches allow a single pass
    without shuffling ids. Results are rolled up per disease and year, per disease and in total.
    """
    return estimate_distinct_ids(Snapshot(spark, folder).read("raw_lines"))
