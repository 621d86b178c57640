"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from arbolake import schema
from arbolake.functions.periods import Period
from arbolake.operators.dimension import get_names_by_code
from arbolake.plans import checkpoints as checkpoint_jobs
from arbolake.plans import collect as collect_jobs
from arbolake.plans import ingest as ingest_jobs
from arbolake.plans import landing, maintenance, municipalities
from arbolake.plans import refetch as refetch_job
from arbolake.plans import refresh as refresh_job
from arbolake.queries import bronze, checkpoints, collection, raw, streams, surveillance
from arbolake.run import Run
from arbolake.sources import catalog
from arbolake.sources.lake import Lake
from arbolake.sources.service import HttpService, RecordedService, Service
from arbolake.sources.snapshot import RUN_TIME_SETTING
from arbolake.sources.text_files import read_sheet
from arbolake.streaming import lines, responses, rows
from arbolake.streaming.deliveries import run_available_now, read_inbox


def _notify_escalations(lake: Lake, arrivals: DataFrame) -> DataStreamWriter:
    return rows.notify_escalations(
        lake, arrivals, get_names_by_code(_read_municipalities(lake))
    )


WEEK_RULES = {
    "last-complete": Period.last_complete,
    "calendar-year": Period.by_calendar_year,
}
FILE_SELECTIONS = {"due": ingest_jobs.ingest, "unmerged": ingest_jobs.catch_up}
STREAMS = {
    "lines": (schema.RAW_LINES, lines.ingest_lines),
    "checkpoints": (schema.API_RESPONSES, responses.track_checkpoints),
    "failures": (schema.API_RESPONSES, responses.watch_failures),
    "totals": (schema.STAGED_ROWS, rows.total_weeks),
    "escalations": (schema.STAGED_ROWS, _notify_escalations),
}
QUERIES = {
    name: function
    for module in (collection, checkpoints, raw, bronze, surveillance, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Load the municipalities, collect and ingest using a single run timestamp."""
    lake = _build_lake(spark, options)
    load_bronze = FILE_SELECTIONS[options.files]
    sheet_df = _load_stored_sheet(lake, options)
    service = _build_service(spark, options)
    _show_status_counts(
        refresh_job.refresh(lake, sheet_df, service, _build_run(options), load_bronze)
    )


def refresh_named(spark: SparkSession, options: Namespace) -> None:
    """Refresh the dimension, checkpoint and per-disease bronze tables under their catalog names."""
    require_persistent_catalog(spark)
    tables = {role: (name, location) for role, name, location in options.table}
    if (
        missing_roles := {"municipalities", "checkpoints", *options.diseases}
        - tables.keys()
    ):
        raise SystemExit(f"--table is missing for {sorted(missing_roles)}")
    lake = _build_lake(spark, options)
    service = _build_service(spark, options)
    sheet_df = _load_stored_sheet(lake, options)
    _show_status_counts(
        refresh_job.refresh_named(lake, tables, sheet_df, service, _build_run(options))
    )


def load_municipalities(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the municipality dimension with the contents of a sheet."""
    lake = _build_lake(spark, options)
    sheet_df = _load_stored_sheet(lake, options)
    loaded_df = municipalities.load_municipalities(
        sheet_df, lake.municipalities, options.run_time
    )
    print(f"loaded {loaded_df.count()} municipalities")


def collect(spark: SparkSession, options: Namespace) -> None:
    """Request the missing weeks, append them to the raw files and advance the checkpoints."""
    lake = _build_lake(spark, options)
    service = _build_service(spark, options)
    _show_status_counts(
        collect_jobs.collect(
            lake, _read_municipalities(lake), service, _build_run(options)
        )
    )


def retry(spark: SparkSession, options: Namespace) -> None:
    """Retry the weeks missed because of failed requests and append them to the raw files."""
    lake = _build_lake(spark, options)
    service = _build_service(spark, options)
    _show_status_counts(
        collect_jobs.retry_failed_requests(lake, service, options.run_time)
    )


def refetch(spark: SparkSession, options: Namespace) -> None:
    """Refetch the weeks that are missing or provisional in bronze, then append and merge them."""
    lake = _build_lake(spark, options)
    service = _build_service(spark, options)
    outcomes_df, _ = refetch_job.refetch(lake, service, options.run_time)
    _show_status_counts(outcomes_df)


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Request the missing weeks and only log the responses."""
    lake = _build_lake(spark, options)
    service = _build_service(spark, options)
    _show_status_counts(
        collect_jobs.fetch(
            lake, _read_municipalities(lake), service, _build_run(options)
        )
    )


def land(spark: SparkSession, options: Namespace) -> None:
    """Parse the logged responses into typed rows."""
    lake = _build_lake(spark, options)
    print(
        f"landed {landing.land(lake, lake.api_responses.read(), options.run_time).count()} rows"
    )


def import_raw(spark: SparkSession, options: Namespace) -> None:
    """Import new lines from a directory of {disease}/{municipality}-{year}.csv files."""
    imported_df = landing.import_raw_folder(
        _build_lake(spark, options), options.folder, options.run_time
    )
    print(f"imported {imported_df.count()} lines")


def import_table(spark: SparkSession, options: Namespace) -> None:
    """Create a lake table from the rows of a catalog table."""
    table = getattr(_build_lake(spark, options), options.into)
    source_df = spark.table(options.source)
    if table.exists():
        raise SystemExit(f"{table.root} exists already")
    numbered_df = (
        table.numbered(source_df, table.numbered_by) if table.numbered_by else source_df
    )
    print(f"imported {table.overwrite(numbered_df, options.run_time).count()} rows")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Upsert raw files into bronze."""
    if options.raw_folder:
        merged_df = ingest_jobs.ingest_folder(
            _build_lake(spark, options), options.raw_folder, _build_run(options)
        )
        print(f"merged {merged_df.count()} rows")
        return
    merge_targets = FILE_SELECTIONS[options.files](
        _build_lake(spark, options), _build_run(options)
    )
    print(f"merged into {merge_targets}" if merge_targets else "nothing to ingest")


def dry_run(spark: SparkSession, options: Namespace) -> None:
    """Preview the result of ingesting the files that are due."""
    ingest_jobs.dry_run(_build_lake(spark, options), _build_run(options)).orderBy(
        "disease"
    ).show()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing bronze rows from all raw files, including concatenated lines."""
    lake = _build_lake(spark, options)
    inserted_count = ingest_jobs.backfill(lake, options.run_time).count()
    recovered_count = ingest_jobs.recover_concatenated_rows(
        lake, options.run_time
    ).count()
    print(
        f"inserted {inserted_count} rows, and {recovered_count} more from glued lines"
    )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Move bronze rows with duplicate or missing ids to the quarantine table."""
    removed_df = maintenance.repair_bronze_keys(
        _build_lake(spark, options), options.run_time
    )
    print(f"removed {removed_df.count()} rows")


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the typed, deduplicated table of all raw lines."""
    counts_df = maintenance.compact_raw_lines(
        _build_lake(spark, options), options.run_time
    )
    counts_df.orderBy("disease", "ano").show()


def consolidate(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables fragmented by many small appends."""
    for name, table in _build_lake(spark, options).tables().items():
        if maintenance.compact_partitions(table, options.run_time):
            print(f"consolidated {name}")


def restore_checkpoints(spark: SparkSession, options: Namespace) -> None:
    """Roll back the checkpoints to an earlier timestamp so that later weeks are collected again."""
    lake = _build_lake(spark, options)
    restored_df = checkpoint_jobs.restore_checkpoints(
        lake, options.to, options.run_time
    )
    restored_df.groupBy("action").count().orderBy("action").show()


def expire(spark: SparkSession, options: Namespace) -> None:
    """Expire table versions past the retention period and list the reclaimable directories."""
    for table in _build_lake(spark, options).tables().values():
        table.expire(options.run_time)
        for folder in table.reclaimable():
            print(folder)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the current version of every table as a catalog view."""
    catalog.publish(_build_lake(spark, options), options.database)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Resume a streaming job to process new files in its inbox directory."""
    input_schema, build_writer = STREAMS[options.name]
    writer = build_writer(
        _build_lake(spark, options), read_inbox(spark, options.inbox, input_schema)
    )
    if options.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or dry-run a job against a lake or snapshot without modifying it."""
    if options.run_time:
        spark.conf.set(RUN_TIME_SETTING, options.run_time.isoformat())
    result_df = QUERIES[options.name](spark, options.snapshot)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def require_persistent_catalog(spark: SparkSession) -> None:
    """Fail fast if catalog entries would not persist after this process exits."""
    if not catalog.catalog_lasts(spark):
        raise SystemExit(
            "this session's catalog is in memory and would not last: connect a metastore, "
            "for example with --conf spark.sql.catalogImplementation=hive"
        )


def _build_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.lake, dict(options.location))


def _build_run(options: Namespace) -> Run:
    return Run(
        options.run_time, options.state, options.diseases, WEEK_RULES[options.week_rule]
    )


def _read_municipalities(lake: Lake) -> DataFrame:
    if not lake.municipalities.exists():
        raise SystemExit(
            f"{lake.root} has no municipalities: run load-municipalities first"
        )
    return lake.municipalities.read()


def _load_stored_sheet(lake: Lake, options: Namespace) -> DataFrame:
    """Read the sheet and store it in the lake, since reports need data that the dimension omits."""
    if options.sheet.rstrip("/").endswith(".parquet"):
        sheet_df = lake.spark.read.schema(schema.MUNICIPALITY_SHEET).parquet(
            options.sheet
        )
    else:
        sheet_df = read_sheet(lake.spark, options.sheet, options.separator)
    return lake.municipality_sheet.overwrite(sheet_df, options.run_time)


def _build_service(spark: SparkSession, options: Namespace) -> Service:
    if options.service_url:
        return HttpService(options.service_url, options.connections)
    return RecordedService(
        spark.read.schema(schema.API_RESPONSES).parquet(options.responses)
    )


def _show_status_counts(outcomes_df: DataFrame) -> None:
    outcomes_df.groupBy("status").count().orderBy("status").show()
