"""End-to-end weekly pipeline, from the municipality sheet to bronze."""

from collections.abc import Callable, Mapping
from copy import copy
from functools import partial

from pyspark.sql import DataFrame

from arbolake.plans.collect import collect
from arbolake.plans.ingest import ingest
from arbolake.plans.municipalities import load_municipalities
from arbolake.run import Run
from arbolake.schema import FIELDS
from arbolake.sources.catalog import NamedTable
from arbolake.sources.lake import Lake
from arbolake.sources.service import Service


def refresh(
    lake: Lake,
    sheet: DataFrame,
    service: Service,
    run: Run,
    load_bronze: Callable[[Lake, Run], object] = ingest,
) -> DataFrame:
    """Run the dimension load, collection and ingestion, and return the outcome of every request.

    All stages share one run timestamp. If ingestion ran in a later week than collection, it would
    treat the new checkpoints as stale and load nothing. Pass `catch_up` as `load_bronze` to select
    raw data by merge watermark instead of by checkpoint.
    """
    municipalities_df = load_municipalities(sheet, lake.municipalities, run.time)
    outcomes_df = collect(lake, municipalities_df, service, run)
    load_bronze(lake, run)
    return outcomes_df


def refresh_named(
    lake: Lake,
    tables: Mapping[str, tuple[str, str]],
    sheet: DataFrame,
    service: Service,
    run: Run,
) -> DataFrame:
    """Run `refresh` with the dimension, checkpoint and bronze tables registered in the catalog.

    Existing tables are migrated with their rows (see `NamedTable.take_over`), and missing tables
    are created on first write. Afterwards each catalog name resolves to the refreshed data.

    Args:
        lake: Holds the raw lines, the logs and the quarantine.
        tables: The name and location for "municipalities", "checkpoints" and each disease.
    """
    lake = copy(lake)
    lake.municipalities = NamedTable.like(
        lake.municipalities, *tables["municipalities"]
    )
    lake.checkpoints = NamedTable.like(lake.checkpoints, *tables["checkpoints"])
    bronze = {
        disease: NamedTable.like(lake.bronze_rows, *tables[disease], shown=FIELDS)
        for disease in run.diseases
    }
    lake.checkpoints.take_over(run.time)
    for disease, table in bronze.items():
        table.take_over(run.time, disease=disease)
    return refresh(lake, sheet, service, run, partial(ingest, bronze=bronze))
