"""Fill gaps in bronze and refresh its provisional counts in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame

from arbolake.analytics.gaps import build_refetch_plan
from arbolake.functions.periods import latest_sunday
from arbolake.operators import lines
from arbolake.plans.bronze import upsert_unless_older
from arbolake.plans.collect import download
from arbolake.plans.raw_files import filter_data_lines, filter_lines_after
from arbolake.plans.writes import append_new
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialize, materialized
from arbolake.sources.service import Service


def refetch(lake: Lake, service: Service, at: datetime) -> tuple[DataFrame, DataFrame]:
    """Refetch missing or provisional weeks, store the raw lines and merge them into bronze.

    Only this run's well-formed lines are merged; its invalid lines go to `lake.raw_quarantine`.
    Rows never revert to an older version, and checkpoints are unchanged. If the job fails before
    the merge, the next run requests the same weeks again.

    Returns the outcome of every request and the source rows of the upsert.
    """
    previous_max_line_id = lake.raw_lines.current().highest
    with materialized(
        build_refetch_plan(lake.bronze_rows.read(), latest_sunday(at))
    ) as requests_df:
        outcomes_df = download(lake, requests_df, service, at)
    fetched_df = filter_data_lines(
        lake, filter_lines_after(lake.raw_lines.read(), previous_max_line_id)
    )
    append_new(
        lake.raw_quarantine, lines.find_invalid_lines(fetched_df), ["line_id"], at
    )
    source_df = materialize(
        lines.parse_well_formed_fields(lines.get_latest_valid_lines(fetched_df))
    )
    upsert_unless_older(lake.bronze_rows, source_df, at)
    lake.bronze_rows.expire(at)
    return outcomes_df, source_df
