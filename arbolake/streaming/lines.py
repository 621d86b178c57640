"""Streaming ingestion of raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap
from pyspark.sql.streaming import DataStreamWriter

from arbolake.functions import csv_text
from arbolake.operators import lines
from arbolake.plans.bronze import upsert_newer
from arbolake.plans.writes import append_new
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialized
from arbolake.streaming.deliveries import build_foreach_batch_writer


def ingest_lines(lake: Lake, stream: DataFrame) -> DataStreamWriter:
    """Upsert well-formed lines into bronze as they arrive, regardless of extraction checkpoints.

    Each line is validated independently, since its file may start in another micro-batch. The
    latest version of each ID is kept regardless of arrival order, so late or replayed data is safe.
    """

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        invalid_df = lines.find_invalid_lines(lines.drop_blank_lines(batch_df)).where(
            ~_is_header()
        )
        append_new(lake.raw_quarantine, invalid_df, ["line_id"])
        latest_df = lines.get_latest_valid_lines(batch_df).select(
            "line_id", "disease", "line"
        )
        with materialized(lines.parse_well_formed_fields(latest_df)) as source_df:
            upsert_newer(lake.bronze_rows, source_df)

    tables = [lake.bronze_rows, lake.raw_quarantine]
    return build_foreach_batch_writer(
        stream, lake, "ingest_lines", ingest_batch, tables
    )


def _is_header() -> Column:
    """Match header lines, allowing for schema drift but excluding those concatenated with data."""
    has_known_field = arrays_overlap(
        csv_text.column_names("line"), csv_text.field_names()
    )
    return has_known_field & ~csv_text.has_number_or_date()
