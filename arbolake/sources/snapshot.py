"""Snapshots: read-only directories that store the surveillance tables as `<name>.parquet`.

A lake root can also be read as a snapshot, so every report can run on the tables the jobs maintain.
"""

import os
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arbolake import schema
from arbolake.functions.periods import utc_now
from arbolake.run import Run
from arbolake.sources.files import Folder
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import new_scratch_path

RUN_TIME_SETTING = "spark.arbolake.runTime"
RUN_TIME_VARIABLE = "ARBOLAKE_RUN_TIME"

SCHEMAS = {
    "municipality_sheet": schema.MUNICIPALITY_SHEET,
    "checkpoints": schema.CHECKPOINTS,
    "checkpoint_history": schema.CHECKPOINT_HISTORY,
    "api_responses": schema.API_RESPONSES,
    "raw_lines": schema.RAW_LINES,
    "bronze_rows": schema.BRONZE_ROWS,
    "staged_rows": schema.STAGED_ROWS,
    "service_years": schema.SERVICE_YEARS,
    "service_weeks": schema.SERVICE_WEEKS,
}


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables of a snapshot using their fixed schemas."""

    spark: SparkSession
    folder: str

    @cached_property
    def run(self) -> Run:
        """The run context. Its time comes from Spark config or the environment, defaulting to now."""
        run_time = self.spark.conf.get(RUN_TIME_SETTING, None) or os.environ.get(
            RUN_TIME_VARIABLE
        )
        return Run(datetime.fromisoformat(run_time) if run_time else utc_now())

    def has(self, table_name: str) -> bool:
        return self._is_lake or self._folder.has(f"{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        if self._is_lake and (
            table := getattr(Lake(self.spark, self.folder), table_name, None)
        ):
            return table.read().select(*StructType.fromDDL(SCHEMAS[table_name]).names)
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self._path(table_name)
        )

    def new_lake(self, *table_names: str) -> Lake:
        """Create a lake in the shared directory, seeded with the given tables.

        Data is copied only if the source is another lake.
        """
        lake = Lake(self.spark, new_scratch_path(self.spark, "lake"))
        for table_name in table_names:
            if self._is_lake:
                getattr(lake, table_name).overwrite(
                    self.read(table_name), self.run.time
                )
            else:
                getattr(lake, table_name).adopt(self._path(table_name), self.run.time)
        return lake

    def as_lake(self, *table_names: str) -> Lake:
        """Return a lake with the given tables. Callers must treat it as read-only."""
        return (
            Lake(self.spark, self.folder)
            if self._is_lake
            else self.new_lake(*table_names)
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.folder)

    @cached_property
    def _is_lake(self) -> bool:
        return bool(self._folder.find("*/versions"))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"
