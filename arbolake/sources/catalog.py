"""Register lake tables as Spark catalog views so they can be queried without this library."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from arbolake.schema import DISEASES, FIELDS
from arbolake.sources.lake import Lake
from arbolake.sources.table import Table, Version

ORIGINAL_SUFFIX = "_original"


def catalog_lasts(spark: SparkSession) -> bool:
    """Return whether the session's catalog persists after the process exits."""
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    is_custom = (
        spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") != "builtin"
    )
    return (
        not is_in_memory
        or is_custom
        or spark.catalog.currentCatalog() != "spark_catalog"
    )


def publish(lake: Lake, database: str) -> None:
    """Create or replace a view for every table, plus one bronze view per disease.

    Each view is pinned to the table version current at publish time, so publish after every run.
    No rows are copied, except for a one-time rewrite of tables that still reference adopted data.
    """
    tables = lake.tables()
    views = {name: _build_view_sql(table) for name, table in tables.items()}
    if "bronze_rows" in tables:
        bronze_sql = f"SELECT {', '.join(FIELDS)} FROM ({views['bronze_rows']})"
        views |= {
            f"bronze_{disease}": f"{bronze_sql} WHERE disease = '{disease}'"
            for disease in DISEASES
        }
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, view_sql in views.items():
        lake.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {view_sql}")


@dataclass
class NamedTable(Table):
    """A table that exposes its `shown` columns as a catalog view, refreshed on every commit."""

    name: str = ""
    shown: Sequence[str] = ("*",)

    @classmethod
    def like(cls, table: Table, name: str, location: str, **overrides) -> "NamedTable":
        """Return a named table with the same schema and storage layout as `table`."""
        table_options = {
            field.name: getattr(table, field.name) for field in fields(table)
        }
        return cls(
            **table_options | {"name": name, "root": location.rstrip("/")} | overrides
        )

    def take_over(self, at: datetime, **constants: str) -> None:
        """Initialize this table from the catalog entry of the same name, if there is one.

        If this table already exists, only its view is refreshed. An existing catalog table, in any
        format, is preserved by renaming it with `ORIGINAL_SUFFIX`. `constants` provides literal
        values for columns missing from the source.
        """
        if self.exists():
            self._show()
        elif self.spark.catalog.tableExists(self.name):
            literal_columns = {name: lit(value) for name, value in constants.items()}
            self.create_from(
                self.spark.table(self.name).withColumns(literal_columns), at
            )

    def commit(
        self, version: Version, at: datetime | None, delivery: str | None = None
    ) -> None:
        super().commit(version, at, delivery)
        self._show()

    def _show(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "VIEW"
        ):
            backup_name = f"{self.name}{ORIGINAL_SUFFIX}"
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_name}")
            is_partitioned = any(
                column.isPartition for column in catalog.listColumns(backup_name)
            )
            if is_partitioned and not catalog_lasts(self.spark):
                # Unlike a metastore, Spark's in-memory catalog loses partition locations on rename.
                self.spark.sql(f"REPAIR TABLE {backup_name} SYNC PARTITIONS")
        view_sql = f"SELECT {', '.join(self.shown)} FROM ({_build_view_sql(self)})"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")


def _build_view_sql(table: Table) -> str:
    if table.current().adopted_path:
        table.overwrite(table.read())
    folders = table.current().folders
    if not folders:
        null_columns = table.typed_columns(dict.fromkeys(table.types, "NULL"))
        return f"SELECT {', '.join(null_columns)} WHERE false"
    partitions_by_path = defaultdict(list)
    for folder in folders:
        data_dir, write_dir, *partition_segments = folder.split("/")
        partition_values = [
            unquote(segment.split("=")[1]) for segment in partition_segments
        ]
        partitions_by_path[f"{table.root}/{data_dir}/{write_dir}"].append(
            "/".join(partition_values)
        )
    return " UNION ALL ".join(
        _build_select_sql(table, *entry) for entry in partitions_by_path.items()
    )


def _build_select_sql(table: Table, path: str, partitions: list[str]) -> str:
    """Build a SELECT over the partitions of one write that are in the current table version.

    Partition values are already encoded, so they need no SQL escaping.
    """
    columns = ", ".join(table.typed_columns(table.partitions.decoders()))
    select_sql = f"SELECT {columns} FROM parquet.`{path}`"
    if not table.partition_by:
        return select_sql
    in_list = ", ".join(f"'{name}'" for name in partitions)
    return f"{select_sql} WHERE concat_ws('/', {', '.join(table.partitions.columns)}) IN ({in_list})"
