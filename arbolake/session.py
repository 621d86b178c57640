"""Spark session setup and configuration tuned for the pipeline jobs."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state never expires because late rows are always accepted, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs run many similar queries over wide rows, which are costly to compile and to build.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A bucketed table has 100+ directories, still too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("arbolake").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the `with` block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def expose_package(spark: SparkSession) -> None:
    """Add this package to local workers' PYTHONPATH so it is importable without being installed."""
    sc = spark.sparkContext
    project_root = str(Path(__file__).parents[1])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, project_root])
        )
