"""Intermediate tables in the cluster's shared directory.

A result that several steps read is written once as Parquet. Unlike a cache, it survives executor
loss, and later steps read only the columns they need.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from arbolake.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_process_folder()


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope `new_scratch_path` and `materialize` to a temporary directory deleted on exit."""
    with TemporaryFolder(spark, get_shared_folder(spark)) as path:
        token = _run_folder.set(path)
        try:
            yield
        finally:
            _run_folder.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_run_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for results that are read after the caller returns."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize `rows` as Parquet and delete the files when the `with` block exits."""
    with TemporaryFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as path:
        yield _write_and_read(rows, path, *partition_by)


@cache
def _get_process_folder() -> str:
    folder = tempfile.mkdtemp(prefix="arbolake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
