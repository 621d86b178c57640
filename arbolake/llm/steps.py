"""Materialize corpus-sized intermediate tables in the shared folder with low disk usage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from arbolake.sources.files import TemporaryFolder
from arbolake.sources.scratch import new_scratch_path, get_shared_folder

Step = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be megabytes, so keep row groups small and check their size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def steps(spark: SparkSession) -> Iterator[Step]:
    """Yield a `materialize` wrapper whose tables are deleted when the `with` block exits."""
    step_ids = count()
    with TemporaryFolder(spark, get_shared_folder(spark)) as temp_dir:
        yield lambda df: materialize(df, f"{temp_dir}/{next(step_ids)}")


def materialize(
    df: DataFrame, path: str | None = None, mode: str = "error"
) -> DataFrame:
    """Write `df` to Parquet and read it back. Defaults to a new path in the shared folder."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    with _shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path, mode)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, since the files are never reused."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
