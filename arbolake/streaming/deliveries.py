"""Helpers for streaming Parquet files from an input directory and replaying stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from arbolake.functions.periods import utc_now
from arbolake.plans.maintenance import compact_partitions
from arbolake.sources.files import TemporaryFolder
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import get_shared_folder
from arbolake.sources.table import Table

_ROWS_PER_FILE = 100_000


def read_inbox(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, using a fixed schema."""
    return spark.readStream.schema(schema).parquet(input_dir)


def build_foreach_batch_writer(
    stream: DataFrame,
    lake: Lake,
    job_name: str,
    batch_handler: Callable[[DataFrame, str], None],
    tables: Sequence[Table],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its label to `batch_handler`.

    Progress is checkpointed in the lake. After a failure, Spark retries the last micro-batch with
    the same label. The `tables` that `batch_handler` writes to are compacted and their old versions
    expired as the stream runs, which keeps their directory lists and version histories bounded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"{job_name}-{batch_id}")
        for table in tables:
            compact_partitions(table)
            table.expire(utc_now())

    writer = stream.writeStream.option(
        "checkpointLocation", f"{lake.root}/progress/{job_name}"
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    order_by: str,
    job: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = 3,
) -> None:
    """Replay a stored table through a new streaming job in similar-sized batches, in `order_by` order.

    The job stops after each batch and restarts for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = df.agg(percentile_approx(order_by, quantiles, 100)).first()[0] or []
    with TemporaryFolder(spark, get_shared_folder(spark)) as input_dir:
        for lower, upper in zip([None, *boundaries], [*boundaries, None]):
            batch_df = df if lower is None else df.where(col(order_by) > lower)
            batch_df = (
                batch_df if upper is None else batch_df.where(col(order_by) <= upper)
            )
            # A batch spans only a few source files, so write small files to maintain parallelism.
            batch_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                input_dir, "append"
            )
            run_available_now(job(read_inbox(spark, input_dir, df.schema)))
