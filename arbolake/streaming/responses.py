"""Jobs on the stream of responses: current checkpoints and a watch for outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, window
from pyspark.sql.streaming import DataStreamWriter

from arbolake.functions.columns import is_successful_response
from arbolake.operators.checkpoints import merge_checkpoints_monotonic
from arbolake.sources.lake import Lake
from arbolake.sources.scratch import materialized
from arbolake.streaming.deliveries import build_foreach_batch_writer

WINDOW_LENGTH = "30 minutes"
WINDOW_STEP = "10 minutes"

_HTTP_TOO_MANY_REQUESTS = 429
_HTTP_SERVER_ERROR_MIN = 500


def track_checkpoints(lake: Lake, stream: DataFrame) -> DataStreamWriter:
    """Merge each delivery's successes into `lake.checkpoints`, never moving one backward."""

    def advance(delivery: DataFrame, label: str) -> None:
        table = lake.checkpoints.pinned()
        table.overwrite(merge_checkpoints_monotonic(table.read(), delivery))

    tables = [lake.checkpoints]
    return build_foreach_batch_writer(
        stream.drop("body"), lake, "track_checkpoints", advance, tables
    )


def watch_failures(lake: Lake, stream: DataFrame) -> DataStreamWriter:
    """Count requests and failures in sliding windows in `lake.failure_windows`.

    A window is an outage if the service was unavailable for more than half of its requests. There
    is no watermark: responses are logged days late and still count.
    """
    table = lake.failure_windows
    counts = ["n_requests", "n_failed", "n_unavailable"]

    def add(first_seen: DataFrame, label: str) -> None:
        # Stream state is saved only if the delivery is read, even when the table has it already.
        with materialized(_count_by_window(first_seen)) as added:
            windows = (
                added.unionByName(table.read().drop("outage"))
                .groupBy("window_start")
                .agg(*[F.sum(name).alias(name) for name in counts])
                .withColumn("outage", 2 * col("n_unavailable") > col("n_requests"))
            )
            table.overwrite(windows, delivery=label)

    writer = build_foreach_batch_writer(
        _deduplicate_responses(stream), lake, "watch_failures", add, [table]
    )
    return writer.outputMode("update")


def _deduplicate_responses(stream: DataFrame) -> DataFrame:
    """Each response once, in the micro-batch that first brings it.

    Unlike `dropDuplicates`, an aggregation merges copies before the shuffle. In a stream,
    `current_timestamp` is the time of the micro-batch and stays the same when it is rerun.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy("response_id", "fetched_at", "status")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
    )


def _count_by_window(responses: DataFrame) -> DataFrame:
    status = col("status")
    unavailable = (
        status.isNull()
        | (status == _HTTP_TOO_MANY_REQUESTS)
        | (status >= _HTTP_SERVER_ERROR_MIN)
    )
    return (
        responses.groupBy(window("fetched_at", WINDOW_LENGTH, WINDOW_STEP))
        .agg(
            count("*").alias("n_requests"),
            count_if(~is_successful_response()).alias("n_failed"),
            count_if(unavailable).alias("n_unavailable"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
