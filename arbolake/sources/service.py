"""Service clients for extract requests, backed by live HTTP or a copy of the service's data."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from arbolake.functions.columns import is_successful_response
from arbolake.functions.periods import utc_now
from arbolake.operators.joins import sparse_lookup_join
from arbolake.operators.newest import latest_per_key
from arbolake.operators.planning import service_parameters
from arbolake.schema import FIELDS, RAW_FILE_KEY, REQUEST_KEY
from arbolake.session import expose_package
from arbolake.sources.scratch import materialize

_HTTP_NOT_FOUND = 404
_RESPONSE_SCHEMA = (
    "cod_municipio string, disease string, ano int, ew_start int, ew_end int, "
    "status int, body string, fetched_at timestamp_ntz"
)


class Service(Protocol):
    """Interface for fetching responses to a DataFrame of distinct requests."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, with `response_id`, `status`, `body` and `fetched_at` added.

        The status is null if no response was received. A large response may span several rows,
        each with its own header and a distinct `response_id` that defines their order.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays a response log, returning the latest logged response for each request key."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        request_keys = materialize(requests.select(*REQUEST_KEY))
        # The log holds response bodies from many runs, so filter to the requested keys before sorting.
        matched = sparse_lookup_join(
            self.responses, request_keys, REQUEST_KEY, "left_semi", salt="response_id"
        )
        return request_keys.join(
            latest_per_key(matched, REQUEST_KEY, ["response_id"]), REQUEST_KEY, "left"
        )


@dataclass(frozen=True)
class MirroredService:
    """Builds responses by joining requests to a bulk export of the service's data.

    Attributes:
        years: The `status` per municipality, disease and year. Missing keys return HTTP 404.
        weeks: Each `line` and the week (`semana`) it is served under, ordered by `entry_id`.
        part_lines: Maximum lines per response row, so that no task collects an oversized body.
    """

    years: DataFrame
    weeks: DataFrame
    part_lines: int = 100_000

    def answer(self, requests: DataFrame) -> DataFrame:
        status_lookup = self.years.select(
            *RAW_FILE_KEY, struct("status").alias("known")
        )
        status = when(col("known").isNull(), _HTTP_NOT_FOUND).otherwise(
            col("known.status")
        )
        request_statuses = materialize(
            requests.join(status_lookup, RAW_FILE_KEY, "left").select(
                *REQUEST_KEY, status.alias("status")
            )
        )
        by_week = request_statuses.where(
            is_successful_response() & (col("ew_start") <= col("ew_end"))
        ).select(*REQUEST_KEY, explode(sequence("ew_start", "ew_end")).alias("semana"))
        parts = (
            sparse_lookup_join(
                self.weeks, by_week, [*RAW_FILE_KEY, "semana"], "inner", salt="entry_id"
            )
            .groupBy(
                *REQUEST_KEY, expr(f"entry_id div {self.part_lines}").alias("part")
            )
            .agg(sort_array(collect_list(struct("entry_id", "line"))).alias("entries"))
        )
        body = concat_ws("\n", lit(",".join(FIELDS)), "entries.line", lit(""))
        return request_statuses.join(parts, REQUEST_KEY, "left").select(
            *REQUEST_KEY,
            struct(*REQUEST_KEY, "part").alias("response_id"),
            "status",
            when(is_successful_response(), body).alias("body"),
            lit(None).cast("timestamp_ntz").alias("fetched_at"),
        )


@dataclass(frozen=True)
class HttpService:
    """Sends requests from the executors over a fixed number of connections.

    Each connection pauses after every request, successful or not, which limits the rate to
    `connections / pause_seconds` requests per second. A retried task resends its requests, which
    is safe because they are read-only.
    """

    url: str
    connections: int = 1
    pause_seconds: float = 2.0
    timeout_seconds: float = 60.0
    open_url: Callable = urlopen

    def answer(self, requests: DataFrame) -> DataFrame:
        expose_package(requests.sparkSession)
        partitioned_requests = (
            requests.select(
                *REQUEST_KEY, struct(*service_parameters()).alias("parameters")
            )
            .repartition(self.connections, *REQUEST_KEY)
            .sortWithinPartitions(*REQUEST_KEY)
        )
        responses = partitioned_requests.mapInArrow(self._fetch, _RESPONSE_SCHEMA)
        return responses.withColumn("response_id", monotonically_increasing_id())

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each response as it arrives, so that a task holds only one body in memory."""
        for batch in batches:
            for row_index, parameters in enumerate(batch["parameters"].to_pylist()):
                status, body = self._get(parameters)
                yield (
                    batch.slice(row_index, 1)
                    .select(REQUEST_KEY)
                    .append_column("status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                    .append_column(
                        "fetched_at", pa.array([utc_now()], pa.timestamp("us"))
                    )
                )
                time.sleep(self.pause_seconds)

    def _get(self, parameters: dict) -> tuple[int | None, str | None]:
        request_url = (
            f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(parameters)}"
        )
        try:
            try:
                response = self.open_url(request_url, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None
