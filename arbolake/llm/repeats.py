"""Signature-based duplicate detection for items extracted from texts, such as windows or shingles.

A text has hundreds of items, so the overhead of one row per item would far exceed the computation.
Instead, texts are grouped into batches that pre-aggregate their items by signature and shuffle one
row of packed records to each signature bucket. Each bucket then returns the global totals of its
duplicate signatures. This limits skew: a hot signature adds only one entry per batch to its bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from arbolake.llm import ragged
from arbolake.llm.blocks import (
    Columns,
    select_columns,
    map_cogroups,
    map_groups,
    map_partitions,
    split_batches,
    split_table,
)
from arbolake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from arbolake.llm.steps import Step
from arbolake.llm.words import mix64

Items = dict[str, np.ndarray]
ItemExtractor = Callable[[pa.RecordBatch], Items]
DuplicateMapper = Callable[[pa.RecordBatch, Items, Items], Columns]

_BATCH_BYTES = 4 << 20
_TEXT_BYTES = 1 << 19
_TYPES = {"int": "<i4", "bigint": "<i8"}


def map_duplicates(
    texts: DataFrame,
    extract_items: ItemExtractor,
    map_fn: DuplicateMapper,
    schema: str,
    step: Step,
    order_cols: dict[str, str],
    sum_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Call `map_fn` with each block of texts, its duplicate items and their signature totals.

    Args:
        texts: A `text` column plus columns that uniquely identify each row. Scanned three times.
        extract_items: Returns a block's items with a 64-bit `signature` and any other columns.
        order_cols: Names and types of the integer columns that order the items. The totals hold
            their values from each signature's first occurrence.
        sum_cols: Names and types of the integer columns to sum, in addition to the item `count`.
    """
    n_batches = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BATCH_BYTES + 1
    batch = pmod(xxhash64(*texts.drop("text").columns), lit(n_batches))
    batched = texts.withColumn("batch", batch)
    counter = _SignatureCounter(order_cols, sum_cols or {}, n_batches)

    def pre_aggregate(rows: pa.Table) -> Iterator[Columns]:
        yield counter.ask(
            rows["batch"][0], map(extract_items, split_table(rows, _TEXT_BYTES))
        )

    totals = step(
        counter.answers(
            map_groups(batched, ["batch"], pre_aggregate, counter.QUESTIONS, small=True)
        )
    )
    map_batch = partial(counter.apply, extract_items, map_fn)
    return map_cogroups(batched, totals, ["batch"], map_batch, schema, small=True)


def map_materialized_duplicates(
    texts: DataFrame,
    extract_items: ItemExtractor,
    record_dtype: np.dtype,
    map_fn: DuplicateMapper,
    schema: str,
    step: Step,
    order_cols: dict[str, str],
    mark: str | None = None,
) -> DataFrame:
    """Like `map_duplicates`, for items that are cheaper to materialize than to extract twice.

    The source text is never shuffled.

    Args:
        texts: The `DOC_KEY` columns, `text` and any other inputs of `extract_items`. Scanned once.
        extract_items: Returns a block's items with their source `row` index.
        record_dtype: Fields to materialize. `map_fn` receives these, `row` and the `DOC_KEY`
            columns, ordered by row.
        mark: Optional flag column. If set, only signatures with a flagged item reach `map_fn`.
    """

    def serialize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n_bytes = 0
        for block in split_batches(batches, limit=_TEXT_BYTES):
            items = extract_items(block)
            items = take(items, np.argsort(items["row"], kind="stable"))
            row_idx, counts = np.unique(items["row"], return_counts=True)
            offsets = ragged.lengths_to_offsets(counts)
            yield select_columns(block, DOC_KEY, row_idx) | {
                "offset": n_bytes + offsets[:-1] * record_dtype.itemsize,
                "text": ragged.to_records(items, record_dtype, offsets),
            }
            n_bytes += offsets[-1] * record_dtype.itemsize

    def deserialize_items(block: pa.RecordBatch) -> Items:
        items, offsets = ragged.from_records(block["text"], record_dtype)
        row_idx = ragged.parent_indices(offsets)
        return (
            items
            | {"row": row_idx}
            | {name: block[name].to_numpy()[row_idx] for name in DOC_KEY}
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, blocks in groupby(
            _split_by_batch(batches), lambda block: block["batch"][0]
        ):
            yield counter.ask(batch, map(deserialize_items, blocks))

    serialized = map_partitions(
        texts, serialize_items, f"{DOC_KEY_SCHEMA}, offset bigint, text binary"
    )
    batch_expr = f"shiftleft(bigint(spark_partition_id()), 32) + offset div {_BATCH_BYTES} AS batch"
    materialized = step(
        serialized.selectExpr(*DOC_KEY, batch_expr, "length(text) AS n_bytes", "text")
    )
    n_buckets = (materialized.agg(F.sum("n_bytes")).first()[0] or 0) // _BATCH_BYTES + 1
    counter = _SignatureCounter(order_cols, {mark: "bigint"} if mark else {}, n_buckets)
    totals = step(
        counter.answers(
            map_partitions(materialized, pre_aggregate, counter.QUESTIONS), mark
        )
    )
    map_batch = partial(counter.apply, deserialize_items, map_fn)
    return map_cogroups(materialized, totals, ["batch"], map_batch, schema, small=True)


def take(items: Items, indices: np.ndarray) -> Items:
    """Select the items at the given indices."""
    return {name: column[indices] for name, column in items.items()}


class _SignatureCounter:
    """Two-phase aggregation by signature: batch totals are merged per bucket and sent back."""

    QUESTIONS = "bucket bigint, batch bigint, totals binary"

    def __init__(
        self, order_cols: dict[str, str], sum_cols: dict[str, str], n_buckets: int
    ):
        sum_fields = {"count": "bigint"} | sum_cols
        fields = {"signature": "bigint"} | order_cols | sum_fields
        self._place = list(order_cols)
        self._sums = list(sum_fields)
        self._n_buckets = n_buckets
        self._record = np.dtype(
            [(name, _TYPES[sql_type]) for name, sql_type in fields.items()]
        )

    def ask(self, batch: pa.Scalar, chunks: Iterable[Items]) -> Columns:
        """Pre-aggregate a batch by signature, returning one row of partial totals per bucket."""
        chunks = [
            chunk | {"count": np.ones_like(chunk["signature"])} for chunk in chunks
        ]
        names = self._record.names
        totals, _ = self._sum_up(
            {n: np.concatenate([chunk[n] for chunk in chunks]) for n in names}
        )
        buckets = mix64(totals["signature"].view(np.uint64)) % self._n_buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self._n_buckets)), kind="stable"
        )
        partials = self._packed(
            take(totals, order), "bucket", buckets.view(np.int64)[order]
        )
        return partials | {"batch": pa.repeat(batch, len(partials["bucket"]))}

    def answers(self, partials: DataFrame, mark: str | None = None) -> DataFrame:
        """Return the global totals of each batch's duplicate signatures, filtered by `mark` if set."""

        def merge_bucket(rows: pa.Table) -> Iterator[Columns]:
            batch_totals, offsets = ragged.from_records(
                rows["totals"].combine_chunks(), self._record
            )
            totals, group_idx = self._sum_up(batch_totals)
            is_selected = (totals["count"] > 1) & (totals[mark or "count"] > 0)
            selected_idx = np.flatnonzero(is_selected[group_idx])
            batch_ids = np.repeat(rows["batch"].to_numpy(), np.diff(offsets))
            yield self._packed(
                take(totals, group_idx[selected_idx]), "batch", batch_ids[selected_idx]
            )

        return map_groups(
            partials,
            ["bucket"],
            merge_bucket,
            "batch bigint, totals binary",
            small=True,
        )

    def apply(
        self,
        extract_items: ItemExtractor,
        map_fn: DuplicateMapper,
        rows: pa.Table,
        duplicates: pa.Table,
    ) -> Iterator[Columns]:
        """Apply `map_fn` to the batch's items whose signatures appear in `duplicates`."""
        totals, _ = ragged.from_records(
            duplicates["totals"].combine_chunks(), self._record
        )
        # Deduplicate by signature: a batch read by two tasks can receive the same totals twice.
        totals = take(
            totals, np.flatnonzero(~pd.Index(totals["signature"]).duplicated())
        )
        signature_index = pd.Index(totals["signature"])
        for block in split_table(rows, _TEXT_BYTES):
            items = extract_items(block)
            totals_idx = signature_index.get_indexer(items["signature"])
            matched_idx = np.flatnonzero(totals_idx >= 0)
            yield map_fn(
                block, take(items, matched_idx), take(totals, totals_idx[matched_idx])
            )

    def _sum_up(self, items: Items) -> tuple[Items, np.ndarray]:
        """Aggregate items by signature, returning the totals and each item's index into them."""
        group_idx, signatures = pd.factorize(items["signature"])
        totals = {"signature": signatures}
        candidate_idx = np.arange(len(group_idx))
        for name in self._sums:
            totals[name] = np.zeros(len(signatures), self._record[name].name)
            np.add.at(totals[name], group_idx, items[name].astype(totals[name].dtype))
        for name in self._place:
            values = items[name][candidate_idx].astype(np.int64)
            groups = group_idx[candidate_idx]
            totals[name] = np.full(len(signatures), np.iinfo(np.int64).max)
            np.minimum.at(totals[name], groups, values)
            candidate_idx = candidate_idx[values == totals[name][groups]]
        return totals, group_idx

    def _packed(self, totals: Items, key: str, key_values: np.ndarray) -> Columns:
        """Serialize totals into one row per run of equal `key_values`, stored in column `key`."""
        offsets = np.append(
            np.flatnonzero(np.diff(key_values, prepend=-1)), len(key_values)
        )
        records = ragged.to_records(totals, self._record, offsets)
        return {key: key_values[offsets[:-1]], "totals": records}


def _split_by_batch(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        starts = np.flatnonzero(np.diff(block["batch"].to_numpy(), prepend=-1))
        yield from (
            block[start:stop] for start, stop in pairwise([*starts, len(block)])
        )
