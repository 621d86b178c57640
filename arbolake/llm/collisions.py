"""Find MinHash collisions between compact windows. Each document's windows are packed in one row."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from arbolake.llm import ragged
from arbolake.llm.blocks import Columns, select_columns
from arbolake.llm.compact_windows import build_compact_windows
from arbolake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from arbolake.llm.repeats import (
    DuplicateMapper,
    Items,
    map_materialized_duplicates,
    take,
)
from arbolake.llm.spans import collect_spans
from arbolake.llm.steps import Step, steps

LOCATION_FIELDS = {"id": "bigint", "digest": "bigint", "start": "int", "end": "int"}

_SPAN_FIELDS = [("signature", "<i8"), ("start", "<i4"), ("end", "<i4")]
_WINDOW_DTYPE = np.dtype([*_SPAN_FIELDS, ("stop", "<i4"), ("leads", "?")])
_SHARED_WINDOW_DTYPE = np.dtype(
    [*_WINDOW_DTYPE.descr, ("is_later", "?"), ("is_elsewhere", "?")]
)
_MARKED_WINDOW_DTYPE = np.dtype([*_SPAN_FIELDS, ("is_open", "?")])
_REGION_FIELDS = {"start": "int", "end": "int"} | {
    f"source_{name}": data_type for name, data_type in LOCATION_FIELDS.items()
}


def find_shared_windows(
    texts: DataFrame, min_words: int, n_hashes: int, min_collisions: int, step: Step
) -> DataFrame:
    """Return each document's `windows` with a duplicate MinHash and its colliding `regions`.

    A window's source is the first window with the same MinHash. Each region contains a subsequence
    that collides with a single source document under at least `min_collisions` hash functions.
    """

    def extract_windows(batch: pa.RecordBatch) -> Items:
        windows = build_compact_windows(batch, min_words, n_hashes)
        return windows | {"leads": windows["function"] == 0}

    def summarize_collisions(
        batch: pa.RecordBatch, windows: Items, sources: Items
    ) -> Columns:
        differs = [windows[name] != sources[name] for name in LOCATION_FIELDS]
        flags = {
            "is_later": np.any(differs, 0),
            "is_elsewhere": np.any(differs[: len(DOC_KEY)], 0),
        }
        cross_doc_indices = np.flatnonzero(flags["is_elsewhere"])
        regions = _regions_by_source(
            take(windows, cross_doc_indices),
            take(sources, cross_doc_indices),
            min_collisions,
        )
        rows, counts = np.unique(windows["row"], return_counts=True)
        offsets = np.searchsorted(regions["row"], np.append(rows, len(batch)))
        region_structs = pa.StructArray.from_arrays(
            [regions[name] for name in _REGION_FIELDS], list(_REGION_FIELDS)
        )
        return select_columns(batch, DOC_KEY, rows) | {
            "windows": ragged.to_records(
                windows | flags, _SHARED_WINDOW_DTYPE, ragged.lengths_to_offsets(counts)
            ),
            "regions": ragged.to_lists(region_structs, offsets),
        }

    region_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _REGION_FIELDS.items()
    )
    schema = f"{DOC_KEY_SCHEMA}, windows binary, regions array<struct<{region_schema}>>"
    with steps(texts.sparkSession) as temp_step:
        shared_windows = map_materialized_duplicates(
            texts,
            extract_windows,
            _WINDOW_DTYPE,
            summarize_collisions,
            schema,
            temp_step,
            LOCATION_FIELDS,
        )
        return step(shared_windows)


def find_uncovered_windows(
    shared_windows: DataFrame, passages: DataFrame, step: Step
) -> DataFrame:
    """Return all windows that share a MinHash with a duplicate window not covered by `passages`.

    Only the first hash function is considered.
    """

    def flag_uncovered(windows: Items, deleted_spans: Items) -> Items:
        windows = take(windows, np.flatnonzero(windows["leads"]))
        return windows | {
            "is_open": windows["is_later"] & ~_is_within(windows, deleted_spans)
        }

    def select_locations(_: pa.RecordBatch, windows: Items, __: Items) -> Columns:
        return {name: windows[name] for name in LOCATION_FIELDS}

    return _match_unresolved_windows(
        shared_windows, passages, flag_uncovered, select_locations, step
    )


def find_unresolved_spans(
    shared_windows: DataFrame, passages: DataFrame, min_collisions: int, step: Step
) -> DataFrame:
    """Return the merged spans of all windows sharing a MinHash with a region not fully deleted.

    Collisions are counted across source documents here, since a later document may contain them all.
    """

    def flag_unresolved(windows: Items, deleted_spans: Items) -> Items:
        cross_doc_windows = take(windows, np.flatnonzero(windows["is_elsewhere"]))
        regions, _, offsets = _merge_windows(
            cross_doc_windows, cross_doc_windows["row"]
        )
        meets_threshold = (
            _max_overlap_depths(cross_doc_windows, cross_doc_windows["row"], offsets)
            >= min_collisions
        )
        unresolved = take(
            regions,
            np.flatnonzero(meets_threshold & ~_is_within(regions, deleted_spans)),
        )
        return windows | {
            "is_open": windows["is_later"] & _is_within(windows, unresolved)
        }

    def merge_into_spans(batch: pa.RecordBatch, windows: Items, _: Items) -> Columns:
        spans, _, _ = _merge_windows(windows, windows["row"])
        return select_columns(batch, DOC_KEY, spans.pop("row")) | spans

    return _match_unresolved_windows(
        shared_windows, passages, flag_unresolved, merge_into_spans, step
    )


def _match_unresolved_windows(
    shared_windows: DataFrame,
    passages: DataFrame,
    flag_windows: Callable[[Items, Items], Items],
    mapper: DuplicateMapper,
    step: Step,
) -> DataFrame:
    """Apply `mapper` to the windows sharing a MinHash with one that `flag_windows` marks `is_open`."""

    def extract_windows(batch: pa.RecordBatch) -> Items:
        windows, offsets = ragged.from_records(batch["text"], _SHARED_WINDOW_DTYPE)
        spans = batch["spans"].flatten()
        n_spans = ragged.get_lengths(batch["spans"])
        deleted_spans = {
            name: spans.field(name).to_numpy() for name in ["start", "end"]
        }
        deleted_spans["row"] = ragged.parent_indices(ragged.lengths_to_offsets(n_spans))
        return flag_windows(
            windows | {"row": ragged.parent_indices(offsets)}, deleted_spans
        )

    deletions = collect_spans(passages, DOC_KEY).hint("merge")
    joined = shared_windows.selectExpr(*DOC_KEY, "windows AS text").join(
        deletions, DOC_KEY, "left"
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, end int"
    with steps(shared_windows.sparkSession) as temp_step:
        return step(
            map_materialized_duplicates(
                joined,
                extract_windows,
                _MARKED_WINDOW_DTYPE,
                mapper,
                schema,
                temp_step,
                {},
                "is_open",
            )
        )


def _regions_by_source(windows: Items, sources: Items, min_collisions: int) -> Items:
    """Merge windows per row and source document; keep regions reaching `min_collisions`, in row order."""
    source_ids, _ = pd.factorize(sources["digest"])
    pair_ids, _ = pd.factorize(windows["row"] << 32 | source_ids, sort=True)
    regions, order, offsets = _merge_windows(windows, pair_ids)
    regions |= {
        f"source_{name}": sources[name][order[offsets[:-1]]] for name in DOC_KEY
    }
    regions["source_start"] = ragged.reduce(
        np.minimum, sources["start"][order], offsets
    )
    regions["source_end"] = ragged.reduce(np.maximum, sources["end"][order], offsets)
    return take(
        regions,
        np.flatnonzero(
            _max_overlap_depths(windows, pair_ids, offsets) >= min_collisions
        ),
    )


def _merge_windows(
    windows: Items, group_ids: np.ndarray
) -> tuple[Items, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each group.

    Returns:
        The merged spans, the windows' sort order, and each span's offsets into that order.
    """
    starts, ends = (group_ids << 32 | windows[name] for name in ["start", "end"])
    order = np.argsort(starts)
    running_max_end = np.maximum.accumulate(ends[order])
    offsets = np.append(
        np.flatnonzero(starts[order] > np.append(-1, running_max_end)[:-1]), len(order)
    )
    spans = {name: windows[name][order[offsets[:-1]]] for name in ["row", "start"]}
    return (
        spans | {"end": ragged.reduce(np.maximum, windows["end"][order], offsets)},
        order,
        offsets,
    )


def _max_overlap_depths(
    windows: Items, group_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the maximum number of windows sharing a subsequence in each `_merge_windows` span.

    This equals the number of colliding hash functions. It is computed as a sweep-line interval
    join: the number of windows started minus the number that have stopped.
    """
    starts, stops = (
        np.sort(group_ids << 32 | windows[name]) for name in ["start", "stop"]
    )
    depths = np.arange(1, len(starts) + 1) - np.searchsorted(stops, starts, "right")
    return ragged.reduce(np.maximum, depths, offsets)


def _is_within(intervals: Items, spans: Items) -> np.ndarray:
    """Check whether each interval is inside one of its row's `spans`, which must be sorted and disjoint."""
    starts, ends = (spans["row"] << 32 | spans[name] for name in ["start", "end"])
    n_started = np.searchsorted(
        starts, intervals["row"] << 32 | intervals["start"], "right"
    )
    return np.append(-1, ends)[n_started] >= (intervals["row"] << 32 | intervals["end"])
