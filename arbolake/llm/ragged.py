"""Utilities for ragged arrays in Arrow's list layout: a flat values array plus list offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each list with `ufunc`, returning 0 for empty lists."""
    result = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    result[non_empty_idx] = ufunc.reduceat(
        values, offsets[non_empty_idx], dtype=result.dtype
    )
    return result


def count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list."""
    return reduce(np.add, mask, offsets, np.int64)


def sort(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each list sorted in ascending order."""
    sorted_values = values.copy()
    for elements in np.split(sorted_values, offsets[1:-1]):
        elements.sort()
    return sorted_values


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(get_lengths(column))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each list."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_records(
    fields: dict[str, np.ndarray], dtype: np.dtype, offsets: np.ndarray
) -> pa.Array:
    """Serialize lists of records to a binary column, which Spark transfers much faster than arrays."""
    records = np.empty(offsets[-1], dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return to_binary(records.view(np.uint8), offsets * dtype.itemsize)


def from_records(
    column: pa.Array, dtype: np.dtype
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Deserialize a column produced by `to_records` into field arrays and offsets."""
    data, byte_offsets = from_binary(column)
    records = data.view(dtype)
    return {
        name: records[name].copy() for name in dtype.names
    }, byte_offsets // dtype.itemsize
