"""Array and packed binary representations of a token id column.

Arrays are convenient in Spark. Packed ids are little-endian unsigned 32-bit integers in a single
binary value. This is the format trainers read, and it is much faster to transfer between Spark and
Python.
"""

import numpy as np
import pyarrow as pa

from arbolake.llm import ragged


def column_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def to_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a binary or list column by splitting `ids` into rows at `offsets`."""
    ids = ids.astype("<i4", copy=False)
    return ragged.to_binary(ids, offsets) if packed else ragged.to_lists(ids, offsets)


def from_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and row offsets of a binary or list column, treating nulls as empty."""
    if pa.types.is_list(column.type):
        if column.flatten().null_count:
            raise ValueError("a token id is null")
        return ragged.from_lists(column)
    data, byte_offsets = ragged.from_binary(column)
    if (byte_offsets % 4).any():
        raise ValueError("a token id is cut short")
    return data.view("<u4"), byte_offsets // 4
