"""Vectorized word splitting, word hashing and shingle hashing for a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from arbolake.llm import ragged

WHITESPACE = b" \t\n\v\f\r"
SHINGLE_WORDS = 5

_SPACE_BYTE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of a shared byte buffer.

    Attributes:
        data: Concatenated text bytes, with A-Z lowercased and a space before each text.
        origins: Start offset of each text in `data`.
        starts, ends: Start and end offsets of each word in `data`.
        offsets: Per-text offsets into `starts` and `ends`.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        word_bytes = self.data[self.data != _SPACE_BYTE]
        return ragged.to_binary(
            word_bytes, ragged.lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and per-text offsets into them."""
        hashes = self.hashes()
        combined, width = hashes, 1
        # For each bit of `size` after the first, double the window and add a word if it is set.
        for bit in f"{size:b}"[1:]:
            combined = combined[:-width] * np.power(_GOLDEN, width) + combined[width:]
            width *= 2
            if bit == "1":
                combined = combined[:-1] * _GOLDEN + hashes[width:]
                width += 1
        counts = np.maximum(self.counts - size + 1, 0)
        return mix64(
            combined[ragged.concat_ranges(self.offsets[:-1], counts)]
        ), ragged.lengths_to_offsets(counts)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on `separators`, which must include the space character."""
    table = bytes.maketrans(
        separators + string.ascii_uppercase.encode(),
        b" " * len(separators) + string.ascii_lowercase.encode(),
    )
    raw, byte_offsets = ragged.from_binary(texts)
    # The padding lets `hash_spans` read eight bytes at once from any word.
    padded = b" ".join([b"", *np.split(raw, byte_offsets[1:-1]), b" " * 8])
    data = np.frombuffer(padded.translate(table), np.uint8)
    is_separator = data == _SPACE_BYTE
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
    return Words(
        data, text_starts[:-1], starts, ends, np.searchsorted(starts, text_starts)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span to 64 bits. `data` must extend eight bytes past the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * _GOLDEN)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * ragged.concat_ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_spans] += ragged.reduce(
        np.add, extra_hashes, ragged.lengths_to_offsets(n_extra_chunks)
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed
