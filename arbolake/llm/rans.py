"""Static range asymmetric numeral systems (rANS) codec for token IDs (Duda, 2013).

A frame interleaves its tokens round-robin across many lanes. Each lane has a 64-bit state, and all
lanes share one stream of 32-bit words (Giesen, 2014), so each step advances every lane with a few
vectorized operations. Periodic checkpoints store all states, and decoding can start at any of them.

Frame layout (little-endian):

    header       magic, CRC-32 of the frequencies, token count, lane count, steps per checkpoint
    checkpoints  word stream offset and all lane states at each checkpoint, as uint64
    words        uint32
    trailer      CRC-32 of all the above
"""

import struct
import zlib
from functools import cached_property

import numpy as np

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIQII")
_TRAILER = struct.Struct("<I")
_LOWEST_STATE = 1 << 31
_MAX_LANES = 2048
_CHECKPOINT_STEPS = 256
# Frequencies sum to about 2**_SPARE_BITS times the vocabulary size.
_SPARE_BITS = 4


class CorruptFrameError(ValueError):
    """A frame fails its checksum or was written with other frequencies."""


class FrequencyTable:
    """Token frequencies, quantized so that the total number of slots is a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, "<u8")
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by scaling token counts, giving every observed ID at least one slot."""
        n_slots = 1 << (len(counts).bit_length() + _SPARE_BITS)
        scale = (n_slots - np.count_nonzero(counts)) / max(counts.sum(), 1)
        frequencies = (counts * scale).astype(np.int64) + (counts > 0)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.view(np.int64))


def encode_frame(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress token IDs into a frame that can be decoded with only the frequency table."""
    n_lanes = min(max(len(ids) // _CHECKPOINT_STEPS, 1), _MAX_LANES)
    states = np.full(n_lanes, _LOWEST_STATE, np.uint64)
    words, n_words, checkpoints = [], 0, []
    # rANS is last-in, first-out, so encode the IDs in reverse order.
    for step, offset in reversed(list(enumerate(range(0, len(ids), n_lanes)))):
        symbols = ids[offset : offset + n_lanes].astype(np.intp)
        frequency = table.frequencies[symbols]
        state = states[: len(symbols)]
        if not frequency.all():
            raise ValueError("an id does not occur in the frequency table")
        renorm_lanes = np.flatnonzero(state >> (63 - table.precision) >= frequency)
        words.append(state[renorm_lanes].astype("<u4"))
        n_words += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.precision) + remainder + table.first_slots[symbols]
        )
        if step % _CHECKPOINT_STEPS == 0:
            checkpoints.append(np.insert(states, 0, n_words))

    checkpoint_array = np.array(checkpoints[::-1], "<u8").reshape(-1, n_lanes + 1)
    checkpoint_array[:, 0] = n_words - checkpoint_array[:, 0]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes, _CHECKPOINT_STEPS)
    body = b"".join([header, checkpoint_array.tobytes(), *reversed(words)])
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_frame(
    frame: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the token IDs in `[start, stop)`, seeking to the last checkpoint at or before `start`."""
    body = memoryview(frame)[: -_TRAILER.size]
    if (
        len(body) < _HEADER.size
        or _TRAILER.pack(zlib.crc32(body)) != frame[-_TRAILER.size :]
    ):
        raise CorruptFrameError("the frame fails its checksum")
    magic, table_checksum, n_tokens, n_lanes, checkpoint_steps = _HEADER.unpack_from(
        body
    )
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptFrameError("the frame was not written with this frequency table")
    stop = n_tokens if stop is None else min(stop, n_tokens)
    if start >= stop:
        return np.zeros(0, np.int32)

    stride = n_lanes * checkpoint_steps
    checkpoints = np.frombuffer(
        body, "<u8", -(-n_tokens // stride) * (n_lanes + 1), _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    checkpoint = checkpoints.reshape(-1, n_lanes + 1)[start // stride]
    n_read = int(checkpoint[0])
    states = checkpoint[1:].copy()
    ids = np.empty(n_tokens, np.int32)
    for offset in range(start - start % stride, stop, n_lanes):
        state = states[: n_tokens - offset]
        slot = state & ((1 << table.precision) - 1)
        symbols = table.id_of_slot[slot.view(np.int64)].astype(np.intp)
        ids[offset : offset + n_lanes] = symbols
        state >>= table.precision
        state *= table.frequencies[symbols]
        state += slot - table.first_slots[symbols]
        renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | words[n_read : n_read + len(renorm_lanes)]
        )
        n_read += len(renorm_lanes)
    return ids[start:stop]
