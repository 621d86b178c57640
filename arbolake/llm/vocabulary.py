"""Tokenizer loading, pre-tokenization and per-word encoding."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arbolake.llm import ragged
from arbolake.llm.words import WHITESPACE

_CLAUSE_PUNCTUATION = b".,;:!?"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Split between two bytes when the first's end flags and the second's start flags share a bit.
_WORD_END_FLAGS = bytes(
    (byte > ord(" ")) | 2 * (byte in _ALPHANUMERIC) for byte in range(256)
)
_WORD_START_FLAGS = bytes(
    (byte in WHITESPACE) | 2 * (byte in _CLAUSE_PUNCTUATION) for byte in range(256)
)
_MULTIBYTE_SPACES = [
    int.from_bytes(character.encode(), "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]
# A space followed by Latin letters, as UTF-8 bytes. Byte-level tokens encode a space as `_SPACE`.
_PLAIN_WORD_PATTERN = r"^ (?:[A-Za-z]|\xC3[\x80-\xBF])+$"
_SPACE = "Ġ"
_PROBE_TEXT = "It's 10,5 km.  Ça va?  Yes!\n\n\tNew York: a.b "


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding off. Raise if tokens cross word boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    per_word_ids = (
        WordEncoder(tokenizer)(pre_tokenize(pa.array([probe]))[0]).flatten().to_pylist()
    )
    if per_word_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"{path} does not encode a text word by word")
    return tokenizer


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and per-text offsets into them.

    Words keep their leading whitespace, and punctuation such as a comma after an ASCII letter or
    digit starts a new word. These boundaries are a subset of those from the tokenizer's pattern.
    """
    data, byte_offsets = ragged.from_binary(texts)
    raw = data.tobytes()
    end_flags, start_flags = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_WORD_END_FLAGS, _WORD_START_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(end_flags[:-1] & start_flags[1:], 0, out=is_boundary[1:-1])

    # Do not split a whitespace run, even if it contains non-ASCII whitespace.
    multibyte_idx = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffix = sum(
        data.take(multibyte_idx - n, mode="clip").astype(np.int32) << 8 * n
        for n in range(3)
    )
    is_boundary[
        multibyte_idx[
            np.isin(suffix, _MULTIBYTE_SPACES)
            | np.isin(suffix & 0xFFFF, _MULTIBYTE_SPACES)
        ]
        + 1
    ] = False

    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_binary(data, boundaries), np.searchsorted(boundaries, byte_offsets)


class WordEncoder:
    """Encodes a batch of words into one list of token ids per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._n_letters = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._n_letters[token_id] = len(
                token.removeprefix(_SPACE).removesuffix(word_suffix)
            )

    def __call__(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        other_words = words.filter(pc.invert(is_plain))
        plain_words = words.filter(is_plain)
        ids = pa.concat_arrays(
            [self._one_by_one(other_words), self._in_one_text(plain_words)]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(decoded) + 1)
        )
        return ragged.to_lists(np.array(encoding.ids, np.int32), offsets)

    def _in_one_text(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string (twice as fast), then split the ids by token length."""
        data, byte_offsets = ragged.from_binary(words)
        text = str(data, "utf-8")
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32)
        token_ends = ragged.lengths_to_offsets(self._n_letters[ids])
        word_ends = byte_offsets - np.arange(len(byte_offsets))
        offsets = np.searchsorted(token_ends, word_ends)
        if offsets[-1] != len(ids) or (token_ends[offsets] != word_ends).any():
            return self._one_by_one(words)
        return ragged.to_lists(ids, offsets)


def build_piece_table(tokenizer: Tokenizer) -> pa.Table:
    """Build a table mapping each `id` in a byte-level vocabulary to its raw `piece` bytes."""
    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}

    def decode_token(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    vocabulary = tokenizer.get_vocab()
    ids = pa.array(vocabulary.values(), pa.int32())
    return pa.table({"id": ids, "piece": [decode_token(token) for token in vocabulary]})
