"""Document-level features that separate prose from low-quality text in space-delimited languages."""

import string

import numpy as np
import pyarrow as pa

from arbolake.llm import ragged
from arbolake.llm.words import WHITESPACE, Words, hash_spans, split_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@\\^_`{|}~",
}
_SENTENCE_ENDS = list(b'.!?"')

FEATURE_NAMES = [
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "n_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_triple_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text in `FEATURE_NAMES` order. Ratios and means are 0 for empty input."""
    data, byte_offsets = ragged.from_binary(texts)
    words = split_words(texts)
    features = (
        _byte_class_ratios(data, byte_offsets)
        | _word_features(words)
        | _line_features(data, byte_offsets, words)
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def _byte_class_ratios(
    data: np.ndarray, byte_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    return {
        f"{name}_share": _divide_by_length(
            counts[:, list(byte_values)].sum(axis=1), byte_offsets
        )
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    offsets = words.offsets
    lengths = words.ends - words.starts
    hashes = words.hashes()
    mean_length = _mean_per_list(lengths, offsets)
    variance = np.maximum(_mean_per_list(lengths**2, offsets) - mean_length**2, 0)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[offsets[:-1][words.counts > 0]] = False
    distinct_word_ratio, top_word_ratio = _diversity_ratios(hashes, offsets)
    return {
        "n_words": words.counts,
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(variance),
        "short_word_share": _mean_per_list(lengths <= 3, offsets),
        "long_word_share": _mean_per_list(lengths >= 16, offsets),
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "doubled_word_share": _mean_per_list(repeats_previous, offsets),
        "distinct_triple_share": _diversity_ratios(*words.shingles(3))[0],
    }


def _line_features(
    data: np.ndarray, byte_offsets: np.ndarray, words: Words
) -> dict[str, np.ndarray]:
    """Compute line features. Each line spans its first to last word, so blank lines are ignored."""
    newlines = np.flatnonzero(data == ord("\n"))
    doc_idx = np.searchsorted(byte_offsets, newlines, "right") - 1
    next_word_idx = np.searchsorted(
        words.starts, newlines - byte_offsets[doc_idx] + words.origins[doc_idx]
    )
    first_word_idx = np.union1d(next_word_idx, words.offsets)
    starts = words.starts[first_word_idx[:-1]]
    ends = words.ends[first_word_idx[1:] - 1]
    offsets = np.searchsorted(first_word_idx, words.offsets)
    return {
        "words_per_line": _divide_by_length(words.counts, offsets),
        "distinct_line_share": _diversity_ratios(
            hash_spans(words.data, starts, ends - starts), offsets
        )[0],
        "finished_line_share": _mean_per_list(
            np.isin(words.data[ends - 1], _SENTENCE_ENDS), offsets
        ),
    }


def _diversity_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct-value ratio and the relative frequency of its most common value."""
    sorted_keys = np.sort(
        ragged.parent_indices(offsets).view(np.uint64) << 32 | hashes >> 32
    )
    is_run_start = np.ones(len(sorted_keys), bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, offsets)
    max_counts = ragged.reduce(
        np.maximum, np.diff(run_starts, append=len(sorted_keys)), run_offsets
    )
    return _divide_by_length(np.diff(run_offsets), offsets), _divide_by_length(
        max_counts, offsets
    )


def _mean_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _divide_by_length(ragged.reduce(np.add, values, offsets, np.int64), offsets)


def _divide_by_length(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(offsets), 1)
