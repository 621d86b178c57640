"""Compact windows (Peng, Wang and Deng, 2023): encode all subsequences' MinHashes in a few rows.

In the Cartesian tree of a text's token hashes, a node is the minimum of every subsequence that
contains it and stays within its subtree. Only about 2n / t nodes of a text of n tokens have a
subtree of t tokens or more, and these represent all its subsequences of at least that length.
"""

import numpy as np
import pyarrow as pa

from arbolake.llm import ragged
from arbolake.llm.repeats import Items
from arbolake.llm.words import SHINGLE_WORDS, mix64, split_words

# Break ties between equal hashes by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


def build_compact_windows(texts: pa.RecordBatch, n_words: int, n_hashes: int) -> Items:
    """Group subsequences of `n_words` words by MinHash, for each of `n_hashes` hash functions.

    Tokens are word shingles. For each hash function, every subsequence is in exactly one window.

    Returns:
        The text's `row`, the hash `function` index, the MinHash as `signature`, and three byte
        offsets: the window's subsequences begin in the range [`start`, `stop`), and the last one
        ends at `end`.
    """
    width = n_words - SHINGLE_WORDS + 1
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
    words = split_words(texts["text"])
    shingles, offsets = words.shingles()
    trees = CartesianTrees(offsets, width)
    nodes_per_hash = [
        trees.wide_nodes(shingles * multiplier) for multiplier in multipliers
    ]
    hash_index = np.repeat(
        np.arange(n_hashes), [nodes.shape[1] for nodes in nodes_per_hash]
    )
    row, left, centre, right = np.hstack(nodes_per_hash)
    word_shift = (words.offsets - offsets)[row]
    first_start = np.maximum(left, centre - width + 1) + word_shift
    last_start = np.minimum(centre, right - width) + word_shift
    text_offset = words.origins[row]
    return {
        "row": row,
        "function": hash_index,
        "signature": (shingles[centre] * multipliers[hash_index]).view(np.int64),
        "start": words.starts[first_start] - text_offset,
        "stop": words.starts[last_start] + 1 - text_offset,
        "end": words.ends[last_start + n_words - 1] - text_offset,
    }


class CartesianTrees:
    """Builds Cartesian trees for a batch of token lists, top-down to a minimum subtree width."""

    def __init__(self, offsets: np.ndarray, width: int):
        self._offsets, self._width = offsets, width
        self._tie_breakers = (
            ragged.concat_ranges(0, np.diff(offsets)).astype(np.uint32)
            * _HASH_MULTIPLIER
        )

    def wide_nodes(self, hashes: np.ndarray) -> np.ndarray:
        """Find the nodes whose subtree spans at least `width` tokens.

        Returns:
            An array with four rows: list index, subtree start, node position and subtree end.
        """
        ranks = np.append(hashes >> 32 << 32 | self._tie_breakers, np.uint64(0))
        subtrees = np.stack(
            [np.arange(len(self._offsets) - 1), self._offsets[:-1], self._offsets[1:]],
            axis=1,
        )
        levels = [np.zeros((4, 0), np.int64)]
        while len(subtrees := subtrees[subtrees[:, 2] - subtrees[:, 1] >= self._width]):
            row, left, right = subtrees.T
            min_ranks = np.minimum.reduceat(
                ranks[: right[-1] + 1], subtrees[:, 1:].ravel()
            )[::2]
            centre = (
                self._offsets[row]
                + min_ranks.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
            )
            levels.append(np.stack([row, left, centre, right]))
            subtrees = np.stack([row, left, centre, row, centre + 1, right], 1).reshape(
                -1, 3
            )
        nodes = np.hstack(levels)
        return nodes[:, np.argsort(nodes[2])]
