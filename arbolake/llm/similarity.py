"""Vectorized detection of near-duplicate passages between texts and their sources."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from arbolake.llm import ragged

_CHUNK_SHINGLES = 1 << 17


class ShingleLists:
    """Shingle index for a batch of texts, built once and reused across all text pairs."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._numbers = pd.factorize(shingles)[0]
        positions = np.arange(len(shingles))
        sorted_keys = np.sort(self._numbers << 32 | positions)
        order = sorted_keys & 0xFFFFFFFF
        is_new = _differs_from_previous(sorted_keys >> 32)
        is_group_start = is_new | _differs_from_previous(
            ragged.parent_indices(offsets)[order]
        )
        group_ids = np.cumsum(is_group_start) - 1
        # Positions of each shingle's first, last and previous occurrence in the same text.
        self._first, self._last, self._previous = np.empty((3, len(order)), np.int64)
        self._first[order] = order[is_group_start][group_ids]
        self._last[order] = order[np.roll(is_group_start, -1)][group_ids]
        self._previous[order] = np.where(is_group_start, -2, np.roll(order, 1))
        self._n_firsts = ragged.lengths_to_offsets(self._first == positions)
        self._n_changes = ragged.lengths_to_offsets(self._previous != positions - 1)

    def similar_passages(
        self,
        query: np.ndarray,
        source: np.ndarray,
        min_length: int,
        min_similarity: float,
    ) -> np.ndarray:
        """Find spans of each `query` text whose shingle set is similar to a span of its `source`.

        A span starts and ends with a shared shingle. If it falls below `min_similarity`, or has an
        unmatched gap of at least half `min_length`, it is split at its widest gap and rechecked.
        Pairs with the same source should be adjacent.

        Returns:
            An array with three rows: each span's pair index, and its start and end in the query.
        """
        results = [np.zeros((3, 0), np.int64)]
        for chunk in ragged.iter_chunks(self._lengths[query] + 1, _CHUNK_SHINGLES):
            for pair, *span in self._search(
                query[chunk], source[chunk], min_length, min_similarity
            ):
                results.append(np.stack([pair + chunk.start, *span]))
        return np.hstack(results)

    def _search(
        self,
        query: np.ndarray,
        source: np.ndarray,
        min_length: int,
        min_similarity: float,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield similar spans, splitting breadth-first. A span covers matching runs [low, high)."""
        matches, bounds = self._matches(query, source)
        runs = np.flatnonzero(np.diff(matches >= 0, prepend=False)).reshape(-1, 2).T
        run_offsets = np.searchsorted(runs[0], bounds)
        shifts = self._offsets[query] - bounds[:-1]
        starts, ends = (edge + np.repeat(shifts, np.diff(run_offsets)) for edge in runs)
        gaps = starts - np.roll(ends, 1)
        n_changes = ragged.lengths_to_offsets(
            self._n_changes[ends] - self._n_changes[starts]
        )
        n_firsts = ragged.lengths_to_offsets(
            self._n_firsts[ends] - self._n_firsts[starts]
        )
        pair = np.flatnonzero(np.diff(run_offsets))
        low = run_offsets[pair]
        high = run_offsets[pair + 1]
        while (is_long_enough := ends[high - 1] - starts[low] >= min_length).any():
            pair = pair[is_long_enough]
            low = low[is_long_enough]
            high = high[is_long_enough]
            start = starts[low]
            end = ends[high - 1]
            offsets = ragged.lengths_to_offsets(high - low)
            gaps[low] = 0
            max_gap_idx = low + _argmax_per_list(
                gaps[ragged.concat_ranges(low, high - low)], offsets
            )
            # Unmatched shingles give an upper bound on similarity, which prunes most comparisons.
            max_common = n_changes[high] - n_changes[low]
            n_unmatched = (
                self._n_firsts[end]
                - self._n_firsts[start]
                - n_firsts[high]
                + n_firsts[low]
            )
            upper_bound = max_common / (max_common + n_unmatched)
            candidates = np.flatnonzero(
                (2 * gaps[max_gap_idx] < min_length) & (upper_bound >= min_similarity)
            )
            is_similar = np.zeros(len(pair), bool)
            for chunk in ragged.iter_chunks(
                self._lengths[source[pair[candidates]]], _CHUNK_SHINGLES
            ):
                spans = candidates[chunk]
                span_starts = start[spans]
                lengths = end[spans] - start[spans]
                span_matches = matches[
                    ragged.concat_ranges(span_starts - shifts[pair[spans]], lengths)
                ]
                is_similar[spans] = (
                    self._similarities(span_starts, lengths, span_matches)
                    >= min_similarity
                )
            text_start = self._offsets[query[pair[is_similar]]]
            yield pair[is_similar], start[is_similar] - text_start, end[
                is_similar
            ] - text_start
            should_split = ~is_similar & (max_gap_idx > low)
            pair = np.tile(pair[should_split], 2)
            split_idx = max_gap_idx[should_split]
            low = np.append(low[should_split], split_idx)
            high = np.append(split_idx, high[should_split])

    def _matches(
        self, query: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each query shingle's first occurrence in its source, or -1 if there is none.

        Returns the positions and offsets of one list per pair, each ending with a -1 sentinel.
        """
        bounds = ragged.lengths_to_offsets(self._lengths[query] + 1)
        positions = ragged.concat_ranges(self._offsets[query], np.diff(bounds))
        matches = np.append(self._numbers, 0)[positions]
        lookup = np.full(len(self._first) + 1, -1)
        group_starts = np.flatnonzero(_differs_from_previous(source))
        for source_idx, shingle_ids in zip(
            source[group_starts], np.split(matches, bounds[group_starts[1:]])
        ):
            source_slice = slice(
                self._offsets[source_idx], self._offsets[source_idx + 1]
            )
            lookup[self._numbers[source_slice]] = self._first[source_slice]
            shingle_ids[:] = lookup[shingle_ids]
            lookup[self._numbers[source_slice]] = -1
        matches[bounds[1:] - 1] = -1
        return matches, bounds

    def _similarities(
        self, starts: np.ndarray, lengths: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        """Compute each span's Jaccard similarity to the source window with the top overlap score."""
        span_offsets = ragged.lengths_to_offsets(lengths)[:-1]
        matches = np.where(
            matches < 0, np.repeat(matches[span_offsets], lengths), matches
        )
        # Only the source range from the first to the last shared shingle needs to be searched.
        low = np.minimum.reduceat(matches, span_offsets)
        widths = np.maximum.reduceat(self._last[matches], span_offsets) + 1 - low
        bounds = ragged.lengths_to_offsets(widths)
        shifts = bounds[:-1] - low
        is_match = np.zeros(bounds[-1], bool)
        is_match[matches + np.repeat(shifts, lengths)] = True
        first_positions = self._first[ragged.concat_ranges(low, widths)]
        is_common = is_match.take(
            first_positions + np.repeat(shifts, widths), mode="clip"
        )
        is_common &= first_positions >= np.repeat(low, widths)

        window_starts, sizes = _find_max_subarrays(7 * is_common - 3, bounds)
        is_new = self._is_new(window_starts - shifts, sizes)
        offsets = ragged.lengths_to_offsets(sizes)
        n_common = ragged.count(
            is_new & is_common[ragged.concat_ranges(window_starts, sizes)], offsets
        )
        n_query = ragged.count(
            self._is_new(starts, lengths), ragged.lengths_to_offsets(lengths)
        )
        return n_common / (n_query + ragged.count(is_new, offsets) - n_common)

    def _is_new(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the first occurrence of each shingle within its span."""
        return self._previous[ragged.concat_ranges(starts, lengths)] < np.repeat(
            starts, lengths
        )


def _find_max_subarrays(
    weights: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the first maximum-sum subarray in each list."""
    # Shift each list's prefix sums far below the previous list's, so one running minimum suffices.
    shifted_weights = weights.copy()
    shifted_weights[offsets[:-1]] -= 1 << 32
    prefix_sums = np.cumsum(shifted_weights)
    neg_min_prefix = np.maximum.accumulate(weights - prefix_sums)
    last_indices = offsets[:-1] + _argmax_per_list(
        prefix_sums + neg_min_prefix, offsets
    )
    starts = np.searchsorted(neg_min_prefix, neg_min_prefix[last_indices])
    return starts, last_indices + 1 - starts


def _argmax_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum within each list. Lists must be non-empty."""
    packed_keys = (values << 32) - np.arange(len(values))
    return (-np.maximum.reduceat(packed_keys, offsets[:-1]) & 0xFFFFFFFF) - offsets[:-1]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
