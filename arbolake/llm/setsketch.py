"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch of a set.

Each register hashes every element to an exponentially distributed value and stores the minimum,
quantized on a negative log scale. The sketch of a union is therefore the element-wise maximum of
the input sketches. The register collision probability is at least the sets' Jaccard similarity.
"""

import numpy as np

from arbolake.llm import ragged
from arbolake.llm.words import mix64

# Logarithm base and exponential rate recommended by the paper for 16-bit registers.
BASE = 1.001
RATE = 20

_MAX_REGISTER_VALUE = (1 << 16) - 1
_BISECTIONS = 16


def build_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per list of 64-bit hashes. Empty lists get all-zero registers."""
    odd_hashes = (hashes >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        ragged.reduce(np.minimum, odd_hashes * factor, offsets)
        for factor in multipliers
    ]
    exponential = -np.log1p(-(np.column_stack(min_hashes) + 0.5) / 2**32) / RATE
    registers = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, _MAX_REGISTER_VALUE
    )
    registers[np.diff(offsets) == 0] = 0
    return registers.astype("<u2")


def merge(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the registers of each union."""
    return np.maximum(registers, others)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketched sets with known cardinalities."""

    def __init__(
        self,
        registers: np.ndarray,
        others: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._n_higher = np.count_nonzero(registers > others, axis=1)
        self._n_lower = np.count_nonzero(registers < others, axis=1)
        self._n_equal = registers.shape[1] - self._n_higher - self._n_lower
        self._share = sizes / (sizes + other_sizes)
        self._highest = np.minimum(sizes, other_sizes) / np.maximum(sizes, other_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity` given the higher/lower/equal register counts."""

        def prob_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_higher = prob_greater(self._share - (1 - self._share) * similarity)
        p_lower = prob_greater(1 - self._share - self._share * similarity)
        probs = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-12)
        return (np.log(probs) * [self._n_higher, self._n_lower, self._n_equal]).sum(
            axis=0
        )

    def similarity(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the likelihood is unimodal."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid + 1e-7) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, max_log_ratio: float) -> np.ndarray:
        """Flag pairs that may reach `threshold`, using a size bound and a likelihood-ratio test."""
        estimate = np.minimum(self.similarity(), threshold)
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (self._highest >= threshold) & (log_ratio < max_log_ratio)
