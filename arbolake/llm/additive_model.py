"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

A sample's log-odds are a sum of table lookups: one main-effect term per binned feature, plus
interaction terms for a few feature pairs. Cyclic gradient boosting adds a shallow tree to each
term in turn, so the fitted model can be interpreted term by term.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(cells, weights, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        total = np.full(len(samples), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(samples)]
        return total

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(samples))


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, n_rounds: int = 60, n_pairs: int = 8
) -> AdditiveModel:
    """Fit the main effects, then the `n_pairs` interactions that best explain the residuals.

    Labels must be between 0 and 1. With no training samples, the model always predicts 0.5.
    """
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(base_rate / (1 - base_rate))), [])
    if len(samples) == 0:
        return model
    _boost(model, _init_terms(samples, 1, _FEATURE_BINS), samples, labels, n_rounds)
    gradient, hessian = _compute_derivatives(model.log_odds(samples), labels)

    def score_interaction(pair: Term) -> float:
        cells = pair.cells(samples)
        gains = _quadrant_gains(
            pair.histogram(cells, gradient), pair.histogram(cells, hessian)
        )
        return gains.max()

    ranked_pairs = sorted(
        _init_terms(samples, 2, _PAIR_BINS), key=score_interaction, reverse=True
    )
    _boost(model, ranked_pairs[:n_pairs], samples, labels, n_rounds)
    return model


def _init_terms(samples: np.ndarray, order: int, n_bins: int) -> list[Term]:
    edges = [_compute_bin_edges(column, n_bins) for column in samples.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, at midpoints between adjacent distinct values."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(unique_values, quantiles))
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    return (
        np.unique(midpoints.take(lower_indices, mode="clip"))
        if len(midpoints)
        else midpoints
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    n_rounds: int,
) -> None:
    log_odds = model.log_odds(samples)
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(n_rounds):
        for term, cells in zip(terms, cells_by_term):
            gradient, hessian = (
                term.histogram(cells, d) for d in _compute_derivatives(log_odds, labels)
            )
            update = _LEARNING_RATE * _fit_tree(gradient, hessian, _TREE_DEPTH)
            term.table[...] += update
            log_odds += update.ravel()[cells]
    model.terms.extend(terms)


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to the gradient and Hessian histograms and return each cell's Newton step."""
    splittable_axes = [axis for axis, size in enumerate(gradient.shape) if size > 1]
    if depth == 0 or not splittable_axes:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    if depth > 1 and len(splittable_axes) > 1:
        # An interaction may have no gain on either axis alone, so the first split uses lookahead.
        axis, split_index = (
            0,
            int(_quadrant_gains(gradient, hessian)[:-1].max(axis=1).argmax()) + 1,
        )
    else:
        _, axis, split_index = max(
            _find_best_split(gradient, hessian, axis) for axis in splittable_axes
        )
    children = zip(
        np.split(gradient, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray, axis: int
) -> tuple[float, int, int]:
    other_axes = tuple(i for i in range(gradient.ndim) if i != axis)
    prefix_sums = np.stack([gradient.sum(other_axes), hessian.sum(other_axes)]).cumsum(
        axis=1
    )
    left = prefix_sums[:, :-1]
    total = prefix_sums[:, -1:]
    gains = _leaf_gain(*left) + _leaf_gain(*(total - left))
    return gains.max(), axis, int(gains.argmax()) + 1


def _quadrant_gains(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute the loss reduction from splitting on both features after each pair of bins."""
    top_left = np.stack([gradient, hessian]).cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    return sum(_leaf_gain(*quadrant) for quadrant in quadrants)


def _leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_PENALTY)


def _compute_derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negated Hessian of each sample's log-likelihood."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
