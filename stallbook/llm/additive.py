"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per binned feature and one per selected feature
pair. Cyclic boosting adds a shallow tree over each table's bins in turn, with a learning rate low
enough that feature order has little effect. Each table is an interpretable shape function.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS, _PAIR_BINS = 64, 16
_LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis for each of its `features`, binned at its `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive(
    values: np.ndarray, labels: np.ndarray, num_rounds: int, num_pairs: int
) -> AdditiveModel:
    """Boost the main effects, then the `num_pairs` interactions that best fit the residuals."""
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        _init_term((f,), (_compute_bin_edges(column, _BINS),))
        for f, column in enumerate(values.T)
    ]
    _boost(main_effects, values, labels, log_odds, num_rounds)

    pair_edges = [_compute_bin_edges(column, _PAIR_BINS) for column in values.T]
    non_constant = [f for f, edges in enumerate(pair_edges) if len(edges)]
    candidates = [
        _init_term((a, b), (pair_edges[a], pair_edges[b]))
        for a, b in combinations(non_constant, 2)
    ]
    gains = [
        _fit_interaction_tree(
            _gradient_histograms(t, t.cells(values), labels, log_odds)
        )[0]
        for t in candidates
    ]
    interactions = [candidates[i] for i in np.argsort(gains)[::-1][:num_pairs]]
    _boost(interactions, values, labels, log_odds, num_rounds // 4)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gap_indices = np.argsort(-np.diff(distinct))[: num_bins // 8]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gap_indices)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: tuple[np.ndarray, ...]) -> Term:
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Add `num_rounds` trees to each term's table, updating `log_odds` in place."""
    indices_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, bin_indices in zip(terms, indices_by_term):
            hist = _gradient_histograms(term, bin_indices, labels, log_odds)
            _, leaf_values = (
                _fit_tree(hist, depth=2)
                if term.table.ndim == 1
                else _fit_interaction_tree(hist)
            )
            term.table[...] += _LEARNING_RATE * leaf_values
            log_odds += _LEARNING_RATE * leaf_values.ravel()[bin_indices]


def _gradient_histograms(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return per-bin sums of the log loss's negative gradient and Hessian, stacked on axis 0."""
    probs = sigmoid(log_odds)
    derivatives = (labels - probs, probs * (1 - probs))
    hist = np.stack(
        [np.bincount(bin_indices, weights, term.table.size) for weights in derivatives]
    )
    return hist.reshape(2, *term.table.shape)


def _gain(hist: np.ndarray) -> np.ndarray:
    return hist[0] ** 2 / (hist[1] + _L2_PENALTY)


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain of splitting the last axis after each bin except the last."""
    left_sums = hist.cumsum(-1)
    return (_gain(left_sums) + _gain(left_sums[..., -1:] - left_sums))[..., :-1]


def _fit_tree(hist: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
    """Fit a greedy tree over one feature's bins and return its gain and per-bin leaf values."""
    total, gains = hist.sum(1), _split_gains(hist)
    if not depth or not len(gains) or gains.max() <= _gain(total):
        return _gain(total), np.full(hist.shape[1], total[0] / (total[1] + _L2_PENALTY))
    split = gains.argmax() + 1
    left = _fit_tree(hist[:, :split], depth - 1)
    right = _fit_tree(hist[:, split:], depth - 1)
    return left[0] + right[0], np.concatenate([left[1], right[1]])


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature at the root and on the other in each child."""
    row_tree = _fit_row_first_tree(hist)
    column_tree = _fit_row_first_tree(hist.swapaxes(1, 2))
    return (
        row_tree
        if row_tree[0] >= column_tree[0]
        else (column_tree[0], column_tree[1].T)
    )


def _fit_row_first_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    left_sums = hist.cumsum(1)[:, :-1]
    right_sums = hist.sum(1, keepdims=True) - left_sums
    split = (_split_gains(left_sums).max(1) + _split_gains(right_sums).max(1)).argmax()
    left = _fit_tree(left_sums[:, split], depth=1)
    right = _fit_tree(right_sums[:, split], depth=1)
    return left[0] + right[0], np.where(
        np.arange(hist.shape[1])[:, None] <= split, left[1], right[1]
    )
