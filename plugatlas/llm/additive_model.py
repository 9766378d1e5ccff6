"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables are fitted by
cyclic boosting: each round-robin step adds a shallow tree, scaled by the learning rate, to one table.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np

# L2 regularization added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_L2_PENALTY = 1.0


class Term:
    """A lookup table of log-odds indexed by the bins of one or two features."""

    def __init__(self, features: Sequence[int], edges: Sequence[np.ndarray]):
        self.features = tuple(features)
        self.edges = [edges[feature] for feature in features]
        self.table = np.zeros([len(feature_edges) + 1 for feature_edges in self.edges])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cells, values, minlength=self.table.size).reshape(
            self.table.shape
        )


class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    def __init__(self, intercept: float, terms: Sequence[Term] = ()):
        self.intercept = intercept
        self.terms = list(terms)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    bins: int = 64,
    pair_bins: int = 16,
    pairs: int = 8,
    cycles: int = 60,
    learning_rate: float = 0.03,
) -> AdditiveModel:
    """Fit a main effect per feature, then the top ``pairs`` interactions that best explain the residuals.

    Unless both classes are present, return a constant model: the smoothed positive rate, or 0.5 for empty input.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if not 0 < num_positives < len(labels):
        return AdditiveModel(intercept)
    log_odds = np.full(len(rows), intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probabilities = _sigmoid(log_odds)
        return labels - probabilities, probabilities * (1 - probabilities)

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> None:
        cells_per_term = [term.cells(rows) for term in terms]
        for term, cells in cycles * list(zip(terms, cells_per_term)):
            step = learning_rate * fit_tree(
                *(term.histogram(cells, values) for values in compute_derivatives())
            )
            term.table += step
            log_odds[:] += step.ravel()[cells]

    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(column, num_bins) for column in rows.T]
        for num_bins in (bins, pair_bins)
    )
    main_effects = [Term([feature], main_edges) for feature in features]
    boost(main_effects, _fit_interval_tree)

    derivatives = compute_derivatives()

    def score_interaction(term: Term) -> float:
        slope, curvature = (
            term.histogram(term.cells(rows), values) for values in derivatives
        )
        return float((slope * _fit_quadrant_tree(slope, curvature)).sum())

    interactions = sorted(
        (Term(pair, pair_edges) for pair in combinations(features, 2)),
        key=score_interaction,
        reverse=True,
    )[:pairs]
    boost(interactions, _fit_quadrant_tree)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values: half at quantiles, half evenly spaced to catch wide gaps."""
    observed = np.unique(column)
    if len(observed) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [
            np.quantile(column, fractions),
            observed[0] + fractions * (observed[-1] - observed[0]),
        ]
    )
    upper_indices = np.unique(
        np.searchsorted(observed, candidates, side="right").clip(1, len(observed) - 1)
    )
    return (observed[upper_indices - 1] + observed[upper_indices]) / 2


def _gain(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope**2 / (curvature + _L2_PENALTY)


def _fit_interval_tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    gains = _gain(slope.cumsum(), curvature.cumsum())
    gains += _gain(slope.sum() - slope.cumsum(), curvature.sum() - curvature.cumsum())
    split_index = int(gains.argmax()) + 1
    if depth == 0 or split_index == len(slope):
        return np.full(len(slope), slope.sum() / (curvature.sum() + _L2_PENALTY))
    children = (slice(None, split_index), slice(split_index, None))
    return np.concatenate(
        [
            _fit_interval_tree(slope[child], curvature[child], depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Jointly select the best pair of splits, one per feature, and return the Newton step for each cell."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    slopes = sum_quadrants(slope)
    curvatures = sum_quadrants(curvature)
    split_row, split_col = np.unravel_index(
        _gain(slopes, curvatures).sum(axis=0).argmax(), slope.shape
    )
    steps = slopes[:, split_row, split_col] / (
        curvatures[:, split_row, split_col] + _L2_PENALTY
    )
    row_indices, col_indices = np.indices(slope.shape)
    return steps[2 * (row_indices > split_row) + (col_indices > split_col)]
