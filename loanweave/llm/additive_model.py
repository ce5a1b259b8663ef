"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Each term is a lookup table over the bins of one or two features. Boosting adds a shallow tree to each term in
round-robin order, so that no feature absorbs the effect of a correlated one (Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic boosting."""

    cycles: int = 120
    pair_cycles: int = 40
    learning_rate: float = 0.05
    n_bins: int = 128
    n_pair_bins: int = 16
    n_pairs: int = 8


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds indexed by the bins of `features`. `edges` are inclusive upper bounds."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            bin_edges.searchsorted(values[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus one contribution per term."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        contributions = (term.table.take(term.cells(values)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(values), self.intercept)))

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions with the highest gain on the residuals."""
        intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), intercept)
        features = range(values.shape[1])

        def fit_tree(term: Term, cell_indices: np.ndarray) -> tuple[np.ndarray, float]:
            probs = _sigmoid(margins)
            slopes, curvatures = (
                np.bincount(cell_indices, weights, term.table.size).reshape(
                    term.table.shape
                )
                for weights in (labels - probs, probs * (1 - probs))
            )
            leaf_values = (
                _fit_univariate_tree if slopes.ndim == 1 else _fit_interaction_tree
            )(slopes, curvatures)
            return leaf_values, float((leaf_values * slopes).sum())

        def boost(terms: Sequence[Term], cycles: int) -> None:
            indices_per_term = [term.cells(values) for term in terms]
            for _ in range(cycles):
                for term, cell_indices in zip(terms, indices_per_term):
                    step = config.learning_rate * fit_tree(term, cell_indices)[0]
                    term.table[...] += step
                    margins[:] += step.take(cell_indices)

        edges = [_compute_bin_edges(column, config.n_bins) for column in values.T]
        main_effects = [Term.flat((feature,), edges) for feature in features]
        boost(main_effects, config.cycles)

        edges = [_compute_bin_edges(column, config.n_pair_bins) for column in values.T]
        interactions = [Term.flat(pair, edges) for pair in combinations(features, 2)]
        interactions = sorted(
            interactions, key=lambda term: -fit_tree(term, term.cells(values))[1]
        )[: config.n_pairs]
        boost(interactions, config.pair_cycles)
        return cls(intercept, main_effects + interactions)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -40, 40)))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(column)
    indices = distinct.searchsorted(
        np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    )
    indices = np.union1d(
        indices[indices < len(distinct) - 1],
        np.argsort(np.diff(distinct))[::-1][: n_bins // 8],
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _newton_step(neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return neg_gradient / (hessian + _L2_REGULARIZATION)


def _left_right_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums for a split after each bin along `axis`, stacked on a new leading axis."""
    left_sums = histogram.cumsum(axis)
    return np.stack([left_sums, histogram.sum(axis, keepdims=True) - left_sums])


def _fit_univariate_tree(
    slopes: np.ndarray, curvatures: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin.

    `slopes` and `curvatures` are the per-bin sums of the negative gradient and the Hessian of the loss.
    """
    if not depth or len(slopes) == 1:
        return np.full(len(slopes), _newton_step(slopes.sum(), curvatures.sum()))
    neg_gradient = _left_right_sums(slopes, 0)
    hessian = _left_right_sums(curvatures, 0)
    split = (neg_gradient * _newton_step(neg_gradient, hessian)).sum(axis=0)[
        :-1
    ].argmax() + 1
    children = (slice(split), slice(split, None))
    return np.concatenate(
        [
            _fit_univariate_tree(slopes[child], curvatures[child], depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(slopes: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Fit a tree with one split on each of two features and return the leaf value for each pair of bins.

    The splits are chosen jointly because each may have no gain on its own.
    """
    neg_gradient, hessian = (
        _left_right_sums(_left_right_sums(hist, 1), 1) for hist in (slopes, curvatures)
    )
    steps = _newton_step(neg_gradient, hessian)
    row_split, col_split = np.unravel_index(
        (neg_gradient * steps).sum(axis=(0, 1)).argmax(), slopes.shape
    )
    rows, columns = np.indices(slopes.shape)
    return steps[
        (rows > row_split).astype(int),
        (columns > col_split).astype(int),
        row_split,
        col_split,
    ]
