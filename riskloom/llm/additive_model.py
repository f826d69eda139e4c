"""A generalised additive model with pairwise interactions, whose log odds are a sum of table lookups.

Features are discretised into quantile bins. Boosting cycles through the features, fitting a shallow tree to each one
and adding it to that feature's table. The feature pairs that best explain the residuals are then fitted the same way
with two-dimensional tables. See Y. Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus additive terms. Model size is bounded by the hyperparameters, regardless of data size."""

    intercept: float
    terms: Sequence[Term]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _logistic(log_odds)


@dataclass(frozen=True)
class CyclicBoosting:
    """A cyclic gradient boosting trainer. ``penalty`` is the L2 regularisation that shrinks low-support leaves."""

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.05
    penalty: float = 2.0

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Minimise the logistic loss for labels in [0, 1]. Empty input gives a model that always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        if not len(labels):
            return AdditiveModel(intercept, [])
        log_odds = np.full(len(labels), intercept)
        main_effects = [
            _empty_term({feature: _compute_bin_edges(column, self.bins)})
            for feature, column in enumerate(values.T)
        ]
        self._boost(main_effects, self.cycles, values, labels, log_odds)
        interactions = self._strongest_pairs(values, labels, log_odds)
        self._boost(interactions, self.pair_cycles, values, labels, log_odds)
        return AdditiveModel(intercept, main_effects + interactions)

    def _boost(
        self,
        terms: Sequence[Term],
        cycles: int,
        values: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        cells_by_term = [term.cells(values) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_by_term):
                hist = _build_histograms(
                    cells, _log_loss_derivatives(labels, log_odds), term.table.shape
                )
                step = self.learning_rate * self._tree(hist)
                term.table[...] += step
                log_odds += step.take(cells)

    def _strongest_pairs(
        self, values: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
    ) -> list[Term]:
        edges = [_compute_bin_edges(column, self.pair_bins) for column in values.T]
        bins = [np.searchsorted(*pair) for pair in zip(edges, values.T)]
        derivatives = _log_loss_derivatives(labels, log_odds)

        def compute_gain(pair: tuple[int, int]) -> float:
            shape = tuple(len(edges[feature]) + 1 for feature in pair)
            hist = _build_histograms(
                bins[pair[0]] * shape[1] + bins[pair[1]], derivatives, shape
            )
            return float((self._tree(hist) * hist[0]).sum())

        splittable_features = [
            feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
        ]
        top_pairs = sorted(
            combinations(splittable_features, 2), key=compute_gain, reverse=True
        )[: self.pairs]
        return [
            _empty_term({feature: edges[feature] for feature in pair})
            for pair in top_pairs
        ]

    def _tree(self, hist: np.ndarray) -> np.ndarray:
        """Fit a depth-2 tree to histograms of negative gradients and Hessians, and return each cell's Newton step."""
        step = np.empty(hist.shape[1:])
        for leaf in (
            self._intervals(hist, 0, hist.shape[1], 2)
            if hist.ndim == 2
            else self._quadrants(hist)
        ):
            step[leaf] = hist[0][leaf].sum() / (hist[1][leaf].sum() + self.penalty)
        return step

    def _intervals(
        self, hist: np.ndarray, start: int, stop: int, depth: int
    ) -> list[slice]:
        if not depth or stop - start < 2:
            return [slice(start, stop)]
        left_sums = hist[:, start:stop].cumsum(axis=1)
        split = (
            start
            + 1
            + int(
                (self._worth(left_sums) + self._worth(left_sums[:, -1:] - left_sums))[
                    :-1
                ].argmax()
            )
        )
        return self._intervals(hist, start, split, depth - 1) + self._intervals(
            hist, split, stop, depth - 1
        )

    def _quadrants(self, hist: np.ndarray) -> list[tuple[slice, slice]]:
        """Choose both splits jointly, so an interaction is found even if neither feature has a main effect."""
        prefix = hist.cumsum(axis=1).cumsum(axis=2)
        rows = prefix[:, :, -1:]
        columns = prefix[:, -1:, :]
        total = prefix[:, -1:, -1:]
        scores = sum(
            map(
                self._worth,
                (
                    prefix,
                    rows - prefix,
                    columns - prefix,
                    total - rows - columns + prefix,
                ),
            )
        )
        splits = np.unravel_index(scores[:-1, :-1].argmax(), scores[:-1, :-1].shape)
        row_slices, column_slices = (
            (slice(0, split + 1), slice(split + 1, None)) for split in splits
        )
        return [
            (row_slice, column_slice)
            for row_slice in row_slices
            for column_slice in column_slices
        ]

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.penalty)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at midpoints between adjacent distinct values, near the quantiles and in the widest gaps."""
    distinct = np.unique(values).astype(np.float64)
    quantiles = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    )
    edge_indices = np.union1d(
        quantiles[quantiles < len(distinct) - 1],
        np.argsort(-np.diff(distinct))[: n_bins // 8],
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _empty_term(edges: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges),
        tuple(edges.values()),
        np.zeros([len(splits) + 1 for splits in edges.values()]),
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_loss_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = _logistic(log_odds)
    return labels - probability, probability * (1 - probability)


def _build_histograms(
    cells: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )
