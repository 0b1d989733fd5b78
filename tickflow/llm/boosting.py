"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `ridge` is the L2 penalty on leaf values; `bins` is the number of histogram bins per feature."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    ridge: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5
    bins: int = 128


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored in one node array. Leaves point to themselves, so every row can take `depth` steps."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row. Traversal is vectorised over rows and trees."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(
                features, self.nodes["feature"][node_ids], axis=1
            )
            node_ids = np.where(
                values <= self.nodes["threshold"][node_ids],
                self.nodes["left"][node_ids],
                self.nodes["right"][node_ids],
            )
        return _logistic(self.bias + self.nodes["value"][node_ids].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit an ensemble by minimising the logistic loss with Newton steps.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in features with constraint -1.
    With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, constraints, config)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(config.trees):
        roots.append(len(builder.nodes))
        probabilities = _logistic(margins)
        margins += builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    return BoostedTrees(
        np.array(builder.nodes, _NODE_DTYPE),
        np.array(roots, np.int32),
        config.depth,
        bias,
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, evenly spaced by rank and padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    selected = midpoints[
        np.linspace(0, len(midpoints) - 1, min(bins - 1, len(midpoints))).astype(int)
    ]
    return np.pad(selected, (0, bins - len(selected)), constant_values=np.inf)


class _TreeBuilder:
    """Grows trees from histograms of the binned features, and appends their nodes to one list."""

    def __init__(
        self, features: np.ndarray, constraints: Sequence[int], config: BoostingConfig
    ):
        self.nodes: list[tuple] = []
        self._settings = config
        self._directions = np.array(constraints)
        self._thresholds = np.array(
            [_thresholds(column, config.bins) for column in features.T]
        )
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._thresholds, features.T)
            ]
        )

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each row."""
        values = np.zeros(len(gradients))
        stats = np.array([gradients, hessians, np.ones(len(gradients))])
        self._grow(
            np.arange(len(gradients)),
            stats,
            values,
            self._settings.depth,
            (-np.inf, np.inf),
        )
        return values

    def _grow(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        values: np.ndarray,
        depth: int,
        bounds: tuple,
    ) -> int:
        node = len(self.nodes)
        values[rows] = value = (
            self._settings.learning_rate
            * self._step(stats[:, rows].sum(axis=1), bounds)[0]
        )
        self.nodes.append((0, np.inf, node, node, value))
        if depth and (split := self._best_split(rows, stats[:, rows], bounds)):
            feature, split_bin, midpoint = split
            # Enforce monotonicity: no leaf on the lower side of a constrained split may exceed one on the upper side.
            child_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            child_bounds = (
                child_bounds[:: self._directions[feature]]
                if self._directions[feature]
                else [bounds, bounds]
            )
            left_mask = self._bins[feature, rows] <= split_bin
            left = self._grow(
                rows[left_mask], stats, values, depth - 1, child_bounds[0]
            )
            right = self._grow(
                rows[~left_mask], stats, values, depth - 1, child_bounds[1]
            )
            self.nodes[node] = (
                feature,
                self._thresholds[feature, split_bin],
                left,
                right,
                0.0,
            )
        return node

    def _step(self, sums: np.ndarray, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and its loss reduction, given gradient and Hessian sums."""
        gradient = sums[0]
        hessian = sums[1] + self._settings.ridge
        step = np.clip(-gradient / hessian, *bounds)
        return step, -step * (gradient + hessian * step / 2)

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        bins, config = self._bins[:, rows], self._settings
        left = np.array(
            [
                [np.bincount(bin_ids, stat, config.bins) for bin_ids in bins]
                for stat in stats
            ]
        ).cumsum(2)
        total = left[:, :, -1:]
        (left_step, left_gain), (right_step, right_gain) = self._step(
            left, bounds
        ), self._step(total - left, bounds)
        is_valid = np.minimum(left[2], (total - left)[2]) >= config.min_leaf_rows
        is_valid &= self._directions[:, None] * (right_step - left_step) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - self._step(total, bounds)[1], 0
        )
        if gains.max() <= config.min_gain:
            return None
        feature = gains.max(axis=1).argmax()
        # Break ties between equivalent thresholds by taking the middle one, which leaves the widest margin.
        tied_bins = np.flatnonzero(gains[feature] == gains[feature].max())
        best = feature, tied_bins[len(tied_bins) // 2]
        return *best, (left_step[best] + right_step[best]) / 2
