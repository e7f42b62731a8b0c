"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

CUTS_PER_GRID = 64


class TreeNode(NamedTuple):
    """A tree node. Rows with `feature` above `threshold` go right; leaves point to themselves."""

    feature: int
    threshold: float
    left: int
    right: int
    value: float


@dataclass(frozen=True)
class Forest:
    """A tree ensemble flattened into one array per `TreeNode` field."""

    depth: int
    prior: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values > self.threshold[nodes],
                self.right[nodes],
                self.left[nodes],
            )
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `penalty` is L2 regularization, shrinking small leaves' values."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_gain: float = 0.5

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Train the ensemble by minimizing logistic loss with Newton steps.

        `constraints` holds each feature's monotonic constraint: 1 for non-decreasing, -1 for
        non-increasing and 0 for unconstrained. With no training rows, every probability is 0.5.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(self, features, constraints, np.full(len(labels), prior))
        roots = np.array([builder.add_tree(labels) for _ in range(self.trees)])
        return Forest(self.depth, prior, roots, *map(np.array, zip(*builder.nodes)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _Split(NamedTuple):
    gain: float
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Appends trees to `nodes` one at a time, updating each row's log-odds."""

    def __init__(
        self,
        settings: BoostingConfig,
        features: np.ndarray,
        constraints: Sequence[int],
        log_odds: np.ndarray,
    ) -> None:
        self.settings = settings
        self.features = features
        self.directions = constraints
        self.bins = [_bin_values(column) for column in features.T]
        self.log_odds = log_odds
        self.residuals = self.curvatures = np.zeros(len(features))
        self.nodes: list[TreeNode] = []

    def add_tree(self, labels: np.ndarray) -> int:
        predicted = sigmoid(self.log_odds)
        self.residuals, self.curvatures = labels - predicted, predicted * (
            1 - predicted
        )
        return self._grow(
            np.arange(len(labels)), self.settings.depth, (-np.inf, np.inf)
        )

    def _grow(self, rows: np.ndarray, depth: int, bounds: tuple[float, float]) -> int:
        """Grow a subtree with leaf values within `bounds`, and return the index of its root."""
        node_index = len(self.nodes)
        leaf_value, _ = self._leaf(
            self.residuals[rows].sum(), self.curvatures[rows].sum(), bounds
        )
        self.nodes.append(
            TreeNode(
                0,
                np.inf,
                node_index,
                node_index,
                self.settings.learning_rate * leaf_value,
            )
        )
        features = range(len(self.bins)) if depth and len(rows) > 1 else ()
        split = max(
            (self._best_split(rows, feature, bounds) for feature in features),
            default=None,
        )
        if split is None or split.gain < self.settings.min_gain:
            self.log_odds[rows] += self.nodes[node_index].value
            return node_index
        left_mask = self.bins[split.feature][rows] <= split.last_left_bin
        values = self.features[rows, split.feature]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        # Enforce a monotonic constraint by giving the subtrees non-overlapping value ranges.
        lower = (bounds[0], split.middle_value)
        upper = (split.middle_value, bounds[1])
        bounds_by_constraint = {
            1: (lower, upper),
            0: (bounds, bounds),
            -1: (upper, lower),
        }
        left_bounds, right_bounds = bounds_by_constraint[self.directions[split.feature]]
        left = self._grow(rows[left_mask], depth - 1, left_bounds)
        right = self._grow(rows[~left_mask], depth - 1, right_bounds)
        self.nodes[node_index] = TreeNode(split.feature, threshold, left, right, 0.0)
        return node_index

    def _leaf(
        self, residual: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and the resulting loss reduction."""
        hessian = hessian + self.settings.penalty
        value = np.clip(residual / hessian, *bounds)
        return value, value * (residual - value * hessian / 2)

    def _best_split(
        self, rows: np.ndarray, feature: int, bounds: tuple[float, float]
    ) -> _Split:
        bins = self.bins[feature][rows]
        left_counts = np.bincount(bins).cumsum()
        residuals = np.bincount(bins, self.residuals[rows]).cumsum()
        hessians = np.bincount(bins, self.curvatures[rows]).cumsum()
        left, left_gain = self._leaf(residuals, hessians, bounds)
        right, right_gain = self._leaf(
            residuals[-1] - residuals, hessians[-1] - hessians, bounds
        )
        is_allowed = self.directions[feature] * (right - left) >= 0
        is_allowed &= (left_counts > 0) & (left_counts < len(rows))
        gains = np.where(is_allowed, left_gain + right_gain - left_gain[-1], -np.inf)
        best_bin = int(gains.argmax())
        return _Split(
            gains[best_bin], feature, best_bin, (left[best_bin] + right[best_bin]) / 2
        )


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Return bin indices, using quantile edges for dense regions and uniform edges for sparse."""
    if not len(values):
        return np.zeros(0, np.int64)
    quantile_edges = np.quantile(values, np.linspace(0, 1, CUTS_PER_GRID))
    uniform_edges = np.linspace(values.min(), values.max(), CUTS_PER_GRID)
    return np.searchsorted(np.union1d(quantile_edges, uniform_edges), values)
