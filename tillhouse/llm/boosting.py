"""Gradient-boosted decision trees with monotonic constraints, stored as flat NumPy node arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_L2_PENALTY = 1.0
_MIN_LEAF_SIZE = 2
_MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class TreeEnsemble:
    """A boosted ensemble that stores the nodes of all trees in parallel arrays.

    A row moves from a node to ``child``, or to ``child + 1`` if its ``feature`` exceeds ``threshold``. A leaf is
    its own child with an infinite threshold, so all rows traverse all trees in ``depth`` vectorized steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the ensemble by Newton boosting on the logistic loss.

        The score is non-decreasing in features whose monotonic constraint is 1, and non-increasing where it is -1.
        With no training examples, the score is 0.5.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(
            features, constraints, learning_rate, margins=np.full(len(labels), prior)
        )
        roots = [builder.grow_tree(labels, depth) for _ in range(n_trees)]
        return cls(
            prior,
            depth,
            np.array(roots),
            *map(np.array, zip(*builder.nodes, strict=True))
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _TreeBuilder:
    """Grows trees using exact greedy splits. Each node's row indices are kept sorted by every feature."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        learning_rate: float,
        margins: np.ndarray,
    ) -> None:
        self.nodes: list[tuple | None] = []
        self._columns = features.T.copy()
        self._directions = constraints
        self._rate = learning_rate
        self._margins = margins
        self._all_rows = np.argsort(self._columns, axis=1, kind="stable")

    def grow_tree(self, labels: np.ndarray, depth: int) -> int:
        predictions = sigmoid(self._margins)
        root = len(self.nodes)
        self.nodes.append(None)
        derivatives = np.stack([labels - predictions, predictions * (1 - predictions)])
        self._grow(root, self._all_rows, derivatives, depth, (-np.inf, np.inf))
        return root

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        derivatives: np.ndarray,
        depth: int,
        bounds: tuple,
    ) -> None:
        split = (
            self._best_split(rows, derivatives, bounds)
            if depth and rows.shape[1] >= 2 * _MIN_LEAF_SIZE
            else None
        )
        if split is None:
            value = (
                self._rate * _newton_step(*derivatives[:, rows[0]].sum(1), bounds)[0]
            )
            self._margins[rows[0]] += value
            self.nodes[node] = 0, np.inf, node, value
            return
        feature, threshold, midpoint = split
        child = len(self.nodes)
        self.nodes[node] = feature, threshold, child, 0.0
        self.nodes += [None, None]
        # To preserve monotonicity, bound both subtrees of a constrained split at the midpoint of the child values.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        bounds_by_side = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self._directions[feature]
        ]
        goes_right = self._columns[feature][rows] > threshold
        for side, child_bounds in enumerate(bounds_by_side):
            child_rows = rows[goes_right == side].reshape(len(rows), -1)
            self._grow(child + side, child_rows, derivatives, depth - 1, child_bounds)

    def _best_split(
        self, rows: np.ndarray, derivatives: np.ndarray, bounds: tuple
    ) -> tuple[int, float, float] | None:
        values = np.take_along_axis(self._columns, rows, 1)
        prefix_sums = derivatives[:, rows].cumsum(2)
        left, left_gain = _newton_step(*prefix_sums[..., :-1], bounds)
        right, right_gain = _newton_step(
            *(prefix_sums[..., -1:] - prefix_sums[..., :-1]), bounds
        )
        gain = left_gain + right_gain - _newton_step(*prefix_sums[:, 0, -1], bounds)[1]
        left_counts = np.arange(1, rows.shape[1])
        is_valid = (values[:, 1:] > values[:, :-1]) & (
            self._directions[:, None] * (right - left) >= 0
        )
        gain[
            ~is_valid | (np.minimum(left_counts, left_counts[::-1]) < _MIN_LEAF_SIZE)
        ] = 0
        feature, index = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, index] < _MIN_SPLIT_GAIN:
            return None
        return (
            feature,
            values[feature, index : index + 2].mean(),
            (left[feature, index] + right[feature, index]) / 2,
        )


def _newton_step(
    residual: np.ndarray, hessian: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    value = np.clip(residual / (hessian + _L2_PENALTY), *bounds)
    return value, value * (residual - value * (hessian + _L2_PENALTY) / 2)
