"""Gradient-boosted trees for binary classification (Friedman, Annals of Statistics 2001), stored as flat node arrays.

Splits are chosen from gradient and Hessian histograms. A feature may have a monotonic constraint: a split on it must
order its child values in that direction, and their midpoint bounds all descendant values. Each tree, and therefore
the ensemble, is then monotonic in that feature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Ensemble size and regularization settings. `min_curvature` is the minimum Hessian sum per child of a split."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    l2: float = 1.0
    min_curvature: float = 0.2
    cuts: int = 64


@dataclass(frozen=True)
class Forest:
    """Complete trees of equal `depth`, concatenated. Within a tree, the children of node i are 2i + 1 and 2i + 2.

    A row goes right if its `feature` exceeds the node's `threshold`, which is infinite for unsplit nodes.
    """

    bias: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    feature_names: tuple[str, ...] = ()

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        *_, leaves = self._descent(features)
        return _sigmoid(self.bias + self.value[leaves].sum(axis=1))

    def shortfalls(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds lost per row and feature, relative to reaching the highest-valued leaf of every tree.

        When a split routes a row away from the best reachable leaf, the loss is attributed to the split feature.
        """
        best = self._best_within_reach()
        losses = np.zeros(features.shape)
        rows = np.arange(len(features))[:, None]
        for nodes, children in pairwise(self._descent(features)):
            np.add.at(losses, (rows, self.feature[nodes]), best[nodes] - best[children])
        return losses

    def as_record(self) -> dict:
        """Serialize the forest to a JSON-compatible dict. Unsplit nodes have a null threshold."""
        thresholds = np.where(np.isinf(self.threshold), None, self.threshold)
        nodes = {
            "feature": self.feature.tolist(),
            "threshold": thresholds.tolist(),
            "value": self.value.tolist(),
        }
        return {
            "bias": self.bias,
            "depth": self.depth,
            "feature_names": self.feature_names,
        } | nodes

    @classmethod
    def from_record(cls, record: dict) -> "Forest":
        """Deserialize the output of `as_record` into a forest that produces identical scores."""
        thresholds = np.nan_to_num(np.array(record["threshold"], float), nan=np.inf)
        nodes = (
            np.array(record["feature"], np.intp),
            thresholds,
            np.array(record["value"], float),
        )
        return cls(
            record["bias"], record["depth"], *nodes, tuple(record["feature_names"])
        )

    def _descent(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield node indices by row and tree for each level. Traversal is vectorized over all rows and trees."""
        roots = np.arange(0, len(self.value), (2 << self.depth) - 1)
        nodes = np.tile(roots, (len(features), 1))
        yield nodes
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = 2 * nodes - roots + 1 + goes_right
            yield nodes

    def _best_within_reach(self) -> np.ndarray:
        tree_size = (2 << self.depth) - 1
        best = self.value.reshape(-1, tree_size).copy()
        is_split = np.isfinite(self.threshold).reshape(-1, tree_size)
        for node in reversed(range(tree_size // 2)):
            left = best[:, 2 * node + 1]
            right = best[:, 2 * node + 2]
            best[:, node] = np.where(is_split[:, node], np.maximum(left, right), left)
        return best.ravel()


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest to 0/1 labels. `directions` sets monotonic constraints: 1 is non-decreasing, -1 non-increasing.

    An empty training set produces no trees, so every predicted probability is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    trees = [(np.empty(0, np.intp), np.empty(0), np.empty(0))]
    if len(labels):
        builder = _TreeBuilder(features, np.array(directions), config)
        margins = np.full(len(labels), bias)
        for _ in range(config.trees):
            predicted = _sigmoid(margins)
            *nodes, margin_updates = builder.tree(
                predicted - labels, predicted * (1 - predicted)
            )
            trees.append(nodes)
            margins += margin_updates
    return Forest(bias, config.depth, *map(np.concatenate, zip(*trees)))


class _TreeBuilder:
    """Grows trees level by level, binning the features once up front."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, config: BoostingConfig
    ):
        self._directions = directions
        self._boosting = config
        # Quantile thresholds resolve dense regions, and evenly spaced ones cover the gaps between classes.
        fractions = np.linspace(0, 1, config.cuts // 2, endpoint=False)
        uniform_cuts = features.min(axis=0) + np.outer(
            fractions, np.ptp(features, axis=0)
        )
        no_split = np.full(len(directions), np.inf)
        self._cuts = np.sort(
            np.vstack(
                [np.quantile(features, fractions, axis=0), uniform_cuts, no_split]
            ).T
        )
        self._bins = np.array(
            [
                np.searchsorted(cuts, values)
                for cuts, values in zip(self._cuts, features.T)
            ]
        )

    def tree(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build one tree and return its per-node features, thresholds and values, plus its prediction for each row."""
        rows = np.arange(len(gradients))
        nodes, bounds, features, thresholds = (
            np.zeros_like(rows),
            np.array([[-np.inf], [np.inf]]),
            [],
            [],
        )
        for _ in range(self._boosting.depth):
            feature, cut, bounds = self._best_splits(nodes, bounds, gradients, hessians)
            features.append(feature)
            thresholds.append(self._cuts[feature, cut])
            nodes = 2 * nodes + (self._bins[feature[nodes], rows] > cut[nodes])

        n_leaves = bounds.shape[1]
        totals = (
            np.bincount(nodes, weights, n_leaves) for weights in (gradients, hessians)
        )
        values = self._boosting.learning_rate * self._value_and_loss(*totals, bounds)[0]
        split_arrays = [
            np.pad(np.concatenate(levels), (0, n_leaves))
            for levels in (features, thresholds)
        ]
        return *split_arrays, np.pad(values, (n_leaves - 1, 0)), values[nodes]

    def _best_splits(
        self,
        nodes: np.ndarray,
        bounds: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best feature and cut index for each node in a level, and the value bounds for the next level."""
        n_nodes = bounds.shape[1]
        n_cuts = self._cuts.shape[1]
        left = np.array(
            [
                self._histograms(nodes, weights, n_nodes)
                for weights in (gradients, hessians)
            ]
        ).cumsum(-1)
        right = left[..., -1:] - left
        (left_value, left_loss), (right_value, right_loss) = (
            self._value_and_loss(*side, bounds[..., None, None])
            for side in (left, right)
        )
        is_monotonic = self._directions[:, None] * (right_value - left_value) >= 0
        is_allowed = is_monotonic & (
            np.minimum(left[1], right[1]) >= self._boosting.min_curvature
        )
        losses = np.where(is_allowed, left_loss + right_loss, np.inf)
        losses[..., -1] = left_loss[..., -1]
        feature, cut = np.divmod(losses.reshape(n_nodes, -1).argmin(axis=1), n_cuts)

        midpoint = ((left_value + right_value) / 2)[
            np.arange(n_nodes), feature, cut
        ].repeat(2)
        side = np.outer(self._directions[feature] * (cut < n_cuts - 1), [-1, 1]).ravel()
        lower, upper = bounds.repeat(2, axis=1)
        return (
            feature,
            cut,
            np.array(
                [
                    np.where(side > 0, midpoint, lower),
                    np.where(side < 0, midpoint, upper),
                ]
            ),
        )

    def _histograms(
        self, nodes: np.ndarray, weights: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Sum the weights by node, feature and bin."""
        n_cuts = self._cuts.shape[1]
        per_feature = [
            np.bincount(nodes * n_cuts + bins, weights, n_nodes * n_cuts)
            for bins in self._bins
        ]
        return np.reshape(per_feature, (-1, n_nodes, n_cuts)).swapaxes(0, 1)

    def _value_and_loss(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and its change in loss, given gradient and Hessian sums."""
        regularized_hessian = hessian + self._boosting.l2
        value = np.clip(-gradient / regularized_hessian, *bounds)
        return value, value * (gradient + regularized_hessian * value / 2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
