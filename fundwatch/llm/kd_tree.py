"""Balanced k-d tree with vectorized queries."""

import numpy as np


class KdTree:
    """A complete k-d tree of the given depth that splits each node at the median of its highest-variance axis.

    `members` holds the point indices of each leaf, and `low` and `high` are the corners of the leaf bounding boxes.
    The boxes partition the entire space unless `tight` is set, which shrinks them to fit their points.
    """

    def __init__(self, points: np.ndarray, depth: int, tight: bool = False):
        self._depth = max(0, min(depth, len(points).bit_length() - 1))
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(np.arange(len(points)), -unbounded, unbounded)]
        axes = []
        thresholds = []
        for parent in range((1 << self._depth) - 1):
            members, low, high = nodes[parent]
            axis = points[members].var(axis=0).argmax()
            members = members[np.argsort(points[members, axis], kind="stable")]
            mid = len(members) // 2
            threshold = points[members[mid], axis]
            axis_mask = np.arange(len(low)) == axis
            nodes.append((members[:mid], low, np.where(axis_mask, threshold, high)))
            nodes.append((members[mid:], np.where(axis_mask, threshold, low), high))
            axes.append(axis)
            thresholds.append(threshold)
        self._axes = np.array(axes, np.intp)
        self._thresholds = np.array(thresholds)
        self.members, low, high = zip(*nodes[len(axes) :])
        self.low = np.array(
            [points[leaf].min(axis=0) for leaf in self.members] if tight else low
        )
        self.high = np.array(
            [points[leaf].max(axis=0) for leaf in self.members] if tight else high
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        node = np.zeros(len(points), np.intp)
        for _ in range(self._depth):
            node = (
                2 * node
                + 1
                + (
                    points[np.arange(len(points)), self._axes[node]]
                    >= self._thresholds[node]
                )
            )
        return node - len(self._axes)

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self.low)))
        for values, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            squared_distances += (values - values.clip(low, high)) ** 2
        return squared_distances
