"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate.

See Liu, Ting and Zhou, "Isolation forest" (2008). Each split samples a feature with probability
proportional to its range, so features must be on the same scale, and small deviations count for
less than large ones.
"""

from __future__ import annotations

import numpy as np

N_TREES = 256
# Keep subsamples small: low-quality documents form dense clusters that cause masking in large trees.
SAMPLES_PER_TREE = 64
MAX_DEPTH = 6
N_LEAVES = 1 << MAX_DEPTH
POINTS_PER_PASS = 256


class IsolationForest:
    """Forest of array-backed complete binary trees. The root is 1; n has children 2n and 2n + 1.

    If a branch terminates before the maximum depth, all points follow the left child from there on.
    A forest fitted on fewer than two distinct points scores every input as 0.5.
    """

    def __init__(self, points: np.ndarray, seed: int = 0) -> None:
        self.feature = np.zeros((N_TREES, N_LEAVES), np.int16)
        self.cut = np.full((N_TREES, N_LEAVES), np.inf)
        self.path_length = np.ones((N_TREES, N_LEAVES))
        rng = np.random.default_rng(seed)
        sample_size = min(SAMPLES_PER_TREE, len(points))
        self.usual_length = max(_expected_path_length(sample_size), 1)
        self.low, self.high = np.zeros((2, N_TREES, points.shape[1]))
        for tree in range(N_TREES if sample_size else 0):
            sample = points[rng.choice(len(points), sample_size, replace=False)]
            self.low[tree], self.high[tree] = sample.min(axis=0), sample.max(axis=0)
            self._grow(tree, 1, sample, rng)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers (short paths), and 0.5 or less for inliers.

        For a point outside the range of a tree's subsample, the path length accounts for the
        probability that the first split would have isolated it had it been sampled. This detects
        anomalies too rare to appear in the subsamples.
        """
        batches = np.array_split(points, 1 + len(points) // POINTS_PER_PASS)
        return 2 ** (
            -np.concatenate(list(map(self._mean_length, batches))) / self.usual_length
        )

    def _mean_length(self, points: np.ndarray) -> np.ndarray:
        trees = np.arange(N_TREES)
        rows = np.arange(len(points))[:, None]
        node = np.ones((len(points), N_TREES), np.int64)
        for _ in range(MAX_DEPTH):
            node = 2 * node + (
                points[rows, self.feature[trees, node]] > self.cut[trees, node]
            )
        distance_outside = sum(
            abs(value[:, None] - value[:, None].clip(low, high))
            for value, low, high in zip(points.T, self.low.T, self.high.T, strict=True)
        )
        total_range = (self.high - self.low).sum(axis=1)
        p_isolated = distance_outside / (
            distance_outside + np.where(total_range > 0, total_range, np.inf)
        )
        return (
            p_isolated + (1 - p_isolated) * self.path_length[trees, node - N_LEAVES]
        ).mean(axis=1)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        if depth == MAX_DEPTH or (points == points[:1]).all():
            leaf = (node << (MAX_DEPTH - depth)) - N_LEAVES
            self.path_length[tree, leaf] = max(
                depth + _expected_path_length(len(points)), 1
            )
            return
        ranges = np.ptp(points, axis=0)
        feature = self.feature[tree, node] = rng.choice(
            len(ranges), p=ranges / ranges.sum()
        )
        values = points[:, feature]
        threshold = self.cut[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)


def _expected_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return float((2 / np.arange(2, n_points + 1)).sum())
