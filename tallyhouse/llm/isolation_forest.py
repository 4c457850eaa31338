"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Each node also stores the bounding box of its training points. A point far outside that box would
probably have been isolated at that node, so its path terminates there with that probability. This
lets a forest trained only on inliers distinguish mild outliers from extreme ones.
"""

from dataclasses import dataclass

import numpy as np

_POINTS_PER_BATCH = 256


def average_path_length(size: int) -> float:
    """Return the mean number of splits needed to isolate one of ``size`` points."""
    if size < 3:
        return max(0, size - 1)
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored as flat node arrays, with each right child at ``left_child + 1``."""

    roots: np.ndarray
    left_child: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    remaining_path: np.ndarray
    typical_path: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int = 100, max_samples: int = 256, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of ``points``, which must be non-empty.

        Split features are sampled in proportion to their range within the node, so features
        should be on comparable scales.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        queue = [
            (rng.choice(points, sample_size, replace=False), 0) for _ in range(trees)
        ]
        nodes = []
        for samples, depth in queue:
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            ranges = high - low
            if 2**depth >= sample_size or not ranges.any():
                nodes.append(
                    (-1, 0, np.inf, low, high, average_path_length(len(samples)))
                )
                continue
            feature = rng.choice(len(ranges), p=ranges / ranges.sum())
            threshold = low[feature] + rng.random() * ranges[feature]
            left_mask = samples[:, feature] <= min(
                threshold, np.nextafter(high[feature], -np.inf)
            )
            nodes.append((len(queue), feature, threshold, low, high, 0.0))
            queue += [(samples[left_mask], depth + 1), (samples[~left_mask], depth + 1)]
        return cls(
            np.arange(trees),
            *map(np.array, zip(*nodes)),
            max(1.0, average_path_length(sample_size))
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, near 1 for outliers."""
        batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
        return 2 ** -(
            np.concatenate(list(map(self._path_lengths, batches))) / self.typical_path
        )

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length, averaged over the trees."""
        point_idx = np.repeat(np.arange(len(points)), len(self.roots))
        node = np.tile(self.roots, len(points))
        survival_prob = np.ones(len(node))
        totals = np.zeros(len(points))
        while len(node):
            samples = points[point_idx]
            low = self.low[node]
            high = self.high[node]
            expanded_range = (np.maximum(samples, high) - np.minimum(samples, low)).sum(
                axis=1
            )
            inside_prob = np.ones(len(node))
            np.divide(
                (high - low).sum(axis=1),
                expanded_range,
                out=inside_prob,
                where=expanded_range > 0,
            )
            is_split = self.left_child[node] >= 0
            steps = np.where(
                is_split, 1, 1 - inside_prob + inside_prob * self.remaining_path[node]
            )
            totals += np.bincount(point_idx, survival_prob * steps, len(points))
            child = self.left_child[node] + (
                points[point_idx, self.feature[node]] > self.cut[node]
            )
            point_idx = point_idx[is_split]
            node = child[is_split]
            survival_prob = (survival_prob * inside_prob)[is_split]
        return totals / len(self.roots)
