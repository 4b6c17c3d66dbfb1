"""Gradient-boosted trees and isotonic calibration for a small, dense sample.

MLlib launches a job for every level of every tree. With a few thousand rows and a few columns, the
hundreds of jobs in a cross-validated fit cost far more time and memory than the computation itself.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 128
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
# Split gain is roughly chi-squared under the null hypothesis; this is the p = 0.001 critical value.
_MIN_GAIN = 10.8


class TreeSplits(NamedTuple):
    """A complete binary tree in level order. Nodes that don't split have an infinite threshold."""

    columns: np.ndarray
    limits: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        for _ in range(len(self.columns).bit_length()):
            node = (
                2 * node + 1 + (features[rows, self.columns[node]] > self.limits[node])
            )
        return node - len(self.columns)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose prior and leaf values sum to the log odds of label 1."""

    prior: float
    trees: tuple[tuple[TreeSplits, np.ndarray], ...] = ()

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding."""
        thresholds = np.array(
            [_compute_bin_thresholds(column) for column in features.T]
        )
        bins = np.transpose(
            [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
        )
        prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(n_trees):
            probabilities = 1 / (1 + np.exp(-margins))
            grad_stats = labels - probabilities, probabilities * (1 - probabilities)
            splits = _grow_tree(bins, thresholds, *grad_stats, depth)
            if trees and np.isinf(splits.limits).all():
                # No new split is significant. Reuse earlier splits, which shrinkage left underfit.
                splits = trees[len(trees) // 3][0]
            leaves = splits.leaves(features)
            residual, hessian = (
                np.bincount(leaves, stat, 1 << depth) for stat in grad_stats
            )
            leaf_values = _LEARNING_RATE * residual / (hessian + _L2_PENALTY)
            trees.append((splits, leaf_values))
            margins += leaf_values[leaves]
        return cls(prior, tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds of each row."""
        priors = np.full(len(features), self.prior)
        return sum(
            (values[splits.leaves(features)] for splits, values in self.trees), priors
        )


class Isotonic(NamedTuple):
    """A non-decreasing mapping from sorted `margins` to probabilities (`chances`)."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit a least-squares isotonic regression with the pool adjacent violators algorithm."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools: list[np.ndarray] = []
        for positives, count in zip(np.bincount(inverse, labels), np.bincount(inverse)):
            pool = np.array([positives, count, 1])
            while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
                pool += pools.pop()
            pools.append(pool)
        positives, counts, widths = np.transpose(pools)
        return cls(unique_margins, np.repeat(positives / counts, widths.astype(int)))

    def predict(self, margins: np.ndarray) -> np.ndarray:
        """Interpolate linearly between the fitted points, clamping outside their range."""
        return np.interp(margins, self.margins, self.chances).clip(0, 1)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return bin thresholds midway between distinct values. The last bin is unbounded."""
    unique_values = np.unique(column)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> TreeSplits:
    n_rows, n_columns = bins.shape
    node = np.zeros(n_rows, np.int64)
    split_columns = []
    split_thresholds = []
    for level in range(depth):
        shape = (1 << level, n_columns, _NUM_BINS)
        flat_idx = np.ravel_multi_index(
            (node[:, None], np.arange(n_columns), bins), shape
        ).ravel()
        left = np.array(
            [
                np.bincount(
                    flat_idx, np.repeat(values, n_columns), np.prod(shape)
                ).reshape(shape)
                for values in (residuals, hessians)
            ]
        ).cumsum(axis=-1)
        total = left[..., -1:]
        gains = (
            _structure_score(left)
            + _structure_score(total - left)
            - _structure_score(total)
        ).reshape(shape[0], -1)
        best_split = np.where(
            gains.max(axis=1) >= _MIN_GAIN, gains.argmax(axis=1), _NUM_BINS - 1
        )
        column, last_left_bin = np.divmod(best_split, _NUM_BINS)
        split_columns.append(column)
        split_thresholds.append(thresholds[column, last_left_bin])
        node = 2 * node + (bins[np.arange(n_rows), column[node]] > last_left_bin[node])
    return TreeSplits(np.concatenate(split_columns), np.concatenate(split_thresholds))


def _structure_score(sums: np.ndarray) -> np.ndarray:
    residual, hessian = sums
    return residual**2 / (hessian + _L2_PENALTY)
