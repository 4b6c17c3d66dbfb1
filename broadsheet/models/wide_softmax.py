"""Softmax regression for models whose gradients are too large to collect to the driver.

Initialization, standardization and optimization follow MLlib's LogisticRegression. A position is
the optimizer's parameter matrix: one row per label, or a single row of log-odds coefficients for
binary models, with the intercept in the last column.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.models.blocks import feature_lists
from broadsheet.models.lbfgs import minimize
from broadsheet.scratch import get_scratch_dir

_BLOCK_ENTRIES = 1_000_000
# Each bundle receives a copy of the coefficients, so it should be larger than that copy.
_BLOCKS_PER_BUNDLE = 16
# Maximum fan-in per task. More partial gradients than this are summed by tree aggregation.
_GRADIENTS_PER_TASK = 24

# A (loss, gradient) pair.
_LossAndGradient = tuple[float, np.ndarray]


@dataclass(frozen=True, eq=False)
class _Postings:
    """An inverted index over a block of labelled sparse vectors.

    Each distinct (index, value) pair has a posting list in `rows`, with its size in `lengths`.
    A term usually has the same weight in every row, so this is much smaller than the vectors.
    """

    labels: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array, labels: pa.Array) -> "_Postings":
        row_ids = np.arange(len(labels), dtype=np.min_scalar_type(len(labels)))
        rows = np.repeat(row_ids, indices.value_lengths().to_numpy())
        indices = indices.flatten().to_numpy()
        values = values.flatten()
        keys = (
            indices.astype(np.int64) << 32
            | values.dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(keys)
        offsets = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return cls(
            labels.to_numpy(),
            indices[order[offsets]],
            values.to_numpy()[order[offsets]],
            np.diff(offsets, append=len(order)).astype(np.int32),
            rows[order],
        )

    def add_gradient(self, log_odds: np.ndarray, gradient: np.ndarray) -> float:
        """Add this block's gradient to `gradient` in place and return its total loss.

        The gradient is with respect to `log_odds`, the coefficients relative to the first label.
        """
        n_rows = len(self.labels)
        rows = self.rows.astype(np.intp)
        margins = np.zeros((len(log_odds) + 1, n_rows))
        for label, weights in enumerate(log_odds, 1):
            contributions = np.repeat(
                weights.take(self.indices) * self.values, self.lengths
            )
            margins[label] = np.bincount(rows, contributions, n_rows) + weights[-1]
        margins -= margins.max(axis=0)
        exp_margins = np.exp(margins)
        normalizers = exp_margins.sum(axis=0)
        offsets = np.cumsum(self.lengths) - self.lengths
        for label, label_gradient in enumerate(gradient, 1):
            residuals = exp_margins[label] / normalizers - (self.labels == label)
            np.add.at(
                label_gradient,
                self.indices,
                np.add.reduceat(residuals.take(rows), offsets) * self.values,
            )
            label_gradient[-1] += residuals.sum()
        return (np.log(normalizers) - margins[self.labels, np.arange(n_rows)]).sum()


@dataclass(frozen=True, eq=False)
class _SoftmaxProblem:
    """Training set statistics. The optimizer works on standardized features, (x - mean) * scale."""

    means: np.ndarray
    scales: np.ndarray
    label_sizes: np.ndarray

    def start(self) -> np.ndarray:
        """Return the initial position: zero weights, with intercepts set from the class priors."""
        if len(self.label_sizes) == 2:
            intercepts = np.log(self.label_sizes[1:] / self.label_sizes[0])
        else:
            intercepts = np.log1p(self.label_sizes) - np.log1p(self.label_sizes).mean()
        return np.column_stack(
            [np.zeros((len(intercepts), len(self.means))), intercepts]
        )

    def coefficients(self, position: np.ndarray) -> np.ndarray:
        """Convert a position to coefficients on the original, unstandardized features."""
        weights = position[:, :-1] * self.scales
        return np.column_stack([weights, position[:, -1] - weights @ self.means])

    def mean_loss(self, loss_sum: float, gradient_sum: np.ndarray) -> _LossAndGradient:
        """Convert sums over all rows to the mean loss and its gradient in standardized space."""
        n_rows = self.label_sizes.sum()
        gradient = (
            np.vstack([-gradient_sum.sum(axis=0), gradient_sum])
            if len(gradient_sum) > 1
            else gradient_sum
        ) / n_rows
        gradient[:, :-1] -= np.outer(gradient[:, -1], self.means)
        gradient[:, :-1] *= self.scales
        return loss_sum / n_rows, gradient


def fit_wide_softmax(
    rows: DataFrame, n_labels: int, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an unpenalized model of `label` on `features` and return its weights and intercepts.

    Labels must be numbered from 0, and each must occur at least once.
    """
    get_scratch_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    problem = sc.broadcast(_build_problem(rows, n_labels))
    arrays_df = rows.select(*feature_lists(), F.col("label").cast("short"))
    blocks_df = arrays_df.toDF("indices", "values", "label").mapInArrow(
        _to_blocks, "block binary"
    )
    bundles = blocks_df.rdd.mapPartitions(_to_bundles).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        initial_position = sc.parallelize([None], 1).map(
            lambda _: problem.value.start()
        )
        objective = partial(_evaluate_objective, bundles, problem)
        position = minimize(objective, initial_position, max_iterations, tolerance)
    finally:
        bundles.unpersist()
        problem.unpersist()
    coefficients = problem.value.coefficients(position)
    return coefficients[:, :-1], coefficients[:, -1]


def _build_problem(rows: DataFrame, n_labels: int) -> _SoftmaxProblem:
    feature_stats, *label_counts = rows.agg(
        Summarizer.metrics("mean", "std").summary(F.col("features")),
        *[F.count_if(F.col("label") == label) for label in range(n_labels)],
    ).first()
    std = feature_stats.std.toArray()
    scales = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    return _SoftmaxProblem(
        feature_stats.mean.toArray(), scales, np.array(label_counts, dtype=float)
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.combine_chunks() for column in pa.Table.from_batches(parts).columns
        ]
        return pa.record_batch({"block": [pickle.dumps(_Postings.of(*columns))]})

    parts, n_entries = [], 0
    for batch in batches:
        parts.append(batch)
        n_entries += len(batch) + len(batch["indices"].flatten())
        if n_entries >= _BLOCK_ENTRIES:
            yield build_block(parts)
            parts, n_entries = [], 0
    if n_entries:
        yield build_block(parts)


def _to_bundles(rows: Iterator[tuple[bytes]]) -> Iterator[list[_Postings]]:
    blocks = (pickle.loads(block) for (block,) in rows)
    while bundle := list(islice(blocks, _BLOCKS_PER_BUNDLE)):
        yield bundle


def _evaluate_objective(
    bundles: RDD, problem: Broadcast, position: "RDD[np.ndarray]"
) -> "RDD[_Sums]":
    partial_sums = bundles.cartesian(position).mapPartitions(
        partial(_compute_partition_gradient, problem)
    )
    n_partitions = None
    while n_partitions != 1:
        n_partitions = math.ceil(partial_sums.getNumPartitions() / _GRADIENTS_PER_TASK)
        partial_sums = partial_sums.repartition(n_partitions).mapPartitions(
            _sum_partial_results
        )
    # The final single partition holds only a few values per coefficient and no training rows.
    return partial_sums.map(lambda total: problem.value.mean_loss(*total))


def _compute_partition_gradient(
    problem: Broadcast, pairs: Iterator[tuple[list[_Postings], np.ndarray]]
) -> Iterator[_LossAndGradient]:
    loss, gradient = 0.0, None
    for bundle, position in pairs:
        if gradient is None:
            relative_position = (
                position[1:] - position[0] if len(position) > 1 else position
            )
            log_odds = problem.value.coefficients(relative_position)
            gradient = np.zeros_like(log_odds)
        loss += sum(block.add_gradient(log_odds, gradient) for block in bundle)
    if gradient is not None:
        yield loss, gradient


def _sum_partial_results(
    parts: Iterator[_LossAndGradient],
) -> Iterator[_LossAndGradient]:
    total = None
    for loss, gradient in parts:
        total = (total[0] + loss, total[1] + gradient) if total else (loss, gradient)
    if total:
        yield total
