"""K-means iterations that keep the centres on the executors until convergence."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.models.blocks import Block, cached_blocks, feature_lists
from broadsheet.scratch import get_scratch_dir

TOLERANCE = 1e-4

# The centres are sent to every block, so blocks should be larger than the centres.
_BLOCK_ENTRIES = 4_000_000

# Cluster size deltas, flat indices of the changed cluster sums, and the deltas at those indices.
_Change = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class _ClusterState:
    """The `centres` (one per column) and `sizes` of the clusters assigned by `earlier` centres."""

    centres: np.ndarray
    sizes: np.ndarray
    earlier: np.ndarray | None = None

    def movement(self) -> float:
        return float(np.linalg.norm(self.centres - self.earlier, axis=0).max())


def fit_centres(
    df: DataFrame, centres: np.ndarray, max_iterations: int
) -> np.ndarray | None:
    """Run Lloyd's algorithm on `features` weighted by `copies`, from one initial centre per column.

    Returns the centres once none moves by more than the tolerance, or None if they do not converge
    within `max_iterations`. Until then the driver collects only one scalar per iteration.
    """
    get_scratch_dir(df.sparkSession)
    initial_state = _ClusterState(centres, np.zeros(centres.shape[1]))
    state_rdd = df.sparkSession.sparkContext.parallelize([initial_state], 1)
    with cached_blocks(df, F.col("copies"), _BLOCK_ENTRIES) as blocks:
        for _ in range(max_iterations):
            deltas = blocks.cartesian(state_rdd).mapPartitions(_compute_cluster_deltas)
            # The single task that sums the deltas holds k values per bucket and no series vectors.
            state_and_deltas = state_rdd.union(deltas.repartition(1)).coalesce(1)
            state_rdd = state_and_deltas.mapPartitions(_apply_cluster_deltas).cache()
            state_rdd.checkpoint()
            (max_shift,) = state_rdd.map(_ClusterState.movement).collect()
            state_rdd.unpersist()
            if max_shift <= TOLERANCE:
                return state_rdd.map(lambda state: state.centres).collect()[0]
    return None


def assign_clusters(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add `cluster_no`, the index of the column of `centres` nearest to `features`."""
    centres_bc = df.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("int")
    def nearest_centre(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            _relative_squared_distances(
                Block.of(indices, values), centres_bc.value
            ).argmin(axis=1),
            pa.int32(),
        )

    return df.withColumn("cluster_no", nearest_centre(*feature_lists()))


def _relative_squared_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return each vector's squared distance to each centre, minus the vector's squared norm."""
    centres = np.ascontiguousarray(centres)
    dot_products = np.empty((len(block.lengths), centres.shape[1]))
    for row, (start, length) in enumerate(
        zip(block.starts().tolist(), block.lengths.tolist())
    ):
        row_slice = slice(start, start + length)
        dot_products[row] = block.values[row_slice] @ centres.take(
            block.indices[row_slice], axis=0
        )
    return np.einsum("bk,bk->k", centres, centres) - 2 * dot_products


def _compute_cluster_deltas(
    pairs: Iterator[tuple[Block, _ClusterState]],
) -> Iterator[_Change]:
    """Compute one partition's deltas to the cluster sizes and sums.

    Only reassigned vectors contribute, so late iterations shuffle very little data.
    """
    sum_deltas = None
    for block, state in pairs:
        k = len(state.sizes)
        has_previous = state.earlier is not None
        if sum_deltas is None:
            size_deltas = np.zeros(k)
            sum_deltas = np.zeros(state.centres.size)
            all_centres = (
                np.hstack([state.centres, state.earlier])
                if has_previous
                else state.centres
            )
        distances = _relative_squared_distances(block, all_centres)
        new_ids = distances[:, :k].argmin(axis=1)
        updates = [(new_ids, 1)]
        if has_previous:
            old_ids = distances[:, k:].argmin(axis=1)
            reassigned = new_ids != old_ids
            block = block.where(reassigned)
            updates = [(new_ids[reassigned], 1), (old_ids[reassigned], -1)]
        for cluster_ids, sign in updates:
            np.add.at(size_deltas, cluster_ids, sign * block.copies)
            flat_indices = block.indices.astype(np.int64) * k + np.repeat(
                cluster_ids, block.lengths
            )
            np.add.at(
                sum_deltas,
                flat_indices,
                block.values * np.repeat(sign * block.copies, block.lengths),
            )
    if sum_deltas is not None:
        changed_indices = np.flatnonzero(sum_deltas).astype(
            np.min_scalar_type(sum_deltas.size)
        )
        yield size_deltas, changed_indices, sum_deltas[changed_indices]


def _apply_cluster_deltas(
    parts: Iterator[_ClusterState | _Change],
) -> Iterator[_ClusterState]:
    """Update the cluster state that comes first in `parts` with the deltas that follow it.

    An empty cluster keeps its previous centre.
    """
    parts = iter(parts)
    previous = next(parts)
    sizes = previous.sizes.copy()
    sums = (previous.centres * previous.sizes).ravel()
    for size_deltas, flat_indices, sum_deltas in parts:
        sizes += size_deltas
        sums[flat_indices] += sum_deltas
    centres = previous.centres.copy()
    np.divide(sums.reshape(centres.shape), sizes, out=centres, where=sizes > 0)
    yield _ClusterState(centres, sizes, previous.centres)
