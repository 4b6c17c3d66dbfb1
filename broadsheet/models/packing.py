"""Feature packing that reduces the per-iteration cost of MLlib estimators.

In every iteration, each task receives and returns dense vectors with one entry per feature. Unused
hash buckets are therefore dropped, and each task gets enough rows to amortize the transfer.
Rows are materialized first, so that recovering from executor loss does not repeat text cleaning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from broadsheet.functions.vectors import (
    sparse_vector_struct,
    vector_indices,
    vector_values,
)
from broadsheet.operators.features import BUCKETS, scale_vectors
from broadsheet.scratch import scratch_path

_MIN_ENTRIES_PER_TASK = 1_000_000
# About 200 MB of cached rows.
_MAX_ENTRIES_PER_TASK = 16_000_000


@dataclass(frozen=True, eq=False)
class PackedFeatures:
    """Materialized rows whose `features` vector has one dimension per entry in `buckets`."""

    rows: DataFrame
    buckets: np.ndarray
    tasks: int

    @property
    def tasks_per_pass(self) -> int:
        """The task count per pass: one per core, with extra full waves only to limit partition size.

        Every task returns a dense gradient in every pass, so one task per file is expensive.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(
            self.tasks * _MIN_ENTRIES_PER_TASK / (cores * _MAX_ENTRIES_PER_TASK)
        )
        return min(self.tasks, cores * waves)

    def unpack(self, coefficients: np.ndarray) -> np.ndarray:
        """Expand coefficients to the full hash space, filling unused buckets with zeros."""
        weights = np.zeros((*coefficients.shape[:-1], BUCKETS))
        weights[..., self.buckets] = coefficients
        return weights


def pack_features(
    features_df: DataFrame, keep: Sequence[str] = ("issue_label",)
) -> PackedFeatures:
    """Reindex `features` to the buckets in use and materialize it with the `keep` columns."""
    features = F.col("features")
    entries_df = features_df.select(F.explode(vector_indices(features)).alias("bucket"))
    bucket_counts = entries_df.groupBy("bucket").count().toArrow()
    # MLlib requires at least one feature, even if all vectors are empty.
    buckets = (
        np.sort(bucket_counts["bucket"].to_numpy())
        if len(bucket_counts)
        else np.zeros(1, dtype=int)
    )

    # Look up packed indices without a join: scale by the index, then divide by the original weight.
    index_by_bucket = np.zeros(BUCKETS)
    index_by_bucket[buckets] = np.arange(len(buckets))
    scaled_df = scale_vectors(features_df, "features", index_by_bucket, "scaled")
    weights = vector_values(features)
    packed_indices = F.zip_with(
        vector_values(F.col("scaled")),
        weights,
        lambda scaled, weight: F.rint(F.try_divide(scaled, weight)).cast("int"),
    )
    packed_vector = sparse_vector_struct(
        len(buckets), F.array_compact(packed_indices), F.array_remove(weights, 0.0)
    )
    packed_df = store_vectors(scaled_df, keep, packed_vector)
    return PackedFeatures(
        packed_df, buckets, max_task_count(bucket_counts["count"].to_numpy().sum())
    )


def store_vectors(
    df: DataFrame, keep: Sequence[str], vector_struct: Column
) -> DataFrame:
    """Write `keep` and `vector_struct` to scratch, reading the struct back as a `features` vector."""
    spark = df.sparkSession
    path = scratch_path(spark, "vectors")
    df.select(*keep, vector_struct.alias("features")).write.parquet(path)
    schema = StructType(
        [*df.select(*keep).schema, StructField("features", VectorUDT())]
    )
    return spark.read.schema(schema).parquet(path)


def max_task_count(n_entries: int) -> int:
    """Return the maximum useful number of tasks for `n_entries` vector entries."""
    return max(math.ceil(n_entries / _MIN_ENTRIES_PER_TASK), 1)
