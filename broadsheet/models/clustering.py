"""Unsupervised clustering of publications by vocabulary."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import TrainingError
from broadsheet.functions.vectors import (
    sparse_vector_struct,
    vector_indices,
    vector_values,
)
from broadsheet.models.centres import TOLERANCE, fit_centres, assign_clusters
from broadsheet.models.packing import store_vectors, max_task_count
from broadsheet.operators.features import explode_vector
from broadsheet.operators.profiles import sum_tfidf_vectors, l2_norm
from broadsheet.scratch import checkpoint

# MLlib collects all centres to the driver in every iteration. Once the total would exceed this
# budget, the remaining iterations run in `fit_centres` instead.
_COLLECTED_BYTES = 48 << 20


def cluster_series(
    term_counts_df: DataFrame,
    frequencies: DataFrame,
    k: int = 8,
    max_iterations: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Cluster the series' L2-normalized TF-IDF vectors with k-means.

    Returns each series' `cluster_no` and its `distance` from the mean of that cluster's members.
    Series with an all-zero vector cannot be normalized and are dropped. Raises TrainingError if the
    centres do not converge within `max_iterations`.
    """
    vectors = _build_unit_vectors(term_counts_df, frequencies)
    # MLlib fails unless it samples k distinct centres, so deduplicate vectors into weighted rows.
    distinct_vectors = checkpoint(
        vectors.groupBy(_vector_hash().alias("fingerprint")).agg(
            F.first("features").alias("features"), F.count("*").alias("copies")
        )
    )
    n_distinct, n_entries = distinct_vectors.agg(
        F.count("*"), F.sum(F.size(vector_indices(F.col("features"))))
    ).first()
    if n_distinct <= k:
        fingerprints = sorted(
            row.fingerprint for row in distinct_vectors.select("fingerprint").collect()
        )
        cluster_no = (
            F.array_position(F.lit(fingerprints).cast("array<long>"), _vector_hash())
            - 1
        )
        return _with_centroid_distance(
            vectors.withColumn("cluster_no", cluster_no.cast("int"))
        )

    centre_bytes = 8 * k * frequencies.count()
    mllib_iterations = max(_COLLECTED_BYTES // centre_bytes, 1)
    if mllib_iterations >= max_iterations:
        mllib_iterations = max_iterations + 1
    # On sparse text, k-means|| seeds at outliers and leaves nearly all series in one cluster.
    estimator = KMeans(
        k=k,
        initMode="random",
        maxIter=mllib_iterations,
        tol=TOLERANCE,
        seed=seed,
        weightCol="copies",
        predictionCol="cluster_no",
    )
    train_df = distinct_vectors.coalesce(max_task_count(n_entries))
    model = estimator.fit(train_df)
    if model.summary.numIter < mllib_iterations:
        return _with_centroid_distance(checkpoint(model.transform(vectors)))

    train_df = train_df.coalesce(train_df.sparkSession.sparkContext.defaultParallelism)
    initial_centres = np.column_stack(model.clusterCenters())
    centres = fit_centres(train_df, initial_centres, max_iterations - mllib_iterations)
    if centres is None:
        raise TrainingError(
            f"The clusters did not settle in {max_iterations} iterations."
        )
    return _with_centroid_distance(checkpoint(assign_clusters(vectors, centres)))


def _vector_hash() -> Column:
    """Hash `features` at single precision to ignore floating-point noise."""
    features = F.col("features")
    return F.xxhash64(
        vector_indices(features), vector_values(features).cast("array<float>")
    )


def _build_unit_vectors(term_counts_df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Materialize one L2-normalized TF-IDF vector per series, over the buckets in use."""
    buckets = frequencies.select("bucket").toArrow().sort_by("bucket")
    indexed_buckets = buckets.append_column(
        "position", pa.array(range(len(buckets)), "int32")
    )
    positions = term_counts_df.sparkSession.createDataFrame(indexed_buckets)
    per_series = (
        sum_tfidf_vectors(term_counts_df, "series", frequencies)
        .where(F.col("weight") > 0)
        .join(F.broadcast(positions), "bucket")
        .groupBy("series")
        .agg(
            # The list is bounded at one entry per bucket, regardless of the paragraph count.
            F.sort_array(F.collect_list(F.struct("position", "weight"))).alias(
                "entries"
            ),
            l2_norm(F.col("weight")).alias("length"),
        )
    )
    values = F.transform("entries.weight", lambda weight: weight / F.col("length"))
    vector_struct = sparse_vector_struct(
        len(buckets), F.col("entries.position"), values
    )
    return store_vectors(per_series, ["series"], vector_struct)


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute each series' distance from its cluster centroid.

    Centroids are recomputed from the final assignments because MLlib's centres lag by one step.
    """
    weight, centre = F.col("weight"), F.col("centre")
    entries = explode_vector(assignments, "features", "weight")
    sizes = assignments.groupBy("cluster_no").agg(F.count("*").alias("n_members"))
    centres = checkpoint(
        entries.groupBy("cluster_no", "bucket")
        .agg(F.sum(weight).alias("weight"))
        .join(F.broadcast(sizes), "cluster_no")
        .select("cluster_no", "bucket", (weight / F.col("n_members")).alias("centre"))
    )
    squared_norms = centres.groupBy("cluster_no").agg(
        F.sum(centre * centre).alias("centre_square")
    )
    # |x - c|^2 = |c|^2 + sum(x * (x - 2c)), where only the series' nonzero buckets contribute.
    squared_distance = F.greatest(
        F.col("centre_square") + F.col("own_terms"), F.lit(0.0)
    )
    return (
        # The centres are small enough to broadcast: at most k rows per bucket.
        entries.join(F.broadcast(centres), ["cluster_no", "bucket"])
        .groupBy("series", "cluster_no")
        .agg(F.sum(weight * (weight - 2 * centre)).alias("own_terms"))
        .join(F.broadcast(squared_norms), "cluster_no")
        .select("series", "cluster_no", F.sqrt(squared_distance).alias("distance"))
    )
