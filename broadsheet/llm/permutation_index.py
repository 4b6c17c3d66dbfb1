"""Approximate maximum inner product search (MIPS) using a permutation index.

Each vector is represented by a ranked list of its nearest pivots (Amato and Savino, 2008). The
index is split into bounded-size shards, each with an inverted file from pivots to vectors and
ranks. A query reads the posting lists of its pivots, ranks the shard's vectors by Spearman's
footrule, and reranks the top candidates by exact score. Queries are cogrouped with shards in
blocks, so task and broadcast sizes do not grow with either table. Rows are hash-partitioned on both
id and embedding, so duplicate vectors do not cause skew.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError
from broadsheet.llm.arrays import (
    concat_parts,
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from broadsheet.llm.frames import hash_sample, apply_in_arrow
from broadsheet.operators.ranking import top_k_per_group

_SAMPLED_VECTORS_PER_PIVOT = 4
_CALIBRATION_QUERIES = 32
_SAME_DIRECTION_COSINE = 0.999
_QUERY_BLOCK_BYTES = 16 << 20
_SHARD_SCHEMA = (
    "shard int, vec_ids array<long>, components array<double>, "
    "list_lengths array<long>, posted_rows array<int>, posted_ranks array<short>"
)


@dataclass(frozen=True)
class Pivots:
    """Pivot unit vectors (`directions`). Each vector is represented by its `depth` nearest pivots.

    `cosine_line` holds the slope and intercept of a linear fit that estimates cosine similarity
    from footrule distance.
    """

    directions: np.ndarray
    depth: int
    cosine_line: tuple[float, float] = (-1.0, 0.0)

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots by cosine, nearest first."""
        parts = []
        for chunk in np.array_split(vectors, len(vectors) // 1024 + 1):
            neg_cosines = (
                -_l2_normalize(chunk[:, : self.directions.shape[1]]) @ self.directions.T
            )
            nearest = np.argpartition(neg_cosines, self.depth - 1)[:, : self.depth]
            order = np.argsort(np.take_along_axis(neg_cosines, nearest, axis=1))
            parts.append(np.take_along_axis(nearest, order, axis=1).astype(np.int16))
        return np.concatenate(parts)


@dataclass(frozen=True)
class InvertedFile:
    """Per-pivot posting lists of vector row indices and the pivot's rank for each vector."""

    list_lengths: np.ndarray
    posted_rows: np.ndarray
    posted_ranks: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, pivots: Pivots) -> "InvertedFile":
        """Build an inverted file that indexes each vector under its nearest pivots."""
        nearest = pivots.permutations(vectors).ravel()
        rows, ranks = np.divmod(np.argsort(nearest, kind="stable"), pivots.depth)
        lengths = np.bincount(nearest, minlength=len(pivots.directions))
        return cls(lengths, rows.astype(np.int32), ranks.astype(np.int16))

    def footrule_distances(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from `permutation` to each indexed vector.

        A pivot missing from a permutation is assigned rank `depth`, one past the last rank.
        """
        depth = len(permutation)
        lengths = self.list_lengths[permutation]
        postings = concat_ranges(
            lengths_to_offsets(self.list_lengths)[permutation], lengths
        )
        query_ranks = np.repeat(np.arange(depth, dtype=np.int16), lengths)
        weights = depth - np.maximum(self.posted_ranks[postings], query_ranks)
        n_vectors = len(self.posted_rows) // depth
        return depth * (depth + 1) - 2 * np.bincount(
            self.posted_rows[postings], weights, n_vectors
        )


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a DataFrame with one row per shard, which can be saved as a regular table."""

    pivots: Pivots
    shards: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame, n_pivots: int = 2048, depth: int = 128, shard_rows: int = 4096
) -> PermutationIndex:
    """Build a permutation index from the `vec_id` and `embedding` columns.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded. Other columns are ignored. Pivots are
    selected from a sample of at most four vectors per pivot.
    """
    if not 1 <= depth <= n_pivots <= np.iinfo(np.int16).max or shard_rows < 1:
        raise ConfigurationError(
            "An index needs 1 <= depth <= n_pivots < 32768, and shard rows."
        )
    valid_df = _filter_valid_vectors(vectors)
    n_vectors, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = hash_sample(valid_df, n_pivots * _SAMPLED_VECTORS_PER_PIVOT, _row_hash())
    pivots = _fit_pivots(
        _to_embedding_matrix(sample.toArrow(), width or 1), n_pivots, depth
    )
    n_shards = max(math.ceil(n_vectors / shard_rows), 1)
    by_shard = (
        valid_df.distinct().withColumn("shard", _hash_bucket(n_shards)).groupBy("shard")
    )
    shards = apply_in_arrow(
        by_shard, partial(_build_shard, pivots=pivots), _SHARD_SCHEMA
    )
    return PermutationIndex(pivots, shards, n_shards)


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 20, rerank_share: float = 0.1
) -> DataFrame:
    """Return the approximate top `k` matches for each valid query.

    `queries` has the same columns as the indexed table. The output columns are `query_id`, `rank`
    (1-based), `vec_id` and `score`. A query never matches its own id. The score is the exact inner
    product in double precision, with ties broken by the smaller id. Each shard reranks its top
    `rerank_share` fraction of vectors by footrule estimate, and at least `10 * k`. Ids with
    multiple vectors are deduplicated, keeping the highest score.
    """
    if k < 1 or not 0 < rerank_share <= 1:
        raise ConfigurationError("A search needs k >= 1 and a share between 0 and 1.")
    valid_df = _filter_valid_vectors(queries)
    bytes_per_query = 8 * index.pivots.directions.shape[1] + 24 * k
    n_blocks = max(
        math.ceil(valid_df.count() * bytes_per_query / _QUERY_BLOCK_BYTES), 1
    )
    query_blocks = valid_df.distinct().withColumn("block", _hash_bucket(n_blocks))
    matches_df = (
        query_blocks.withColumn("shard", _explode_range(index.n_shards))
        .groupBy("shard", "block")
        .cogroup(
            index.shards.withColumn("block", _explode_range(n_blocks)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            partial(_search_shard, pivots=index.pivots, k=k, rerank_share=rerank_share),
            "query_id long, vec_id long, score double",
        )
    )
    deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k_df = top_k_per_group(deduplicated_df, ["query_id"], k, "score", "vec_id")
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, and a null component makes the whole condition null.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "embedding")


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(_row_hash(), F.lit(n_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_embedding_matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Return the embeddings as a matrix, zero-padded or truncated to `width` columns.

    Truncation does not affect scores, since the dropped components would be multiplied by zero.
    """
    components, lengths = flatten_list_array(rows["embedding"])
    matrix = np.zeros((len(rows), lengths.max(initial=width)))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = components
    return matrix[:, :width]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors).clip(np.finfo(float).tiny)[:, None]).astype(
        np.float32
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def _fit_pivots(sample: np.ndarray, n_pivots: int, depth: int) -> Pivots:
    """Select pivots by farthest-first traversal, which avoids picking duplicate vectors.

    If the sample has too few distinct directions, the remaining pivots are random.
    """
    directions = _l2_normalize(
        np.random.default_rng(0).normal(size=(n_pivots, sample.shape[1]))
    )
    normalized = _l2_normalize(sample)
    max_cosines = np.full(len(sample), -1, np.float32)
    for i in range(n_pivots):
        if max_cosines.min(initial=1) > _SAME_DIRECTION_COSINE:
            break
        directions[i] = normalized[max_cosines.argmin()]
        max_cosines = np.maximum(max_cosines, normalized @ directions[i])

    pivots = Pivots(directions, depth)
    inverted = InvertedFile.of(normalized, pivots)
    queries = normalized[:_CALIBRATION_QUERIES]
    distances = np.ravel(
        [inverted.footrule_distances(perm) for perm in pivots.permutations(queries)]
    )
    if len(np.unique(distances)) < 2:
        return pivots
    return Pivots(
        directions,
        depth,
        tuple(np.polyfit(distances, (queries @ normalized.T).ravel(), 1)),
    )


def _build_shard(rows: pa.Table, pivots: Pivots) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_embedding_matrix(rows, pivots.directions.shape[1])
    arrays = {"vec_ids": np.asarray(rows["vec_id"]), "components": vectors.ravel()}
    arrays |= vars(InvertedFile.of(vectors, pivots))
    columns = {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **columns})


def _search_shard(
    queries: pa.Table, shard: pa.Table, pivots: Pivots, k: int, rerank_share: float
) -> pa.Table:
    shard = shard.drop_columns(["shard", "block"])
    arrays = {name: flatten_list_array(shard[name])[0] for name in shard.column_names}
    width = pivots.directions.shape[1]
    vec_ids = arrays.pop("vec_ids")
    vectors = arrays.pop("components").reshape(-1, width)
    inverted = InvertedFile(**arrays)
    norms = _l2_norms(vectors)
    n_candidates = min(
        max(math.ceil(rerank_share * len(vectors)), 10 * k), len(vectors)
    )

    results = [(vec_ids[:0], vec_ids[:0], norms[:0])]
    query_matrix = _to_embedding_matrix(queries if len(vectors) else queries[:0], width)
    query_ids = queries["vec_id"].to_pylist()
    for query_id, query, permutation in zip(
        query_ids, query_matrix, pivots.permutations(query_matrix)
    ):
        # Permutations only capture direction, so scale the estimated cosine by each vector's norm.
        estimates = norms * np.polyval(
            pivots.cosine_line, inverted.footrule_distances(permutation)
        )
        is_candidate = (
            estimates >= np.partition(estimates, -n_candidates)[-n_candidates]
        )
        candidates = np.flatnonzero(is_candidate & (vec_ids != query_id))
        # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        order = np.argsort(-scores, kind="stable")
        top_k = order[
            np.sort(np.unique(vec_ids[candidates[order]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), vec_ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(list(concat_parts(results)), names=["query_id", "vec_id", "score"])
