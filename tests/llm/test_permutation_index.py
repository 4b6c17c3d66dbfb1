"""Tests that the permutation index has high recall against exhaustive search and exact scores."""

import math

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.permutation_index import InvertedFile, Pivots, build_index, search
from tests.llm import corpus
from tests.support import physical_plan, get_sample_dir, table


def make_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows)


def compute_recall(result_df, matrix, query_ids, k):
    """Assert that the ranking and scores are correct and return recall@k."""
    neighbours = {query_id: [] for query_id in query_ids}
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12
        )
        neighbours[row.query_id].append(row)
    hits = 0
    for query_id, rows in neighbours.items():
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += len(
            {*np.argsort(-scores, kind="stable")[:k]} & {row.vec_id for row in rows}
        )
    return hits / (k * len(neighbours))


def test_inverted_file_computes_footrule_distances():
    rng = np.random.default_rng(0)
    pivots = Pivots(rng.normal(size=(30, 5)), depth=8)
    vectors = rng.normal(size=(50, 5))
    permutations = pivots.permutations(vectors)
    ranks = np.full((50, 30), 8)
    np.put_along_axis(ranks, permutations, np.arange(8), axis=1)
    distances = InvertedFile.of(vectors, pivots).footrule_distances(permutations[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


@pytest.mark.parametrize(
    "shape", ["varied lengths", "narrow cone", "a third are copies"]
)
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 32))
    if shape == "varied lengths":
        matrix *= rng.lognormal(size=(6000, 1))
    elif shape == "narrow cone":
        matrix += 2
    else:
        matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = search(
        build_index(vectors_df, shard_rows=2000),
        vectors_df.where("vec_id % 100 = 0"),
        k=10,
    )
    assert compute_recall(result_df, matrix, range(0, 6000, 100), 10) >= 0.95


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 5.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpus.with_conflicting_columns(
        make_embeddings_df(spark, rows), "score", "shard", "rank"
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id not in (2, 4)")
    )
    assert sorted(result_df.collect()) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(3, 1, 2, 4.0), (3, 2, 1, 2.0), (3, 3, 4, -2.0)],
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    one_row_df = make_embeddings_df(spark, [(1, [1.0, 2.0])])
    for vectors_df, query_df in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert search(build_index(vectors_df), query_df).collect() == []


def test_query_on_sample_data(spark):
    rows = sorted(
        corpus.read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    )
    result_df = queries.nearest_neighbours(spark, get_sample_dir("sf0.1"))
    matrix = np.array([vector for _, vector in rows])
    assert compute_recall(result_df, matrix, range(0, len(rows), 20), 20) >= 0.95
    assert "Join" not in physical_plan(result_df)
