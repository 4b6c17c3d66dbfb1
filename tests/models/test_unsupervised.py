"""Tests for publication clustering and paragraph topic modelling."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from broadsheet.errors import TrainingError
from broadsheet.models import clustering
from broadsheet.models.clustering import cluster_series
from broadsheet.models.topics import compute_party_topics
from broadsheet.operators.features import count_terms, document_frequencies
from tests.models import brute_force
from tests.support import assert_same_rows, table


def test_each_series_is_assigned_to_nearest_centroid(counted, idf):
    assignments = cluster_series(counted, document_frequencies(counted)).collect()

    rows = counted.collect()
    features = brute_force.dense_features(
        rows, idf, brute_force.collect_active_buckets(counted)
    )
    series = np.array([row.series for row in rows])
    vectors = np.array(
        [
            features[series == assignment.series].sum(axis=0)
            for assignment in assignments
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cluster_ids = np.array([assignment.cluster_no for assignment in assignments])
    centroids = {
        cluster_id: vectors[cluster_ids == cluster_id].mean(axis=0)
        for cluster_id in set(cluster_ids)
    }

    assert len(assignments) == 60 and len(centroids) >= 4
    for assignment, vector in zip(assignments, vectors):
        distances = {
            cluster_id: np.linalg.norm(vector - centroid)
            for cluster_id, centroid in centroids.items()
        }
        assert assignment.distance == pytest.approx(
            distances[assignment.cluster_no], abs=1e-7
        )
        assert assignment.distance <= min(distances.values()) + 1e-7


@pytest.mark.parametrize("n_distinct", [1, 3, 8, 9])
def test_clustering_handles_few_distinct_vectors_and_empty_series(spark, n_distinct):
    rows = [
        (f"s{n}x{repeats}", f"vote word{n}, " * repeats)
        for n in range(n_distinct)
        for repeats in (1, 3)
    ]
    paragraphs = table(
        spark, "series string, cleaned_paragraph string", [*rows, ("silent", "")]
    )
    term_counts_df = count_terms(paragraphs, "series")
    assignments = cluster_series(
        term_counts_df, document_frequencies(term_counts_df)
    ).collect()
    assert sorted(row.series for row in assignments) == [series for series, _ in rows]
    assert {row.cluster_no for row in assignments} == set(range(min(n_distinct, 8)))
    assert sum(row.distance > 1e-7 for row in assignments) == (
        4 if n_distinct > 8 else 0
    )


def test_recovers_known_topics_and_party_shares(spark):
    rng = np.random.default_rng(7)
    topic_shares = {0.0: [0.8, 0.2], 1.0: [0.3, 0.7]}
    rows = [
        (label, " ".join(f"{topic}{n}" for n in rng.integers(400, size=15)))
        for label, shares in topic_shares.items()
        for topic in rng.choice(["farm", "rail"], 600, p=shares)
    ]
    paragraphs = table(
        spark, "issue_label double, cleaned_paragraph string", [*rows, (3.0, "")]
    )

    rail, farm = compute_party_topics(paragraphs, k=2).orderBy("share_gap").collect()

    assert {word[:4] for word in farm.top_words.split()} == {"farm"}
    assert {word[:4] for word in rail.top_words.split()} == {"rail"}
    assert (farm.democratic_share, farm.republican_share) == pytest.approx(
        (0.8, 0.3), abs=0.05
    )
    assert farm.overall_share + rail.overall_share == pytest.approx(1)


def test_finds_topic_in_rarest_words_of_large_vocabulary(spark):
    rng = np.random.default_rng(8)

    def make_topic_rows(label, prefix, n_words, repeats):
        word_ids = rng.permutation(np.repeat(np.arange(n_words), repeats)).reshape(
            -1, 200
        )
        return [
            (label, " ".join(f"{prefix}{n}" for n in paragraph))
            for paragraph in word_ids
        ]

    rows = make_topic_rows(0.0, "farm", 17_000, repeats=14) + make_topic_rows(
        1.0, "rail", 2000, repeats=13
    )
    paragraphs = table(spark, "issue_label double, cleaned_paragraph string", rows)
    rail = compute_party_topics(paragraphs, k=4).orderBy("share_gap").first()
    assert sum(word.startswith("rail") for word in rail.top_words.split()) >= 5
    assert rail.republican_share > 0.9 and rail.democratic_share < 0.3


def test_clustering_raises_when_not_converged(counted):
    with pytest.raises(TrainingError, match="did not settle"):
        cluster_series(counted, document_frequencies(counted), max_iterations=1)


def test_large_centroids_converge_to_same_clusters_on_executors(counted, monkeypatch):
    iteration_counts, original_fit = [], KMeans.fit

    def spy_fit(estimator, df):
        model = original_fit(estimator, df)
        iteration_counts.append(model.summary.numIter)
        return model

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    frequencies = document_frequencies(counted)
    expected = cluster_series(counted, frequencies).collect()
    monkeypatch.setattr(clustering, "_COLLECTED_BYTES", 0)
    assert_same_rows(cluster_series(counted, frequencies), expected)
    assert iteration_counts[0] > 2 and iteration_counts[1] == 1
    with pytest.raises(TrainingError, match="did not settle"):
        cluster_series(counted, frequencies, max_iterations=iteration_counts[0] - 1)
