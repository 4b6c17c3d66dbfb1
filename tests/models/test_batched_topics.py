"""Tests for batched topic modelling of synthetic corpora too large for a single task."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from broadsheet.models import packing
from broadsheet.models.dirichlet import TopicModel, fit_topics
from broadsheet.models.topics import compute_party_topics
from broadsheet.operators.features import count_terms
from tests.support import table


@pytest.fixture(scope="module")
def paragraphs(spark):
    """Paragraphs of varying length on two topics, plus one very long paragraph that mixes both."""
    rng = np.random.default_rng(7)
    rows = [
        (label, " ".join(f"{topic}{n}" for n in rng.integers(400, size=length)))
        for label, counts in {0.0: [24, 6], 1.0: [9, 21]}.items()
        for length in range(7, 27)
        for topic in np.repeat(["farm", "rail"], counts)
    ]
    rows.append((None, " ".join(f"farm{n % 400} rail{n % 300}" for n in range(800))))
    return table(spark, "issue_label double, cleaned_paragraph string", rows).coalesce(
        1
    )


def test_large_corpus_uses_batched_inference(paragraphs, monkeypatch):
    monkeypatch.setattr(packing, "_MIN_ENTRIES_PER_TASK", 15_000)
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("inferred one paragraph at a time")
    )

    rail, farm = compute_party_topics(paragraphs, k=2).orderBy("share_gap").collect()

    assert {word[:4] for word in farm.top_words.split()} == {"farm"}
    assert {word[:4] for word in rail.top_words.split()} == {"rail"}
    assert (farm.democratic_share, farm.republican_share) == pytest.approx(
        (0.8, 0.3), abs=0.05
    )
    assert farm.overall_share + rail.overall_share == pytest.approx(1)


def test_batched_training_and_inference_match_mllib(paragraphs):
    packed = packing.pack_features(count_terms(paragraphs).toDF("features"), keep=[])
    mllib_model = LDA(
        k=2, maxIter=20, subsamplingRate=1.0, learningOffset=1.0, seed=0
    ).fit(packed.rows)
    topic_words = mllib_model.topicsMatrix().toArray().T
    prior = mllib_model.estimatedDocConcentration().toArray()

    for row in (
        TopicModel(topic_words, prior)
        .with_mixture(mllib_model.transform(packed.rows))
        .collect()
    ):
        assert row.mixture == pytest.approx(row.topicDistribution.toArray(), abs=1e-3)

    batched_model = fit_topics(packed, k=2, passes=20, seed=0)
    assert sorted(batched_model.prior) == pytest.approx(sorted(prior), rel=0.25)
    assert (
        np.corrcoef(topic_words, batched_model.words)[:2, 2:].max(axis=1).min() > 0.98
    )
