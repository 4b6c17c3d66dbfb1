"""Tests for classifier fitting and scoring, using reference results and held-out publications."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import functions as F

from broadsheet.errors import TrainingError
from broadsheet.functions.scores import has_party_label
from broadsheet.labels import PARTIES
from broadsheet.models import inspection, packing
from broadsheet.models.bayes import fit_naive_bayes
from broadsheet.models.linear import LinearModel, log_odds
from broadsheet.models.logistic import fit_multiclass_classifier, fit_classifier
from broadsheet.models.packing import pack_features
from broadsheet.operators.features import BUCKETS, count_terms, with_features
from broadsheet.operators.metrics import evaluation_report
from broadsheet.operators.splits import TEST, TRAIN, select_side
from tests.models import brute_force
from tests.support import assert_same_rows, settings, table

VOTE, PARTY = 49918, 184195


def fit(term_counts_df, idf, penalty=0.0):
    return fit_classifier(with_features(term_counts_df, idf), idf, penalty)


def test_scores_are_softmax_of_margins(spark):
    weights = np.zeros((2, BUCKETS))
    weights[:, [VOTE, PARTY]] = [[0.25, -1.0], [-0.25, 0.5]]
    model = LinearModel(PARTIES, np.full(BUCKETS, 2.0), weights, np.array([-0.5, 0.5]))
    texts = ["", "vote unknown, ", "vote vote, ", "party " * 5000]
    scored_df = model.score(
        table(spark, "cleaned_paragraph string", [(text,) for text in texts])
    )
    max_prob = 1 / (1 + np.exp(-1))
    assert_same_rows(
        scored_df,
        [
            (texts[0], 0.5, 1.0, max_prob, 1 - max_prob, max_prob),
            (texts[1], 0.0, 0.0, 0.5, 0.5, 0.5),
            (texts[2], -0.5, 0.0, max_prob, max_prob, 1 - max_prob),
            (texts[3], 5000.5, 1.0, 1.0, 0.0, 1.0),
        ],
    )


def test_packing_preserves_feature_values(counted, idf):
    buckets = brute_force.collect_active_buckets(counted)
    # A word that appears in every paragraph has an IDF weight of zero.
    idf = np.where(np.isin(np.arange(BUCKETS), buckets[::7]), 0.0, idf)
    packed = pack_features(with_features(counted, idf))
    np.testing.assert_array_equal(packed.buckets, buckets)
    expected = brute_force.dense_features(counted.collect(), idf, buckets).tolist()
    actual = [row.features.toArray().tolist() for row in packed.rows.collect()]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_fit_uses_one_task_per_core_for_many_input_splits(spark, monkeypatch, penalty):
    cores = spark.sparkContext.defaultParallelism
    vote_count = F.col("id") % 3
    party_count = F.col("id") % 5
    paragraphs = spark.range(40 * cores, numPartitions=3 * cores).select(
        (F.col("id") % 7 > 1 + vote_count).cast("double").alias("issue_label"),
        F.concat(
            F.repeat(F.lit("vote "), vote_count), F.repeat(F.lit("party "), party_count)
        ).alias("text"),
    )
    term_counts_df = count_terms(
        paragraphs.withColumnRenamed("text", "cleaned_paragraph"), "issue_label"
    )
    single_task_model = fit(term_counts_df, np.ones(BUCKETS), penalty)
    partition_counts = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(packing, "_MIN_ENTRIES_PER_TASK", 1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        model = fit(term_counts_df, np.ones(BUCKETS), penalty)
    assert partition_counts == [cores]
    np.testing.assert_allclose(model.weights, single_task_model.weights, atol=1e-6)


def test_tasks_per_pass_grows_in_waves_to_bound_task_size(spark):
    cores = spark.sparkContext.defaultParallelism

    def count_tasks(n_entries):
        packed = packing.PackedFeatures(
            spark.range(0), np.zeros(1), packing.max_task_count(n_entries)
        )
        return packed.tasks_per_pass

    sizes = [0, 16_000_000 * cores, 160_000_001 * cores]
    assert [count_tasks(size) for size in sizes] == [1, cores, 11 * cores]


def test_unpenalized_fit_matches_reference_solution(spark):
    rng = np.random.default_rng(5)
    counts = rng.poisson(1.5, (400, 2))
    labels = (rng.logistic(counts @ [0.8, -0.5] - 0.3) > 0).astype(float)
    rows = zip(
        labels,
        [
            "vote " * vote_count + "party " * party_count
            for vote_count, party_count in counts
        ],
    )
    paragraphs = table(spark, "issue_label double, cleaned_paragraph string", rows)

    model = fit(count_terms(paragraphs, "issue_label"), np.full(BUCKETS, 2.0))

    weights, intercept = brute_force.fit_logistic_newton(
        2.0 * counts, labels, penalty=0.0
    )
    fitted_weights = model.weights[:, [VOTE, PARTY]]
    np.testing.assert_allclose(fitted_weights, [-weights / 2, weights / 2], atol=1e-3)
    np.testing.assert_allclose(
        model.intercepts, [-intercept / 2, intercept / 2], atol=1e-3
    )


def test_classifier_generalizes_to_unseen_publications(counted, idf):
    model = fit(select_side(counted, TRAIN), idf)
    holdout_report = evaluation_report(
        model.score(select_side(counted, TEST).where(has_party_label()))
    )
    assert holdout_report.first().auc_roc > 0.85


def test_label_missing_from_training_gets_zero_probability(counted, idf):
    model = fit_multiclass_classifier(
        with_features(counted.where(F.col("side") != TEST), idf), idf
    )
    series_rows = inspection.series_probabilities(
        model, select_side(counted, TEST)
    ).collect()
    assert {row.catalog_label for row in series_rows} == {0.0, 1.0, 3.0}
    for row in series_rows:
        assert row.mean_p2 == 0
        assert row.mean_p0 + row.mean_p1 + row.mean_p3 == pytest.approx(1)
        assert row.predicted_label == row.catalog_label


def test_training_without_both_parties_raises(counted, idf):
    with pytest.raises(TrainingError, match=r"lack label 1 \(republican\)"):
        fit(counted.where("issue_label != 1"), idf)
    with pytest.raises(TrainingError, match="fewer than two labels"):
        fit_multiclass_classifier(
            with_features(counted.where("issue_label = 3"), idf), idf
        )


def test_classifier_learns_class_prior_from_empty_text(spark):
    empty_text_rows = [(0.0, "")] * 3 + [(1.0, "")]
    paragraphs = table(
        spark, "issue_label double, cleaned_paragraph string", empty_text_rows
    )
    model = fit(count_terms(paragraphs, "issue_label"), np.ones(BUCKETS))
    assert model.score(paragraphs).first().democrat_probability == pytest.approx(
        0.75, abs=1e-4
    )


@pytest.mark.parametrize("penalty", [0.01, 10.0])
def test_penalized_fit_matches_reference_solution(counted, idf, penalty):
    train_df = select_side(counted, TRAIN)
    rows = train_df.collect()
    buckets = brute_force.collect_active_buckets(train_df)
    features = brute_force.dense_features(rows, idf, buckets)
    weights, intercept = brute_force.fit_logistic_newton(
        features, brute_force.extract_labels(rows), penalty
    )

    model = fit(train_df, idf, penalty)

    np.testing.assert_allclose(
        2 * model.weights[1, buckets], weights, atol=1e-3 * weights.max()
    )
    assert 2 * model.intercepts[1] == pytest.approx(intercept, abs=1e-3)
    top_words = (
        inspection.top_words(model, train_df, k=3).orderBy("party", "place").collect()
    )
    buckets_by_weight = buckets[np.argsort(weights)]
    assert [row.bucket for row in top_words] == [
        *buckets_by_weight[:3],
        *buckets_by_weight[::-1][:3],
    ]
    assert [row.word[:6] for row in top_words] == ["party0"] * 3 + ["party1"] * 3


def test_naive_bayes_matches_mllib(counted):
    train_df = select_side(counted, TRAIN)
    mllib_model = NaiveBayes(featuresCol="term_counts", labelCol="issue_label").fit(
        train_df
    )
    scored_df = fit_naive_bayes(train_df).with_margins(
        mllib_model.transform(select_side(counted, TEST))
    )
    for actual, raw_prediction in scored_df.select(
        log_odds(F.col("margins")), "rawPrediction"
    ).collect():
        assert actual == pytest.approx(raw_prediction[1] - raw_prediction[0], abs=1e-9)
