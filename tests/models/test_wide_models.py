"""Tests for wide models, whose gradients are not collected to the driver. All text is synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from broadsheet.models import wide_softmax
from broadsheet.models.logistic import fit_multiclass_classifier
from broadsheet.models.packing import pack_features
from broadsheet.models.selection import cross_validate
from broadsheet.operators.features import BUCKETS, count_terms, with_features
from broadsheet.operators.splits import SeriesSplit
from tests.support import table


@pytest.fixture
def no_collected_gradients(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("collected gradients")
    )


def make_distinct_words(stem):
    return " ".join(f"{stem}{i}" for i in range(60_000))


def test_wide_multiclass_model_is_fitted_on_executors(spark, no_collected_gradients):
    labels = {"farm": [0.0, 0.0, 1.0, 2.0, 3.0], "rail": [0.0, 1.0, 1.0, 2.0, 3.0]}
    rows = [
        (stem, label, make_distinct_words(stem))
        for stem in labels
        for label in labels[stem]
    ]
    paragraphs = table(
        spark, "stem string, issue_label double, cleaned_paragraph string", rows
    )
    term_counts_df = count_terms(paragraphs, "stem", "issue_label")
    idf = np.ones(BUCKETS)

    model = fit_multiclass_classifier(with_features(term_counts_df, idf), idf)

    for row in model.score(term_counts_df).collect():
        label_shares = [labels[row.stem].count(label) / 5 for label in (0.0, 1.0)]
        probabilities = [row.democrat_probability, row.republican_probability]
        assert probabilities == pytest.approx(label_shares, abs=1e-4)


@pytest.mark.parametrize("n_labels", [2, 3])
def test_wide_softmax_iterations_match_mllib(counted, idf, monkeypatch, n_labels):
    monkeypatch.setattr(wide_softmax, "_GRADIENTS_PER_TASK", 3)
    packed = pack_features(with_features(counted, idf))
    labelled_df = packed.rows.withColumn(
        "label", F.least("issue_label", F.lit(n_labels - 1.0))
    )
    # Use more partitions than labels so that some are empty.
    train_df = labelled_df.repartition(4, "label")

    weights, intercepts = wide_softmax.fit_wide_softmax(train_df, n_labels, 13, 1e-6)

    mllib_model = LogisticRegression(maxIter=13, tol=1e-6).fit(train_df)
    np.testing.assert_allclose(
        weights, mllib_model.coefficientMatrix.toArray(), atol=1e-8
    )
    np.testing.assert_allclose(
        intercepts, mllib_model.interceptVector.toArray(), atol=1e-8
    )


def test_wide_softmax_convergence_matches_mllib_on_empty_text(spark):
    empty_text_rows = [(0.0, "")] * 6 + [(1.0, "")] * 3 + [(2.0, "")]
    paragraphs = table(spark, "label double, cleaned_paragraph string", empty_text_rows)
    features_df = count_terms(paragraphs, "label").toDF("label", "features")
    train_df = pack_features(features_df, keep=["label"]).rows.coalesce(1)

    weights, intercepts = wide_softmax.fit_wide_softmax(train_df, 3, 100, 1e-3)

    assert not weights.any()
    mllib_model = LogisticRegression(tol=1e-3).fit(train_df)
    np.testing.assert_allclose(
        intercepts, mllib_model.interceptVector.toArray(), atol=1e-10
    )


def test_wide_cross_validation_folds_are_fitted_on_executors(
    spark, no_collected_gradients
):
    series_df = table(spark, "series string", [(f"s{i}",) for i in range(40)])
    first_series_per_fold = (
        series_df.groupBy(SeriesSplit().fold(5)).agg(F.min("series")).collect()
    )
    labels = {"farm": [0.0, 0.0, 1.0], "rail": [0.0, 1.0, 1.0]}
    rows = [
        (series, label, make_distinct_words(stem))
        for _, series in first_series_per_fold
        for stem in labels
        for label in labels[stem]
    ]
    paragraphs = table(
        spark, "series string, issue_label double, cleaned_paragraph string", rows
    )

    folds = cross_validate(count_terms(paragraphs, "series", "issue_label"))

    two_thirds = pytest.approx(2 / 3)
    assert sorted(folds.collect()) == [
        (n, 24, 6, 1, two_thirds, two_thirds) for n in range(5)
    ]
