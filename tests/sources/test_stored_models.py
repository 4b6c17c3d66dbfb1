"""Tests for persisting models with their stop words and loading saved MLlib classifiers."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF

from broadsheet.errors import InputError
from broadsheet.operators.features import BUCKETS, with_words
from broadsheet.queries import sql
from broadsheet.sources.mllib_model import load_mllib_classifier
from broadsheet.sources.model_table import load_model, load_stop_words, save_model
from tests.support import settings, table


def vectors(spark, num_features):
    rows = [
        (0.0, "vote gold"),
        (1.0, "vote union"),
        (1.0, "union"),
        (0.0, ""),
        (1.0, "gold"),
    ]
    tokenized_df = with_words(
        table(spark, "label double, cleaned_paragraph string", rows)
    ).coalesce(1)
    return HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="features"
    ).transform(tokenized_df)


@pytest.mark.parametrize("stop_words", [frozenset(), frozenset({"which", "that"})])
def test_saves_stop_words_without_changing_weights(
    spark, odd_folder, tmp_path, stop_words
):
    model = load_model(spark, f"{odd_folder}/saved_model.parquet")
    save_model(spark, model, str(tmp_path), stop_words)
    assert load_stop_words(spark, str(tmp_path)) == stop_words
    np.testing.assert_equal(load_model(spark, str(tmp_path)).weights, model.weights)


def test_scoring_is_case_insensitive(spark, odd_folder):
    df = table(
        spark, "cleaned_paragraph string", [("vote party",), ("Vote PARTY",), ("",)]
    )
    model = load_model(spark, f"{odd_folder}/saved_model.parquet")
    lowercase, mixed_case, empty = model.score(df).collect()
    assert lowercase.margin == mixed_case.margin != empty.margin


@pytest.mark.parametrize("family", ["multinomial", "binomial"])
def test_loaded_classifier_matches_mllib_predictions(spark, tmp_path, family):
    features_df = vectors(spark, BUCKETS)
    mllib_model = LogisticRegression(family=family, maxIter=2).fit(features_df)
    mllib_model.save(f"{tmp_path}/model")
    scored_rows = (
        load_mllib_classifier(spark, f"{tmp_path}/model")
        .score_vectors(features_df)
        .collect()
    )
    for actual, expected in zip(
        scored_rows, mllib_model.transform(features_df).collect(), strict=True
    ):
        assert actual.prediction == expected.prediction
        assert actual.republican_probability == pytest.approx(
            expected.probability[1], abs=1e-12
        )


def test_rejects_incompatible_or_missing_classifier(spark, tmp_path):
    LogisticRegression(maxIter=1).fit(vectors(spark, 16)).save(f"{tmp_path}/narrow")
    with pytest.raises(InputError, match="16 features"):
        load_mllib_classifier(spark, f"{tmp_path}/narrow")
    HashingTF().save(f"{tmp_path}/other")
    for name in ("other", "missing"):
        with pytest.raises(InputError, match="no logistic regression"):
            load_mllib_classifier(spark, f"{tmp_path}/{name}")
