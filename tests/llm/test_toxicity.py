"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from broadsheet.llm import queries
from broadsheet.llm.boosting import BoostedTrees, Isotonic
from broadsheet.llm.toxicity import fit_toxicity, score_toxicity
from broadsheet.llm.toxicity_features import FEATURES, extract_features
from tests.llm import corpus
from tests.support import get_sample_dir, table


def features(*texts, stems=()):
    return [
        dict(zip(FEATURES, row))
        for row in extract_features(pa.array(texts, "string"), stems)
    ]


def text(rng, suffixes=()):
    """Return shuffled neutral words mixed with one form of a synthetic insult per suffix."""
    words = corpus.random_words(rng, rng.randint(20, 90)) + [
        f"grumbl{suffix}" for suffix in suffixes
    ]
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (n, text(rng, rng.sample("aeiou", 3) if n % 8 == 0 else ())) for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 9),
    ]
    return fit_toxicity(
        corpus.documents(spark, docs + docs[:9]), make_labels_df(spark, labels)
    )


def test_trees_learn_an_interaction_and_ignore_noise():
    rng = np.random.default_rng(0)
    train, test = rng.random((2, 4000, 5))

    def true_probabilities(rows):
        return np.where((rows[:, 1] > 0.6) & (rows[:, 3] < 0.5), 0.9, 0.05)

    trees = BoostedTrees.fit(
        train, rng.binomial(1, true_probabilities(train)), n_trees=30, depth=3
    )
    assert (
        np.abs(1 / (1 + np.exp(-trees.margins(test))) - true_probabilities(test)).mean()
        < 0.02
    )


def test_isotonic_calibration_pools_ties_and_violators():
    calibrator = Isotonic.fit(
        np.array([1.0, 2, 3, 3, 4, 6]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibrator.predict(np.array([-9.0, 2, 4, 5, 9])).tolist() == [
        0,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_extracts_features_from_a_sentence():
    (actual,) = features("You are an IDIOT!! a b c d e st00pid l0ser, “morons”")
    counts = {
        name: round(value * 12)
        for name, value in actual.items()
        if name.endswith("density")
    }
    assert actual["abusive_words"] == actual["most_abusive_in_passage"] == 3
    assert {name: count for name, count in counts.items() if count} == {
        "abusive_density": 3,
        "insult_density": 3,
        "second_person_density": 1,
        "aimed_at_reader_density": 1,
        "shouted_density": 1,
        "obfuscated_density": 2,
        "obfuscated_abusive_density": 1,
    }
    rates = [
        actual[f"{kind}_rate"] * 52
        for kind in ("capital", "punctuation", "exclamation")
    ]
    assert rates == pytest.approx([6, 3, 2])


def test_features_do_not_cross_text_boundaries():
    texts = ["it is you", "idiot", "idiot", *corpus.EDGE_CASE_TEXTS]
    assert features(*texts) == [features(single_text)[0] for single_text in texts]


def test_stem_with_trailing_space_matches_whole_words_only():
    rows = features("Grub", "grubs", "Snarls", "a.b", stems=["grub ", "snar", "a.b"])
    assert [row["learned_density"] for row in rows] == [1, 0, 1, 0]


def test_learned_stems_generalize_to_unseen_word_forms(spark, model):
    rng = random.Random(1)
    docs = [(n, text(rng, ["y", "ox", "ux"] if n % 2 else ())) for n in range(100)]
    predictions = score_toxicity(corpus.documents(spark, docs), model).collect()
    assert all(stem.startswith("grum") for stem in model.stems)
    assert all(row.predicted == row.doc_id % 2 for row in predictions)


def test_handles_edge_case_rows(spark, model):
    docs = corpus.assign_ids(corpus.EDGE_CASE_TEXTS) + [
        (None, "twice"),
        (None, "twice"),
    ]
    conflicting_columns = [
        "score",
        "features",
        "prediction",
        "probability",
        "row",
        "margin",
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), *conflicting_columns
    )
    predictions = score_toxicity(input_df, model).collect()
    assert len(predictions) == len(docs)
    assert all(
        0 <= row.score < 0.3 and row.features == row.row == "mine"
        for row in predictions
    )
    assert score_toxicity(corpus.documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("toxic", "score"), [([], 0.0), ([1, 1], 1.0), ([0, 0, 0, 1], 0.25)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, toxic, score):
    docs_df = corpus.documents(spark, corpus.assign_ids(["a", "b", None, "d"]))
    fitted = fit_toxicity(docs_df, make_labels_df(spark, enumerate(toxic)))
    assert {row.score for row in score_toxicity(docs_df, fitted).collect()} == {score}


def test_held_out_accuracy_on_sample_data_without_label_leakage(spark, tmp_path):
    true_labels = dict(
        corpus.read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1")
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{get_sample_dir('sf0.1')}/documents.parquet", tmp_path)

    rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert {row.doc_id for row in rows} == held_out_ids
    assert np.mean([row.predicted for row in rows if true_labels[row.doc_id]]) > 0.85
    assert np.mean([true_labels[row.doc_id] for row in rows if row.predicted]) > 0.9
    assert np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in rows]) < 0.02
