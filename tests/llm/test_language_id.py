"""Tests for language identification, covering Kneser-Ney smoothing and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.llm import queries
from broadsheet.llm.kneser_ney import CharacterModel, extract_ngrams
from broadsheet.llm.language_id import fit_language_models, identify_languages
from tests.llm import corpus
from tests.support import get_sample_dir, table

# Synthetic languages, each mapped to the syllables used to generate its words.
SYLLABLES = {
    "ka": "ka ri mo ta ne su".split(),
    "sch": "sch ung ber ein ta ü".split(),
    "до": "до ми ра ско".split(),
    "unknown": "ak ir om hcs gnu reb".split(),
}


def random_sentence(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def labelled(spark, rows):
    return table(spark, "text string, lang string", rows)


def estimate(text, order):
    unique_ngrams, codes, _ = extract_ngrams(pa.array([text]), order)
    return CharacterModel.estimate(unique_ngrams, np.bincount(codes))


def ngram_probabilities(model, ngrams):
    return np.exp2(
        -model.bits(np.array([[ord(char) for char in ngram] for ngram in ngrams]))
    )


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(0)
    languages = ["ka", "sch", "до"] * 300
    rows = [
        (random_sentence(rng, language, rng.randint(2, 80)), language)
        for language in languages
    ]
    rows += [(None, "ka"), ("12", "digits"), ("no label", None), *rows[:5]]
    return fit_language_models(labelled(spark, rows))


def test_ngrams_normalize_case_and_non_letters_and_respect_text_boundaries():
    unique_ngrams, codes, counts = extract_ngrams(
        pa.array(["1 Ab, É!", None, "?", "b"]), 2
    )
    ngrams = ["".join(map(chr, ngram)) for ngram in unique_ngrams[codes]]
    assert (ngrams, counts.tolist()) == (
        [" a", "ab", "b ", " é", "é ", " b", "b "],
        [5, 0, 0, 2],
    )


@pytest.mark.parametrize("context", ["ab", "ra", "zb", "zz"])
def test_probabilities_of_all_characters_sum_to_one(context):
    model = estimate("abracadabra arab", 3)
    seen_chars = "abcdr "
    unseen_mass = (0x110000 - len(seen_chars)) * ngram_probabilities(
        model, [context + "z"]
    )[0]
    assert ngram_probabilities(
        model, [context + char for char in seen_chars]
    ).sum() + unseen_mass == pytest.approx(1)


def test_lower_orders_use_continuation_counts():
    p_many_contexts, p_one_context = ngram_probabilities(
        estimate("qu " * 50 + "ae be ce de", 2), ["ze", "zu"]
    )
    assert p_many_contexts > 3 * p_one_context


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    rng = random.Random(1)
    rows = [
        (random_sentence(rng, language, rng.randint(3, 200)), language)
        for language in [*SYLLABLES] * 100
    ]
    predictions = identify_languages(labelled(spark, rows), models).collect()
    known_rows = [row for row in predictions if row.lang != "unknown"]
    assert models.languages == ("ka", "sch", "до")
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in known_rows)
    assert np.mean([row.rejected for row in known_rows]) < 0.04
    assert all(row.rejected for row in predictions if row.lang == "unknown")


def test_prediction_uses_the_full_text(spark, models):
    rng = random.Random(2)
    text = f"{random_sentence(rng, 'sch', 2000)} {random_sentence(rng, 'ka', 20_000)}"
    assert (
        identify_languages(labelled(spark, [(text, None)]), models).first().lang_pred
        == "ka"
    )


def test_handles_edge_case_rows(spark, models):
    docs = corpus.assign_ids(corpus.EDGE_CASE_TEXTS) + [
        (None, "kari"),
        (None, "kari"),
        (9, "́"),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), "score", "lang_pred"
    )
    predictions = identify_languages(input_df, models).collect()
    assert len(predictions) == len(docs)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (models.languages if has_letter else ["und"])
        assert (
            0 < row.score <= 1 if has_letter else (row.score, row.rejected) == (0, True)
        )


def test_training_sample_is_bounded_and_covers_every_language(spark):
    letters = map(chr, range(0x4E00, 0x4E00 + 1000))
    rows = [(letter * 100, "many") for letter in letters] + [("rare " * 9000, "rare")]
    fitted = fit_language_models(labelled(spark, rows), sample_chars=4000)
    assert fitted.languages == ("many", "rare")
    assert 8 < len(fitted.models[0].shares[0].hashes) <= 21


def test_empty_tables(spark, models):
    assert identify_languages(labelled(spark, []), models).collect() == []
    untrained = fit_language_models(labelled(spark, []))
    predictions_df = identify_languages(labelled(spark, [("kari", None)]), untrained)
    assert predictions_df.first().lang_pred == "und"


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = dict(corpus.read_sample_rows("documents", "doc_id", "lang"))
    rows = queries.languages(spark, get_sample_dir("sf0.01")).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.97
    )
