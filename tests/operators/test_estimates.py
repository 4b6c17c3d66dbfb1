"""Test sketches and bootstrap estimates against exact counts and brute-force resampling."""

from collections import Counter

import numpy as np
import pytest

from broadsheet.operators import curves, vocabulary
from broadsheet.operators.bootstrap import accuracy_interval
from tests.support import table


def _generate_labels_and_margins(shape):
    """Generate label and margin distributions that are hard to approximate by binning."""
    rng = np.random.default_rng(1)
    is_positive = rng.random(40_000) < (0.001 if shape == "rare positives" else 0.4)
    margins = rng.normal(3.0 * is_positive, 1.0)
    if shape == "ties":
        margins = np.where(
            rng.random(len(margins)) < 0.4, 2.0, np.minimum(margins, 2.5)
        )
    if shape == "extremes":
        margins[:4] = [1e300, -1e300, 1e-300, 0.0]
    return zip(2.0 * is_positive, np.zeros(len(margins)), margins)


@pytest.mark.parametrize("shape", ["rare positives", "ties", "extremes"])
def test_estimated_auc_is_close_to_exact_auc(spark, shape):
    schema = "issue_label double, prediction double, margin double"
    df = table(
        spark,
        schema,
        [*_generate_labels_and_margins(shape), (None, 0.0, 1.0), (1.0, 0.0, None)],
    ).checkpoint()
    exact = curves.curve_areas(df).first()
    estimate = curves.estimate_curve_areas(df).first()
    assert list(estimate) == pytest.approx(list(exact), abs=0.003)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return paragraphs of Zipf-distributed words for two labels, and exact word counts.

    A third label has only an empty paragraph.
    """
    rng = np.random.default_rng(2)
    tokens_by_label = {
        label: [f"w{n}" for n in rng.zipf(1.1, 100_000)] for label in (0.0, 1.0)
    }
    rows = [
        (label, " ".join(tokens[start : start + 100]) + ", ")
        for label, tokens in tokens_by_label.items()
        for start in range(0, len(tokens), 100)
    ]
    paragraphs_df = table(
        spark, "issue_label double, cleaned_paragraph string", [*rows, (3.0, "")]
    )
    return paragraphs_df, {
        label: Counter(tokens) for label, tokens in tokens_by_label.items()
    }


def test_vocabulary_size_is_within_three_percent(corpus):
    paragraphs_df, counts = corpus
    rows = vocabulary.estimate_vocabulary_size(paragraphs_df).collect()
    estimates = {row.subset: row[1:] for row in rows}
    assert estimates == {
        "democratic": (100_000, pytest.approx(len(counts[0.0]), rel=0.03)),
        "republican": (100_000, pytest.approx(len(counts[1.0]), rel=0.03)),
        "other": (0, 0),
        "all": (200_000, pytest.approx(len(counts[0.0] + counts[1.0]), rel=0.03)),
    }


def test_frequent_word_estimates_include_all_frequent_and_no_rare_words(corpus):
    paragraphs_df, counts = corpus
    rows = vocabulary.estimate_frequent_words(paragraphs_df).collect()
    assert {row.issue_label for row in rows} == set(counts)
    for label, exact in counts.items():
        estimates = {row.word: row.estimate for row in rows if row.issue_label == label}
        assert {word for word, n in exact.items() if n >= 200} <= set(estimates)
        assert all(
            exact[word] >= 100 and abs(exact[word] - n) < 50
            for word, n in estimates.items()
        )


@pytest.mark.parametrize("n_series", [1, 4, 60, 3000, 20_000])
def test_accuracy_interval_matches_brute_force_bootstrap(spark, n_series):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 12, n_series)
    sizes[0] = sizes.sum() // 20 + 1
    n_correct = rng.binomial(sizes, rng.beta(3, 1, n_series))
    rows = [
        (f"s{series}", 1.0, float(i < n_correct[series]))
        for series in range(n_series)
        for i in range(sizes[series])
    ]
    ignored_rows = [(None, 1.0, 0.0), ("s0", 2.0, 0.0), ("other", 0.0, None)]
    schema = "series string, issue_label double, prediction double"
    predictions_df = table(spark, schema, rows + ignored_rows)

    result = accuracy_interval(predictions_df).first()

    resamples = (rng.integers(n_series, size=n_series) for _ in range(5000))
    accuracies = [
        n_correct[indices].sum() / sizes[indices].sum() for indices in resamples
    ]
    lower_min, lower_max, upper_min, upper_max = np.percentile(
        accuracies, [1, 4.5, 95.5, 99], method="nearest"
    )
    assert (result.n_series, result.accuracy) == (
        n_series,
        n_correct.sum() / sizes.sum(),
    )
    assert lower_min <= result.lower_bound <= lower_max
    assert upper_min <= result.upper_bound <= upper_max
    assert accuracy_interval(predictions_df.repartition(3)).first() == result
