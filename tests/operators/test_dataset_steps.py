"""Tests for labelling, paragraph cleaning, train/test splits and features on small inputs."""

import hashlib
import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import IDF, RegexTokenizer
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.labels import DEMOCRATIC, REPUBLICAN
from broadsheet.operators import catalog, features
from broadsheet.operators.paragraphs import CleaningConfig, clean_paragraphs
from broadsheet.operators.splits import SeriesSplit, with_side
from broadsheet.queries.tables import InputTables
from tests.support import assert_same_rows, table

LABELLED_ROWS = [
    ("s1", "daily; democratic", 0.0),
    ("s2", "republican", 1.0),
    ("s3", "weekly; independent", 2.0),
    ("s4", "republican; democratic", 0.0),
    ("s5", "Democratic", 3.0),
    ("s6", "daily;democratic", 3.0),
    ("s7", "xref; republican", 1.0),
    ("s7", "", 3.0),
]
DROPPED_ROWS = [
    ("s8", "xref"),
    ("s9", "(no report.)"),
    ("s10", None),
    (None, "democratic"),
]


@pytest.fixture
def entries(spark):
    return table(spark, schemas.CATALOG, LABELLED_ROWS + DROPPED_ROWS)


def test_labels_match_exact_tags_in_priority_order(entries):
    assert_same_rows(catalog.label_catalog(entries), LABELLED_ROWS)


def test_tag_priority_is_configurable(entries):
    labels = catalog.label_catalog(entries, priority=[REPUBLICAN, DEMOCRATIC])
    relabelled_df = labels.where(F.col("series").isin("s3", "s4")).select(
        "series", "issue_label"
    )
    assert_same_rows(relabelled_df, [("s3", 3.0), ("s4", 1.0)])


def test_duplicate_catalog_keys_fan_out_paragraphs_unless_deduplicated(spark, entries):
    text = "Grant\n\nWhich party wins\n\n  "
    rows = [
        ("s7", "i", date(1869, 5, 1), text),
        ("s7", "old", None, text),
        ("S7", "i", None, text),
    ]
    issues = table(spark, schemas.ISSUES, rows)
    labels = catalog.label_catalog(entries)
    columns = ["issue", "para_pos", "issue_label", "cleaned_paragraph"]

    default_df = clean_paragraphs(issues, labels, CleaningConfig(frozenset({"which"})))
    expected_paragraphs = [(1, "which party wins, "), (2, "")]
    expected = [
        ("i", pos, label, cleaned)
        for pos, cleaned in expected_paragraphs
        for label in (1.0, 3.0)
    ]
    assert_same_rows(default_df.select(columns), expected)

    strict_config = CleaningConfig(
        frozenset({"which"}),
        year=None,
        one_label_per_series=True,
        stop_words_any_case=True,
        drop_blank=True,
    )
    expected = [(issue, 1, 1.0, "party wins, ") for issue in ("i", "old")]
    assert_same_rows(
        clean_paragraphs(issues, labels, strict_config).select(columns), expected
    )


@pytest.mark.parametrize("split", [SeriesSplit(), SeriesSplit(train_share=0.5, seed=3)])
def test_split_assignment_is_deterministic_by_seed_and_key(spark, split):
    def get_expected_side(series, label):
        digest = hashlib.md5(f"{split.seed}:{series}".encode()).digest()
        if int.from_bytes(digest[:4], "big") >= split.train_share * 2**32:
            return "test"
        return "train" if label < 2 else "unused"

    rows = [(f"é{n:03d}", float(label)) for n in range(50) for label in range(4)]
    split_df = with_side(table(spark, "series string, issue_label double", rows), split)
    assert_same_rows(split_df, [(*row, get_expected_side(*row)) for row in rows])


def test_buckets_and_idf_match_known_values(spark):
    texts = [("vote vote party, ",), ("vote senate, ",), ("vote, senate freedom, ",)]
    term_counts_df = features.count_terms(
        table(spark, "cleaned_paragraph string", texts)
    )
    assert_same_rows(
        features.idf_table(features.document_frequencies(term_counts_df)),
        [
            (49918, 3, 0.0),
            (184195, 1, math.log(2)),
            (254905, 2, math.log(4 / 3)),
            (71254, 1, math.log(2)),
        ],
    )


def test_tokens_and_tfidf_vectors_match_mllib(spark, odd_folder):
    term_counts_df = features.with_term_counts(
        features.with_words(InputTables(spark, odd_folder).paragraphs())
    )
    idf = features.idf_weights(features.document_frequencies(term_counts_df))
    mllib_idf = IDF(inputCol="term_counts", outputCol="mllib_features").fit(
        term_counts_df
    )
    np.testing.assert_allclose(idf, mllib_idf.idf.toArray(), rtol=1e-12)

    tokenizer = RegexTokenizer(
        pattern=r"\W", inputCol="cleaned_paragraph", outputCol="mllib_words"
    )
    comparison_df = tokenizer.transform(
        mllib_idf.transform(features.with_features(term_counts_df, idf))
    )
    for row in comparison_df.collect():
        assert row.words == row.mllib_words
        np.testing.assert_array_equal(row.features.indices, row.mllib_features.indices)
        np.testing.assert_allclose(
            row.features.values, row.mllib_features.values, rtol=1e-12
        )
