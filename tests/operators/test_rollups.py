"""Test votes, misclassifications and leanings on twelve hand-checked paragraphs."""

from datetime import date

from broadsheet import schemas
from broadsheet.operators import leanings, votes
from tests.support import assert_same_rows, table


def names(df):
    return [f"{row.issue}/{row.para_pos}" for row in df.collect()]


def test_confident_paragraphs_are_ordered_by_probability_then_key(twelve):
    expected = ["a1/0", "b2/0", "a1/1", "b1/0", "c1/0", "c1/1", "a2/0", "b1/1"]
    assert names(votes.rank_confident(twelve).orderBy("place")) == expected
    assert names(votes.top_paragraphs(twelve)) == expected
    assert names(votes.top_paragraphs(twelve, k=3, min_confidence=0.9)) == expected[:2]


def test_find_mistakes_uses_catalog_label_instead_of_stored_label(spark, twelve):
    labels_df = table(
        spark, schemas.LABELS, [("sA", "", 1.0), ("sB", "", 1.0), ("sC", "", 2.0)]
    )
    misclassified = names(votes.find_mistakes(twelve, labels_df))
    assert sorted(misclassified) == ["a1/0", "a1/1", "b1/1", "c1/0", "c1/1"]


def test_issue_votes_resolve_ties_to_zero_and_exclude_low_confidence(twelve):
    votes_df = votes.issue_votes(twelve)
    expected = [
        ("a1", 2, 0, 1),
        ("a2", 0, 1, 0),
        ("b1", 1, 1, 0),
        ("b2", 0, 1, 0),
        ("c1", 1, 1, 0),
    ]
    assert_same_rows(votes_df, expected)
    assert_same_rows(votes.vote_totals(votes_df), [(1, 1, 2, 0), (0, 4, 2, 4)])


def test_mean_of_one_half_yields_republican_leaning_and_exemplar(twelve):
    columns = ["series", "mean_democrat_probability", "leaning", "issue", "para_pos"]
    assert_same_rows(
        leanings.series_exemplars(twelve).select(columns),
        [
            ("sA", 0.671875, "democratic", "a1", 0),
            ("sB", 0.328125, "republican", "b2", 0),
            ("sC", 0.5, "republican", "c1", 1),
            ("sD", 0.6875, "democratic", "d1", 0),
        ],
    )


def test_tied_days_and_date_gaps_do_not_break_streak(spark):
    predictions_by_month = {
        1: [0.0],
        2: [0.0, 1.0],
        5: [0.0],
        6: [1.0, 1.0, 0.0],
        7: [0.0],
    }
    rows = [
        {
            "series": "s",
            "issue_date": date(1869, month, 1),
            "prediction": vote,
            "max_prob": 0.7,
        }
        for month, predictions in predictions_by_month.items()
        for vote in predictions
    ]
    assert_same_rows(
        votes.find_vote_streaks(table(spark, schemas.PREDICTIONS, rows)),
        [
            ("s", 1, 0.0, date(1869, 1, 1), date(1869, 5, 1), 2),
            ("s", 2, 1.0, date(1869, 6, 1), date(1869, 6, 1), 1),
            ("s", 3, 0.0, date(1869, 7, 1), date(1869, 7, 1), 1),
        ],
    )
