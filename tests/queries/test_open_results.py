"""Test built-in queries whose results cannot be fully reproduced in SQL.

Compare the reproducible columns with reference SQL and check invariants on the rest.
"""

from collections import defaultdict
from statistics import fmean

import pytest

from broadsheet.queries import modelling, sql, votes
from broadsheet.schemas import PARAGRAPH_KEY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_dir,
    run_sql_query,
)


def test_written_votes_have_contiguous_row_index(spark, odd_folder):
    written_df = votes.issue_votes(spark, odd_folder)
    votes_df = written_df.drop("winner_label", "row_index")
    assert_matches_sql(
        votes_df, sql.render_statement("issue_majority_vote"), odd_folder
    )
    assert sorted(row.row_index for row in written_df.collect()) == list(
        range(written_df.count())
    )


def test_trained_classifier_scores_every_master_row(spark, odd_folder):
    scored_df = modelling.train_classifier(spark, odd_folder)
    columns = [*PARAGRAPH_KEY, "issue_label", "side"]
    master_rows = [
        [row[name] for name in columns]
        for row in run_sql_query(odd_folder, "master_rows")
    ]
    assert_same_rows(scored_df.select(columns), master_rows)
    for row in scored_df.collect():
        probabilities = [row.democrat_probability, row.republican_probability]
        assert sum(probabilities) == pytest.approx(1)
        assert row.max_prob == max(probabilities) == probabilities[int(row.prediction)]


def test_trained_model_is_saved_with_master_table_idf(spark, odd_folder):
    model_df = modelling.trained_model(spark, odd_folder)
    expected = [
        (row["bucket"], row["idf"]) for row in run_sql_query(odd_folder, "bucket_idf")
    ]
    train_buckets = {
        row["bucket"] for row in run_sql_query(odd_folder, "stored_train_features")
    }
    idf_df = model_df.where("bucket >= 0").select("bucket", "idf")
    assert_same_rows(idf_df, [row for row in expected if row[0] in train_buckets])


def test_new_issue_scores_correlate_with_catalog_labels(spark):
    data_dir = get_sample_dir("sf0.01")
    labels = {
        row["series"]: row["issue_label"]
        for row in run_sql_query(data_dir, "resolve_catalog")
    }
    scored_df = modelling.score_new_issues(spark, data_dir)
    paragraphs_df = scored_df.drop("democrat_probability", "prediction")
    assert_matches_sql(
        paragraphs_df, sql.render_statement("delivered_paragraphs"), data_dir
    )
    scores_by_label = defaultdict(list)
    for row in scored_df.collect():
        scores_by_label[labels.get(row.series)].append(row.democrat_probability)
        assert row.prediction == (row.democrat_probability < 0.5)
    assert fmean(scores_by_label[0.0]) > fmean(scores_by_label[1.0]) + 0.2


def test_top_weighted_words_are_more_frequent_in_their_party(spark):
    data_dir = get_sample_dir("sf0.01")
    log_ratios = {
        row["word"]: row["log_ratio"] for row in run_sql_query(data_dir, "party_terms")
    }
    top_words = modelling.model_top_words(spark, data_dir).collect()
    assert len({(row.party, row.place) for row in top_words}) == len(top_words) == 50
    assert (
        fmean(
            (log_ratios[row.word] > 0) == (row.party == "democratic")
            for row in top_words
        )
        > 0.9
    )


def test_four_label_classifier_returns_exactly_the_test_split_series(spark, odd_folder):
    split_rows = run_sql_query(odd_folder, "split_by_series")
    expected = [
        (row["series"], row["n_paragraphs"])
        for row in split_rows
        if row["side"] == "test"
    ]
    series_df = modelling.four_label_classifier(spark, odd_folder)
    assert_same_rows(series_df.select("series", "n_paragraphs"), expected)


@pytest.mark.parametrize(
    "query",
    [modelling.model_top_words, modelling.cluster_series, modelling.party_topics],
)
def test_model_queries_return_no_rows_for_empty_archive(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
