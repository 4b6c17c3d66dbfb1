"""Test physical plan properties that determine performance at scale."""

import re
from dataclasses import replace

import pytest

from broadsheet.operators.curves import curve_points
from broadsheet.operators.features import document_frequencies, idf_weights
from broadsheet.operators.votes import confident
from broadsheet.plans.dataset import DatasetPaths, build_dataset
from broadsheet.plans.training import score_master
from broadsheet.queries import archive, cleaning, leanings, vocabulary, votes
from broadsheet.queries.tables import InputTables
from broadsheet.sources.model_table import load_model
from tests.support import assert_same_rows, physical_plan, get_sample_dir, settings


@pytest.fixture
def folder(spark):
    """Yield the sample data directory, using small input splits to simulate a large archive."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield get_sample_dir("sf0.01")


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_year_filter_is_pushed_down_to_parquet_scan(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(archive.labelled_issues(spark, folder))
    assert "GreaterThanOrEqual(issue_date,1869-01-01)" in plan
    assert "LessThanOrEqual(issue_date,1869-12-31)" in plan


def test_scoring_raw_text_runs_expensive_steps_once_without_shuffle(spark, folder):
    tables = InputTables(spark, folder)
    scored_df = load_model(spark, tables.path("saved_model")).score(tables.paragraphs())
    plan = physical_plan(confident(scored_df))
    assert plan.count(r"\p{L}") == 1
    assert plan.count(r"\w+, 0") == 1
    assert count_shuffles(plan) == 0


def test_document_frequencies_use_one_pass_and_one_shuffle(spark, folder):
    plan = physical_plan(document_frequencies(InputTables(spark, folder).term_counts()))
    assert (plan.count(r"\p{L}"), plan.count("UDF("), count_shuffles(plan)) == (1, 1, 1)


def test_dropping_blank_paragraphs_does_not_repeat_cleaning(spark, folder):
    assert (
        physical_plan(cleaning.clean_paragraphs_strict(spark, folder)).count(r"\p{L}")
        == 1
    )


def test_rollups_prune_text_column(spark, folder):
    for query in (leanings.series_leaning, votes.issue_majority_vote, votes.vote_runs):
        assert "cleaned_paragraph" not in physical_plan(query(spark, folder))


def test_exemplars_use_single_aggregation(spark, folder):
    plan = physical_plan(leanings.series_exemplar(spark, folder))
    assert count_shuffles(plan) == 1 and "Window" not in plan and "Join" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, folder):
    assert "TakeOrderedAndProject" in physical_plan(votes.top_paragraphs(spark, folder))
    per_series_plan = physical_plan(vocabulary.explain_series_scores(spark, folder))
    assert re.search(r"WindowGroupLimit .*Partial", per_series_plan)


def test_score_master_reuses_stored_feature_vectors(spark, odd_folder, tmp_path):
    tables = InputTables(spark, odd_folder)
    dataset_paths = DatasetPaths.under(str(tmp_path))
    master_df = build_dataset(spark, tables.archive(), dataset_paths, tables.cleaning())
    idf = idf_weights(spark.read.parquet(dataset_paths.frequencies))
    model = replace(load_model(spark, tables.path("saved_model")), idf=idf)
    scored_df = score_master(master_df, model)
    assert not re.search("regexp|words", physical_plan(scored_df))
    assert_same_rows(
        scored_df, model.score(master_df).select(scored_df.columns).collect()
    )


def test_curve_points_are_computed_once(spark, folder):
    plan = physical_plan(curve_points(InputTables(spark, folder).predictions()))
    assert "Window" not in plan and "FileScan" not in plan


def test_ranked_rows_are_not_reshuffled_after_sort(spark, folder):
    plan = physical_plan(leanings.rank_in_series(spark, folder))
    post_sort_plan = plan[: plan.index("Scan ExistingRDD")]
    assert count_shuffles(post_sort_plan) == 0 and "Window" not in post_sort_plan
