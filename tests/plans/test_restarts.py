"""Test job restarts, failure recovery and idempotent reruns."""

import pytest

from broadsheet.errors import ConfigurationError
from broadsheet.operators.leanings import series_leaning
from broadsheet.operators.votes import issue_votes, with_winner
from broadsheet.plans import refresh
from broadsheet.plans.refresh import ArchiveStore, ScoredStore, refresh_idf
from broadsheet.plans.resumable import STAGES, score_archive
from broadsheet.queries import sql
from broadsheet.queries.tables import InputTables
from broadsheet.scratch import checkpoint
from broadsheet.sources.inputs import RawArchive
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    physical_plan,
    settings,
)


@pytest.fixture
def tables(spark, odd_folder):
    return InputTables(spark, odd_folder)


@pytest.mark.parametrize("stopped_in", STAGES)
def test_restart_reruns_only_incomplete_stages(spark, tables, tmp_path, stopped_in):
    job_args = (
        spark,
        tables.archive(),
        tables.path("saved_model"),
        str(tmp_path),
        tables.cleaning(),
    )
    score_archive(*job_args, until=stopped_in)
    (tmp_path / stopped_in / "_SUCCESS").unlink()
    # Deliberately corrupt a part file to simulate a task killed mid-write.
    next((tmp_path / stopped_in).glob("part-*")).write_bytes(b"PAR1")
    completed_stages = list(STAGES)[: list(STAGES).index(stopped_in)]
    mtimes_before = [get_file_mtimes(tmp_path / stage) for stage in completed_stages]

    assert_matches_sql(
        score_archive(*job_args), sql.render_statement("archive_votes"), tables.data_dir
    )
    assert [
        get_file_mtimes(tmp_path / stage) for stage in completed_stages
    ] == mtimes_before


def test_rerun_of_completed_job_reads_no_input_and_modifies_no_files(
    spark, tables, tmp_path, monkeypatch
):
    job_args = (
        spark,
        tables.archive(),
        tables.path("saved_model"),
        str(tmp_path),
        tables.cleaning(),
    )
    score_archive(*job_args)
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.delattr(RawArchive, "read_issues")
    monkeypatch.delattr(RawArchive, "read_catalog")
    assert_matches_sql(
        score_archive(*job_args), sql.render_statement("archive_votes"), tables.data_dir
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_restart_with_different_settings_is_rejected(spark, tables, tmp_path):
    job_args = (spark, tables.archive(), tables.path("saved_model"), str(tmp_path))
    score_archive(*job_args, tables.cleaning(), until="labels")
    with pytest.raises(ConfigurationError, match="other inputs or settings"):
        score_archive(*job_args, tables.cleaning(year=1870))


def test_store_recovers_from_interruption_between_table_writes(spark, tables, tmp_path):
    store = ArchiveStore(spark, str(tmp_path), tables.cleaning())
    store.create(tables.archive())
    store.issues.merge(tables.deliveries())
    for _ in range(2):
        store.update(tables.deliveries(), tables.edits())
        assert_matches_sql(
            store.master.read(), sql.render_statement("refresh_master"), tables.data_dir
        )


def test_update_writes_only_paragraphs_of_affected_issues(spark, tables, tmp_path):
    store = ArchiveStore(spark, str(tmp_path), tables.cleaning())
    store.create(tables.archive())
    deliveries_df = tables.deliveries().where("series = 'hot' AND issue < 'i3'")
    store.update(deliveries_df, tables.edits().limit(0))
    changes_df = spark.read.parquet(f"{tmp_path}/master/*-changes").select(
        "series", "issue"
    )
    assert (
        set(changes_df.collect())
        == set(deliveries_df.select("series", "issue").collect())
        != set()
    )


def test_refresh_idf_refuses_to_overwrite_input_frequencies(tables, tmp_path):
    inputs = (tables.issues(), tables.labels(), tables.deliveries(), tables.cleaning())
    with pytest.raises(ConfigurationError, match="overlaps"):
        refresh_idf(f"{tmp_path}/frequencies", str(tmp_path), *inputs)


def test_update_pushes_year_filter_down_to_text_scans(
    spark, tables, tmp_path, monkeypatch
):
    plans = []

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return checkpoint(df)

    store = ArchiveStore(spark, str(tmp_path), tables.cleaning())
    store.create(tables.archive())
    monkeypatch.setattr(refresh, "checkpoint", checkpoint_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        store.update(tables.deliveries(), tables.edits())
    text_read_schema = "issue_date:date,text:string"
    scans = [
        line for plan in plans for line in plan.splitlines() if text_read_schema in line
    ]
    assert scans and all(
        "GreaterThanOrEqual(issue_date,1869-01-01)" in scan for scan in scans
    )


def test_scored_store_handles_out_of_order_and_replayed_updates(
    spark, tables, tmp_path
):
    store = ScoredStore(
        spark, str(tmp_path), tables.cleaning(), tables.path("saved_model")
    )
    store.create(tables.archive())
    for parity in (1, 0, 1):
        deliveries_df = tables.deliveries().where(f"delivery_id % 2 = {parity}")
        store.update(deliveries_df, tables.edits().where(f"edit_id % 2 = {parity}"))
    scored_df = checkpoint(store.predictions.read())
    columns = [
        "series",
        "issue",
        "para_pos",
        "prediction",
        "max_prob",
        "democrat_probability",
    ]
    expected_sql = sql.render_statement("refreshed_predictions")
    assert_matches_sql(scored_df.select(columns), expected_sql, tables.data_dir)
    assert_same_rows(store.votes.read(), with_winner(issue_votes(scored_df)).collect())
    assert_same_rows(store.leanings.read(), series_leaning(scored_df).collect())
