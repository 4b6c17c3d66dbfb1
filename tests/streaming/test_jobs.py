"""Tests that streaming jobs match batch results across micro-batches, a crash and a restart."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet import schemas
from broadsheet.operators.feeds import DELIVERIES
from broadsheet.queries import sql
from broadsheet.queries.tables import InputTables
from broadsheet.sources.fed_table import CdcTable
from broadsheet.sources.model_table import load_model
from broadsheet.streaming import issues, scores
from broadsheet.streaming.runner import (
    StreamTarget,
    read_appended_batches,
    read_parquet_stream,
)
from tests.support import assert_matches_sql, run_sql_query


@pytest.fixture
def tables(spark, odd_folder):
    return InputTables(spark, odd_folder)


@pytest.fixture
def stream(spark, tables, tmp_path):
    """Return a function that streams a table through a job and returns the output path.

    The input is split into three files so that duplicates and late rows span micro-batches.
    A crash is simulated after the second batch is written but before Spark commits it.
    """

    def run_job(table_name, schema, start_query):
        source_table = pq.read_table(tables.path(table_name))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        target = StreamTarget(f"{tmp_path}/table", f"{tmp_path}/progress")

        def ingest_parts(*parts):
            for part in parts:
                pq.write_table(source_table[part::3], landing_dir / f"{part}.parquet")
            query = start_query(
                read_parquet_stream(spark, str(landing_dir), schema, files_per_batch=1),
                target,
            )
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        assert ingest_parts(2, 1) == [0, 1]
        for commit_file in (tmp_path / "progress/commits").glob("*1*"):
            commit_file.unlink()
        assert ingest_parts(0) == [1, 2]
        return target.table

    return run_job


def test_append_paragraphs_matches_batch_result(spark, tables, stream):
    start_query = partial(
        issues.append_paragraphs, labels=tables.labels(), cleaning=tables.cleaning()
    )
    result_df = read_appended_batches(
        spark, stream("issues", schemas.ISSUES, start_query), schemas.PARAGRAPHS
    )
    assert_matches_sql(
        result_df, sql.render_statement("clean_paragraphs"), tables.data_dir
    )


def test_append_issue_scores_matches_batch_result(spark, tables, stream):
    model = load_model(spark, tables.path("saved_model"))
    start_query = partial(
        issues.append_issue_scores, model=model, cleaning=tables.cleaning()
    )
    result_df = read_appended_batches(
        spark, stream("issues", schemas.ISSUES, start_query), schemas.ISSUE_SCORES
    )
    assert_matches_sql(result_df, sql.render_statement("issue_scores"), tables.data_dir)


def test_merge_deliveries_matches_batch_result(spark, tables, stream):
    path = stream("issue_deliveries", schemas.DELIVERIES, issues.merge_deliveries)
    current_df = CdcTable(spark, path, DELIVERIES).read()
    result_df = current_df.select(
        "series", "issue", "delivery_id", "issue_date", "text"
    )
    assert_matches_sql(
        result_df, sql.render_statement("delivered_issues"), tables.data_dir
    )


def test_running_query_updates_output_per_file_and_uses_rocksdb_state(
    spark, tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    target = StreamTarget(
        f"{tmp_path}/table", f"{tmp_path}/progress", interval="1 second"
    )
    stream_df = read_parquet_stream(spark, str(landing_dir), schemas.TIMED_PREDICTIONS)
    paragraphs_per_file = sum(
        row["n_paragraphs"] for row in run_sql_query(tables.data_dir, "daily_accuracy")
    )
    conf_before = spark.conf.getAll

    query = scores.DAILY_ACCURACY.start(stream_df, target)
    try:
        for file_count in (1, 2):
            staging_file = Path(
                shutil.copy(tables.path("scored_paragraphs"), landing_dir / "_arriving")
            )
            staging_file.rename(landing_dir / f"{file_count}.parquet")
            query.processAllAvailable()
            daily_rows = scores.DAILY_ACCURACY.read(spark, target.table).collect()
            assert (
                sum(row.n_paragraphs for row in daily_rows)
                == file_count * paragraphs_per_file
            )
    finally:
        query.stop()

    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before
