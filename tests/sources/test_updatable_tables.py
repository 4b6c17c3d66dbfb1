"""Tests for keyed table upserts and order-independent CDC merges."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators.feeds import DELIVERIES
from broadsheet.queries.tables import InputTables
from broadsheet.sources.fed_table import CdcTable
from broadsheet.sources.keyed_table import KeyedTable, list_obsolete_paths
from broadsheet.sources.parquet import filter_by_keys
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_file_mtimes,
    physical_plan,
    settings,
    measure_shuffle_bytes,
    run_sql_query,
    table,
)

STORED_ROWS = [("a", "1"), ("a", "2"), ("b", "1"), ("c", "1"), ("c", "1"), (None, "1")]


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, schemas.CATALOG, values).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, str(tmp_path), schemas.CATALOG, ("series",))
    keyed_table.replace(rows(*STORED_ROWS))
    return keyed_table


@pytest.fixture
def in_eight_files(spark, tmp_path):
    keyed_table = KeyedTable(spark, f"{tmp_path}/table", schemas.CATALOG, ("series",))
    keys_df = spark.range(80, numPartitions=8).select(
        F.col("id").cast("string").alias("series")
    )
    keyed_table.replace(keys_df.withColumn("contents", F.lit("old")))
    return keyed_table


def test_new_table_is_empty(spark, tmp_path):
    assert (
        KeyedTable(spark, f"{tmp_path}/new", schemas.CATALOG, ("series",))
        .read()
        .count()
        == 0
    )


def test_upsert_replaces_all_rows_per_key_without_rewriting_files(
    keyed, rows, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    changes = [("a", "3"), (None, "2"), (None, "2"), ("d", None)]
    for _ in range(2):
        keyed.upsert(rows(*changes), stale_keys=rows(("a",), ("b",), ("unknown",)))
        assert_same_rows(keyed.read(), [*changes, ("c", "1"), ("c", "1")])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_read_ignores_failed_and_uncommitted_writes(keyed, rows, tmp_path):
    failing_df = keyed.read().withColumn(
        "contents", F.raise_error("executor lost").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        keyed.replace(failing_df)
    keyed.upsert(rows(("a", "half written")))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert_same_rows(keyed.read(), STORED_ROWS)

    keyed.upsert(rows(("b", "2")))
    assert_same_rows(keyed.read(), [*STORED_ROWS[:2], ("b", "2"), *STORED_ROWS[3:]])


def test_upserts_trigger_compaction_at_max_changes(keyed, rows):
    keyed = replace(keyed, max_changes=2)
    keyed.upsert(rows(("a", "3")), stale_keys=rows(("b",)))
    keyed.upsert(rows(("a", "4")))
    assert_same_rows(keyed.read(), [("a", "4"), *STORED_ROWS[3:]])
    assert {path.split("/")[-2] for path in keyed.read().inputFiles()} == {
        "0000000004-rewritten"
    }


def test_merge_is_order_independent_and_idempotent(spark, odd_folder, tmp_path):
    tables = InputTables(spark, odd_folder)
    archive = CdcTable(spark, str(tmp_path), DELIVERIES)
    archive.store(tables.issues())
    for batch_index in (2, 0, 1, 2):
        archive.merge(
            tables.deliveries().where(F.col("delivery_id") % 3 == batch_index)
        )
    expected = [
        tuple(row.values())[:4] for row in run_sql_query(odd_folder, "upsert_issues")
    ]
    assert_same_rows(archive.read().select(schemas.ISSUES.names), expected)


def test_noop_merge_writes_no_files(spark, odd_folder, tmp_path):
    deliveries_df = InputTables(spark, odd_folder).deliveries()
    archive = CdcTable(spark, str(tmp_path), DELIVERIES)
    archive.merge(deliveries_df)
    mtimes_before = get_file_mtimes(tmp_path)
    archive.merge(deliveries_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_read_by_key_scans_only_matching_files(in_eight_files, rows):
    in_eight_files.upsert(rows(("3", "new")))
    in_eight_files.upsert(rows(("70", "new")))
    matched_df = in_eight_files.read(rows(("3",), ("4",)).select("series"))
    assert_same_rows(matched_df, [("3", "new"), ("4", "old")])
    assert len(matched_df.inputFiles()) == 2


def test_filter_by_keys_skips_unmatched_files(spark, in_eight_files, rows, tmp_path):
    scan_df = spark.read.parquet(f"{in_eight_files.path}/*").select(
        "series", "contents"
    )
    matched_df = filter_by_keys(scan_df, rows(("3",)).select("series"))
    for unmatched_file in sorted(tmp_path.rglob("part-*"))[1:]:
        # Deliberately corrupt the file so that any attempt to read it fails.
        unmatched_file.write_bytes(b"PAR1")
    assert matched_df.collect() == [("3", "old")]


def test_read_without_broadcast_shuffles_only_affected_files(
    spark, in_eight_files, rows
):
    in_eight_files.upsert(rows(("3", "new")))
    with settings(spark, NO_BROADCAST):
        current_df = in_eight_files.read()
        assert (
            current_df.count() == 80
            and current_df.where("contents = 'new'").count() == 1
        )
        last_branch = physical_plan(current_df).strip().splitlines()[-1]
    assert last_branch.startswith("   +- FileScan") and "(7 paths)" in last_branch


def test_scattered_updates_do_not_shuffle_unchanged_rows(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), schemas.CATALOG, ("series",))
    keys_df = spark.range(2000, numPartitions=1).select(
        F.col("id").cast("string").alias("series")
    )
    digests = [F.sha2(F.concat("series", F.lit(f"/{n}")), 512) for n in range(8)]
    keyed_table.replace(keys_df.withColumn("contents", F.concat(*digests)))
    keyed_table.upsert(
        keys_df.where("series like '%00'").withColumn("contents", F.lit("new"))
    )
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        full_df = keyed_table.read()
        subset_df = keyed_table.read(keys_df.where("series like '10_'"))
        assert (
            max(measure_shuffle_bytes(full_df), measure_shuffle_bytes(subset_df))
            < 2000 * 1024 / 10
        )
        for df, expected in [(full_df, (2000, 19)), (subset_df, (10, 1))]:
            contents = [row.contents for row in df.collect()]
            assert (len(contents), contents.count("new")) == expected


def test_compaction_keeps_unchanged_files_and_obsoletes_the_rest(
    spark, in_eight_files, rows, tmp_path
):
    files_before = set(in_eight_files.read().inputFiles())
    for key in ("3", "4"):
        in_eight_files.upsert(rows((key, "new")), stale_keys=rows(("79",)))
        in_eight_files.compact()
    assert len(files_before & set(in_eight_files.read().inputFiles())) == 6

    obsolete_paths = list_obsolete_paths(spark, in_eight_files.path)
    shutil.copytree(
        in_eight_files.path,
        tmp_path / "trimmed",
        ignore=lambda directory, names: [
            name for name in names if f"{directory}/{name}" in obsolete_paths
        ],
    )
    vacuumed_df = replace(in_eight_files, path=f"{tmp_path}/trimmed").read()
    assert_same_rows(
        vacuumed_df, [(str(n), "new" if n in (3, 4) else "old") for n in range(79)]
    )
    assert (
        len(list((tmp_path / "trimmed").rglob("part-*")))
        == len(vacuumed_df.inputFiles()) + 1
    )
