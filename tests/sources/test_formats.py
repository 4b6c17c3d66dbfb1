"""Tests for readers and writers: lossless round trips and input validation errors."""

import csv
import sys
from datetime import date, datetime
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.errors import ConfigurationError, InputError
from broadsheet.models.linear import LinearModel
from broadsheet.operators.catalog import parse_catalog_lines
from broadsheet.operators.features import BUCKETS, with_term_counts, with_words
from broadsheet.plans.export import export_table
from broadsheet.sources import inputs
from broadsheet.sources.csv import write_csv
from broadsheet.sources.model_table import load_model, save_model
from broadsheet.sources.parquet import repartition_if_small, write_table
from broadsheet.sources.yearly_archive import YearlyArchive
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    max_partition_fraction,
    physical_plan,
    settings,
    table,
)

# Synthetic test data covering quoting, escaping and encoding edge cases.
SPECIAL_CHARACTERS = "a ,\"'\\#\t\x00\x1a\x85\ufeff\uffff𝔞"


def generate_all_strings(characters, max_length=3):
    return [
        "".join(text)
        for n in range(max_length + 1)
        for text in product(characters, repeat=n)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "\\N",
        "null",
        "0012",
        "gold, ",
        *generate_all_strings(SPECIAL_CHARACTERS + "\r\n"),
    ]
    numbers = cycle(
        [None, 0.1 + 0.2, -0.0, 5e-324, sys.float_info.max, 2e23, 7.667648073722e-53]
    )
    dates = cycle(
        [None, date(1869, 1, 1), date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    )
    rows = list(zip(texts, numbers, dates, texts))
    df = table(spark, "first string, number double, day date, last string", rows)
    actual = write_csv(df, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(map(repr, rows))


def test_compressed_export_matches_plain_csv_and_is_smaller(spark, tmp_path):
    texts = [(text,) for text in generate_all_strings(SPECIAL_CHARACTERS + "\r\n")]
    df = with_term_counts(with_words(table(spark, "cleaned_paragraph string", texts)))
    source_path = f"{tmp_path}/table"
    export_dir = tmp_path / "export"
    source_df = write_table(
        df.withColumn("none", F.lit(None).cast("string")).coalesce(1), source_path
    )
    export_table(spark, source_path, str(export_dir))
    (uncompressed,) = [
        part_file.read_bytes() for part_file in export_dir.glob("part-*")
    ]

    assert (
        export_table(spark, source_path, str(export_dir), compress=True).collect()
        == source_df.collect()
    )
    (part_file,) = export_dir.glob("part-*")
    assert pa.input_stream(part_file, compression="zstd").read() == uncompressed
    assert part_file.stat().st_size < len(uncompressed) / 4


@pytest.mark.parametrize("always_quoted", [False, True])
def test_parses_well_formed_catalog_lines(spark, always_quoted):
    def quote(field):
        needs_quotes = always_quoted or "," in field or '"' in field
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    texts = generate_all_strings(SPECIAL_CHARACTERS)
    lines = [(n, "f.csv", ",".join([quote(text)] * 5)) for n, text in enumerate(texts)]
    parsed_df = parse_catalog_lines(table(spark, schemas.CATALOG_LINES, lines))
    expected = [(n, "ok", *[text or None] * 5) for n, text in enumerate(texts)]
    assert parsed_df.drop("file_name", "raw_line").collect() == expected


def test_csv_round_trip_preserves_words_and_vectors(spark, tmp_path):
    paragraphs_df = table(
        spark, "cleaned_paragraph string", [("vote vote, party, ",), ("",)]
    )
    term_counts_df = with_term_counts(with_words(paragraphs_df))
    assert_same_rows(write_csv(term_counts_df, str(tmp_path)), term_counts_df.collect())


@pytest.mark.parametrize("write", [write_csv, write_table])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ConfigurationError, match="holds notes.txt"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reads_external_catalog_by_column_name(spark, tmp_path):
    rows = [
        ("weekly; democratic", 'The "Bugle",\nAsh', "0012"),
        ("republican ", "", "12"),
        ("", "", "7"),
    ]
    with open(tmp_path / "catalog.csv", "w", newline="") as file:
        csv.writer(file).writerows([("contents", "title", "series"), *rows])
    assert_same_rows(
        inputs.read_catalog(spark, f"{tmp_path}/catalog.csv"),
        [("0012", "weekly; democratic"), ("12", "republican "), ("7", None)],
    )


def test_rejects_catalog_without_contents_column(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("series,title\n1,Bugle\n")
    with pytest.raises(InputError, match="required column 'contents' is missing"):
        inputs.read_catalog(spark, f"{tmp_path}/catalog.csv")


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    table(spark, "series int, issue string, issue_date date", []).write.parquet(
        f"{tmp_path}/t"
    )
    error_pattern = "'series' has type int instead of string.*'text' is missing"
    with pytest.raises(InputError, match=error_pattern):
        inputs.read_issues(spark, f"{tmp_path}/t")


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("string", "1869-05-06T23:00"),
        ("timestamp_ntz", datetime(1869, 5, 6, 23)),
        ("date", date(1869, 5, 6)),
    ],
)
def test_reads_issue_date_from_custom_column(spark, tmp_path, kind, value):
    schema = f"series string, issue string, date {kind}, text string"
    table(spark, schema, [("s", "i", value, "")]).write.parquet(f"{tmp_path}/t")
    issues_df = inputs.read_issues(spark, f"{tmp_path}/t", date_column="date")
    assert issues_df.collect() == [("s", "i", date(1869, 5, 6), "")]


@pytest.mark.parametrize("rows_per_group", [100, 100_000])
def test_single_file_is_evenly_partitioned_for_any_row_group_size(
    spark, tmp_path, rows_per_group
):
    num_cores = spark.sparkContext.defaultParallelism
    pq.write_table(
        pa.table({"n": range(100_000)}), tmp_path / "t.parquet", rows_per_group
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        df = repartition_if_small(spark.read.parquet(str(tmp_path)))
        assert max_partition_fraction(df) <= 1.5 / num_cores
        assert ("Exchange" in physical_plan(df)) == (
            rows_per_group > 100 and num_cores > 1
        )


def test_reads_all_stop_words_regardless_of_list_size(spark, tmp_path):
    (tmp_path / "short.txt").write_text("which\nthat\nwhich\n")
    assert inputs.read_stop_words(spark, f"{tmp_path}/short.txt") == {"which", "that"}
    (tmp_path / "long.txt").write_text("\n".join(f"word{n}" for n in range(150_000)))
    assert inputs.read_stop_words(spark, f"{tmp_path}/long.txt").count() == 150_000


@pytest.mark.parametrize("labels", [(0.0, 1.0), (0.0, 1.0, 3.0)])
def test_model_save_load_round_trip(spark, tmp_path, labels):
    rng = np.random.default_rng(8)
    bucket_mask = np.isin(np.arange(BUCKETS), [0, 49918, BUCKETS - 1])
    weights = rng.normal(size=(len(labels), BUCKETS)) * bucket_mask
    idf = rng.random(BUCKETS) * bucket_mask
    intercepts = rng.normal(size=len(labels))
    model = LinearModel(labels, idf, weights, intercepts)
    save_model(spark, model, str(tmp_path))
    np.testing.assert_equal(vars(load_model(spark, str(tmp_path))), vars(model))


@pytest.mark.parametrize("buckets", [[5, 5], [BUCKETS], [-2], [None]])
def test_rejects_model_with_invalid_buckets(spark, tmp_path, buckets):
    schema = "bucket long, idf double, democrat_weight double, republican_weight double"
    rows = [(bucket, 1.0, 0.0, 0.0) for bucket in buckets]
    table(spark, schema, rows).write.parquet(f"{tmp_path}/m")
    with pytest.raises(InputError):
        load_model(spark, f"{tmp_path}/m")


def test_replace_year_leaves_other_partitions_untouched(spark, tmp_path):
    other_rows = [("s", "old", date(1868, 12, 31), ""), ("s", "undated", None, None)]
    archive = YearlyArchive(spark, str(tmp_path))
    archive.store(
        table(
            spark, schemas.ISSUES, [*other_rows, ("s", "first", date(1869, 1, 1), "a")]
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "issue_year=1868")

    new_rows = [
        ("s", "second", date(1869, 2, 2), "b"),
        ("s", "ignored", date(1868, 1, 1), ""),
    ]
    archive.replace_year(table(spark, schemas.ISSUES, new_rows), 1869)
    assert archive.read(1869).collect() == [(*new_rows[0], 1869)]
    assert get_file_mtimes(tmp_path / "issue_year=1868") == mtimes_before

    archive.replace_year(table(spark, schemas.ISSUES, []), 1869)
    assert_same_rows(archive.read().drop("issue_year"), other_rows)


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_write_does_not_overwrite_externally_written_table(
    spark, tmp_path, partition_by
):
    spark.range(3).selectExpr("*", "1 AS one").write.parquet(
        f"{tmp_path}/t", None, partition_by
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ConfigurationError, match="no earlier output"):
        write_table(spark.range(1), f"{tmp_path}/t")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_write_does_not_overwrite_its_source_table(spark, tmp_path):
    source_df = write_table(spark.range(3), str(tmp_path))
    with pytest.raises(ConfigurationError, match="its own input"):
        write_table(source_df.where("id > 0"), str(tmp_path))
    assert source_df.count() == 3
    assert write_table(spark.range(5), str(tmp_path)).count() == 5
