"""Queries on the catalog and the labels derived from it."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import audits, catalog
from broadsheet.plans.intake import take_catalog_lines
from broadsheet.queries.tables import InputTables
from broadsheet.scratch import scratch_path
from broadsheet.sources.csv import write_csv


def drop_null_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop catalog entries with a null series key."""
    return catalog.drop_keyless(InputTables(spark, data_dir).catalog())


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop placeholder entries from the catalog."""
    return catalog.drop_placeholders(InputTables(spark, data_dir).catalog())


def assign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a label from each catalog entry's tags, before any filtering."""
    return catalog.assign_labels(InputTables(spark, data_dir).catalog())


def label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the party label of each valid catalog entry as CSV and read it back."""
    return write_csv(
        InputTables(spark, data_dir).labels(), scratch_path(spark, "labels")
    )


def resolve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series to a single label and flag conflicting entries."""
    return catalog.resolve_labels(InputTables(spark, data_dir).labels())


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the series dropped for lack of a label and the catalog entries with no issues."""
    tables = InputTables(spark, data_dir)
    return audits.catalog_coverage(tables.issues(), tables.catalog())


def parse_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw catalog lines and report whether each was stored or quarantined."""
    lines_path = InputTables(spark, data_dir).path("catalog_lines")
    output_dir = scratch_path(spark, "supplement")
    results = take_catalog_lines(
        spark, lines_path, f"{output_dir}/catalog", f"{output_dir}/quarantine"
    )
    return results.select("line_id", "status", "series", "contents")
