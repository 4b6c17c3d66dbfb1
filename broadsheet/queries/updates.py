"""Queries that write a table, update it incrementally from the change feeds, and read it back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.scores import vote_counts
from broadsheet.operators.catalog import label_catalog
from broadsheet.operators.features import count_terms, document_frequencies
from broadsheet.operators.feeds import CATALOG_EDITS, DELIVERIES, FeedSpec
from broadsheet.plans import refresh
from broadsheet.plans.intake import take_deliveries
from broadsheet.queries.tables import InputTables
from broadsheet.scratch import scratch_path
from broadsheet.sources.csv import write_csv
from broadsheet.sources.fed_table import CdcTable
from broadsheet.sources.parquet import write_table


def _merge_messages(
    snapshot: DataFrame, messages: DataFrame, feed: FeedSpec
) -> DataFrame:
    spark = snapshot.sparkSession
    table = CdcTable(spark, scratch_path(spark, "merged"), feed)
    table.store(snapshot)
    table.merge(messages)
    return table.read()


def _origin(feed: FeedSpec, snapshot_label: str, feed_label: str) -> Column:
    return (
        F.when(F.col(feed.message_id).isNull(), snapshot_label)
        .otherwise(feed_label)
        .alias("origin")
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's issue date and status: accepted, or the quarantine reason."""
    feed_path = InputTables(spark, data_dir).path("issue_deliveries")
    output_dir = scratch_path(spark, "deliveries")
    validated = take_deliveries(
        spark, feed_path, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return validated.select("delivery_id", "status", "issue_date")


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, rescanned and withdrawn issues into the archive and return the result."""
    tables = InputTables(spark, data_dir)
    archive = _merge_messages(tables.issues(), tables.deliveries(), DELIVERIES)
    return archive.select(
        *schemas.ISSUES.names, _origin(DELIVERIES, "archive", "delivery")
    )


def merge_catalog_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edits into the catalog and return the updated labels."""
    tables = InputTables(spark, data_dir)
    labels = label_catalog(
        _merge_messages(tables.catalog(), tables.edits(), CATALOG_EDITS)
    )
    refreshed = labels.select(
        *schemas.LABELS.names, _origin(CATALOG_EDITS, "catalog", "edit")
    )
    return write_csv(refreshed, scratch_path(spark, "labels"))


def refresh_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds and return the master paragraphs, recleaning only the affected issues."""
    tables = InputTables(spark, data_dir)
    store = refresh.ArchiveStore(spark, scratch_path(spark, "store"), tables.cleaning())
    store.create(tables.archive())
    store.update(tables.deliveries(), tables.edits())
    return store.master.read()


def refresh_leanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare publication leanings before and after both feeds, rescoring only affected issues."""
    tables = InputTables(spark, data_dir)
    store_dir = scratch_path(spark, "store")
    model_path = tables.path("saved_model")
    store = refresh.ScoredStore(spark, store_dir, tables.cleaning(), model_path)
    store.create(tables.archive())
    # read() pins the current files, so this snapshot is unaffected by the update below.
    old_leanings = store.leanings.read().select("series", "n_paragraphs", "leaning")
    store.update(tables.deliveries(), tables.edits())
    confident_counts = store.predictions.read().groupBy("series").agg(*vote_counts())
    count_columns = ["n_paragraphs", "dem_count", "rep_count"]
    new_leanings = store.leanings.read().join(confident_counts, "series")
    new_leanings = new_leanings.select(
        "series", *count_columns, "mean_democrat_probability", "leaning"
    )
    return (
        old_leanings.toDF("series", "old_n_paragraphs", "old_leaning")
        .join(new_leanings, "series", "full")
        .fillna(0, ["old_n_paragraphs", *count_columns])
    )


def refresh_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's document frequency before and after the deliveries, and its new IDF."""
    tables = InputTables(spark, data_dir)
    cleaning = tables.cleaning()
    output_dir = scratch_path(spark, "frequencies")
    old_path = f"{output_dir}/old"
    new_path = f"{output_dir}/new"
    write_table(
        document_frequencies(count_terms(tables.paragraphs(cleaning))), old_path
    )
    return refresh.refresh_idf(
        old_path,
        new_path,
        tables.issues(),
        tables.labels(),
        tables.deliveries(),
        cleaning,
    )
