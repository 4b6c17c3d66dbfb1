"""Ingest raw feeds, writing valid records to a typed table and quarantining the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.files import require_disjoint_paths
from broadsheet.operators import feeds
from broadsheet.operators.catalog import parse_catalog_lines
from broadsheet.session import run_concurrently
from broadsheet.sources.parquet import read_table, write_table


def take_catalog_lines(
    spark: SparkSession, lines_path: str, catalog_path: str, quarantine_path: str
) -> DataFrame:
    """Parse raw CSV lines into a catalog, quarantining malformed lines with their file and text.

    Returns the union of both tables with a `status` column.
    """
    require_disjoint_paths(spark, [lines_path], [catalog_path, quarantine_path])
    parsed_df = parse_catalog_lines(
        read_table(spark, lines_path, schemas.CATALOG_LINES)
    )
    is_valid = F.col("status") == feeds.OK
    valid_df = parsed_df.where(is_valid).select("line_id", *schemas.DIRECTORY.names)
    malformed_df = parsed_df.where(~is_valid).select(
        *schemas.CATALOG_LINES.names, "status"
    )
    return _write_accepted_and_rejected(
        valid_df, catalog_path, malformed_df, quarantine_path
    )


def take_deliveries(
    spark: SparkSession, feed_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Deduplicate deliveries, write the valid ones with parsed dates, and quarantine the rest.

    Returns the union of both tables, with `status` giving the reason for any rejection.
    """
    require_disjoint_paths(spark, [feed_path], [accepted_path, quarantine_path])
    deliveries = read_table(spark, feed_path, schemas.DELIVERIES)
    accepted_df = feeds.deduplicate_deliveries(feeds.accepted_deliveries(deliveries))
    rejected_df = feeds.deduplicate_deliveries(feeds.rejected_deliveries(deliveries))
    return _write_accepted_and_rejected(
        accepted_df, accepted_path, rejected_df, quarantine_path
    )


def _write_accepted_and_rejected(
    accepted_df: DataFrame,
    accepted_path: str,
    rejected_df: DataFrame,
    quarantine_path: str,
) -> DataFrame:
    write_tasks = [
        lambda: write_table(accepted_df, accepted_path),
        lambda: write_table(rejected_df, quarantine_path),
    ]
    stored_df, quarantined_df = run_concurrently(accepted_df.sparkSession, write_tasks)
    return stored_df.withColumn("status", F.lit(feeds.OK)).unionByName(
        quarantined_df, allowMissingColumns=True
    )
