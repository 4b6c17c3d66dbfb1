"""Queries on the political leaning of each series (publication)."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import leanings
from broadsheet.plans import reports
from broadsheet.queries.tables import InputTables
from broadsheet.schemas import PARAGRAPH_KEY
from broadsheet.scratch import scratch_path


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full series report and return each series' leaning and exemplar."""
    predictions_path = InputTables(spark, data_dir).path("scored_paragraphs")
    output_dir = scratch_path(spark, "series-report")
    return reports.series_report(spark, predictions_path, output_dir).drop(
        "n_paragraphs"
    )


def series_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series as democratic or republican by its mean paragraph score."""
    return leanings.series_leaning(InputTables(spark, data_dir).predictions())


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean probability for the party it leans towards."""
    return leanings.series_means(InputTables(spark, data_dir).predictions())


def series_exemplar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' most representative paragraph, without writing a report."""
    return leanings.series_exemplars(InputTables(spark, data_dir).predictions())


def route_by_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paragraph's series leaning, probability for that party and series mean."""
    enriched = leanings.with_series_leaning(InputTables(spark, data_dir).predictions())
    return enriched.select(*PARAGRAPH_KEY, "leaning", "side_probability", "series_mean")


def rank_in_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the paragraphs within each series by their probability for that series' party."""
    return leanings.rank_in_series(InputTables(spark, data_dir).predictions())


def monthly_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' monthly mean score, with a three-month trend."""
    return leanings.monthly_leaning(InputTables(spark, data_dir).predictions())


def territory_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate series leanings by the territory listed in the catalog."""
    directory = InputTables(spark, data_dir).directory()
    return leanings.territory_leaning(series_leaning(spark, data_dir), directory)


def leaning_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' predicted leaning with its catalog label."""
    labels = InputTables(spark, data_dir).labels()
    return leanings.compare_with_catalog(series_leaning(spark, data_dir), labels)
