"""Queries on the distribution of scores (predicted democratic probabilities)."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import distributions
from broadsheet.plans.reports import write_distribution
from broadsheet.queries.tables import InputTables
from broadsheet.queries.votes import find_mistakes, top_paragraphs
from broadsheet.scratch import checkpoint, scratch_path


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all scores, with 20 equal-width bins over the observed range."""
    return distributions.histogram(InputTables(spark, data_dir).predictions())


def probability_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of all scores at 200 points."""
    return distributions.density(InputTables(spark, data_dir).predictions())


def probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paragraphs scored as confidently democratic, confidently republican or neither."""
    return distributions.probability_bands(InputTables(spark, data_dir).predictions())


def series_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per series, with 20 equal-width bins over that series' range."""
    return distributions.histogram(
        InputTables(spark, data_dir).predictions(), ["series"]
    )


def series_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each series' scores at 200 points."""
    return distributions.density(InputTables(spark, data_dir).predictions(), ["series"])


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and spread of each series' scores."""
    return distributions.estimate_quantiles(
        InputTables(spark, data_dir).predictions(), ["series"]
    )


def top_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score histogram of the ten most partisan paragraphs. Also writes the density."""
    scores = checkpoint(top_paragraphs(spark, data_dir).select(distributions.SCORE))
    return write_distribution(scores, scratch_path(spark, "top"))


def mistakes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score histogram of high-confidence misclassifications. Also writes the density."""
    scores = checkpoint(find_mistakes(spark, data_dir).select(distributions.SCORE))
    return write_distribution(scores, scratch_path(spark, "mistakes"))
