"""Vocabulary queries at the archive, party and publication level."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import vocabulary
from broadsheet.operators.features import document_frequencies
from broadsheet.operators.profiles import party_cosine_similarities
from broadsheet.operators.splits import TRAIN, SeriesSplit, select_side
from broadsheet.queries.tables import InputTables
from broadsheet.scratch import checkpoint
from broadsheet.sources.model_table import read_model_table


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash buckets that contain more than one distinct word."""
    buckets = vocabulary.summarize_buckets(InputTables(spark, data_dir).paragraphs())
    return buckets.where(buckets.n_words > 1)


def party_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each word's usage in Democratic publications relative to Republican ones."""
    return vocabulary.party_terms(InputTables(spark, data_dir).paragraphs())


def series_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's ten most characteristic words."""
    return vocabulary.series_keywords(InputTables(spark, data_dir).paragraphs())


def explain_series_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that contribute most to the saved model's scores per publication."""
    tables = InputTables(spark, data_dir)
    model_table = read_model_table(spark, tables.path("saved_model"))
    return vocabulary.influential_words(tables.paragraphs(), model_table)


def centroid_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's cosine similarity to each party centroid, as a model-free check."""
    term_counts = checkpoint(
        InputTables(spark, data_dir).term_counts("series", "issue_label", "side")
    )
    similarities = party_cosine_similarities(
        term_counts, select_side(term_counts, TRAIN), document_frequencies(term_counts)
    )
    split_column = SeriesSplit().series_side().alias("side")
    return similarities.select(
        "series", split_column, "democratic_cosine", "republican_cosine"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count, to check whether there are enough hash buckets."""
    return vocabulary.estimate_vocabulary_size(
        InputTables(spark, data_dir).paragraphs()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words per label, as stop word candidates."""
    return vocabulary.estimate_frequent_words(InputTables(spark, data_dir).paragraphs())
