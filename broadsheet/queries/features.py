"""Queries on the tokens, hashed term counts and TF-IDF weights of the master paragraphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.features import (
    document_frequencies,
    idf_table,
    explode_vector,
    with_tfidf_weight,
    with_words,
)
from broadsheet.operators.splits import TEST, TRAIN, select_side
from broadsheet.queries.tables import InputTables
from broadsheet.schemas import PARAGRAPH_KEY
from broadsheet.scratch import checkpoint


def tokenize_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paragraph's tokens as a space-separated string, with the token count."""
    return with_words(InputTables(spark, data_dir).paragraphs()).select(
        *PARAGRAPH_KEY,
        F.array_join("words", " ").alias("words"),
        F.size("words").alias("n_words")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term count for each paragraph and hash bucket."""
    term_counts = InputTables(spark, data_dir).term_counts(*PARAGRAPH_KEY)
    terms = explode_vector(term_counts, "term_counts", "term_count")
    return terms.withColumn("term_count", F.col("term_count").cast("long"))


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each non-empty hash bucket."""
    return idf_table(document_frequencies(InputTables(spark, data_dir).term_counts()))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paragraph's TF-IDF vector, exploded to one row per non-empty bucket."""
    term_counts = checkpoint(InputTables(spark, data_dir).term_counts(*PARAGRAPH_KEY))
    terms = explode_vector(term_counts, "term_counts", "term_count")
    return with_tfidf_weight(terms, document_frequencies(term_counts)).drop(
        "term_count", "unseen"
    )


def heldout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set TF-IDF using train set document frequencies, to avoid data leakage."""
    term_counts = InputTables(spark, data_dir).term_counts(*PARAGRAPH_KEY, "side")
    terms = explode_vector(select_side(term_counts, TEST), "term_counts", "term_count")
    frequencies = document_frequencies(select_side(term_counts, TRAIN))
    return with_tfidf_weight(terms, frequencies).drop("side", "term_count")
