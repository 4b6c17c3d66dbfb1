"""Queries that return the archive text after each cleaning step."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions import text
from broadsheet.operators import paragraphs
from broadsheet.queries.tables import InputTables
from broadsheet.schemas import PARAGRAPH_KEY

_SPACING_STEPS = (text.strip_punctuation, text.normalize_spacing)


def _apply_cleaning_steps(
    tables: InputTables, *steps: Callable[[Column], Column]
) -> DataFrame:
    paragraph = reduce(lambda column, step: step(column), steps, F.col("paragraph"))
    raw_paragraphs = paragraphs.split_paragraphs(tables.issue_texts())
    return raw_paragraphs.select(*PARAGRAPH_KEY, paragraph.alias("paragraph"))


def split_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each issue into numbered paragraphs on blank lines."""
    return paragraphs.split_paragraphs(InputTables(spark, data_dir).issues()).drop(
        "issue_date"
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except words, commas and spaces from each paragraph."""
    return _apply_cleaning_steps(InputTables(spark, data_dir), text.strip_punctuation)


def normalize_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation, collapse repeated spaces and remove spaces around commas."""
    return _apply_cleaning_steps(InputTables(spark, data_dir), *_SPACING_STEPS)


def drop_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation and remove words of three characters or fewer from each paragraph."""
    return _apply_cleaning_steps(
        InputTables(spark, data_dir), *_SPACING_STEPS, text.drop_short_words
    )


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation and remove stop words from each paragraph."""
    tables = InputTables(spark, data_dir)
    normalized = _apply_cleaning_steps(tables, *_SPACING_STEPS)
    paragraph = F.col("paragraph")
    df, stop_words = tables.cleaning().stop_words_in(
        normalized, "paragraph", F.split(paragraph, " ")
    )
    filtered_text = text.drop_stop_words(paragraph, stop_words)
    return df.select(*PARAGRAPH_KEY, filtered_text.alias("paragraph"))


def normalize_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each paragraph and remove punctuation, short words and stop words."""
    tables = InputTables(spark, data_dir)
    normalized = paragraphs.normalize_paragraphs(
        tables.issue_texts(), tables.cleaning()
    )
    return normalized.drop("issue_date")


def filter_short_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized paragraphs with more than one token."""
    normalized = normalize_paragraphs(spark, data_dir)
    return paragraphs.drop_short_paragraphs(
        normalized, paragraphs.CleaningConfig(frozenset())
    )


def format_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully cleaned and filtered paragraphs of the whole archive, labelled or not."""
    tables = InputTables(spark, data_dir)
    return paragraphs.clean_text(tables.issue_texts(), tables.cleaning()).drop(
        "issue_date"
    )


def clean_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled, cleaned 1869 paragraphs used to build features and models."""
    return InputTables(spark, data_dir).paragraphs().select(*schemas.PARAGRAPHS.names)


def clean_paragraphs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all years with one label per series, case-insensitive stop words and no blanks."""
    tables = InputTables(spark, data_dir)
    strict_config = tables.cleaning(
        year=None, one_label_per_series=True, stop_words_any_case=True, drop_blank=True
    )
    return tables.paragraphs(strict_config).select(*schemas.PARAGRAPHS.names)
