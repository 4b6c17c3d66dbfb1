"""Readers for the three raw inputs: the issue archive, the catalog and the stop word list."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.errors import InputError
from broadsheet.functions.dates import parse_iso_date
from broadsheet.sources.csv import read_text_columns
from broadsheet.sources.parquet import read_table, require_columns, repartition_if_small

# Stop word lists up to this size are inlined in the query plan. Larger lists are joined.
MAX_INLINE_STOP_WORDS = 10_000


@dataclass(frozen=True)
class RawArchive:
    """Paths to the raw issues and the catalog that labels them."""

    issues: str
    catalog: str
    date_column: str | None = None

    @property
    def paths(self) -> list[str]:
        """Both input paths, which jobs must treat as read-only."""
        return [self.issues, self.catalog]

    def read_issues(self, spark: SparkSession) -> DataFrame:
        """Read the issues, repartitioning if needed so text processing uses all cores."""
        return repartition_if_small(read_issues(spark, self.issues, self.date_column))

    def read_catalog(self, spark: SparkSession) -> DataFrame:
        """Read the catalog's keys and tags."""
        return read_catalog(spark, self.catalog)


def read_issues(
    spark: SparkSession, path: str, date_column: str | None = None
) -> DataFrame:
    """Read the archive from Parquet.

    If the archive has no `issue_date` column of type DATE, pass the column to derive it from as
    `date_column`. That column may hold dates, timestamps or ISO-formatted strings.
    """
    if date_column is None:
        return read_table(spark, path, schemas.ISSUES)
    issues = spark.read.parquet(path)
    date_type = dict(issues.dtypes).get(date_column)
    if date_type is None:
        raise InputError(f"{path}: required column '{date_column}' is missing")
    raw_date = F.col(date_column)
    issues = issues.withColumn(
        "issue_date",
        parse_iso_date(raw_date) if date_type == "string" else raw_date.cast("date"),
    )
    require_columns(issues.schema, schemas.ISSUES, path)
    return issues.select(*schemas.ISSUES.names)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from CSV with a header, or from Parquet if the path ends in `.parquet`."""
    reader = read_table if _is_parquet(path) else read_text_columns
    return reader(spark, path, schemas.CATALOG)


def read_stop_words(spark: SparkSession, path: str) -> frozenset[str] | DataFrame:
    """Read stop words from a text file (one per line) or a `.parquet` table's `word` column."""
    if _is_parquet(path):
        return as_stop_list(read_table(spark, path, schemas.STOP_WORDS))
    return as_stop_list(spark.read.text(path).toDF("word"))


def as_stop_list(words: DataFrame) -> frozenset[str] | DataFrame:
    """Deduplicate stop words for `CleaningConfig`, collecting them into a set if small enough."""
    distinct_words = words.dropna().distinct()
    rows = distinct_words.take(MAX_INLINE_STOP_WORDS + 1)
    return (
        distinct_words
        if len(rows) > MAX_INLINE_STOP_WORDS
        else frozenset(row.word for row in rows)
    )


def to_stop_words_df(
    spark: SparkSession, stop_words: frozenset[str] | DataFrame
) -> DataFrame:
    """Return the stop words as a DataFrame with a `word` column."""
    if isinstance(stop_words, DataFrame):
        return stop_words
    arrow_table = pa.table({"word": pa.array(sorted(stop_words), pa.string())})
    return spark.createDataFrame(arrow_table).coalesce(1)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
