"""Readers for the input tables in a data directory and the derived tables shared by queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from broadsheet import schemas
from broadsheet.operators.catalog import label_catalog
from broadsheet.operators.features import count_terms
from broadsheet.operators.feeds import accepted_deliveries, accepted_edits
from broadsheet.operators.paragraphs import CleaningConfig, clean_paragraphs
from broadsheet.operators.splits import with_side
from broadsheet.session import run_concurrently
from broadsheet.sources.inputs import RawArchive, read_issues, read_stop_words
from broadsheet.sources.parquet import read_table


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.data_dir}/{name}.parquet"

    def archive(self) -> RawArchive:
        """Return the paths of the issues and catalog tables."""
        return RawArchive(self.path("issues"), self.path("series_catalog"))

    def issues(self) -> DataFrame:
        """Read the raw issues."""
        return read_issues(self.spark, self.path("issues"))

    def issue_texts(self) -> DataFrame:
        """Read the raw issues, repartitioning if needed so text processing uses all cores."""
        return self.archive().read_issues(self.spark)

    def catalog(self) -> DataFrame:
        """Read the catalog's keys and tags."""
        return self.archive().read_catalog(self.spark)

    def directory(self) -> DataFrame:
        """Read the catalog, including titles and locations."""
        return read_table(self.spark, self.path("series_catalog"), schemas.DIRECTORY)

    def predictions(self) -> DataFrame:
        """Read the scored paragraphs."""
        return read_table(
            self.spark, self.path("scored_paragraphs"), schemas.PREDICTIONS
        )

    def deliveries(self) -> DataFrame:
        """Read the valid messages from the issue delivery feed."""
        feed = read_table(self.spark, self.path("issue_deliveries"), schemas.DELIVERIES)
        return accepted_deliveries(feed)

    def edits(self) -> DataFrame:
        """Read the valid messages from the catalog edit feed."""
        feed = read_table(self.spark, self.path("catalog_edits"), schemas.CATALOG_EDITS)
        return accepted_edits(feed)

    def cleaning(self, **overrides: int | bool | None) -> CleaningConfig:
        """Build a `CleaningConfig` from this directory's stop words and any `overrides`."""
        return CleaningConfig(
            read_stop_words(self.spark, self.path("stop_words")), **overrides
        )

    def labels(self) -> DataFrame:
        """Return the labelled catalog entries."""
        return label_catalog(self.catalog())

    def paragraphs(self, cleaning: CleaningConfig | None = None) -> DataFrame:
        """Return the labelled, cleaned paragraphs, with their split assignment in `side`."""
        loaders = [self.issue_texts, self.labels, lambda: cleaning or self.cleaning()]
        issues, labels, config = run_concurrently(self.spark, loaders)
        return with_side(clean_paragraphs(issues, labels.drop("metadata"), config))

    def term_counts(self, *keep_columns: str) -> DataFrame:
        """Return each paragraph's hashed term counts along with `keep_columns`."""
        return count_terms(self.paragraphs(), *keep_columns)
