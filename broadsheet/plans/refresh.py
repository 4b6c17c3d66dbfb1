"""Incremental refresh of derived tables, reprocessing only the issues that changed."""

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.files import pin_folder_settings, require_disjoint_paths
from broadsheet.operators.catalog import label_catalog
from broadsheet.operators.features import count_terms, document_frequencies, idf_table
from broadsheet.operators.feeds import CATALOG_EDITS, DELIVERIES, filter_upserts
from broadsheet.operators.leanings import series_leaning
from broadsheet.operators.paragraphs import (
    CleaningConfig,
    clean_paragraphs,
    select_year,
)
from broadsheet.operators.summaries import total
from broadsheet.operators.votes import issue_votes, with_winner
from broadsheet.scratch import checkpoint
from broadsheet.session import run_concurrently, shuffle_partitions
from broadsheet.sources.fed_table import CdcTable
from broadsheet.sources.inputs import RawArchive
from broadsheet.sources.keyed_table import KeyedTable
from broadsheet.sources.model_table import load_model
from broadsheet.sources.parquet import read_table, filter_by_keys, write_table

SCORES_FOLDER = "scores"

_ISSUE_KEY = DELIVERIES.keys


class ArchiveStore:
    """A folder of `issues`, `catalog` and `master` tables, kept in sync with both CDC feeds.

    The `cleaning` config is pinned at creation; writing with a different config is rejected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cleaning: CleaningConfig
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._cleaning = cleaning
        self.issues = CdcTable(spark, f"{folder}/issues", DELIVERIES)
        self.catalog = CdcTable(spark, f"{folder}/catalog", CATALOG_EDITS)
        self.master = KeyedTable(
            spark, f"{folder}/master", schemas.PARAGRAPHS, _ISSUE_KEY
        )

    def create(self, archive: RawArchive) -> None:
        """Run the initial load of the raw tables and their cleaned paragraphs."""
        require_disjoint_paths(self._spark, archive.paths, [self._folder])
        pin_folder_settings(self._spark, self._folder, self._cleaning.settings())
        issues = archive.read_issues(self._spark)
        catalog = archive.read_catalog(self._spark)
        paragraphs = clean_paragraphs(
            issues, _get_series_labels(catalog), self._cleaning
        )
        writes = [
            lambda: self.catalog.store(catalog),
            lambda: self.issues.store(issues),
            lambda: self.master.replace(paragraphs),
        ]
        run_concurrently(self._spark, writes)

    def update(self, deliveries: DataFrame, edits: DataFrame) -> DataFrame:
        """Merge validated change records and replace the paragraphs of every affected issue.

        Returns the affected issue keys. Text is read only from files containing those issues.
        The update is idempotent: after an interruption, retry with the same change records.
        """
        pin_folder_settings(self._spark, self._folder, self._cleaning.settings())
        merges = [
            lambda: self.issues.merge(deliveries),
            lambda: self.catalog.merge(edits),
        ]
        run_concurrently(self._spark, merges)

        relabelled_keys = self.issues.read(edits.select("series").distinct()).select(
            *_ISSUE_KEY
        )
        affected_keys = checkpoint(
            relabelled_keys.unionByName(deliveries.select(*_ISSUE_KEY)).distinct()
        )
        self.master.upsert(self._clean_again(affected_keys), stale_keys=affected_keys)
        return affected_keys

    def _clean_again(self, keys: DataFrame) -> DataFrame:
        reads = [
            lambda: _repartition_changed_issues(
                self.issues.read(keys).select(*schemas.ISSUES.names), self._cleaning
            ),
            lambda: checkpoint(_get_series_labels(self.catalog.read())),
        ]
        return clean_paragraphs(*run_concurrently(self._spark, reads), self._cleaning)


class ScoredStore:
    """An `ArchiveStore` plus the `predictions`, `votes` and `leanings` from one saved model."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaning: CleaningConfig,
        model_path: str,
    ) -> None:
        require_disjoint_paths(spark, [model_path], [folder])
        self._spark = spark
        self._folder = scores_dir = f"{folder}/{SCORES_FOLDER}"
        self._model = load_model(spark, model_path)
        self.archive = ArchiveStore(spark, folder, cleaning)
        self.predictions = KeyedTable(
            spark, f"{scores_dir}/predictions", schemas.PREDICTIONS, _ISSUE_KEY
        )
        self.votes = KeyedTable(
            spark, f"{scores_dir}/votes", schemas.DECIDED_VOTES, ("issue",)
        )
        self.leanings = KeyedTable(
            spark, f"{scores_dir}/leanings", schemas.LEANINGS, ("series",)
        )

    def create(self, archive: RawArchive) -> None:
        """Load and score the full archive."""
        self.archive.create(archive)
        self._claim_for_model()
        self.predictions.replace(self._model.score(self.archive.master.read()))
        predictions = self.predictions.read()
        writes = [
            lambda: self.votes.replace(_compute_votes_with_winner(predictions)),
            lambda: self.leanings.replace(series_leaning(predictions)),
        ]
        run_concurrently(self._spark, writes)

    def update(self, deliveries: DataFrame, edits: DataFrame) -> None:
        """Run `ArchiveStore.update`, then rescore affected issues and refresh their aggregates."""
        self._claim_for_model()
        affected_keys = self.archive.update(deliveries, edits)
        self.predictions.upsert(
            self._model.score(self.archive.master.read(affected_keys)), affected_keys
        )

        def refresh_aggregate(
            table: KeyedTable, agg_fn: Callable[[DataFrame], DataFrame]
        ) -> None:
            keys = affected_keys.select(*table.keys).distinct()
            table.upsert(agg_fn(self.predictions.read(keys)), stale_keys=keys)

        updates = [
            lambda: refresh_aggregate(self.votes, _compute_votes_with_winner),
            lambda: refresh_aggregate(self.leanings, series_leaning),
        ]
        run_concurrently(self._spark, updates)

    def _claim_for_model(self) -> None:
        parameters = self._model.idf * self._model.weights, self._model.intercepts
        pin_folder_settings(
            self._spark,
            self._folder,
            [zlib.crc32(array.tobytes()) for array in parameters],
        )


def refresh_idf(
    frequencies_path: str,
    output: str,
    old_issues: DataFrame,
    labels: DataFrame,
    deliveries: DataFrame,
    cleaning: CleaningConfig,
) -> DataFrame:
    """Incrementally apply validated deliveries to the document frequencies of `old_issues`.

    Subtracts the paragraphs of updated and deleted issues and adds those of upserted issues,
    matching a full recompute. Writes `frequencies` and `idf` to `output` and returns the latter.
    `old_issues` must be file-backed; text is read only from files containing a delivered issue.
    The existing frequencies are not modified, so an interrupted refresh is safe to retry.
    """
    spark = old_issues.sparkSession
    new_path = f"{output}/frequencies"
    require_disjoint_paths(spark, [frequencies_path], [new_path, f"{output}/idf"])
    old_frequencies = read_table(spark, frequencies_path, schemas.FREQUENCIES)
    changed_keys = deliveries.select(*_ISSUE_KEY).distinct()
    stale_issues = filter_by_keys(select_year(old_issues, cleaning.year), changed_keys)
    upserts = filter_upserts(DELIVERIES.latest(deliveries))
    deltas = _repartition_changed_issues(
        _with_sign(stale_issues, -1).unionByName(_with_sign(upserts, 1)), cleaning
    )
    term_counts = count_terms(clean_paragraphs(deltas, labels, cleaning), "sign")
    updated_frequencies = (
        old_frequencies.withColumn("old_doc_freq", F.col("doc_freq"))
        .unionByName(
            document_frequencies(term_counts, weight="sign"), allowMissingColumns=True
        )
        .groupBy("bucket")
        .agg(
            total("old_doc_freq").alias("old_doc_freq"),
            F.sum("doc_freq").alias("doc_freq"),
        )
        .where(F.greatest("old_doc_freq", "doc_freq") > 0)
    )
    frequencies = write_table(updated_frequencies, new_path)
    return write_table(idf_table(frequencies), f"{output}/idf")


def _repartition_changed_issues(
    changed_issues: DataFrame, cleaning: CleaningConfig
) -> DataFrame:
    """Filter to the configured year and repartition, as changes may be skewed to a few files."""
    year_issues = select_year(changed_issues, cleaning.year)
    return checkpoint(
        year_issues.repartition(shuffle_partitions(changed_issues.sparkSession))
    )


def _compute_votes_with_winner(predictions: DataFrame) -> DataFrame:
    return with_winner(issue_votes(predictions))


def _get_series_labels(catalog: DataFrame) -> DataFrame:
    return label_catalog(catalog).select("series", "issue_label")


def _with_sign(issues: DataFrame, sign: int) -> DataFrame:
    return issues.select(*schemas.ISSUES.names, F.lit(sign).alias("sign"))
