"""Stage 1: build the master table and train/test sets from raw issues and the catalog."""

from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from broadsheet import schemas
from broadsheet.files import require_disjoint_paths
from broadsheet.operators import features
from broadsheet.operators.catalog import label_catalog
from broadsheet.operators.paragraphs import CleaningConfig, clean_paragraphs
from broadsheet.operators.splits import (
    TEST,
    TRAIN,
    SeriesSplit,
    label_counts,
    select_side,
    with_side,
)
from broadsheet.scratch import materialize
from broadsheet.session import run_concurrently
from broadsheet.sources.csv import write_csv
from broadsheet.sources.inputs import RawArchive, to_stop_words_df
from broadsheet.sources.parquet import COMPRESSION, write_table


@dataclass(frozen=True)
class DatasetPaths:
    """Paths to a dataset's tables. Labels and label counts are CSV; the rest are Parquet."""

    labels: str
    master: str
    train: str
    test: str
    frequencies: str
    label_counts: str
    stop_words: str

    @classmethod
    def under(cls, base_dir: str) -> "DatasetPaths":
        """Build paths with one subdirectory per table under `base_dir`."""
        return cls(*[f"{base_dir}/{field.name}" for field in fields(cls)])


def build_dataset(
    spark: SparkSession,
    archive: RawArchive,
    output_paths: DatasetPaths,
    cleaning: CleaningConfig,
    split: SeriesSplit = SeriesSplit(),
    idf_from_train: bool = False,
) -> DataFrame:
    """Label, clean, vectorize and split the issues of `cleaning.year`. Returns the master table.

    Document frequencies are computed over the whole master table, or over the train set only if
    `idf_from_train` is set.
    """
    require_disjoint_paths(spark, archive.paths, astuple(output_paths))
    labels = write_csv(label_catalog(archive.read_catalog(spark)), output_paths.labels)
    paragraphs = with_side(
        clean_paragraphs(archive.read_issues(spark), labels, cleaning), split
    )
    # The token arrays duplicate the text, so leave them out of this intermediate table.
    term_counts_df = features.count_terms(paragraphs, *paragraphs.columns)
    term_counts_df = materialize(term_counts_df, "counted", COMPRESSION)

    idf_corpus = (
        select_side(term_counts_df, TRAIN) if idf_from_train else term_counts_df
    )
    doc_freqs = write_table(
        features.document_frequencies(idf_corpus), output_paths.frequencies
    )
    idf = features.idf_weights(doc_freqs)
    features_df = features.with_features(features.with_words(term_counts_df), idf)
    master_df = write_table(
        features_df.select(*schemas.MASTER.names), output_paths.master
    )

    write_tasks = [
        lambda: write_train_test_sets(master_df, output_paths.train, output_paths.test),
        lambda: write_csv(label_counts(master_df), output_paths.label_counts),
        lambda: write_table(
            to_stop_words_df(spark, cleaning.stop_words), output_paths.stop_words
        ),
    ]
    run_concurrently(spark, write_tasks)
    return master_df


def write_train_test_sets(
    paragraphs: DataFrame, train_path: str, test_path: str
) -> None:
    """Write the train and test sets. `paragraphs` must have a `side` column."""
    write_tasks = [
        lambda: write_table(select_side(paragraphs, TRAIN), train_path),
        lambda: write_table(select_side(paragraphs, TEST), test_path),
    ]
    run_concurrently(paragraphs.sparkSession, write_tasks)
