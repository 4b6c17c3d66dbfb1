"""Queries on the master table and its train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.vectors import vector_sum
from broadsheet.operators import audits, splits
from broadsheet.operators.features import explode_vector
from broadsheet.plans.dataset import DatasetPaths, build_dataset, write_train_test_sets
from broadsheet.queries.tables import InputTables
from broadsheet.scratch import checkpoint, scratch_path
from broadsheet.sources.parquet import read_table


def describe_master(master: DataFrame) -> DataFrame:
    """Flatten a master table, replacing `words` with its length and `features` with its sum."""
    return master.select(
        *schemas.PARAGRAPHS.names,
        "side",
        F.size("words").alias("n_words"),
        vector_sum(F.col("features")).alias("weight_sum"),
    )


def stored_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, read back the train set and explode its feature vectors."""
    tables = InputTables(spark, data_dir)
    output_paths = DatasetPaths.under(scratch_path(spark, "dataset"))
    build_dataset(spark, tables.archive(), output_paths, tables.cleaning())
    train = read_table(spark, output_paths.train, schemas.MASTER)
    return explode_vector(
        train.select(*schemas.PARAGRAPH_KEY, "features"), "features", "weight"
    )


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct series in the master table."""
    return InputTables(spark, data_dir).paragraphs().select("series").distinct()


def split_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets, and return each series' split and paragraph counts."""
    paragraphs = checkpoint(InputTables(spark, data_dir).paragraphs())
    output_paths = DatasetPaths.under(scratch_path(spark, "split"))
    write_train_test_sets(paragraphs, output_paths.train, output_paths.test)
    return splits.summarize_split(paragraphs)


def train_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train set: the party-labelled paragraphs of series in the train split."""
    paragraphs = InputTables(spark, data_dir).paragraphs()
    return splits.select_side(paragraphs, splits.TRAIN).select(
        *schemas.PARAGRAPHS.names
    )


def heldout_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set: all paragraphs of series in the test split."""
    paragraphs = InputTables(spark, data_dir).paragraphs()
    return splits.select_side(paragraphs, splits.TEST).select(*schemas.PARAGRAPHS.names)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the train and test sets."""
    return splits.label_counts(InputTables(spark, data_dir).paragraphs())


def dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each pipeline step, from the archive to the train and test sets."""
    tables = InputTables(spark, data_dir)
    return audits.dataset_funnel(
        tables.issue_texts(), tables.labels(), tables.cleaning()
    )
