"""Persist a model as a single Parquet table, keeping classifier and IDF weights in sync.

Each row has a `bucket`, its `idf` and one coefficient per label. Bucket -1 holds the intercepts,
and buckets that can't affect a score are omitted. The stop words used in training may be stored
as additional rows in which only `stop_word` is set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from broadsheet import schemas
from broadsheet.errors import ConfigurationError, InputError
from broadsheet.labels import DEMOCRATIC, INDEPENDENT, OTHER, PARTIES, REPUBLICAN
from broadsheet.models.linear import LinearModel
from broadsheet.operators.features import BUCKETS
from broadsheet.sources.inputs import as_stop_list, to_stop_words_df
from broadsheet.sources.parquet import require_columns, write_table

INTERCEPT_BUCKET = -1
STOP_WORD_COLUMN = "stop_word"
WEIGHT_COLUMNS = {
    DEMOCRATIC: "democrat_weight",
    REPUBLICAN: "republican_weight",
    INDEPENDENT: "independent_weight",
    OTHER: "other_weight",
}


def save_model(
    spark: SparkSession,
    model: LinearModel,
    path: str,
    stop_words: frozenset[str] | DataFrame | None = None,
) -> DataFrame:
    """Overwrite the model at `path` and return a DataFrame that reads the saved table."""
    buckets = np.flatnonzero(model.weights.any(axis=0))
    columns = {
        "bucket": np.append(INTERCEPT_BUCKET, buckets),
        "idf": np.append(1.0, model.idf[buckets]),
    }
    for label, weights, intercept in zip(model.labels, model.weights, model.intercepts):
        columns[WEIGHT_COLUMNS[label]] = np.append(intercept, weights[buckets])
    model_df = spark.createDataFrame(pa.table(columns))
    if stop_words is not None:
        stop_words_df = to_stop_words_df(spark, stop_words).toDF(STOP_WORD_COLUMN)
        model_df = model_df.unionByName(stop_words_df, allowMissingColumns=True)
    return write_table(model_df, path)


def load_stop_words(spark: SparkSession, path: str) -> frozenset[str] | DataFrame:
    """Load the stop words saved with a model. Raises ConfigurationError if it has no stop list."""
    model_df = spark.read.parquet(path)
    if STOP_WORD_COLUMN not in model_df.columns:
        raise ConfigurationError(
            f"The model {path} has no stop list, so one must be given."
        )
    return as_stop_list(model_df.select(F.col(STOP_WORD_COLUMN).alias("word")))


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the model's weights, validating the schema and the maximum row count."""
    model_df = spark.read.parquet(path)
    if STOP_WORD_COLUMN in model_df.columns:
        model_df = model_df.where(F.col(STOP_WORD_COLUMN).isNull())
    weight_cols = [name for name in WEIGHT_COLUMNS.values() if name in model_df.columns]
    if len(weight_cols) < 2:
        weight_cols = [WEIGHT_COLUMNS[party] for party in PARTIES]
    schema = StructType(
        [
            *schemas.MODEL_BUCKETS,
            *(StructField(name, DoubleType()) for name in weight_cols),
        ]
    )
    require_columns(model_df.schema, schema, path)
    if model_df.count() > BUCKETS + 1:
        raise InputError(
            f"{path}: a model has at most one row for each of {BUCKETS} buckets"
        )
    return model_df.select(*schema.names)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a saved model. Missing buckets and intercepts default to zero."""
    table = read_model_table(spark, path).toArrow()
    if any(column.null_count for column in table.columns):
        raise InputError(f"{path}: a model has no nulls")
    buckets = table["bucket"].to_numpy()
    valid_buckets = buckets[(buckets >= INTERCEPT_BUCKET) & (buckets < BUCKETS)]
    if len(np.unique(valid_buckets)) < len(buckets):
        raise InputError(
            f"{path}: buckets must be distinct and lie in -1..{BUCKETS - 1}"
        )

    labels = tuple(
        label for label, name in WEIGHT_COLUMNS.items() if name in table.column_names
    )
    # Allocate an extra column for the intercepts, which bucket -1 indexes from the end.
    dense = np.zeros((1 + len(labels), BUCKETS + 1))
    dense[:, buckets] = [
        column.to_numpy() for column in table.drop_columns("bucket").columns
    ]
    return LinearModel(
        labels, dense[0, :BUCKETS], dense[1:, :BUCKETS], dense[1:, INTERCEPT_BUCKET]
    )
