"""Batch scoring jobs. Each applies a saved model, then writes and returns a predictions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.files import require_disjoint_paths
from broadsheet.operators.paragraphs import CleaningConfig, clean_text
from broadsheet.plans.training import score_master, write_predictions
from broadsheet.sources.inputs import read_issues
from broadsheet.sources.mllib_model import load_mllib_classifier
from broadsheet.sources.model_table import load_model, load_stop_words
from broadsheet.sources.parquet import (
    read_table,
    require_columns,
    repartition_if_small,
    write_table,
)

_SCORE_OUTPUT_COLUMNS = ("margin", *schemas.SCORE_COLUMNS)


def score_issues(
    spark: SparkSession,
    issues_path: str,
    model_path: str,
    output_path: str,
    cleaning: CleaningConfig | None = None,
    date_column: str | None = None,
) -> DataFrame:
    """Clean and score all issues, regardless of date. No catalog is used, so all labels are null.

    If `cleaning` is omitted, the model must have saved stop words, which are used for cleaning.
    """
    require_disjoint_paths(spark, [issues_path, model_path], [output_path])
    cleaning = cleaning or CleaningConfig(load_stop_words(spark, model_path))
    paragraphs = clean_text(
        repartition_if_small(read_issues(spark, issues_path, date_column)), cleaning
    )
    unlabelled = paragraphs.withColumn("issue_label", F.lit(None).cast("double"))
    return write_predictions(
        unlabelled.select(*schemas.PARAGRAPHS.names), model_path, output_path
    )


def rescore(
    spark: SparkSession, predictions_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Rescore each row's text, keeping the previous scores in columns prefixed with `old_`.

    Rows with null text get null scores.
    """
    require_disjoint_paths(spark, [predictions_path, model_path], [output_path])
    predictions = spark.read.parquet(predictions_path)
    require_columns(predictions.schema, schemas.PREDICTIONS, predictions_path)
    rename_map = {name: f"old_{name}" for name in _SCORE_OUTPUT_COLUMNS}
    df = (
        repartition_if_small(predictions)
        .drop(*rename_map.values())
        .withColumnsRenamed(rename_map)
    )
    df = df.withColumn("_has_text", F.col("cleaned_paragraph").isNotNull())
    scored = load_model(spark, model_path).score(df.fillna("", "cleaned_paragraph"))
    masked_columns = {
        name: F.when(F.col("_has_text"), F.col(name))
        for name in ("cleaned_paragraph", *_SCORE_OUTPUT_COLUMNS)
    }
    return write_table(
        scored.withColumns(masked_columns).drop("_has_text"), output_path
    )


def score_vectors(
    spark: SparkSession, classifier_path: str, master_path: str, output_path: str
) -> DataFrame:
    """Score a master table's precomputed feature vectors with a saved MLlib classifier."""
    require_disjoint_paths(spark, [classifier_path, master_path], [output_path])
    model = load_mllib_classifier(spark, classifier_path)
    return write_table(
        score_master(read_table(spark, master_path, schemas.MASTER), model), output_path
    )
