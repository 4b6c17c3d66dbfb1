"""Stage two: train and save the classifier, score the master table, and evaluate the scores."""

from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.files import require_disjoint_paths
from broadsheet.functions.scores import has_party_label
from broadsheet.models.linear import LinearModel
from broadsheet.models.logistic import fit_classifier
from broadsheet.operators.curves import curve_points, pr_curve, roc_curve
from broadsheet.operators.features import idf_weights
from broadsheet.operators.metrics import confusion_matrix, evaluation_report
from broadsheet.operators.splits import TEST, select_side
from broadsheet.plans.dataset import DatasetPaths
from broadsheet.session import run_concurrently
from broadsheet.sources.csv import write_csv
from broadsheet.sources.model_table import load_model, save_model
from broadsheet.sources.parquet import read_table, write_table

_REPORTS = ("metrics", "confusion_matrix", "roc_curve", "pr_curve")


def train_and_evaluate(
    spark: SparkSession,
    dataset: DatasetPaths,
    model_path: str,
    predictions_path: str,
    output_dir: str,
    reg_param: float = 0.0,
) -> DataFrame:
    """Train, score and evaluate on a saved dataset. Returns the metrics written to `output_dir`."""
    report_paths = [f"{output_dir}/{name}" for name in _REPORTS]
    require_disjoint_paths(
        spark, astuple(dataset), [model_path, predictions_path, *report_paths]
    )
    return evaluate(
        train_and_score(spark, dataset, model_path, predictions_path, reg_param),
        output_dir,
    )


def train_and_score(
    spark: SparkSession,
    dataset: DatasetPaths,
    model_path: str,
    predictions_path: str,
    reg_param: float = 0.0,
) -> DataFrame:
    """Train a model, save it with the dataset's stop words, and write master table predictions."""
    require_disjoint_paths(spark, astuple(dataset), [model_path, predictions_path])
    reads = [
        lambda: read_table(spark, dataset.train, schemas.MASTER),
        lambda: read_table(spark, dataset.master, schemas.MASTER),
        lambda: idf_weights(
            read_table(spark, dataset.frequencies, schemas.FREQUENCIES)
        ),
        lambda: read_table(spark, dataset.stop_words, schemas.STOP_WORDS),
    ]
    train, master, idf, stop_words = run_concurrently(spark, reads)
    save_model(spark, fit_classifier(train, idf, reg_param), model_path, stop_words)
    return write_table(
        score_master(master, load_model(spark, model_path)), predictions_path
    )


def score_master(master: DataFrame, model: LinearModel) -> DataFrame:
    """Score a master table's precomputed feature vectors, skipping tokenization and hashing."""
    return model.score_vectors(
        master.select(*schemas.PARAGRAPHS.names, "side", "features")
    )


def write_predictions(
    paragraphs: DataFrame, model_path: str, predictions_path: str
) -> DataFrame:
    """Score paragraphs with a saved model, without refitting. Returns the written predictions."""
    require_disjoint_paths(paragraphs.sparkSession, [model_path], [predictions_path])
    model = load_model(paragraphs.sparkSession, model_path)
    return write_table(model.score(paragraphs), predictions_path)


def evaluate(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write the metrics, ROC and PR curves and confusion matrix as CSV. Returns the metrics."""
    spark = predictions.sparkSession

    def write_curves() -> None:
        points = curve_points(predictions)
        write_csv(roc_curve(points), f"{output_dir}/roc_curve")
        write_csv(pr_curve(points), f"{output_dir}/pr_curve")

    writes = [
        lambda: write_csv(_subset_metrics(predictions), f"{output_dir}/metrics"),
        lambda: write_csv(
            confusion_matrix(predictions), f"{output_dir}/confusion_matrix"
        ),
        write_curves,
    ]
    metrics, *_ = run_concurrently(spark, writes)
    return metrics


def _subset_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics for the "all" and "heldout" subsets.

    Only "heldout" is unbiased: "all" includes training rows and labels the model can't predict.
    """

    def evaluate_subset(subset: str, df: DataFrame) -> DataFrame:
        return evaluation_report(df).select(F.lit(subset).alias("subset"), "*")

    heldout = select_side(predictions, TEST).where(has_party_label())
    tasks = [
        partial(evaluate_subset, "all", predictions),
        partial(evaluate_subset, "heldout", heldout),
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(predictions.sparkSession, tasks)
    )
