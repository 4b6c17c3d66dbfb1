"""Queries that evaluate the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.models.calibration import fit_calibration
from broadsheet.operators import bootstrap, curves, metrics
from broadsheet.queries.tables import InputTables
from broadsheet.schemas import PARAGRAPH_KEY


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact values of the six main evaluation metrics."""
    return metrics.evaluation_report(InputTables(spark, data_dir).predictions())


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve from the margins."""
    return curves.curve_areas(InputTables(spark, data_dir).predictions()).select(
        "auc_roc"
    )


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve from the margins."""
    return curves.curve_areas(InputTables(spark, data_dir).predictions()).select(
        "auc_pr"
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC from about 1,000 margin bins, without sorting the rows."""
    return curves.estimate_curve_areas(InputTables(spark, data_dir).predictions())


def _compute_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_metrics(InputTables(spark, data_dir).predictions())


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of paragraphs whose prediction matches their label."""
    return _compute_weighted_metrics(spark, data_dir).select("accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average per-class precision, weighted by support."""
    return _compute_weighted_metrics(spark, data_dir).select("weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average per-class recall, weighted by support."""
    return _compute_weighted_metrics(spark, data_dir).select("weighted_recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average per-class F1, weighted by support."""
    return _compute_weighted_metrics(spark, data_dir).select("weighted_f1")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class."""
    return metrics.class_metrics(InputTables(spark, data_dir).predictions())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paragraphs for each pair of true and predicted labels."""
    return metrics.confusion_matrix(InputTables(spark, data_dir).predictions())


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paragraph and party, with the label, prediction and that party's score."""
    scores = curves.class_scores(InputTables(spark, data_dir).predictions())
    return scores.select(
        *PARAGRAPH_KEY, "issue_label", "prediction", "class_label", "score"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each party's one-vs-rest ROC curve."""
    return curves.roc_curve(
        curves.curve_points(InputTables(spark, data_dir).predictions())
    )


def roc_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-vs-rest ROC curves with intermediate points dropped, for plotting."""
    points = curves.curve_points(InputTables(spark, data_dir).predictions())
    return curves.roc_curve(curves.drop_intermediate_points(points))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each party's one-vs-rest precision-recall curve."""
    return curves.pr_curve(
        curves.curve_points(InputTables(spark, data_dir).predictions())
    )


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and accuracy at ten confidence thresholds, to assess the 0.7 default."""
    return metrics.confidence_sweep(InputTables(spark, data_dir).predictions())


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed democratic fraction in ten bins."""
    return metrics.calibration_bins(InputTables(spark, data_dir).predictions())


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the slope and intercept that map margins to calibrated probabilities."""
    return fit_calibration(InputTables(spark, data_dir).predictions())


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy at the paragraph, issue (vote) and series (mean score) levels."""
    return metrics.accuracy_by_level(InputTables(spark, data_dir).predictions())


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy with a 95% bootstrap confidence interval, resampling whole series."""
    return bootstrap.accuracy_interval(InputTables(spark, data_dir).predictions())
