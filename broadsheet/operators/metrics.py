"""Evaluation metrics for model predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import (
    MIN_CONFIDENCE,
    exact_sum,
    has_party_label,
    is_confident,
    is_correct,
    leaning_label,
    mean_from_exact_sum,
    vote_counts,
    winner_label,
)
from broadsheet.labels import DEMOCRATIC
from broadsheet.operators.curves import curve_areas, filter_evaluable
from broadsheet.operators.summaries import summary_rows, total

HEADLINE_METRICS = (
    "auc_roc",
    "auc_pr",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)


def _fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def _confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return (
        predictions.dropna(subset=["issue_label", "prediction"])
        .groupBy(*group_cols, "issue_label", "prediction")
        .agg(F.count("*").alias("n"))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows by true and predicted label, zero-filling all other pairs of observed labels."""
    cell = F.struct("issue_label", "prediction")
    return (
        _confusion_counts(predictions)
        .agg(
            F.array_union(
                F.collect_set("issue_label"), F.collect_set("prediction")
            ).alias("codes"),
            F.map_from_entries(F.collect_list(F.struct(cell, "n"))).alias("cells"),
        )
        .withColumn("issue_label", F.explode("codes"))
        .withColumn("prediction", F.explode("codes"))
        .select(
            "issue_label",
            "prediction",
            F.coalesce(F.col("cells")[cell], F.lit(0)).alias("n"),
        )
    )


def class_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1. A metric is 0 if its denominator is zero."""
    cell_labels = F.array_distinct(F.array("issue_label", "prediction"))
    is_actual = F.col("issue_label") == F.col("class_label")
    is_predicted = F.col("prediction") == F.col("class_label")
    n, n_true, n_predicted, n_correct = map(
        F.col, ["n", "n_true", "n_predicted", "n_correct"]
    )
    metric_exprs = {
        "class_precision": F.try_divide(n_correct, n_predicted),
        "class_recall": F.try_divide(n_correct, n_true),
        "class_f1": F.try_divide(2 * n_correct, n_true + n_predicted),
    }
    return (
        _confusion_counts(predictions, group_cols)
        .withColumn("class_label", F.explode(cell_labels))
        .groupBy(*group_cols, "class_label")
        .agg(
            total(F.when(is_actual, n)).alias("n_true"),
            total(F.when(is_predicted, n)).alias("n_predicted"),
            total(F.when(is_correct(), n)).alias("n_correct"),
        )
        .withColumns(metric_exprs)
        .fillna(0.0, list(metric_exprs))
    )


def weighted_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    n = F.sum("n_true")
    weighted_aggs = [
        (F.sum(F.col(f"class_{metric}") * F.col("n_true")) / n).alias(
            f"weighted_{metric}"
        )
        for metric in ("precision", "f1")
    ]
    return (
        class_metrics(filter_evaluable(predictions), group_cols)
        .groupBy(*group_cols)
        .agg(
            total("n_true").alias("n"),
            (F.sum("n_correct") / n).alias("accuracy"),
            *weighted_aggs,
        )
        .withColumn("weighted_recall", F.col("accuracy"))
    )


def evaluation_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and exact `HEADLINE_METRICS`, overall or per group."""
    return (
        weighted_metrics(predictions, group_cols)
        .unionByName(curve_areas(predictions, group_cols), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*[F.max(name).alias(name) for name in ("n", *HEADLINE_METRICS)])
    )


def confidence_sweep(
    predictions: DataFrame, cutoffs_pct: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute the count, coverage and accuracy of party-labelled rows at each confidence cutoff."""

    def build_aggs(meets_cutoff: Column) -> dict[str, Column]:
        return {
            "n_kept": F.count_if(meets_cutoff),
            "coverage": _fraction_where(meets_cutoff),
            "accuracy": _fraction_where(F.when(meets_cutoff, is_correct())),
        }

    df = predictions.where(has_party_label()).dropna(subset=["prediction", "max_prob"])
    aggs_by_cutoff = {pct: build_aggs(is_confident(pct / 100)) for pct in cutoffs_pct}
    return summary_rows(df, "cutoff_pct", aggs_by_cutoff)


def calibration_bins(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed democratic share in each bin."""
    probability = F.col("democrat_probability")

    def build_aggs(in_bin: Column) -> dict[str, Column]:
        return {
            "n": F.count_if(in_bin),
            "mean_probability": F.avg(F.when(in_bin, probability)),
            "democratic_share": _fraction_where(
                F.when(in_bin, F.col("issue_label") == DEMOCRATIC)
            ),
        }

    df = predictions.where(has_party_label() & probability.isNotNull()).withColumn(
        "bin", F.least(F.floor(probability * num_bins), F.lit(num_bins - 1))
    )
    return summary_rows(
        df, "bin", {i: build_aggs(F.col("bin") == i) for i in range(num_bins)}
    )


def accuracy_by_level(
    predictions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Compute accuracy at the paragraph, issue (majority vote) and series (mean score) levels."""
    label = F.col("issue_label")
    issue_stats = (
        predictions.where(has_party_label())
        .dropna(subset=["series", "issue", "prediction", "democrat_probability"])
        .groupBy("series", "issue_label", "issue")
        .agg(
            F.count("*").alias("paragraphs"),
            F.count_if(is_correct()).alias("right_paragraphs"),
            exact_sum("democrat_probability").alias("score_sum"),
            *vote_counts(min_confidence),
        )
    )
    leaning = leaning_label(
        mean_from_exact_sum(F.sum("score_sum"), F.sum("paragraphs"))
    )
    series_stats = issue_stats.groupBy("series", "issue_label").agg(
        F.sum("paragraphs").alias("paragraphs"),
        F.sum("right_paragraphs").alias("right_paragraphs"),
        F.count("*").alias("issues"),
        F.count(winner_label()).alias("decided_issues"),
        F.count_if(winner_label() == label).alias("right_issues"),
        (leaning == label).alias("is_right"),
    )

    def build_aggs(
        units: Column, decided: Column, correct: Column
    ) -> dict[str, Column]:
        accuracy = F.try_divide(correct, decided)
        return {
            "n_units": units,
            "n_decided": decided,
            "n_correct": correct,
            "accuracy": accuracy,
        }

    aggs_by_level = {
        "paragraph": build_aggs(
            total("paragraphs"), total("paragraphs"), total("right_paragraphs")
        ),
        "issue": build_aggs(
            total("issues"), total("decided_issues"), total("right_issues")
        ),
        "series": build_aggs(F.count("*"), F.count("*"), F.count_if("is_right")),
    }
    return summary_rows(series_stats, "unit", aggs_by_level)


def daily_accuracy(
    predictions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Aggregate volume, confidence and accuracy by `scored_at` date. Supports streaming input."""
    correct_if_labelled = F.when(has_party_label(), is_correct())
    return (
        predictions.where(F.col("scored_at").isNotNull())
        .groupBy(F.col("scored_at").cast("date").alias("scored_on"))
        .agg(
            F.count("*").alias("n_paragraphs"),
            F.count_if(is_confident(min_confidence)).alias("n_confident"),
            F.count(correct_if_labelled).alias("n_judged"),
            _fraction_where(correct_if_labelled).alias("accuracy"),
        )
    )
