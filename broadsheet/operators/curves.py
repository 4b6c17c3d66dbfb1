"""ROC and precision-recall curves, and the areas under them."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.labels import DEMOCRATIC, REPUBLICAN
from broadsheet.operators.ranking import with_running_totals
from broadsheet.operators.summaries import total
from broadsheet.scratch import checkpoint

_CLASS_SCORES = {
    DEMOCRATIC: "democrat_probability",
    REPUBLICAN: "republican_probability",
}


def class_scores(predictions: DataFrame) -> DataFrame:
    """Explode each row into one row per party (`class_label`), with its probability as `score`."""
    class_structs = [
        F.struct(F.lit(label).alias("class_label"), F.col(score_col).alias("score"))
        for label, score_col in _CLASS_SCORES.items()
    ]
    return predictions.select("*", F.inline(F.array(*class_structs)))


def curve_points(predictions: DataFrame) -> DataFrame:
    """Compute each party's one-vs-rest true and false positive counts at every distinct score.

    Point 0 is the origin, with a null threshold and no predicted positives. The ROC and
    precision-recall curves are both projections of this table.
    """
    scores = class_scores(predictions).dropna(subset=["issue_label", "score"])
    is_positive = F.col("issue_label") == F.col("class_label")
    points = checkpoint(
        _threshold_counts(scores, ["class_label"], "score", is_positive)
    )
    class_totals = points.groupBy("class_label").agg(
        F.max("tp").alias("n_positive"), F.max("fp").alias("n_negative")
    )
    origins = class_totals.withColumns(
        dict.fromkeys(["point_no", "tp", "fp"], F.lit(0))
    )
    points_with_totals = points.join(F.broadcast(class_totals), "class_label")
    return points_with_totals.unionByName(origins, allowMissingColumns=True)


def roc_curve(points: DataFrame) -> DataFrame:
    """Compute the true and false positive rates at each curve point."""
    return points.select(
        "class_label",
        "point_no",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
    )


def pr_curve(points: DataFrame) -> DataFrame:
    """Compute recall and precision at each curve point, starting at recall 0 and precision 1."""
    is_origin = F.col("point_no") == 0
    tp, fp = F.col("tp"), F.col("fp")
    return points.select(
        "class_label",
        "point_no",
        "threshold",
        F.when(is_origin, 0.0)
        .otherwise(F.try_divide(tp, "n_positive"))
        .alias("point_recall"),
        F.when(is_origin, 1.0)
        .otherwise(F.try_divide(tp, tp + fp))
        .alias("point_precision"),
    )


def drop_intermediate_points(points: DataFrame) -> DataFrame:
    """Drop collinear points between two equal steps, which don't affect a plotted ROC curve.

    The origin and the highest and lowest thresholds are always kept.
    """
    join_keys = ["class_label", "point_no", "positives", "negatives"]
    next_steps = points.where(F.col("point_no") > 2).withColumn(
        "point_no", F.col("point_no") - 1
    )
    return points.join(next_steps.select(*join_keys), join_keys, "anti")


def filter_evaluable(predictions: DataFrame) -> DataFrame:
    """Drop rows with a null in any column required by the main evaluation metrics."""
    return predictions.dropna(subset=["issue_label", "prediction", "margin"])


def curve_areas(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact `auc_roc` and `auc_pr` per group by the trapezoidal rule, ranking by `margin`.

    Every label except democratic is positive. Both areas are null unless both classes are present.
    """
    tp = F.col("tp").cast("double")
    fp = F.col("fp").cast("double")
    positives = F.col("positives")
    negatives = F.col("negatives")
    precision = tp / (tp + fp)
    # Derive the previous point from this threshold's own counts to avoid a lag window.
    previous_tp = tp - positives
    previous_fp = fp - negatives
    previous_precision = F.coalesce(
        F.try_divide(previous_tp, previous_tp + previous_fp), precision
    )

    n_positive = total(positives)
    n_negative = total(negatives)
    auc_roc = F.sum(negatives * (tp + previous_tp) / 2) / n_positive / n_negative
    auc_pr = F.sum(positives * (precision + previous_precision) / 2) / n_positive
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    return (
        _threshold_counts(
            filter_evaluable(predictions), group_cols, "margin", _is_positive()
        )
        .groupBy(*group_cols)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            F.when(has_both_classes, auc_roc).alias("auc_roc"),
            F.when(has_both_classes, auc_pr).alias("auc_pr"),
        )
    )


def estimate_curve_areas(predictions: DataFrame, n_bins: int = 1000) -> DataFrame:
    """Approximate both AUCs from about `n_bins` margin bins, shuffling only the bin counts.

    Half of the bin edges are quantiles of the positives and half of the negatives, so the minority
    class gets the same resolution as the majority. Each edge has its own bin, keeping ties exact.
    """
    evaluable = filter_evaluable(predictions).select(
        "issue_label", "prediction", "margin"
    )
    bins_per_class = max(n_bins // 2, 1)
    levels = F.expr(
        f"array({', '.join(f'{i / bins_per_class}D' for i in range(bins_per_class + 1))})"
    )
    quantiles = F.percentile_approx(
        "margin", levels, accuracy=5 * bins_per_class
    ).alias("quantiles")
    class_quantiles = evaluable.groupBy(_is_positive()).agg(quantiles).collect()
    edges = np.array(
        [0.0, *(edge for row in class_quantiles for edge in row.quantiles)]
    )
    splits = np.unique([-np.inf, *edges, *np.nextafter(edges, np.inf), np.inf])
    bucketizer = Bucketizer(
        splits=splits.tolist(), inputCol="margin", outputCol="range"
    )
    return curve_areas(
        bucketizer.transform(evaluable).withColumn("margin", F.col("range"))
    )


def _is_positive() -> Column:
    return F.col("issue_label") != DEMOCRATIC


def _threshold_counts(
    df: DataFrame, group_cols: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Count each class per distinct score, and accumulate `tp` and `fp` by descending score."""
    counts = df.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    increments = {
        "point_no": F.lit(1),
        "tp": F.col("positives"),
        "fp": F.col("negatives"),
    }
    return with_running_totals(counts, group_cols, [F.desc("threshold")], increments)
