"""Model evaluation and selection on held-out publications."""

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import has_party_label, log_loss
from broadsheet.labels import PARTIES
from broadsheet.models.linear import log_odds
from broadsheet.models.logistic import (
    fit_classifier,
    fit_penalized,
    count_rows_by_label,
)
from broadsheet.models.packing import PackedFeatures, pack_features
from broadsheet.operators.features import (
    document_frequencies,
    idf_weights,
    with_features,
)
from broadsheet.operators.metrics import evaluation_report
from broadsheet.operators.splits import TEST, TRAIN, SeriesSplit, select_side, with_side
from broadsheet.operators.summaries import summary_rows, total
from broadsheet.scratch import checkpoint
from broadsheet.session import run_concurrently

PENALTIES = (0.01, 0.1, 1.0, 10.0)


def cross_validate(
    term_counts_df: DataFrame, folds: int = 5, split: SeriesSplit = SeriesSplit()
) -> DataFrame:
    """Run k-fold cross-validation grouped by series.

    The IDF weights and classifier are fitted on the training folds only. Metrics are null for a
    fold that is empty or whose training data is missing a party.
    """
    fold = F.col("fold")
    folds_df = checkpoint(
        term_counts_df.where(has_party_label()).withColumn("fold", split.fold(folds))
    )

    def score_fold(fold_id: int) -> DataFrame:
        train_df = folds_df.where(fold != fold_id)
        idf = idf_weights(document_frequencies(train_df))
        model = fit_classifier(with_features(train_df, idf), idf, n_models=folds)
        scored_df = model.score(folds_df.where(fold == fold_id))
        return checkpoint(
            scored_df.select("fold", "issue_label", "prediction", "margin")
        )

    fold_jobs = [
        partial(score_fold, fold_id) for fold_id in _find_trainable_folds(folds_df)
    ]
    scored_dfs = run_concurrently(folds_df.sparkSession, fold_jobs)
    metrics = ["accuracy", "auc_roc"]
    sizes_df = _compute_fold_sizes(folds_df, folds)
    if not scored_dfs:
        return sizes_df.withColumns(dict.fromkeys(metrics, F.lit(None).cast("double")))
    report_df = evaluation_report(reduce(DataFrame.unionByName, scored_dfs), ["fold"])
    return sizes_df.join(report_df.select("fold", *metrics), "fold", "left")


def _find_trainable_folds(folds_df: DataFrame) -> list[int]:
    """Return the non-empty folds whose training data contains both parties."""
    fold_label_pairs = {
        tuple(row)
        for row in folds_df.select("fold", "issue_label").distinct().collect()
    }
    n_folds_by_label = Counter(label for _, label in fold_label_pairs)
    return [
        fold_id
        for fold_id in sorted({fold_id for fold_id, _ in fold_label_pairs})
        if all(
            n_folds_by_label[label] > ((fold_id, label) in fold_label_pairs)
            for label in PARTIES
        )
    ]


def _compute_fold_sizes(folds_df: DataFrame, folds: int) -> DataFrame:
    fold, count = F.col("fold"), F.col("count")
    aggs_by_fold = {
        fold_id: {
            "n_train": total(F.when(fold != fold_id, count)),
            "n_test": total(F.when(fold == fold_id, count)),
            "n_test_series": F.count_if(fold == fold_id),
        }
        for fold_id in range(folds)
    }
    return summary_rows(
        folds_df.groupBy("fold", "series").count(), "fold", aggs_by_fold
    )


def tune_penalty(
    term_counts_df: DataFrame,
    idf: np.ndarray,
    penalties: Sequence[float] = PENALTIES,
    fit_fraction: float = 0.6,
    split: SeriesSplit = SeriesSplit(),
) -> DataFrame:
    """Fit one model per penalty and flag the one with the lowest validation log loss as `chosen`.

    The first `fit_fraction` of all series is used for fitting and the rest of the training split
    for validation, so the test split stays held out. Ties are broken in favor of the larger penalty.
    Losses are null if the validation set is empty or the fitting data is missing a party.
    """
    spark = term_counts_df.sparkSession
    train_df = term_counts_df.where(
        has_party_label() & (split.fraction() < split.train_share)
    )
    fit_df = train_df.where(split.fraction() < fit_fraction)
    validation = train_df.where(split.fraction() >= fit_fraction)
    fit_label_counts = count_rows_by_label(fit_df)
    n_validation = validation.count()

    losses, best_penalty = [None] * len(penalties), None
    if n_validation and len(fit_label_counts) == len(PARTIES):
        packed = pack_features(with_features(fit_df, idf))
        evaluate_penalty = partial(_compute_validation_loss, packed, idf, validation)
        losses = run_concurrently(
            spark, [partial(evaluate_penalty, penalty) for penalty in penalties]
        )
        best_penalty = max(
            penalty for penalty, loss in zip(penalties, losses) if loss == min(losses)
        )

    schema = pa.schema({"penalty": "double", "log_loss": "double"})
    trials = pa.table([list(penalties), losses], schema=schema)
    return spark.createDataFrame(trials).select(
        "penalty",
        F.lit(sum(fit_label_counts.values())).cast("long").alias("n_fit"),
        F.lit(n_validation).cast("long").alias("n_validation"),
        "log_loss",
        F.col("penalty").eqNullSafe(best_penalty).alias("chosen"),
    )


def compare_penalized(
    term_counts_df: DataFrame, idf: np.ndarray, split: SeriesSplit = SeriesSplit()
) -> DataFrame:
    """Return test metrics for the unpenalized classifier and for one with the tuned penalty.

    Both are fitted on the full training set. If no penalty is chosen, that row's metrics are null.
    Raises TrainingError if the training set is missing a party.
    """
    split_df = with_side(term_counts_df.where(has_party_label()), split)
    train_df = with_features(select_side(split_df, TRAIN), idf)
    test_df = select_side(split_df, TEST)

    def evaluate_model(name: str, penalty: float | None) -> DataFrame:
        model_cols = [
            F.lit(name).alias("model"),
            F.lit(penalty).cast("double").alias("penalty"),
        ]
        if penalty is None:
            return test_df.agg(F.count("*").alias("n")).select(*model_cols, "n")
        scored_df = fit_classifier(train_df, idf, penalty).score(test_df)
        scored_df = checkpoint(scored_df.select("issue_label", "prediction", "margin"))
        # A fitted binary model's margins are opposites, so the log odds are twice the margin.
        loss_df = scored_df.agg(
            F.avg(log_loss(2 * F.col("margin"), F.col("issue_label")))
        )
        return evaluation_report(scored_df).select(
            *model_cols, "*", loss_df.scalar().alias("log_loss")
        )

    def evaluate_tuned_model() -> DataFrame:
        best_trial = (
            tune_penalty(term_counts_df, idf, split=split).where("chosen").first()
        )
        return evaluate_model("penalized", best_trial.penalty if best_trial else None)

    evaluation_jobs = [
        partial(evaluate_model, "unpenalized", 0.0),
        evaluate_tuned_model,
    ]
    unpenalized_df, penalized_df = run_concurrently(
        term_counts_df.sparkSession, evaluation_jobs
    )
    return unpenalized_df.unionByName(penalized_df, allowMissingColumns=True)


def _compute_validation_loss(
    packed: PackedFeatures, idf: np.ndarray, validation: DataFrame, penalty: float
) -> float:
    scored_df = fit_penalized(packed, idf, penalty).with_margins(validation)
    return scored_df.agg(
        F.avg(log_loss(log_odds(F.col("margins")), F.col("issue_label")))
    ).first()[0]
