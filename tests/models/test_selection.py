"""Tests for cross-validation, penalty tuning and calibration."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.errors import TrainingError
from broadsheet.functions.scores import has_party_label
from broadsheet.models import selection
from broadsheet.models.calibration import fit_calibration
from broadsheet.models.logistic import fit_penalized
from broadsheet.models.packing import pack_features
from broadsheet.operators.features import with_features
from broadsheet.operators.splits import SeriesSplit
from tests.models import brute_force
from tests.support import table

SPLIT_FRACTION = SeriesSplit().fraction


def test_folds_are_grouped_by_series_and_score_well(counted):
    party_df = counted.where(has_party_label())
    rows = party_df.select("series", SeriesSplit().fold(3).alias("fold")).collect()
    row_counts = Counter(row.fold for row in rows)
    series_counts = Counter(row.fold for row in set(rows))
    folds = selection.cross_validate(counted, folds=3).orderBy("fold").collect()
    assert [fold[:4] for fold in folds] == [
        (i, len(rows) - row_counts[i], row_counts[i], series_counts[i])
        for i in range(3)
    ]
    assert all(fold.auc_roc > 0.8 and fold.accuracy > 0.7 for fold in folds)


def test_cross_validation_does_not_leak_held_out_labels(counted):
    flipped_label = F.when(
        SeriesSplit().fold(2) == 0, 1 - F.col("issue_label")
    ).otherwise(F.col("issue_label"))
    df = counted.where(has_party_label()).withColumn("issue_label", flipped_label)
    assert all(
        fold.auc_roc < 0.3 for fold in selection.cross_validate(df, folds=2).collect()
    )


def test_degenerate_folds_have_null_metrics(counted):
    fold = SeriesSplit().fold(3)
    label = F.col("issue_label")
    df = counted.where((fold == 0) | ((fold == 1) & (label == 0)))
    untrainable_fold, single_label_fold, empty_fold = sorted(
        selection.cross_validate(df, folds=3).collect()
    )
    assert (untrainable_fold.accuracy, untrainable_fold.auc_roc) == (None, None)
    assert single_label_fold.accuracy > 0.5 and single_label_fold.auc_roc is None
    assert (empty_fold.n_test, empty_fold.accuracy, empty_fold.auc_roc) == (
        0,
        None,
        None,
    )


def test_validation_losses_match_reference_solution(counted, idf):
    party_df = counted.where(has_party_label())
    buckets = brute_force.collect_active_buckets(counted)
    train_rows = party_df.where(SPLIT_FRACTION() < 0.6).collect()
    validation_rows = party_df.where(
        (SPLIT_FRACTION() >= 0.6) & (SPLIT_FRACTION() < 0.8)
    ).collect()

    def compute_reference_loss(penalty):
        features = brute_force.dense_features(train_rows, idf, buckets)
        weights, intercept = brute_force.fit_logistic_newton(
            features, brute_force.extract_labels(train_rows), penalty
        )
        log_odds = (
            brute_force.dense_features(validation_rows, idf, buckets) @ weights
            + intercept
        )
        return brute_force.mean_log_loss(
            log_odds, brute_force.extract_labels(validation_rows)
        )

    losses = {
        penalty: compute_reference_loss(penalty) for penalty in selection.PENALTIES
    }
    assert selection.tune_penalty(counted, idf).collect() == [
        (penalty, len(train_rows), len(validation_rows), pytest.approx(loss, rel=1e-3))
        + (loss == min(losses.values()),)
        for penalty, loss in losses.items()
    ]


def test_no_penalty_is_chosen_without_validation_rows(counted, idf):
    trials = selection.tune_penalty(
        counted.where(SPLIT_FRACTION() < 0.6), idf
    ).collect()
    assert [(trial.n_validation, trial.log_loss, trial.chosen) for trial in trials] == [
        (0, None, False)
    ] * 4


def test_calibration_matches_reference_solution(spark):
    rng = np.random.default_rng(6)
    margins = np.append(rng.normal(0, 3, 2000), [60.0, 60.0, -60.0])
    labels = np.append(rng.logistic(0.4 * margins[:-3] - 0.2) > 0, [1, 0, 0]).astype(
        float
    )
    ignored_rows = [(None, 1.0), (1.0, 2.0), (1.0, None)]
    df = table(
        spark,
        "margin double, issue_label double",
        [*zip(margins, labels), *ignored_rows],
    )
    (slope,), intercept = brute_force.fit_logistic_newton(
        margins[:, None], labels, penalty=0.0
    )
    loss = brute_force.mean_log_loss(slope * margins + intercept, labels)
    expected = [2003, slope, intercept, loss]
    assert list(fit_calibration(df).first()) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("outliers", [[(1e8, 1.0), (-1e8, 0.0)], [(1e300, 1.0)]])
def test_correctly_classified_outliers_do_not_affect_calibration(spark, outliers):
    rng = np.random.default_rng(9)
    margins = rng.normal(0, 1, 500)
    labels = (rng.logistic(0.9 * margins - 0.3) > 0).astype(float)
    rows = [*zip(margins, labels), *outliers]
    calibration = fit_calibration(
        table(spark, "margin double, issue_label double", rows)
    ).first()
    (slope,), intercept = brute_force.fit_logistic_newton(
        margins[:, None], labels, penalty=0.0
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (slope, intercept), abs=1e-5
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 0.0), (2.0, 0.0)],
        [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 1.0)],
        [(3.0, 0.0), (-1.0, 1.0)],
    ],
    ids=["one party", "touching", "reversed"],
)
def test_calibration_is_null_without_finite_optimum(spark, rows):
    result = fit_calibration(table(spark, "margin double, issue_label double", rows))
    assert result.collect() == [(len(rows), None, None, None)]


def test_misclassified_outlier_drives_calibration_slope_to_zero(spark):
    rows = [(1.0, 1.0)] * 30 + [(-1.0, 0.0)] * 9 + [(2.0, 0.0), (1e300, 0.0)]
    calibration = fit_calibration(
        table(spark, "margin double, issue_label double", rows)
    ).first()
    loss = -(30 * np.log(0.75) + 10 * np.log(0.25)) / 41
    assert list(calibration) == pytest.approx([41, 0, np.log(3), loss], abs=1e-6)


def test_penalized_fit_raises_when_not_converged(counted, idf):
    packed = pack_features(with_features(counted.where(has_party_label()), idf))
    with pytest.raises(TrainingError, match="did not converge"):
        fit_penalized(packed, idf, 0.01, max_iterations=2)


def test_tuned_model_is_evaluated_on_test_split(counted, idf):
    reports = {
        row.model: row for row in selection.compare_penalized(counted, idf).collect()
    }
    party_df = counted.where(has_party_label())
    buckets = brute_force.collect_active_buckets(counted)
    train, test = (
        party_df.where(F.col("side") == side).collect() for side in ("train", "test")
    )
    tuned = reports["penalized"]
    weights, intercept = brute_force.fit_logistic_newton(
        brute_force.dense_features(train, idf, buckets),
        brute_force.extract_labels(train),
        tuned.penalty,
    )
    log_odds = brute_force.dense_features(test, idf, buckets) @ weights + intercept
    loss = brute_force.mean_log_loss(log_odds, brute_force.extract_labels(test))
    assert (tuned.n, tuned.log_loss) == (len(test), pytest.approx(loss, rel=1e-3))
    assert (
        reports["unpenalized"].penalty == 0
        and reports["unpenalized"].log_loss > tuned.log_loss
    )


def test_only_unpenalized_model_is_evaluated_without_validation_rows(counted, idf):
    df = counted.where(~SPLIT_FRACTION().between(0.6, 0.8))
    tuned, unpenalized = selection.compare_penalized(df, idf).orderBy("model").collect()
    assert (
        tuned == ("penalized", None, unpenalized.n, *[None] * 7)
        and None not in unpenalized
    )
