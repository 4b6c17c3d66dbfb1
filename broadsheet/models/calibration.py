"""Platt scaling: a slope and an intercept that turn overconfident margins into probabilities."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import TrainingError
from broadsheet.functions.scores import has_party_label, log_loss, softmax
from broadsheet.labels import PARTIES, REPUBLICAN

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-14
# Increases in mean loss below this are floating-point noise from the summation order.
_LOSS_TOLERANCE = 1e-10
# Margins beyond this multiple of the 90th percentile of nonzero absolute margins are outliers.
_OUTLIER_FACTOR = 10


def fit_calibration(predictions: DataFrame) -> DataFrame:
    """Fit Platt scaling on party-labelled rows and return one row with its parameters and log loss.

    The calibrated republican log odds are `slope` * margin + `intercept`. If a party is missing or
    the margins perfectly separate the parties, no finite optimum exists and `slope`, `intercept`
    and `log_loss` are null.
    """
    margin = F.col("margin")
    label = F.col("issue_label")
    labelled_df = predictions.where(has_party_label() & margin.isNotNull()).select(
        margin, label
    )
    slope, intercept = (
        F.lit(value).cast("double") for value in _fit_slope_and_intercept(labelled_df)
    )
    return labelled_df.agg(
        F.count("*").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.avg(log_loss(slope * margin + intercept, label)).alias("log_loss"),
    )


def _fit_slope_and_intercept(df: DataFrame) -> tuple[float | None, float | None]:
    """Fit on clipped margins, then refit on the unclipped margins if there are outliers.

    Starting from a slope of zero, a single extreme margin would dominate the Hessian. MLlib's
    solver standardizes its inputs, so it stops far from the optimum for the same reason.
    """
    margin = F.col("margin")
    dem_margin, rep_margin = (
        F.when(F.col("issue_label") == party, margin) for party in PARTIES
    )
    classes_overlap, slope_is_positive, max_margin, p90_margin = df.agg(
        (F.max(dem_margin) > F.min(rep_margin))
        & (F.max(rep_margin) > F.min(dem_margin)),
        F.avg(rep_margin) > F.avg(dem_margin),
        F.max(F.abs(margin)),
        F.percentile_approx(F.nullifzero(F.abs(margin)), 0.9, 1000),
    ).first()
    if not classes_overlap:
        return None, None
    scale = min(max_margin, _OUTLIER_FACTOR * p90_margin)
    params = _minimize_log_loss(
        df, F.greatest(F.least(margin, F.lit(scale)), F.lit(-scale)) / scale
    )
    if scale < max_margin and (params[0] > 0) == slope_is_positive:
        params = _minimize_log_loss(df, margin / scale, first_step=params)
    elif scale < max_margin:
        # The outliers flip the sign of the slope, so the optimum lies on their scale.
        scale = max_margin
        params = _minimize_log_loss(df, margin / max_margin)
    return params[0] / scale, params[1]


def _minimize_log_loss(
    df: DataFrame, margin: Column, first_step: Sequence[float] = (0.0, 0.0)
) -> list[float]:
    """Run damped Newton's method from zero slope and intercept, with one aggregation per step."""
    params = np.zeros(2)
    step = np.array(first_step)
    best_loss = math.log(2)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _loss_and_derivatives(
            df, margin, *(params + step).tolist()
        )
        if not loss <= best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        if not np.isfinite([gradient, *hessian]).all():
            raise TrainingError(
                "The margins span too many orders of magnitude to be calibrated."
            )
        params, best_loss = params + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if -step @ gradient <= _CONVERGENCE_TOLERANCE:
            return (params + step).tolist()
    raise TrainingError(
        f"The calibration did not converge in {_MAX_ITERATIONS} passes."
    )


def _loss_and_derivatives(
    df: DataFrame, margin: Column, slope: float, intercept: float
) -> tuple[float, list[float], list[list[float]]]:
    label = F.col("issue_label")
    log_odds = slope * margin + intercept
    p_democratic, p_republican = softmax([F.lit(0.0), log_odds])
    error = F.when(label == REPUBLICAN, -p_democratic).otherwise(p_republican)
    inputs = [margin, F.lit(1.0)]
    gradient = [F.avg(error * x) for x in inputs]
    hessian = [
        F.array([F.avg(p_democratic * p_republican * x * y) for x in inputs])
        for y in inputs
    ]
    return df.agg(
        F.avg(log_loss(log_odds, label)), F.array(gradient), F.array(hessian)
    ).first()
