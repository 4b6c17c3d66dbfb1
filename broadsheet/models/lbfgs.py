"""Distributed L-BFGS that keeps coefficients, gradients and history on the executors.

The driver controls the search using a few scalars per pass and collects only the final position.
The history size, line search and convergence criteria match those used by MLlib.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from operator import attrgetter

import numpy as np
from pyspark import RDD, StorageLevel

# Maps a single-element RDD of a position to a single-element RDD of its (loss, gradient).
Objective = Callable[["RDD[np.ndarray]"], "RDD[tuple[float, np.ndarray]]"]

_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE_CONDITION = 0.9
_GRADIENT_TOLERANCE = 1e-8
_MIN_IMPROVEMENT = 1e-10


@dataclass(frozen=True)
class _LineSearchTrial:
    """The loss at step size `step`, with the directional derivatives there and at step size 0."""

    step: float
    loss: float
    gradient_norm: float
    slope: float = 0.0
    first_slope: float = 0.0


@dataclass(frozen=True, eq=False)
class _Iterate:
    position: np.ndarray
    gradient: np.ndarray
    trial: _LineSearchTrial


class _OptimizerState:
    """Recently accepted iterates and pending line search trials, each a checkpointed RDD."""

    def __init__(self, objective: Objective) -> None:
        self.objective = objective
        self.accepted: list[RDD] = []
        self.tried: list[RDD] = []

    def visit(self, position: "RDD[np.ndarray]", step: float = 0.0) -> _LineSearchTrial:
        position.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            # Materialize the position so that each executor does not recompute it.
            position.count()
            parts = [position, self.objective(position), *self.accepted[-1:]]
            iterate = (
                position.context.union(parts)
                .coalesce(1)
                .mapPartitions(partial(_build_iterate, step))
            )
            self.tried.append(iterate.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            iterate.checkpoint()
            return iterate.map(attrgetter("trial")).collect()[0]
        finally:
            position.unpersist()

    def try_step(self, step: float) -> _LineSearchTrial:
        history = self.accepted[0].context.union(self.accepted).coalesce(1)
        return self.visit(
            history.mapPartitions(partial(_compute_next_position, step)), step
        )

    def accept(self) -> None:
        self.accepted.append(self.tried.pop())
        self.keep(_HISTORY_SIZE + 1)

    def keep(self, max_iterates: int) -> None:
        while self.tried:
            self.tried.pop().unpersist()
        while len(self.accepted) > max_iterates:
            self.accepted.pop(0).unpersist()


def minimize(
    objective: Objective,
    initial_position: "RDD[np.ndarray]",
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize `objective` and return the final position. Requires a checkpoint directory."""
    state = _OptimizerState(objective)
    try:
        initial = current = state.visit(initial_position)
        state.accept()
        losses, iterations = [math.inf], 0
        while (
            iterations < max_iterations
            and max(losses[-_LOSS_HISTORY_SIZE:]) - current.loss
            > tolerance * initial.loss
            and current.gradient_norm
            > max(tolerance * current.loss, _GRADIENT_TOLERANCE)
        ):
            step = 1.0 if iterations else 1 / current.gradient_norm
            trial = _line_search(state.try_step, current, step)
            if trial and trial.step * current.gradient_norm >= _MIN_IMPROVEMENT:
                state.accept()
                current, iterations = trial, iterations + 1
                losses.append(trial.loss)
            elif len(state.accepted) > 1:
                # The curvature history may be inaccurate, so reset it and retry steepest descent.
                state.keep(1)
            else:
                break
        return state.accepted[-1].map(attrgetter("position")).collect()[0]
    finally:
        state.keep(0)


def _compute_next_position(
    step: float, history: Iterator[_Iterate]
) -> Iterator[np.ndarray]:
    """Yield the position after a `step` along the search direction from the two-loop recursion."""
    iterates = list(history)
    direction = -iterates[-1].gradient
    scale = 1.0
    corrections = []
    for later, earlier in pairwise(reversed(iterates)):
        position_delta = later.position - earlier.position
        gradient_delta = later.gradient - earlier.gradient
        curvature = np.vdot(position_delta, gradient_delta)
        if not corrections:
            scale = curvature / np.vdot(gradient_delta, gradient_delta)
        alpha = np.vdot(position_delta, direction) / curvature
        direction -= alpha * gradient_delta
        corrections.append((position_delta, gradient_delta, curvature, alpha))
    direction *= scale
    for position_delta, gradient_delta, curvature, alpha in reversed(corrections):
        direction += (
            alpha - np.vdot(gradient_delta, direction) / curvature
        ) * position_delta
    yield iterates[-1].position + step * direction


def _build_iterate(step: float, parts: Iterator) -> Iterator[_Iterate]:
    """Build an iterate from a position, its (loss, gradient) and the previous iterate, if any."""
    position, (loss, gradient), *previous = parts
    slopes = []
    if previous:
        position_delta = position - previous[0].position
        slopes = [
            np.vdot(grad, position_delta) / step
            for grad in (gradient, previous[0].gradient)
        ]
    yield _Iterate(
        position,
        gradient,
        _LineSearchTrial(step, loss, np.linalg.norm(gradient), *slopes),
    )


def _line_search(
    try_step: Callable[[float], _LineSearchTrial], origin: _LineSearchTrial, step: float
) -> _LineSearchTrial | None:
    """Return the last trial if it meets the strong Wolfe conditions (Nocedal and Wright, 3.5)."""

    def violates_armijo(trial: _LineSearchTrial) -> bool:
        return (
            not trial.loss
            <= origin.loss + _SUFFICIENT_DECREASE * trial.step * trial.first_slope
        )

    def satisfies_curvature(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= _CURVATURE_CONDITION * abs(trial.first_slope)

    def zoom(low: _LineSearchTrial, high: _LineSearchTrial) -> _LineSearchTrial | None:
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            trial = try_step(
                _interpolate_cubic(*sorted([low, high], key=attrgetter("step")))
            )
            if violates_armijo(trial) or trial.loss >= low.loss:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                if trial.slope * (high.step - low.step) >= 0:
                    high = low
                low = trial
        return None

    best = None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        trial = try_step(step)
        if not trial.first_slope < 0:
            return None
        if not math.isfinite(trial.loss):
            step /= 2
            continue
        low = best or replace(origin, step=0.0, slope=trial.first_slope)
        if violates_armijo(trial) or (best and trial.loss >= best.loss):
            return zoom(low, trial)
        if satisfies_curvature(trial):
            return trial
        if trial.slope >= 0:
            return zoom(trial, low)
        best, step = trial, 1.5 * step
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step size that minimizes the cubic interpolant, clipped to avoid the endpoints."""
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
