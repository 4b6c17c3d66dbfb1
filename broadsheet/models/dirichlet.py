"""Online variational Bayes for latent Dirichlet allocation, vectorized across paragraphs.

Priors, step sizes, sampling and tolerance follow MLlib's online optimizer. MLlib runs inference on
one paragraph at a time, so overhead dominates for short paragraphs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.models.blocks import Block, cached_blocks, feature_lists
from broadsheet.models.packing import PackedFeatures

LEARNING_OFFSET = 1.0

_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
_TOLERANCE = 1e-3

_BLOCK_ENTRIES = 1_000_000
_BLOCKS_PER_TASK = 64
# Entries per inference batch, sized to fit in the CPU cache.
_BATCH_ENTRIES = 24_000
# Above this total paragraph weight, float32 is too imprecise for the convergence tolerance.
_FLOAT32_WEIGHT_LIMIT = 256
# Floor on max-shifted log values, so that the product of two exponentials is a normal float32.
_MIN_LOG_VALUE = -40.0


@dataclass(frozen=True, eq=False)
class _InferenceParams:
    """Inference inputs: the relative topic-word weights (`pulls`) and the topic mixture `prior`."""

    pulls: np.ndarray
    prior: np.ndarray

    @cached_property
    def by_word(self) -> np.ndarray:
        return np.ascontiguousarray(self.pulls.T)


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An LDA model: topic-word Dirichlet parameters (`words`) and the topic mixture `prior`."""

    words: np.ndarray
    prior: np.ndarray

    def with_mixture(self, df: DataFrame) -> DataFrame:
        """Add `mixture`, an array of topic proportions for `features`, which must be non-empty."""
        params_bc = df.sparkSession.sparkContext.broadcast(
            _build_inference_params(self)
        )
        k = len(self.prior)

        @F.arrow_udf("array<double>")
        def infer_mixture(indices: pa.Array, values: pa.Array) -> pa.Array:
            gamma = _infer_topic_mixtures(
                Block.of(indices, values), params_bc.value, np.ones(k)
            )
            offsets = np.arange(len(indices) + 1, dtype=np.int32) * k
            return pa.ListArray.from_arrays(
                offsets, (gamma / gamma.sum(axis=0)).T.ravel()
            )

        return df.withColumn("mixture", infer_mixture(*feature_lists()))


def fit_topics(packed: PackedFeatures, k: int, passes: int, seed: int) -> TopicModel:
    """Fit an LDA model on non-empty vectors, drawing a full-size Poisson bootstrap in each pass."""
    sc = packed.rows.sparkSession.sparkContext
    n_cores = sc.defaultParallelism
    # Use equal-sized tasks in full waves to avoid leaving cores idle in every pass.
    n_tasks = min(
        packed.tasks, n_cores * math.ceil(packed.tasks / (n_cores * _BLOCKS_PER_TASK))
    )
    n_rows = packed.rows.count()
    topic_words = _sample_initial_params(
        np.random.default_rng(seed % 2**64), (k, len(packed.buckets))
    )
    model = TopicModel(topic_words, np.full(k, 1 / k))
    with cached_blocks(
        packed.rows.repartition(n_tasks), F.lit(1), _BLOCK_ENTRIES
    ) as blocks:
        for iteration in range(1, passes + 1):
            params_bc = sc.broadcast(_build_inference_params(model))
            e_step = partial(
                _compute_sufficient_stats, params_bc, (seed % 2**64, iteration)
            )
            stats_rdd = blocks.mapPartitionsWithIndex(e_step).reduceByKey(
                np.add, min(k, n_tasks)
            )
            stats_by_topic = stats_rdd.collectAsMap()
            params_bc.destroy()
            step_size = (LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
            stats = np.array([stats_by_topic[topic] for topic in range(k)], float)
            model = _update_model(model, stats, n_rows, step_size)
    return model


def _compute_sufficient_stats(
    shared: Broadcast, seed: tuple[int, int], partition: int, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each topic's expected word counts, summed expected log proportion and sample size."""
    params = shared.value
    rng = np.random.default_rng([*seed, partition])
    k, n_words = params.pulls.shape
    stats = np.zeros((k, n_words + 2))
    for block in blocks:
        sample_counts = rng.poisson(block.copies)
        sample = replace(block, copies=sample_counts).where(sample_counts > 0)
        gamma = _infer_topic_mixtures(sample, params, _sample_initial_params(rng, k))
        elog_theta = _digamma(gamma) - _digamma(gamma.sum(axis=0))
        stats[:, -2] += elog_theta @ sample.copies
        stats[:, -1] += sample.copies.sum()
        word_ids = sample.indices.astype(np.intp)
        phi = params.pulls.take(word_ids, axis=1)
        for topic_phi, exp_elog_theta in zip(
            phi, _scaled_exp(elog_theta).astype(np.float32)
        ):
            topic_phi *= np.repeat(exp_elog_theta, sample.lengths)
        scale = (
            sample.values * np.repeat(sample.copies, sample.lengths) / phi.sum(axis=0)
        )
        for topic_stats, topic_phi in zip(stats, phi):
            topic_stats[:-2] += np.bincount(word_ids, topic_phi * scale, n_words)
    return enumerate(stats.astype(np.float32))


def _update_model(
    model: TopicModel, stats: np.ndarray, n_rows: int, step_size: float
) -> TopicModel:
    """Update the topics from one pass's statistics, and the prior by a damped Newton step."""
    prior, n_sampled = model.prior, stats[0, -1]
    if not n_sampled:
        return model
    target = stats[:, :-2] * (n_rows / n_sampled) + 1 / len(prior)
    gradient = _digamma(prior.sum()) - _digamma(prior) + stats[:, -2] / n_sampled
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - step_size * (gradient - correction) / hessian_diag
    return TopicModel(
        (1 - step_size) * model.words + step_size * target,
        new_prior if new_prior.min() > 0 else prior,
    )


def _build_inference_params(model: TopicModel) -> _InferenceParams:
    elog_beta = _digamma(model.words) - _digamma(model.words.sum(axis=1, keepdims=True))
    return _InferenceParams(_scaled_exp(elog_beta).astype(np.float32), model.prior)


def _infer_topic_mixtures(
    block: Block, params: _InferenceParams, initial_gamma: np.ndarray
) -> np.ndarray:
    """Return the Dirichlet parameters (gamma) of the topic mixtures, one column per paragraph.

    Paragraphs are batched by length. Once most of a batch has converged, the rest are requeued into
    new batches so that a few stragglers don't hold up the others.
    """
    gamma = np.repeat(initial_gamma[:, None], len(block.lengths), axis=1)
    starts = block.starts()
    pending = np.argsort(-block.lengths, kind="stable")
    while len(pending):
        unconverged = []
        while len(pending):
            max_length = block.lengths[pending[0]]
            batch, pending = np.split(pending, [max(_BATCH_ENTRIES // max_length, 1)])
            positions = np.arange(max_length)[:, None]
            is_valid = positions < block.lengths[batch]
            entry_indices = starts[batch] + positions * is_valid
            exp_elog_beta = params.by_word.take(
                block.indices[entry_indices], axis=0
            ).transpose(0, 2, 1)
            weights = block.values[entry_indices] * is_valid
            gamma[:, batch], is_active = _run_variational_updates(
                gamma[:, batch], exp_elog_beta, weights, params.prior
            )
            unconverged.append(batch[is_active])
        pending = np.concatenate(unconverged)
    return gamma


def _run_variational_updates(
    gamma: np.ndarray, exp_elog_beta: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until most of a batch converges. Return gamma and a mask of unconverged columns."""
    dtype = (
        np.float32 if weights.sum(axis=0).max() <= _FLOAT32_WEIGHT_LIMIT else np.float64
    )
    gamma, exp_elog_beta, weights, prior = (
        np.ascontiguousarray(array, dtype)
        for array in (gamma, exp_elog_beta, weights, prior[:, None])
    )
    is_active = np.ones(gamma.shape[1], bool)
    while 2 * np.count_nonzero(is_active) >= len(is_active):
        exp_elog_theta = _scaled_exp(_digamma(gamma))
        ratios = weights / np.einsum("wkp,kp->wp", exp_elog_beta, exp_elog_theta)
        previous_gamma, gamma = (
            gamma,
            exp_elog_theta * np.einsum("wkp,wp->kp", exp_elog_beta, ratios) + prior,
        )
        is_active &= np.abs(gamma - previous_gamma).sum(axis=0) > _TOLERANCE * len(
            prior
        )
    return gamma, is_active


def _sample_initial_params(
    rng: np.random.Generator, shape: int | tuple[int, int]
) -> np.ndarray:
    return rng.gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, shape)


def _scaled_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate `log_values`, scaling each column to a maximum of 1."""
    return np.exp(np.maximum(log_values - log_values.max(axis=0), _MIN_LOG_VALUE))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to within 2e-5 using three recurrence steps and an asymptotic series."""
    shifted = x + 2.5
    series = shifted + (1 / 24 - 37 / 5760 / (shifted * shifted)) / shifted
    return np.log(series) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _trigamma(x: np.ndarray) -> np.ndarray:
    return sum(1 / (x + i) ** 2 for i in range(50)) + 1 / (x + 49.5)
