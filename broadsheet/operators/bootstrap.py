"""Cluster bootstrap confidence interval for accuracy, allowing for within-series correlation."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.scores import has_party_label, is_correct
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import with_row_number
from broadsheet.scratch import checkpoint

_SERIES_PER_RANGE = 1024


def accuracy_interval(
    predictions: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute accuracy on party-labelled rows, with a confidence interval bootstrapped by series.

    Each resample draws as many series as the input contains, with replacement. Sampling is seeded,
    so the result is reproducible.
    """
    series_counts = checkpoint(
        predictions.where(has_party_label())
        .dropna(subset=["series", "prediction"])
        .groupBy("series")
        .agg(F.count("*").alias("n"), F.count_if(is_correct()).alias("n_correct"))
    )
    accuracy = (F.sum("n_correct") / F.sum("n")).alias("accuracy")
    accuracies = (
        _resample_series(series_counts, n_resamples, seed)
        .groupBy("resample")
        .agg(accuracy)
    )
    tail_prob = (1 - confidence_level) / 2
    bounds = accuracies.agg(F.percentile("accuracy", [tail_prob, 1 - tail_prob]))
    return (
        series_counts.agg(F.count("*").alias("n_series"), accuracy)
        .withColumn("bounds", bounds.scalar())
        .withColumns(
            {"lower_bound": F.get("bounds", 0), "upper_bound": F.get("bounds", 1)}
        )
        .drop("bounds")
    )


def _resample_series(
    series_counts: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Return one row per draw of each `resample`, with the counts of the sampled series.

    Draws are allocated to ranges of series and then sampled within each range. This has the same
    distribution as sampling from all series, but avoids shuffling individual draws.
    """
    ranges = (
        with_row_number(series_counts, [F.asc("series")])
        .groupBy(F.floor((F.col("place") - 1) / _SERIES_PER_RANGE).alias("range"))
        .agg(F.sort_array(F.collect_list(F.struct("n", "n_correct"))).alias("members"))
    )
    allocations = _allocate_draws(
        series_counts.sparkSession, series_counts.count(), n_resamples, seed
    )
    sample_index = F.pmod(
        F.xxhash64(F.lit(seed), "resample", "range", "draw"), F.size("members")
    )
    return (
        lookup_join(allocations, checkpoint(ranges), ["range"])
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "n_draws")))
        .select("resample", F.get("members", sample_index.cast("int")).alias("drawn"))
        .select("resample", "drawn.*")
    )


def _allocate_draws(
    spark: SparkSession, n_series: int, n_resamples: int, seed: int
) -> DataFrame:
    """Return the number of draws per resample and range, omitting ranges with no draws."""

    def sample_draw_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        range_probs = (
            np.diff(np.arange(0, n_series, _SERIES_PER_RANGE), append=n_series)
            / n_series
        )
        for batch in batches:
            for resample_id in batch["id"].to_pylist():
                draw_counts = np.random.default_rng([seed, resample_id]).multinomial(
                    n_series, range_probs
                )
                range_ids = np.flatnonzero(draw_counts)
                columns = [
                    np.full_like(range_ids, resample_id),
                    range_ids,
                    draw_counts[range_ids],
                ]
                yield pa.record_batch(columns, names=["resample", "range", "n_draws"])

    resample_ids = spark.range(n_resamples if n_series else 0)
    return resample_ids.mapInArrow(
        sample_draw_counts, "resample long, range long, n_draws long"
    )
