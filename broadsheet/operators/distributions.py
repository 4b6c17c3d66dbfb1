"""Score distributions: histograms, kernel density estimates and quantiles."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import lookup_join
from broadsheet.operators.summaries import summary_rows
from broadsheet.scratch import checkpoint

SCORE = "democrat_probability"
BINS = 20
DENSITY_POINTS = 200

# With cells one bandwidth wide, this degree keeps the truncation error below 1e-19 per value.
_TAYLOR_DEGREE = 24
# Beyond this many bandwidths the kernel is zero in double precision.
_KERNEL_REACH = 40
# Grid points aggregated per row. Higher values mean fewer groups but slower query planning.
_POINTS_PER_ROW = 8
# Squaring values below this threshold may underflow, so they are rescaled by a power of two.
_UNDERFLOW_THRESHOLD = 1e-100
_RESCALE_FACTOR = 2.0**600
# The rank error of an approximate quantile is at most the value count divided by this.
_QUANTILE_ACCURACY = 1000


def histogram(
    df: DataFrame, group_cols: Sequence[str] = (), column: str = SCORE, bins: int = BINS
) -> DataFrame:
    """Count each group's values in equal-width bins over its own range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant group uses a
    range of width 1 centred on its value.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    with_bounds = _with_group_stats(
        df, group_cols, column, low=F.min(value) - padding, high=F.max(value) + padding
    )

    def bin_edge(index: Column | int) -> Column:
        return low + index * ((high - low) / bins)

    def find_bin(first: int, last: int) -> Column:
        # Binary search the edges, since dividing by the bin width can round inconsistently with them.
        if first == last:
            return F.lit(first)
        middle = (first + last + 1) // 2
        upper_half = F.when(value >= bin_edge(middle), find_bin(middle, last))
        return upper_half.otherwise(find_bin(first, middle - 1))

    bin_index = F.col("bin")
    return (
        with_bounds.withColumn("bin", find_bin(0, bins - 1))
        .groupBy(*group_cols, "low", "high")
        .agg(
            F.array(*[F.count_if(bin_index == i) for i in range(bins)]).alias("counts")
        )
        .select(
            *group_cols, "low", "high", F.posexplode_outer("counts").alias("bin", "n")
        )
        .withColumn("lower_edge", bin_edge(bin_index))
        .withColumn(
            "upper_edge",
            F.when(bin_index < bins - 1, bin_edge(bin_index + 1)).otherwise(high),
        )
        .select(*group_cols, "bin", "lower_edge", "upper_edge", "n")
    )


def density(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    column: str = SCORE,
    points: int = DENSITY_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Evaluate each group's Gaussian KDE on a uniform grid over its range, with Scott's bandwidth.

    `scaled_density` is scaled to match a histogram with `bins` bins. Groups with fewer than two
    distinct values produce no rows.

    Uses the fast Gauss transform (Greengard and Strain, 1991). For a value at offset d from its
    cell centre and a grid point at distance u, both in bandwidths, the kernel factors into
    exp(-u^2/2) * sum_k u^k * [d^k * exp(-d^2/2) / k!]. The bracketed terms are summed per cell in
    one pass, so only cells, not values, are paired with grid points. No precision is lost.
    """
    low, high, n, bandwidth = map(F.col, ["low", "high", "n", "bandwidth"])
    group_keys = [*group_cols, "low", "high", "n", "bandwidth"]
    cells = _cell_moments(df, group_cols, column)
    moments = [F.col(f"moment_{k}") for k in reversed(range(_TAYLOR_DEGREE + 1))]

    def grid_x(point_no: Column) -> Column:
        return low + point_no * (high - low) / (points - 1)

    def kernel_sum(distance: Column) -> Column:
        polynomial = reduce(lambda acc, moment: acc * distance + moment, moments)
        kernels = F.exp(-distance * distance / 2) * polynomial
        return F.sum(F.when(F.abs(distance) < _KERNEL_REACH, kernels).otherwise(0.0))

    batch_start = F.col("first_point")
    point_no = F.col("point_no")
    batch_starts = F.sequence(F.lit(0), F.lit(points - 1), F.lit(_POINTS_PER_ROW))
    distances = {
        f"distance_{step}": (grid_x(batch_start + step) - F.col("centre")) / bandwidth
        for step in range(_POINTS_PER_ROW)
    }
    return (
        # Repartition the few cells by group to avoid shuffling the much larger cell-point pairs.
        (cells.repartition(*group_cols) if group_cols else cells)
        .withColumn("first_point", F.explode(batch_starts))
        .withColumns(distances)
        .groupBy(*group_keys, batch_start)
        .agg(F.array(*[kernel_sum(F.col(name)) for name in distances]).alias("sums"))
        .select(
            *group_keys,
            batch_start,
            F.posexplode_outer("sums").alias("step", "kernels"),
        )
        .withColumn("point_no", batch_start + F.col("step"))
        .where(point_no < points)
        .withColumn(
            "density", F.col("kernels") / (n * bandwidth * math.sqrt(2 * math.pi))
        )
        .withColumn("scaled_density", F.col("density") * n * (high - low) / bins)
        .select(
            *group_cols,
            "point_no",
            grid_x(point_no).alias("x"),
            "density",
            "scaled_density",
        )
    )


def _cell_moments(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Sum the Taylor terms of the values in each non-empty cell of each group."""
    value, low, bandwidth, offset = map(F.col, ["value", "low", "bandwidth", "offset"])
    rescaled_stddev = F.stddev_samp(value * _RESCALE_FACTOR) / _RESCALE_FACTOR
    stddev = F.when(
        F.max(F.abs(value)) < _UNDERFLOW_THRESHOLD, rescaled_stddev
    ).otherwise(F.stddev_samp(value))
    stats = {
        "low": F.min(value),
        "high": F.max(value),
        "n": F.count("*"),
        "bandwidth": F.greatest(
            stddev * F.pow(F.count("*"), -1 / 5), F.lit(math.ulp(0.0))
        ),
    }
    # Halving the exponent keeps the expression tree shallow. Spark takes seconds to plan a deep one.
    powers = [F.lit(1.0), offset]
    for k in range(2, _TAYLOR_DEGREE + 1):
        powers.append(powers[k // 2] * powers[k - k // 2])
    moments = [
        (F.sum(F.col("kernel") * power) / float(math.factorial(k))).alias(f"moment_{k}")
        for k, power in enumerate(powers)
    ]
    return (
        _with_group_stats(df, group_cols, column, **stats)
        .where(F.col("high") > low)
        .withColumn(
            "centre", low + (F.floor((value - low) / bandwidth) + 0.5) * bandwidth
        )
        .withColumn("offset", (value - F.col("centre")) / bandwidth)
        .withColumn("kernel", F.exp(-offset * offset / 2))
        .groupBy(*group_cols, *stats, "centre")
        .agg(*moments)
    )


def probability_bands(
    df: DataFrame, democratic_above: float = 0.7, republican_below: float = 0.4
) -> DataFrame:
    """Return the count and share of scores in the democratic, republican and in-between bands."""
    score = F.col(SCORE)
    bands = {
        "democratic": score > democratic_above,
        "republican": score < republican_below,
        "between": score.between(republican_below, democratic_above),
    }
    band_aggs = {
        band: {
            "n": F.count_if(in_band),
            "share": F.try_divide(F.count_if(in_band), F.count(score)),
        }
        for band, in_band in bands.items()
    }
    return summary_rows(df, "band", band_aggs)


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str = SCORE,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate quantiles per group from mergeable sketches. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)), "estimates")
    return (
        df.dropna(subset=[*group_cols, column])
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(*group_cols, "n", F.inline(pairs).alias("pct", "estimate"))
        .select(*group_cols, "pct", "n", "estimate")
    )


def _with_group_stats(
    df: DataFrame, group_cols: Sequence[str], column: str, **stats: Column
) -> DataFrame:
    """Return the non-null values of `column` as `value`, joined with their group's aggregates."""
    values = df.select(*group_cols, F.col(column).alias("value")).dropna()
    agg_exprs = [stat.alias(name) for name, stat in stats.items()]
    if group_cols:
        return lookup_join(
            values, checkpoint(values.groupBy(*group_cols).agg(*agg_exprs)), group_cols
        )
    global_stats = values.agg(F.struct(*agg_exprs)).scalar()
    return values.withColumn("overall", global_stats).select("value", "overall.*")
