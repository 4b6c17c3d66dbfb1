"""Tests for histograms and kernel density estimates (KDE) against NumPy reference results."""

import numpy as np
import pytest

from broadsheet.operators import distributions
from tests.support import NO_BROADCAST, assert_same_rows, settings, table

RNG = np.random.default_rng(0)
SAMPLES = {
    "saturated": RNG.beta(0.1, 0.1, 20_000),
    "outlier": np.append(RNG.normal(0.01, 1e-4, 5000), 1.0),
    "on the edges": np.arange(21) / 20,
    "narrow": 1 - RNG.random(50) * 1e-5,
    "pair": np.array([0.2, 0.9]),
    "constant": np.full(3, 0.7),
    "single": np.array([0.0]),
}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    rows_with_nulls = [(None, 0.5), ("pair", None), ("unscored", None)]
    return table(
        spark, "series string, democrat_probability double", rows + rows_with_nulls
    ).checkpoint()


@pytest.mark.parametrize("bins", [1, 7, 20])
def test_histogram_matches_numpy(spark, scores, bins):
    expected = []
    for name, values in SAMPLES.items():
        counts, edges = np.histogram(values, bins)
        expected += [
            (name, n, edges[n], edges[n + 1], int(counts[n])) for n in range(bins)
        ]
    with settings(spark, NO_BROADCAST):
        assert_same_rows(
            distributions.histogram(scores, ["series"], bins=bins), expected
        )


def test_histogram_uses_last_bin_when_edges_are_tied(spark):
    values = [(np.nextafter(1.0, 0.0),), (1.0,)]
    bins = distributions.histogram(
        table(spark, "democrat_probability double", values)
    ).collect()
    expected = [
        max(row.bin for row in bins if row.lower_edge <= value) for (value,) in values
    ]
    assert sorted(row.bin for row in bins if row.n) == expected


def test_density_matches_reference_kde(scores):
    expected = []
    for name, values in SAMPLES.items():
        if np.ptp(values) > 0:
            bandwidth = values.std(ddof=1) * len(values) ** -0.2
            for point_no in range(200):
                x = values.min() + point_no * np.ptp(values) / 199
                kernels = np.exp(-(((x - values) / bandwidth) ** 2) / 2)
                density = kernels.mean() / (bandwidth * np.sqrt(2 * np.pi))
                scaled_density = density * len(values) * np.ptp(values) / 20
                expected.append((name, point_no, x, density, scaled_density))
    assert_same_rows(distributions.density(scores, ["series"]), expected)


@pytest.mark.parametrize("points", [2, 13])
def test_density_returns_requested_number_of_points(spark, points):
    values = np.array([0.1, 0.4, 0.45, 0.9])
    df = table(spark, "democrat_probability double", [(value,) for value in values])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    xs = np.linspace(values.min(), values.max(), points)
    kernels = np.exp(-(((xs[:, None] - values) / bandwidth) ** 2) / 2)
    densities = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    actual_df = distributions.density(df, points=points).select(
        "point_no", "x", "density"
    )
    assert_same_rows(actual_df, list(zip(range(points), xs, densities)))


def test_estimated_quantiles_are_within_rank_error_tolerance(scores):
    estimates = distributions.estimate_quantiles(scores, ["series"]).collect()
    assert len(estimates) == 5 * len(SAMPLES)
    for row in estimates:
        values = np.sort(SAMPLES[row.series])
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n == len(values)
        assert np.abs(ranks - row.n * row.pct / 100).min() <= 0.002 * row.n + 1


def test_threshold_values_fall_in_middle_band(spark):
    df = table(
        spark, "democrat_probability double", [(0.39,), (0.4,), (0.7,), (0.7,), (None,)]
    )
    expected = [("democratic", 0, 0.0), ("republican", 1, 0.25), ("between", 3, 0.75)]
    assert_same_rows(distributions.probability_bands(df), expected)


def test_density_shape_is_scale_invariant_for_tiny_values(spark):
    def compute_rescaled_density(scale):
        values = [(value * scale,) for value in (0.0, 1e-20, 3.0)]
        density_df = distributions.density(
            table(spark, "democrat_probability double", values)
        )
        return [row.density * scale for row in density_df.orderBy("point_no").collect()]

    assert compute_rescaled_density(1e-180) == pytest.approx(
        compute_rescaled_density(0.1), rel=1e-9
    )
