"""Test distributed row numbering and running totals against plain window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from broadsheet.functions.ordering import ranking_order
from broadsheet.operators import ranking
from tests.support import (
    FIXED_PARTITIONS,
    assert_same_rows,
    max_partition_fraction,
    settings,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return data with half its rows in group 0, mostly duplicates. Both columns contain nulls."""
    row_id = F.col("id")
    return spark.range(6000, numPartitions=16).select(
        F.when(row_id % 2 == 0, 0).when(row_id % 101 > 0, row_id % 37).alias("group"),
        F.when((row_id % 2 == 0) & (row_id % 6 > 0), 0.5)
        .when(row_id % 53 > 0, row_id % 997 / 997)
        .alias("score"),
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_match_plain_window(spark, skewed, by):
    order = ranking_order("score", "group")
    sum_exprs = {"place": F.lit(1), "sum": F.coalesce("score", F.lit(0.0))}
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected_df = skewed.select(
        "*", *[F.sum(expr).over(window) for expr in sum_exprs.values()]
    )
    assert_same_rows(
        ranking.with_running_totals(skewed, by, order, sum_exprs), expected_df.collect()
    )


def test_row_number_matches_plain_window(spark, skewed):
    order = ranking_order("score", "group")
    expected_df = skewed.select(F.row_number().over(Window.orderBy(*order)), "*")
    assert_same_rows(ranking.with_row_number(skewed, order), expected_df.collect())


def test_skewed_groups_and_duplicates_are_spread_across_partitions(spark, skewed):
    order = ranking_order("score", "group")
    with settings(spark, FIXED_PARTITIONS):
        totals_df = ranking.with_running_totals(
            skewed, ["group"], order, {"place": F.lit(1)}
        )
        assert max_partition_fraction(totals_df.where(F.col("place") > 0)) < 0.1
        assert max_partition_fraction(ranking.with_row_number(skewed, order)) < 0.1


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_row_index_is_contiguous_across_uneven_partitions(spark, n_rows):
    df = spark.range(n_rows).repartition(7, F.col("id") % 5)
    indexes = [row.row_index for row in ranking.with_row_index(df).collect()]
    assert sorted(indexes) == list(range(n_rows))


def test_ties_are_broken_by_code_point_with_nulls_last(spark):
    tied_rows = [(1.0, name) for name in ["", "Z", "\ufffd", "𝔞", None]]
    sorted_rows = [(2.0, "z"), *tied_rows, (None, "a")]
    df = table(spark, "score double, name string", reversed(sorted_rows))
    expected = [(rank, *row) for rank, row in enumerate(sorted_rows, start=1)]
    assert ranking.top_k_rows(df, 10, "score", "name").collect() == expected
    assert ranking.top_k_rows(df, 4, "score", "name").collect() == expected[:4]
