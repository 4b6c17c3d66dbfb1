"""Test that lookup joins return the same rows as plain joins while mitigating key skew."""

import pytest
from pyspark.sql import functions as F

from broadsheet.operators.joins import fits_broadcast, lookup_join
from tests.support import (
    FIXED_PARTITIONS,
    NO_BROADCAST,
    assert_same_rows,
    max_partition_fraction,
    settings,
    table,
)

SKEWED_ROWS = (
    [("hot", 0)] * 40
    + [(None, n) for n in range(20)]
    + [(f"k{n % 9}", n) for n in range(30)]
)
LOOKUP_ROWS = [
    ("hot", "x"),
    ("hot", "x"),
    ("hot", "y"),
    (None, "n"),
    ("k1", "z"),
    ("unused", "u"),
]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_plain_join(spark, how, match_nulls, session_settings):
    df = table(spark, "key string, n int", SKEWED_ROWS)
    lookup_df = table(spark, "key string, tag string", LOOKUP_ROWS)
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, join_condition, how).drop(lookup_df.key).collect()
    with settings(spark, session_settings):
        assert_same_rows(
            lookup_join(df, lookup_df, ["key"], how, match_nulls), expected
        )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=32).select(key.alias("key"))
    lookup_df = spark.range(-1, 30_000).select(
        F.col("id").alias("key"), F.lit("x").alias("tag")
    )
    with settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
        assert max_partition_fraction(lookup_join(df, lookup_df, ["key"], "left")) < 0.1


def test_lookup_side_hot_key_is_spread_across_partitions(spark):
    df = spark.range(-1, 30_000).select(F.col("id").alias("key"))
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    lookup_df = spark.range(30_000, numPartitions=32).select(key.alias("key"))
    with settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        assert max_partition_fraction(lookup_join(df, lookup_df, ["key"])) < 0.1


def test_fits_broadcast_uses_uncompressed_size(spark, tmp_path):
    spark.range(2000).select(F.lit("x" * 1000).alias("tags")).write.parquet(
        f"{tmp_path}/lookup"
    )
    compressible_df = spark.read.parquet(f"{tmp_path}/lookup")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert not fits_broadcast(compressible_df)
        assert not fits_broadcast(compressible_df.select(F.struct("tags").alias("key")))
        assert fits_broadcast(compressible_df.limit(500))


def test_hot_key_in_single_input_partition_is_spread_across_partitions(spark):
    df = spark.range(30_000, numPartitions=1).select(
        F.greatest("id", F.lit(15_000)).alias("key")
    )
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), F.lit("x").alias("tag")
    )
    with settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        assert max_partition_fraction(lookup_join(df, lookup_df, ["key"], "left")) < 0.1
