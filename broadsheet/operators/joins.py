"""Skew-resistant joins using broadcasting, salting and Bloom filters."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from broadsheet.scratch import checkpoint
from broadsheet.session import shuffle_partitions

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
# Salt buckets are smaller than a partition, so a few hashing to the same one don't cause skew.
_SALTS_PER_PARTITION = 4
# Maximum Bloom filter size in 64-bit words. More keys only raise the false positive rate.
_BLOOM_FILTER_WORDS = 1 << 18


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` with a lookup table. `how` is inner, left, semi or anti.

    The lookup's size is measured first. It is broadcast if it fits the session's
    `spark.sql.autoBroadcastJoinThreshold`; otherwise the join is salted. This re-evaluates the
    lookup and may rescan `df`, so checkpoint any input that is expensive to compute. Semi and anti
    joins shuffle only the rows that pass a Bloom filter built from the lookup's keys.
    """
    if match_nulls:
        join_key = F.struct(*on)
        keyed_lookup = lookup.withColumn("_key", join_key).drop(*on)
        return lookup_join(
            df.withColumn("_key", join_key), keyed_lookup, ["_key"], how
        ).drop("_key")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    # The Bloom filter needs matching key types: equal values of different types hash differently.
    if (
        how not in ("semi", "anti")
        or df.select(*on).dtypes != lookup.select(*on).dtypes
    ):
        return salted_join(df, lookup, on, how)
    candidates, unmatched = _split_by_bloom_filter(df, lookup, on)
    joined = salted_join(candidates, lookup, on, how)
    return joined.unionByName(unmatched) if how == "anti" else joined


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in the lookup and rows whose key definitely is not."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = checkpoint(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).select(*df.columns), probed.where(
        ~might_match
    ).select(*df.columns)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df`, and of `lookup` too for inner joins."""
    df_hot_keys = _find_hot_keys(df, on)
    lookup_hot_keys = _find_hot_keys(lookup, on) if how == "inner" else None
    salt_cols = []
    if df_hot_keys is not None:
        salt_cols.append("_row_slice")
        df, lookup = _salt_and_replicate(df, lookup, on, df_hot_keys, salt_cols[-1])
    if lookup_hot_keys is not None:
        salt_cols.append("_lookup_slice")
        lookup, df = _salt_and_replicate(lookup, df, on, lookup_hot_keys, salt_cols[-1])
    return df.join(lookup, [*on, *salt_cols], how).drop(*salt_cols)


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the `_hash` and salt count (`_slices`) of each key too large for one salt bucket.

    Returns None if there are no such keys. There are always fewer hot keys than salt buckets,
    regardless of table size.
    """
    spark = df.sparkSession
    key_counts = df.groupBy(F.xxhash64(*on).alias("_hash")).count()
    n_buckets = shuffle_partitions(spark) * _SALTS_PER_PARTITION
    bucket_size = F.ceil(key_counts.agg(F.sum("count")).scalar() / n_buckets)
    n_salts = F.ceil(F.col("count") / bucket_size).cast("int")
    hot_keys = (
        key_counts.where(n_salts > 1)
        .select("_hash", n_salts.alias("_slices"))
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if len(hot_keys) else None


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df` and replicate matching `other_df` rows for every salt.

    The salt is derived from a row's partition and position, so duplicate rows are spread out too.
    Each partition is sorted first, so that a retried task assigns the same salts.
    """

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*on))
        with_salt_counts = hashed.join(F.broadcast(hot_keys), "_hash", "left")
        return with_salt_counts.select(*df.columns, salt_expr.alias(salt_col))

    n_salts = F.coalesce("_slices", F.lit(1))
    sorted_df = skewed_df.sortWithinPartitions(F.xxhash64(*skewed_df.columns))
    return (
        with_salt(sorted_df, F.pmod(F.hash(F.monotonically_increasing_id()), n_salts)),
        with_salt(other_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured in-memory size of `df` is within the broadcast threshold.

    The planner's own estimate is based on compressed file sizes and can be far too low.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    field_sizes = [
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    ]
    total_bytes = df.agg(F.sum(sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()[0]
    return (total_bytes or 0) <= threshold


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_FIELD_BYTES)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return base_size + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
    return base_size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
