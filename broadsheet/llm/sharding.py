"""Split a corpus into contiguous shards of nearly equal byte size using a global prefix sum.

Documents are range-partitioned by id. A document's byte offset in the corpus is the total size of
the preceding ranges plus a running sum within its own range, so no task processes more than one
range at a time. The range bounds are literals in the query plan, so documents are shuffled once and
a retried task gets the same rows. Only built-in functions are used.
"""

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError
from broadsheet.llm.expressions import constant
from broadsheet.llm.frames import (
    hash_sample,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from broadsheet.scratch import materialize
from broadsheet.session import shuffle_partitions

_SAMPLED_KEYS_PER_RANGE = 32
_MIN_LONG = -(1 << 63)


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (consecutive from 0 within the shard).

    `size` is the UTF-8 byte length of the text plus one for a delimiter; a null text has size 1.
    Documents are ordered by `doc_id`, nulls first, and assigned to the shard containing their
    middle byte. A shard's size therefore differs from the mean by at most the largest document, and
    a shard can be empty if a document exceeds the mean shard size. Rows with the same id are
    ordered by a hash of their text, and duplicate rows get adjacent slots. Existing `size`, `shard`
    and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ConfigurationError(f"There must be at least one shard, not {n_shards}.")
    meta_col = temp_column_name("entry")
    keyed_df = docs.withColumn(meta_col, _key_and_size(copy=F.lit(0)))
    meta_df = materialize(keyed_df.select(meta_col), "shard-ledger")
    key = F.col(meta_col)["key"]
    size = F.col(meta_col)["size"]

    bounds = _sample_range_bounds(meta_df, key)
    if any(lower == upper for lower, upper in pairwise(bounds)):
        # Duplicate rows fill an entire range. Break the tie with a positional row id, which is
        # nondeterministic and must be materialized to stay stable.
        numbered_df = docs.withColumn(
            meta_col, _key_and_size(copy=F.monotonically_increasing_id())
        )
        keyed_df = materialize(numbered_df, "shard-entries")
        meta_df = keyed_df.select(meta_col)
        bounds = _sample_range_bounds(meta_df, key)
    range_id = _range_index(key, bounds)
    byte_offsets, row_offsets = _compute_range_offsets(
        meta_df, range_id, size, len(bounds) + 1
    )
    window_spec = (
        Window.partitionBy(range_id)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = constant(byte_offsets, "array<long>")[range_id] + F.sum(size).over(
        window_spec
    )
    row_index = (
        constant(row_offsets, "array<long>")[range_id]
        + F.row_number().over(window_spec)
        - 1
    )
    doubled_midpoint = (2 * end_offset - size).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", doubled_midpoint * n_shards, F.lit(2 * max(byte_offsets[-1], 1))
    )
    assignment = F.struct(
        size.alias("size"), shard.cast("int").alias("shard"), row_index.alias("slot")
    )

    shard_counts = dict(
        with_struct_fields(meta_df, assignment).groupBy("shard").count().collect()
    )
    shard_offsets = list(
        accumulate((shard_counts.get(i, 0) for i in range(n_shards)), initial=0)
    )
    slot = F.col("slot") - constant(shard_offsets, "array<long>")[F.col("shard")]
    return (
        with_struct_fields(keyed_df, assignment).withColumn("slot", slot).drop(meta_col)
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 16) -> None:
    """Write each shard as the Parquet partition `shard=N` under `path`, which must not exist."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _key_and_size(copy: Column) -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_LONG))
    tiebreaker = F.xxhash64(text_or_empty())
    key = F.struct(
        doc_id.alias("id"), tiebreaker.alias("tie"), copy.cast("long").alias("copy")
    )
    size = F.octet_length(text_or_empty()).cast("long") + 1
    return F.struct(key.alias("key"), size.alias("size"))


def _sample_range_bounds(meta_df: DataFrame, key: Column) -> list[dict]:
    """Sample bounds for one range per shuffle partition. They affect performance, not results."""
    sample_size = shuffle_partitions(meta_df.sparkSession) * _SAMPLED_KEYS_PER_RANGE
    # Hash the row position too; otherwise either all or none of a key's duplicates are sampled.
    keys_df = meta_df.select(
        key.alias("key"), F.monotonically_increasing_id().alias("position")
    )
    sample_df = hash_sample(keys_df, sample_size, F.xxhash64("key", "position"))
    keys = sorted(row.key for row in sample_df.collect())
    return [bound.asDict() for bound in keys[::_SAMPLED_KEYS_PER_RANGE][1:]]


def _range_index(key: Column, bounds: list[dict]) -> Column:
    """Return the number of bounds less than or equal to the key, using binary search."""
    bounds_array = constant(bounds, "array<struct<id: long, tie: long, copy: long>>")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(constant(steps, "array<int>"), F.lit(0), advance)


def _compute_range_offsets(
    meta_df: DataFrame, range_id: Column, size: Column, n_ranges: int
) -> tuple[list[int], list[int]]:
    """Return the starting byte and row offsets of each range, each list ending with the total."""
    sizes, counts = [0] * n_ranges, [0] * n_ranges
    for index, n_bytes, n_rows in (
        meta_df.groupBy(range_id).agg(F.sum(size), F.count("*")).collect()
    ):
        sizes[index], counts[index] = n_bytes, n_rows
    return list(accumulate(sizes, initial=0)), list(accumulate(counts, initial=0))
