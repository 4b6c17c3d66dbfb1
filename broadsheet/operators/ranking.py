"""Skew-resistant row numbers, running totals and top-k that never send a large group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.ordering import ranking_order, ranking_key
from broadsheet.operators.joins import lookup_join
from broadsheet.scratch import checkpoint

# monotonically_increasing_id() stores the position within the partition in its lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_index(
    df: DataFrame, output_col: str = "row_index", start: int = 0
) -> DataFrame:
    """Prepend a consecutive index column in the current row order, without shuffling the rows."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = _freeze_partitions(df.withColumn("_position", position), [])
    offset_df = _with_partition_offsets(partitioned_df, {output_col: F.lit(1)})
    index = F.col("_position") + F.col(output_col) + start
    return offset_df.select(index.alias(output_col), *df.columns)


def with_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str = "place"
) -> DataFrame:
    """Add a global row number in the given order, starting at 1."""
    return with_row_index(
        _range_partition(df, order).sortWithinPartitions(*order), output_col, start=1
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output_col: str = "place",
) -> DataFrame:
    """Number each group's rows from 1 by offsetting global row numbers by the group's minimum."""
    numbered_df = with_row_number(df, [*map(F.col, group_cols), *order], output_col)
    group_starts = checkpoint(
        numbered_df.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    )
    joined_df = lookup_join(numbered_df, group_starts, group_cols, match_nulls=True)
    return joined_df.select(
        *df.columns, (F.col(output_col) - F.col("_first") + 1).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `values`.

    A plain window would sort each group in a single task. Instead, rows are range partitioned
    evenly, summed within each partition, and offset by the group's total in preceding partitions.
    """
    partitioned_df = _freeze_partitions(
        _range_partition(df, [*group_cols, *order]), group_cols
    )
    running_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (F.col(name) + F.sum(x).over(running_window)).alias(name)
        for name, x in values.items()
    ]
    return (
        _with_partition_offsets(partitioned_df, values)
        # The window's default hash partitioning would send several ranges to the same task.
        .repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
        ).select(*df.columns, *totals)
    )


def top_k_rows(df: DataFrame, k: int, score_col: str, *tiebreakers: str) -> DataFrame:
    """Return the top `k` rows by `score_col`, with a 1-based rank in `place`."""
    entry = F.struct(
        ranking_key(score_col, *tiebreakers), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*ranking_order(score_col, *tiebreakers))
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries.row").alias("position", "row"))
        .select((F.col("position") + 1).alias("place"), "row.*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, score_col: str, *tiebreakers: str
) -> DataFrame:
    """Return the top `k` rows of each group by `score_col`, with a 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so each task sends at most `k` rows per group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*ranking_order(score_col, *tiebreakers))
    )
    return df.withColumn("place", rank).where(F.col("place") <= k)


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Use the source partition ID as the last key so that heavily duplicated keys are split too.
    with_source_id = df.withColumn("_origin", F.spark_partition_id())
    return with_source_id.repartitionByRange(*order, "_origin").drop("_origin")


def _freeze_partitions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each row's partition ID and group key, then checkpoint.

    Range boundaries are sampled, so recomputing could assign rows to different partitions.
    """
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    return checkpoint(
        df.withColumns({"_slice": F.spark_partition_id(), "_group": group_key})
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add the group's sum over all preceding partitions for each entry in `values`."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "_group",
            "_slice",
            *[F.sum(name).over(preceding_window).alias(name) for name in values]
        )
        .dropna("all", subset=list(values))
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast side has
    # at most one row per partition.
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df), ["_group", "_slice"], "left"
    )
    return joined_df.fillna(0, subset=list(values))
