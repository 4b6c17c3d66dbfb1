"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OVERSAMPLING_FACTOR = 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so no other column can collide with a temporary one."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing any with the same name."""
    temp_col = temp_column_name("result")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def apply_in_arrow(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Call `applyInArrow` with any callable. Spark only accepts a function with type hints."""

    def wrapper(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(wrapper, schema)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores. Larger input isn't shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    threshold = cores // 2
    if not 0 < len(df.inputFiles()) <= threshold:
        return df
    n_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(cores) if n_nonempty_partitions <= threshold else df


def hash_sample(df: DataFrame, size: int, hash_col: Column) -> DataFrame:
    """Sample up to `size` rows, taking those with the smallest 64-bit hash in `hash_col`.

    Large hashes are filtered out first. Otherwise every partition would send `size` rows to a
    single task.
    """
    fraction = 2 * (size + _OVERSAMPLING_FACTOR) / max(df.count(), 1)
    return df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(size)
