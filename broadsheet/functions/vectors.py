"""Helpers for working with sparse MLlib vectors without densifying them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPARSE_VECTOR_TYPE = 0


def vector_indices(vector: Column) -> Column:
    """Return the active indices of a sparse vector in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def vector_values(vector: Column) -> Column:
    """Return the values at the active indices of a sparse vector."""
    return F.unwrap_udt(vector)["values"]


def vector_sum(vector: Column) -> Column:
    """Return the sum of a vector's values, or 0 if it has none."""
    return F.aggregate(vector_values(vector), F.lit(0.0), lambda acc, x: acc + x)


def sparse_vector_struct(size: int, indices: Column, values: Column) -> Column:
    """Build the struct that stores a sparse vector in Parquet; it reads back as a vector column."""
    return F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
