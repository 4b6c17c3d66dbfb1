"""Aggregation helpers for reports with a fixed set of rows that appear even when no data matches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summary_rows(
    df: DataFrame, key_col: str, aggs_by_key: Mapping[str | int, Mapping[str, Column]]
) -> DataFrame:
    """Return one row of named aggregates per key in `aggs_by_key`, computed in a single pass."""
    structs = [
        F.struct(
            F.lit(key).alias(key_col),
            *[expr.alias(name) for name, expr in aggs.items()]
        )
        for key, aggs in aggs_by_key.items()
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline_outer("lines"))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))
