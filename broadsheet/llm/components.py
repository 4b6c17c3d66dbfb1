"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to the minimum id in its component (`other_id`), omitting the minimum.

    `edges` has the same two columns and is undirected; self-loops and nulls are ignored. Each
    iteration hooks a node's smaller neighbours onto the smallest of them, then applies one step of
    pointer jumping, which halves long chains. The number of edges never grows.

    The minimum neighbours are partially aggregated and materialized before the join. That leaves
    plain shuffles on both sides, so Spark's skew join can split the partition of a hub node.
    """
    ends = F.greatest("doc_id", "other_id").alias("node"), F.least(
        "doc_id", "other_id"
    ).alias("to")
    pointers = edges.select(*ends).where(F.col("node") != F.col("to"))
    while True:
        min_neighbours = materialize(
            pointers.groupBy("node").agg(F.min("to").alias("best")), "smallest"
        )
        is_min = F.col("to") == F.col("best")
        hooked = pointers.join(min_neighbours, "node").select(
            F.when(is_min, F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("best").alias("to"),
            (~is_min).alias("moved"),
        )
        jumped = hooked.join(min_neighbours.toDF("to", "beyond"), "to", "left").select(
            "node",
            F.coalesce("beyond", "to").alias("to"),
            (F.col("moved") | F.col("beyond").isNotNull()).alias("moved"),
        )
        materialized = materialize(jumped, "pointers")
        if materialized.where("moved").isEmpty():
            return min_neighbours.toDF("doc_id", "other_id")
        pointers = materialized.drop("moved")
