"""Model inspection: the most predictive words and publication-level predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.labels import DEMOCRATIC, LABEL_NAMES, REPUBLICAN
from broadsheet.models.linear import LinearModel, argmax_label
from broadsheet.operators.vocabulary import summarize_buckets

TOP_WORDS_SCHEMA = "party string, place int, bucket int, word string, weight double"

_TOP_BUCKETS_SCHEMA = pa.schema(
    {"party": "string", "place": "int32", "bucket": "int32", "weight": "double"}
)


def top_words(model: LinearModel, paragraphs: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` buckets with the strongest coefficients for each party in a two-party model.

    Each bucket is labelled with its most frequent word in `paragraphs`. `weight` is its coefficient
    in the republican log odds.
    """
    weights = model.weights[1] - model.weights[0]
    top_buckets = [
        {
            "party": LABEL_NAMES[label],
            "place": rank,
            "bucket": bucket,
            "weight": weights[bucket],
        }
        for label, party_weights in [(DEMOCRATIC, -weights), (REPUBLICAN, weights)]
        for rank, bucket in enumerate(
            np.argsort(-party_weights, kind="stable")[:k], start=1
        )
        if party_weights[bucket] > 0
    ]
    buckets_df = paragraphs.sparkSession.createDataFrame(
        pa.Table.from_pylist(top_buckets, _TOP_BUCKETS_SCHEMA)
    )
    return (
        summarize_buckets(paragraphs)
        .join(F.broadcast(buckets_df), "bucket")
        .select("party", "place", "bucket", F.col("top_word").alias("word"), "weight")
    )


def series_probabilities(model: LinearModel, paragraphs: DataFrame) -> DataFrame:
    """Return each series' mean probability for all four labels, and its most probable label."""
    means = {
        f"mean_p{label:.0f}": F.avg(probability)
        for label, probability in model.probabilities().items()
    }
    return (
        model.with_margins(paragraphs)
        .groupBy("series")
        .agg(
            F.count("*").alias("n_paragraphs"),
            F.min("issue_label").alias("catalog_label"),
            *[mean.alias(name) for name, mean in means.items()],
        )
        .withColumn(
            "predicted_label", argmax_label(tuple(LABEL_NAMES), F.array(*means))
        )
    )
