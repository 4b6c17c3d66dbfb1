"""Topic modeling of cleaned paragraphs, with topic shares by party."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import vector_sum
from broadsheet.labels import DEMOCRATIC, REPUBLICAN
from broadsheet.models.dirichlet import LEARNING_OFFSET, fit_topics
from broadsheet.models.packing import PackedFeatures, pack_features
from broadsheet.operators.features import (
    count_terms,
    document_frequencies,
    idf_weights,
    with_features,
)
from broadsheet.operators.summaries import summary_rows
from broadsheet.operators.vocabulary import summarize_buckets
from broadsheet.scratch import materialize

TOPICS_SCHEMA = (
    "topic_no int, top_words string, overall_share double, democratic_share double,"
    " republican_share double, share_gap double"
)

# Terms at or above this IDF (one paragraph in 150) get full weight. More common terms get less.
_FULL_WEIGHT_IDF = 5.0
_MIN_TERM_WEIGHT = 0.01


def compute_party_topics(
    paragraphs: DataFrame,
    k: int = 12,
    words_per_topic: int = 10,
    passes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Fit `k` topics with latent Dirichlet allocation (LDA), without using the labels.

    All words are included through feature hashing, which bounds the model size. Each of the
    `passes` samples as many paragraphs as the corpus has, with replacement, whatever its size.

    Returns each topic's top words and its share of all words and of each party's words. Each
    share column sums to 1, and `share_gap` is democratic minus republican. The result is empty if
    no paragraph contains a word.
    """
    term_counts_df = materialize(
        count_terms(paragraphs, "issue_label", "cleaned_paragraph"), "counted"
    )
    scaled_idf = idf_weights(document_frequencies(term_counts_df)) / _FULL_WEIGHT_IDF
    non_empty_df = term_counts_df.withColumn(
        "n_words", vector_sum(F.col("term_counts"))
    ).where("n_words > 0")
    if non_empty_df.isEmpty():
        return paragraphs.sparkSession.createDataFrame([], TOPICS_SCHEMA)

    features_df = with_features(non_empty_df, (scaled_idf**2).clip(_MIN_TERM_WEIGHT, 1))
    packed = pack_features(features_df, keep=["issue_label", "n_words"])
    top_indices, mixtures_df = _fit_lda(packed, k, words_per_topic, passes, seed)
    return _compute_topic_shares(
        mixtures_df, _get_top_words(top_indices, packed, term_counts_df)
    )


def _fit_lda(
    packed: PackedFeatures, k: int, words_per_topic: int, passes: int, seed: int
) -> tuple[dict[int, list[int]], DataFrame]:
    """Fit LDA and return each topic's top feature indices and the rows with their topic `mixture`.

    Uses MLlib when the data fits in one task. Larger inputs use batched inference, with the same
    algorithm but a different random number stream.
    """
    if packed.tasks > 1:
        batched_model = fit_topics(packed, k, passes, seed)
        ranked_indices = np.argsort(-batched_model.words, axis=1, kind="stable")[
            :, :words_per_topic
        ]
        return dict(enumerate(ranked_indices.tolist())), batched_model.with_mixture(
            packed.rows
        )
    model = LDA(
        k=k,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=LEARNING_OFFSET,
        seed=seed,
    ).fit(packed.rows)
    top_indices = {
        row.topic: row.termIndices
        for row in model.describeTopics(words_per_topic).collect()
    }
    mixture = vector_to_array("topicDistribution")
    return top_indices, model.transform(packed.rows).withColumn("mixture", mixture)


def _get_top_words(
    top_indices: dict[int, list[int]], packed: PackedFeatures, paragraphs: DataFrame
) -> dict[int, str]:
    """Return each topic's top words, representing each hash bucket by its most frequent word."""
    buckets_by_topic = {
        topic: packed.buckets[indices].tolist()
        for topic, indices in top_indices.items()
    }
    buckets_df = summarize_buckets(paragraphs).where(
        F.col("bucket").isin(sum(buckets_by_topic.values(), []))
    )
    word_by_bucket = dict(buckets_df.select("bucket", "top_word").collect())
    return {
        topic: " ".join(map(word_by_bucket.get, buckets))
        for topic, buckets in buckets_by_topic.items()
    }


def _compute_topic_shares(
    mixtures_df: DataFrame, top_words: dict[int, str]
) -> DataFrame:
    """Average the paragraphs' topic mixtures, weighted by word count, overall and by party."""

    def topic_share(topic: int, condition: Column) -> Column:
        n_words = F.when(condition, F.col("n_words"))
        return F.try_divide(F.sum(n_words * F.col("mixture")[topic]), F.sum(n_words))

    aggs_by_topic = {
        topic: {
            "top_words": F.lit(words),
            "overall_share": topic_share(topic, F.lit(True)),
            "democratic_share": topic_share(topic, F.col("issue_label") == DEMOCRATIC),
            "republican_share": topic_share(topic, F.col("issue_label") == REPUBLICAN),
        }
        for topic, words in top_words.items()
    }
    share_gap = F.col("democratic_share") - F.col("republican_share")
    return summary_rows(mixtures_df, "topic_no", aggs_by_topic).withColumn(
        "share_gap", share_gap
    )
