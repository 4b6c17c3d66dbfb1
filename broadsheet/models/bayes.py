"""Multinomial naive Bayes: a one-pass baseline for the logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import has_party_label
from broadsheet.functions.vectors import vector_indices, vector_values
from broadsheet.labels import PARTIES
from broadsheet.models.linear import LinearModel
from broadsheet.operators.features import BUCKETS, PARAGRAPH_COUNT_BUCKET


def fit_naive_bayes(term_counts_df: DataFrame, smoothing: float = 1.0) -> LinearModel:
    """Fit the two parties' word distributions and priors, with additive smoothing.

    Unlike MLlib's NaiveBayes, this keeps both parties even if one of them has no rows.
    """
    terms = F.arrays_zip(
        F.array_append(vector_indices(F.col("term_counts")), PARAGRAPH_COUNT_BUCKET),
        F.array_append(vector_values(F.col("term_counts")), 1.0),
    )
    sums_per_bucket = (
        term_counts_df.where(has_party_label())
        .select(
            F.col("issue_label").cast("int"),
            F.inline(terms).alias("bucket", "term_count"),
        )
        .groupBy("issue_label", "bucket")
        .sum("term_count")
        .toArrow()
    )
    party, bucket, count = (column.to_numpy() for column in sums_per_bucket.columns)
    counts = np.full((len(PARTIES), BUCKETS + 1), float(smoothing))
    counts[party, bucket] += count

    word_counts = counts[:, :BUCKETS]
    class_counts = counts[:, PARAGRAPH_COUNT_BUCKET]
    log_p_democratic, log_p_republican = np.log(
        word_counts / word_counts.sum(axis=1, keepdims=True)
    )
    prior_log_odds = np.log(class_counts[1] / class_counts[0])
    return LinearModel.from_log_odds(
        np.ones(BUCKETS), log_p_republican - log_p_democratic, prior_log_odds
    )
