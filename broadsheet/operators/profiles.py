"""Publication-level TF-IDF vectors, represented as one row per hash bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.labels import LABEL_NAMES, PARTIES
from broadsheet.operators.features import explode_vector, with_tfidf_weight
from broadsheet.operators.summaries import total
from broadsheet.scratch import checkpoint


def sum_tfidf_vectors(
    term_counts_df: DataFrame, group_col: str, doc_freqs: DataFrame
) -> DataFrame:
    """Sum TF-IDF `weight` by group and `bucket`. Paragraphs with no words yield a null bucket."""
    bucket_counts = (
        explode_vector(term_counts_df, "term_counts", "term_count", keep_empty=True)
        .groupBy(group_col, "bucket")
        .agg(F.sum("term_count").alias("term_count"))
    )
    return with_tfidf_weight(bucket_counts, doc_freqs).select(
        group_col, "bucket", "weight"
    )


def party_cosine_similarities(
    term_counts_df: DataFrame, train_df: DataFrame, doc_freqs: DataFrame
) -> DataFrame:
    """Compute the cosine similarity between each series' and each party's TF-IDF vector.

    Party vectors are summed over `train_df`. The similarity is null if either vector is all zeros.
    """
    weight = F.col("weight")
    party_filters = {
        LABEL_NAMES[label]: F.col("issue_label") == label for label in PARTIES
    }
    party_weight_per_bucket = checkpoint(
        sum_tfidf_vectors(train_df, "issue_label", doc_freqs)
        .groupBy("bucket")
        .agg(
            *[
                total(F.when(is_party, weight)).alias(party)
                for party, is_party in party_filters.items()
            ]
        )
    )

    def cosine_similarity(party: str) -> Column:
        party_norm = party_weight_per_bucket.agg(l2_norm(F.col(party))).scalar()
        similarity = F.try_divide(F.col(party), F.col("length") * party_norm)
        return (
            F.when(similarity > 1, 1.0).otherwise(similarity).alias(f"{party}_cosine")
        )

    return (
        sum_tfidf_vectors(term_counts_df, "series", doc_freqs)
        .join(F.broadcast(party_weight_per_bucket), "bucket", "left")
        .groupBy("series")
        .agg(
            l2_norm(weight).alias("length"),
            *[total(weight * F.col(party)).alias(party) for party in party_filters],
        )
        .select("series", *map(cosine_similarity, party_filters))
    )


def l2_norm(weight: Column) -> Column:
    """Aggregate to the L2 norm of a vector represented as one row per bucket."""
    return F.sqrt(F.sum(weight * weight))
