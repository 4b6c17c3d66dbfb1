"""Vocabulary statistics for cleaned paragraphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.ordering import ranking_key
from broadsheet.functions.scores import has_party_label, label_name
from broadsheet.functions.text import tokenize
from broadsheet.labels import DEMOCRATIC, REPUBLICAN
from broadsheet.operators.features import inverse_document_frequency, with_bucket
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import top_k_per_group
from broadsheet.operators.summaries import total
from broadsheet.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The error of a frequent-items sketch is at most 3.5 / capacity of the total count.
_FREQUENT_SKETCH_HEADROOM = 16
# Frequent-items sketches are large, so merge them in two stages rather than in a single task.
_MERGE_GROUPS = 512


def explode_words(paragraphs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per `word` occurrence. With `keep_empty`, empty paragraphs yield null."""
    explode_fn = F.explode_outer if keep_empty else F.explode
    return paragraphs.withColumn(
        "word", explode_fn(tokenize(F.col("cleaned_paragraph")))
    )


def word_counts(paragraphs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count each word's occurrences per group as `n_occurrences`."""
    occurrences = explode_words(paragraphs)
    return occurrences.groupBy(*group_cols, "word").agg(
        F.count("*").alias("n_occurrences")
    )


def summarize_buckets(paragraphs: DataFrame) -> DataFrame:
    """Return the word counts and the most frequent word for each non-empty hash bucket."""
    return (
        with_bucket(word_counts(paragraphs))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_words"),
            F.sum("n_occurrences").alias("n_occurrences"),
            F.min_by("word", ranking_key("n_occurrences", "word")).alias("top_word"),
            F.max("n_occurrences").alias("top_occurrences"),
        )
    )


def party_terms(paragraphs: DataFrame) -> DataFrame:
    """Compute each word's count per party and the log ratio of its smoothed relative frequencies.

    A positive `log_ratio` means the word is associated with the democratic label.
    """
    label = F.col("issue_label")
    counts = checkpoint(
        explode_words(paragraphs.where(has_party_label()))
        .groupBy("word")
        .agg(
            F.count_if(label == DEMOCRATIC).alias("dem_count"),
            F.count_if(label == REPUBLICAN).alias("rep_count"),
        )
    )
    dem_log_prob, rep_log_prob = (
        F.log((F.col(count_col) + 1) / counts.agg(F.sum(F.col(count_col) + 1)).scalar())
        for count_col in ("dem_count", "rep_count")
    )
    return counts.withColumn("log_ratio", dem_log_prob - rep_log_prob)


def series_keywords(paragraphs: DataFrame, k: int = 10) -> DataFrame:
    """Return each series' top `k` words by TF-IDF weight, treating paragraphs as documents."""
    # Zipping a paragraph's sorted words with their predecessors identifies each word's first
    # occurrence and leaves one trailing pair with a null word. A single pass therefore yields term
    # frequencies, document frequencies and the paragraph count.
    pairs = F.arrays_zip("words", F.array_prepend("words", ""))
    word = F.col("word")
    counts = checkpoint(
        paragraphs.withColumn(
            "words", F.sort_array(tokenize(F.col("cleaned_paragraph")))
        )
        .select("series", F.inline(pairs).alias("word", "previous"))
        .groupBy("series", "word")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_if(word != F.col("previous")).alias("n_paragraphs"),
        )
    )
    term_counts = counts.where(word.isNotNull())
    num_docs = counts.where(word.isNull()).agg(total("n_occurrences")).scalar()
    idf = checkpoint(
        term_counts.groupBy("word")
        .agg(F.sum("n_paragraphs").alias("doc_freq"))
        .select(
            "word", inverse_document_frequency(F.col("doc_freq"), num_docs).alias("idf")
        )
    )
    tfidf_df = lookup_join(term_counts.drop("n_paragraphs"), idf, ["word"]).withColumn(
        "weight", F.col("n_occurrences") * F.col("idf")
    )
    top_words = top_k_per_group(tfidf_df, ["series"], k, "weight", "word")
    return top_words.select("series", "place", "word", "n_occurrences", "weight")


def influential_words(
    paragraphs: DataFrame, model_table: DataFrame, k: int = 5
) -> DataFrame:
    """Return each series' top `k` words by absolute contribution to a saved model's scores.

    A positive `contribution` favours the democratic label. The model table is broadcast, as it
    has at most one row per bucket.
    """
    weight_diff = F.col("democrat_weight") - F.col("republican_weight")
    contributions = (
        with_bucket(word_counts(paragraphs, ["series"]))
        .join(F.broadcast(model_table), "bucket")
        .withColumn("contribution", F.col("n_occurrences") * F.col("idf") * weight_diff)
        .where(F.col("contribution") != 0)
        .withColumn("strength", F.abs("contribution"))
    )
    top_words = top_k_per_group(contributions, ["series"], k, "strength", "word")
    return top_words.select("series", "place", "word", "n_occurrences", "contribution")


def estimate_vocabulary_size(paragraphs: DataFrame) -> DataFrame:
    """Estimate distinct word counts per label and overall. Only HLL sketches are shuffled."""
    label_sketches = (
        explode_words(paragraphs, keep_empty=True)
        .groupBy("issue_label")
        .agg(
            F.count("word").alias("n_occurrences"),
            F.hll_sketch_agg("word", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    subsets = F.array(label_name(F.col("issue_label")), F.lit("all"))
    default_total_row = paragraphs.sparkSession.range(1).select(
        F.lit("all").alias("subset")
    )
    return (
        label_sketches.withColumn("subset", F.explode(subsets))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("subset")
        .agg(
            total("n_occurrences").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_words"
            ),
        )
    )


def estimate_frequent_words(
    paragraphs: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate each label's most frequent words in a single pass using a fixed-size sketch.

    The result includes every word with at least `min_share` of the label's occurrences, and none
    with less than half that share. The error in `estimate` is below `min_share / 4` of the label's
    occurrences.
    """
    capacity = F.lit(int(_FREQUENT_SKETCH_HEADROOM / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("word"), capacity)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), capacity)
    most_frequent = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share) + 1)
    )
    return (
        explode_words(paragraphs)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("issue_label", "merge_group")
        .agg(F.count("*").alias("n_occurrences"), sketch.alias("sketch"))
        .groupBy("issue_label")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"), merged_sketch.alias("sketch")
        )
        .select(
            "issue_label",
            "n_occurrences",
            F.inline(most_frequent).alias("word", "estimate"),
        )
        .where(F.col("estimate") >= 0.75 * min_share * F.col("n_occurrences"))
        .drop("n_occurrences")
    )
