"""Hashed TF-IDF vectors.

Tables and arrays with one entry per hash bucket are bounded in size, regardless of corpus size.
"""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import tokenize
from broadsheet.functions.vectors import vector_indices, vector_values
from broadsheet.operators.summaries import total
from broadsheet.scratch import checkpoint

BUCKETS = 1 << 18

# Sentinel bucket for the total paragraph count, including paragraphs with no tokens. It makes a
# frequency table self-contained, and lets two tables be merged by summing their counts.
PARAGRAPH_COUNT_BUCKET = -1


def with_words(paragraphs: DataFrame) -> DataFrame:
    """Add `words`, the tokens of `cleaned_paragraph`."""
    return paragraphs.withColumn("words", tokenize(F.col("cleaned_paragraph")))


def with_term_counts(paragraphs: DataFrame) -> DataFrame:
    """Add `term_counts`, a sparse vector that counts `words` by their MurmurHash3 bucket."""
    hashing_tf = HashingTF(
        numFeatures=BUCKETS, inputCol="words", outputCol="term_counts"
    )
    return hashing_tf.transform(paragraphs)


def count_terms(paragraphs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the `term_counts` of each cleaned paragraph."""
    return with_term_counts(with_words(paragraphs)).select(*keep_cols, "term_counts")


def with_bucket(vocabulary: DataFrame) -> DataFrame:
    """Add the `bucket` of each `word`. Uses HashingTF, as SQL's hash() differs from MLlib's."""
    hashed = with_term_counts(vocabulary.withColumn("words", F.array("word")))
    bucket = F.explode(vector_indices(F.col("term_counts")))
    return hashed.select(*vocabulary.columns, bucket.alias("bucket"))


def scale_vectors(
    df: DataFrame, input_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add `output_col`: the element-wise product of the `input_col` vector and `factors`."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(factors), inputCol=input_col, outputCol=output_col
    )
    return scaler.transform(df)


def with_features(term_counts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Add `features`: `term_counts` times the IDF weights, without length normalization."""
    return scale_vectors(term_counts, "term_counts", idf, "features")


def explode_vector(
    df: DataFrame, vector_col: str, value_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode a sparse vector into one row per entry, with columns `bucket` and `value_col`.

    With `keep_empty`, an empty vector produces one row in which both are null.
    """
    entries = F.arrays_zip(
        vector_indices(F.col(vector_col)), vector_values(F.col(vector_col))
    )
    inline_fn = F.inline_outer if keep_empty else F.inline
    return df.select("*", inline_fn(entries).alias("bucket", value_col)).drop(
        vector_col
    )


def document_frequencies(
    term_counts: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count the paragraphs containing each bucket. A `weight` value of -1 subtracts a paragraph."""
    buckets = F.concat(
        vector_indices(F.col("term_counts")), F.array(F.lit(PARAGRAPH_COUNT_BUCKET))
    )
    return (
        term_counts.withColumn("bucket", F.explode(buckets))
        .groupBy("bucket")
        .agg((F.sum(weight) if weight else F.count("*")).alias("doc_freq"))
    )


def inverse_document_frequency(doc_freq: Column, n_paragraphs: Column) -> Column:
    """Compute the smoothed IDF: 0 for a term in every paragraph, finite for an unseen term."""
    return F.log((n_paragraphs + 1) / (doc_freq + 1))


def idf_table(frequencies: DataFrame) -> DataFrame:
    """Add `idf` to a document frequency table and drop the sentinel bucket."""
    frequencies = checkpoint(frequencies)
    idf = inverse_document_frequency(F.col("doc_freq"), _paragraph_count(frequencies))
    return frequencies.where(F.col("bucket") != PARAGRAPH_COUNT_BUCKET).withColumn(
        "idf", idf
    )


def idf_weights(frequencies: DataFrame) -> np.ndarray:
    """Return a dense array with the IDF of every bucket, including unused ones."""
    table = frequencies.select("bucket", "doc_freq").toArrow()
    counts = np.zeros(BUCKETS + 1)
    counts[table["bucket"].to_numpy()] = table["doc_freq"].to_numpy()
    return np.log((counts[PARAGRAPH_COUNT_BUCKET] + 1) / (counts[:BUCKETS] + 1))


def with_tfidf_weight(terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add the TF-IDF `weight` to rows that have a `bucket` and a `term_count`.

    `unseen` flags buckets that are missing from the frequency table.
    """
    frequencies = checkpoint(frequencies)
    doc_freq = F.coalesce("doc_freq", F.lit(0))
    idf = inverse_document_frequency(doc_freq, _paragraph_count(frequencies))
    return terms.join(F.broadcast(frequencies), "bucket", "left").select(
        *terms.columns,
        (F.col("term_count") * idf).alias("weight"),
        (doc_freq == 0).alias("unseen")
    )


def _paragraph_count(frequencies: DataFrame) -> Column:
    return (
        frequencies.where(F.col("bucket") == PARAGRAPH_COUNT_BUCKET)
        .agg(total("doc_freq"))
        .scalar()
    )
