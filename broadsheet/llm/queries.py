"""Queries that run each operator on a folder of Parquet tables, replacing large outputs with hashes.

Tables are stored as `<name>.parquet`: `documents` (doc_id, text, lang), `embeddings` (vec_id,
embedding), `labels` (doc_id, toxic) and `benchmark` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError
from broadsheet.llm.decontamination import find_contamination
from broadsheet.llm.frames import select_id_and_text, text_or_empty
from broadsheet.llm.jaccard_join import jaccard_join
from broadsheet.llm.language_id import fit_language_models, identify_languages
from broadsheet.llm.licenses import find_licenses
from broadsheet.llm.packing import pack_documents
from broadsheet.llm.permutation_index import build_index, search
from broadsheet.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from broadsheet.llm.sharding import assign_shards
from broadsheet.llm.substring_dedup import remove_duplicate_spans
from broadsheet.llm.tokenizer import read_vocabulary
from broadsheet.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector id."""
    vectors = read(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a hash of the rest."""
    deduplicated = remove_duplicate_spans(read(spark, folder, "documents"), window=13)
    text_hash = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Detect common license notices in each document."""
    return find_licenses(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using models trained without the holdout set."""
    docs = read(spark, folder, "documents")
    models = fit_language_models(docs.where(~is_held_out()))
    texts = select_id_and_text(docs).withColumn("held_out", is_held_out())
    return identify_languages(texts, models).drop("text")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the `labels` table, excluding the holdout set."""
    labels = read(spark, folder, "labels").where(~is_held_out())
    return fit_toxicity(read(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.3 threshold."""
    texts = select_id_and_text(read(spark, folder, "documents")).withColumn(
        "held_out", is_held_out()
    )
    return score_toxicity(texts, toxicity_model(spark, folder)).drop("text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its pattern matches, and all spans."""

    def count_findings(kind: str) -> Column:
        matches = F.filter("secrets", lambda finding: finding["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(formatted, ",")

    pattern_matches = F.filter(
        "secrets", lambda finding: finding["kind"] != RANDOM_KIND
    )
    return find_secrets(select_id_and_text(read(spark, folder, "documents"))).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in RULES],
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings(RANDOM_KIND),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size.

    Assignment depends on all document sizes rather than on a key, so `grown_shard` cannot be
    predicted and is always null.
    """
    texts = select_id_and_text(read(spark, folder, "documents"))
    return assign_shards(
        texts.withColumn("text_crc32", F.crc32(text_or_empty())), 16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(
        read(spark, folder, "documents"), shingle_words=5, percent=80
    ).documents


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and hash the matched item ids."""
    overlap_df = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and add an `ids_crc32` checksum to each piece.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    vocabulary = read_vocabulary(os.path.join(tokenizer_folder, TOKENIZER_FILE))
    return pack_documents(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece within the packed 2,048-token sequences."""
    return pack_with_checksums(read(spark, folder, "documents")).drop("ids")
