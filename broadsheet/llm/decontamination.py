"""Detect and remove corpus passages that also appear in benchmark items.

The items' word windows (n-grams) are hashed and broadcast. Every document window probes them during
the scan, and each hash match is verified by comparing the words. Hits are aggregated per document
and joined to a narrow marker row emitted for each document. Only built-in functions are used.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError
from broadsheet.llm.expressions import merge_spans, replace_spans, span, split_words
from broadsheet.llm.frames import (
    select_id_and_text,
    repartition_if_small,
    temp_column_name,
    text_or_empty,
)
from broadsheet.operators.joins import fits_broadcast
from broadsheet.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_VALUE = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per row of `docs`, describing the words that match a benchmark window.

    `benchmark` has `item_id` and `text`. Text is split on ASCII punctuation, whitespace and control
    characters, and ASCII letters are lowercased. A window is `window` consecutive words of an item;
    a shorter item is a single window, and an item without words has none. A benchmark too large for
    one broadcast is split into chunks, and the documents are scanned once per chunk.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit`, the merged word `spans` of the hits, and the
    distinct `item_ids` as sorted strings. A null text has no words. An item with a null id still
    matches but isn't listed. Rows with a null or duplicate `doc_id` are checked on their own text.
    """
    if window < 1:
        raise ConfigurationError(f"A window must have at least one word, not {window}.")
    windows = materialize(_benchmark_windows(benchmark, window), "benchmark-windows")
    values = F.concat("window", "item_ids")
    row_bytes = F.octet_length(F.array_join(values, "")) + _BYTES_PER_VALUE * (
        F.size(values) + 3
    )
    total_bytes, widths = windows.agg(
        F.sum(row_bytes), F.collect_set(F.size("window"))
    ).first()
    n_chunks = math.ceil((total_bytes or 1) / max_broadcast_bytes)

    texts, widths = repartition_if_small(select_id_and_text(docs)), widths or [window]
    chunk_col = F.pmod("hash", F.lit(n_chunks))
    scans = [
        _scan(texts, windows.where(chunk_col == i), widths, i) for i in range(n_chunks)
    ]
    materialized = [materialize(scan, "benchmark-hits") for scan in scans]
    return _aggregate_per_document(reduce(DataFrame.unionByName, materialized))


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` found no hits."""
    key_col = temp_column_name("key")
    hits = contamination.where(F.col("n_hit") > 0).select(
        _contamination_join_key().alias(key_col)
    )
    keyed = docs.withColumn(key_col, _document_join_key())
    return keyed.join(_prepare_hits_for_join(hits.distinct()), key_col, "anti").drop(
        key_col
    )


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove contaminated words and their trailing separators from `text`, keeping all rows."""
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    hits = contamination.where(F.col("n_hit") > 0).select(
        _contamination_join_key().alias(key_col), F.col("spans").alias(spans_col)
    )
    keyed = docs.withColumn(key_col, _document_join_key())
    joined = keyed.join(_prepare_hits_for_join(hits.distinct()), key_col, "left")
    token_pattern = f"[{_SEPARATORS}]*+[^{_SEPARATORS}]++[{_SEPARATORS}]*+"
    tokens = F.regexp_extract_all("text", F.lit(token_pattern), 0)
    cleaned = F.when(
        F.col(spans_col).isNotNull(), replace_spans(tokens, F.col(spans_col), "")
    )
    return joined.withColumn("text", cleaned.otherwise(F.col("text"))).drop(
        key_col, spans_col
    )


def _prepare_hits_for_join(hits: DataFrame) -> DataFrame:
    """Materialize `hits` and hint a broadcast if they fit, else a skew-aware sort-merge join."""
    materialized = materialize(hits, "contaminated")
    return materialized.hint("broadcast" if fits_broadcast(materialized) else "merge")


def _contamination_join_key() -> Column:
    return F.struct("doc_id", "text_hash")


def _document_join_key() -> Column:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def _split_words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return split_words(lowercased, f"[{_SEPARATORS}]")


def _hash_words(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _window_starts(width: Column) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct word `window` with its `hash` and the `item_ids` that contain it."""
    return (
        benchmark.select(F.col("item_id").cast("string"), _split_words().alias("words"))
        .withColumn("start", _window_starts(F.lit(window)))
        .groupBy(F.slice("words", F.col("start") + 1, window).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .where(F.size("window") > 0)
        .withColumn("hash", F.xxhash64(_hash_words("window")))
    )


def _scan(
    texts: DataFrame, windows: DataFrame, widths: list[int], chunk_index: int
) -> DataFrame:
    """Return the verified hits. Chunk 0 also emits one `is_marker` row per row of `texts`."""
    start, width = F.col("start"), F.col("width")
    # Width 0 produces the marker row: it has a single start, and no benchmark window is empty.
    probe_widths = sorted(widths) + [0] * (chunk_index == 0)
    is_hit = (F.size("window") == width) & (
        F.slice("words", start + 1, width) == F.col("window")
    )
    return (
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _split_words().alias("words"),
        )
        .withColumn("word_hashes", _hash_words("words"))
        .withColumn("width", F.explode(F.lit(probe_widths)))
        .withColumn(
            "start", _window_starts(F.when(width > 0, width).otherwise(F.size("words")))
        )
        .withColumn("hash", F.xxhash64(F.slice("word_hashes", start + 1, width)))
        .join(F.broadcast(windows), "hash", "left")
        .where(F.col("window").isNotNull() | (width == 0))
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            (width == 0).alias("is_marker"),
            F.when(is_hit, span(start, start + width)).alias("span"),
            F.when(is_hit, F.col("item_ids")).alias("item_ids"),
        )
    )


def _aggregate_per_document(scanned: DataFrame) -> DataFrame:
    """Aggregate hits per document. Markers are joined, not grouped, to avoid skew on duplicates."""
    key = _contamination_join_key().alias("key")
    hits = (
        scanned.where(F.col("span").isNotNull())
        .groupBy(key)
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
        .withColumn("item_ids", F.sort_array(F.array_distinct(F.flatten("item_ids"))))
    )
    markers = scanned.where("is_marker").select(key, "doc_id", "text_hash", "n_words")
    spans = F.coalesce("spans", F.array())
    n_hit_words = F.aggregate(
        spans, F.lit(0), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    return markers.join(_prepare_hits_for_join(hits), "key", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit_words.cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
