"""Detect license notices with MinHash LSH candidate retrieval and shingle containment checks.

Each sliding window of a document is hashed into band keys, which are joined to a broadcast index of
all template windows. A collision locates a candidate region, whose shingles are then compared with
the template's. Matching runs map-side using only built-in functions; just one row per document and
candidate template is shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError
from broadsheet.llm.expressions import split_words
from broadsheet.llm.frames import (
    select_id_and_text,
    repartition_if_small,
    text_or_empty,
)
from broadsheet.llm.license_templates import default_templates
from broadsheet.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_INDEX_ENTRY = 48
_POSITION_RANGE = 1 << 31


@dataclass(frozen=True)
class BandingConfig:
    """MinHash LSH banding parameters. The defaults handle notices as short as three words.

    A window contains `window` shingles of `shingle_words` words and starts every `stride` words.
    Each band combines `rows` MinHash values. The number of bands is chosen so that the probability
    of missing an exact copy of any template is at most `miss_chance`.
    """

    shingle_words: int = 2
    window: int = 4
    stride: int = 2
    rows: int = 2
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.stride, self.rows) < 1
            or self.stride > self.window
        ):
            raise ConfigurationError(
                f"{self} needs positive sizes and windows without gaps."
            )
        if not 0 < self.miss_chance < 1:
            raise ConfigurationError(f"{self} needs a miss_chance between 0 and 1.")

    def assured_similarity(self, n_shingles: int) -> float:
        """Return a lower bound on the best window Jaccard similarity of a template and its copy.

        The bound reaches 1 at `window + stride - 1` shingles, so a copy that preserves that many
        consecutive shingles is always retrieved, regardless of other edits.
        """
        length = min(n_shingles, self.window + self.stride)
        starts = range(-self.window * self.stride, length + self.stride, self.stride)
        overlap = min(
            max(
                min(start + self.window, offset + length) - max(start, offset)
                for start in starts
            )
            for offset in range(self.stride)
        )
        return overlap / (self.window + min(length, self.window) - overlap)

    def bands_for(self, n_shingles: int) -> int:
        """Return the number of bands required for a template with `n_shingles` shingles."""
        p_collision = self.assured_similarity(n_shingles) ** self.rows
        return (
            1
            if p_collision == 1
            else math.ceil(math.log(self.miss_chance, 1 - p_collision))
        )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.9,
    banding: BandingConfig = BandingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document and matching license template.

    `templates` must have `license` and `text` columns. Text is lowercased and tokenized into runs
    of letters and digits. `containment` is the fraction of the template's distinct shingles found
    in a document region slightly longer than the template. Near-identical templates all match, so
    prefer the one with the highest containment. If the index exceeds `max_broadcast_bytes`, the
    templates are split into chunks and the documents are scanned once per chunk.

    The output columns are `doc_id`, `license`, `template_id` (a hash of the license and words),
    `containment`, and `first_word` of the best region, with ties going to the earliest. Null or
    empty texts and templates shorter than one shingle never match. Rows with the same `doc_id`,
    including null, are reported as one document.
    """
    raw_templates = (
        default_templates(docs.sparkSession) if templates is None else templates
    )
    prepared = materialize(
        _prepare_templates(raw_templates, banding), "license-templates"
    )
    n_shingles = F.size("words") - banding.shingle_words + 1
    lengths, n_windows, text_bytes = prepared.agg(
        F.collect_set(F.least(n_shingles, F.lit(banding.window + banding.stride))),
        F.sum(n_shingles),
        F.sum(F.octet_length(F.array_join("shingles", " "))),
    ).first()
    n_bands = max(map(banding.bands_for, lengths), default=1)
    index_bytes = (n_windows or 1) * n_bands * _BYTES_PER_INDEX_ENTRY + (
        text_bytes or 0
    )
    n_chunks = math.ceil(index_bytes / max_broadcast_bytes)

    texts = repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", _split_words().alias("words")
    )
    chunk_id = F.pmod("template_id", F.lit(n_chunks))
    match_dfs = [
        _find_best_regions(
            texts, prepared.where(chunk_id == i), banding, n_bands, min_containment
        )
        for i in range(n_chunks)
    ]
    if n_chunks > 1:
        match_dfs = [materialize(df, "license-matches") for df in match_dfs]
    return reduce(DataFrame.unionByName, match_dfs)


def _split_words() -> Column:
    return split_words(F.lower(text_or_empty()), r"[^\p{L}\p{N}]")


def _build_shingles(words_col: str, size: int) -> Column:
    first_words = F.slice(
        words_col, 1, F.greatest(F.size(words_col) - size + 1, F.lit(0))
    )
    return F.transform(
        first_words, lambda _, i: F.concat_ws(" ", *_slice_words(words_col, i, size))
    )


def _slice_words(words_col: str, start: Column, count: int) -> list[Column]:
    return [F.get(words_col, start + offset) for offset in range(count)]


def _prepare_templates(templates: DataFrame, banding: BandingConfig) -> DataFrame:
    return (
        templates.select(F.col("license").cast("string"), _split_words().alias("words"))
        .distinct()
        .where(F.size("words") >= banding.shingle_words)
        .withColumn("template_id", F.xxhash64("license", "words"))
        .withColumn(
            "shingles",
            F.array_distinct(_build_shingles("words", banding.shingle_words)),
        )
    )


def _with_band_keys(
    texts: DataFrame, banding: BandingConfig, n_bands: int, is_template: bool
) -> DataFrame:
    """Explode to one row per window and band, adding the window `start` and the band `key`."""
    start, band = F.col("start"), F.col("band")
    last_shingle = F.size("words") - banding.shingle_words
    last_start = last_shingle - banding.window + 1 if is_template else last_shingle
    stride = 1 if is_template else banding.stride
    # Windows that run past the end repeat the last shingle, which does not affect the MinHash.
    positions = [
        F.least(start + offset, last_shingle) for offset in range(banding.window)
    ]
    shingles = {
        f"shingle_{offset}": F.xxhash64(
            *_slice_words("words", position, banding.shingle_words)
        )
        for offset, position in enumerate(positions)
    }

    def compute_minhash(seed: Column) -> Column:
        return reduce(
            F.least, [F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingles]
        )

    minhashes = [
        compute_minhash(band * banding.rows + row) for row in range(banding.rows)
    ]
    starts = F.sequence(F.lit(0), F.greatest(last_start, F.lit(0)), F.lit(stride))
    return (
        texts.withColumn("start", F.explode(starts))
        .withColumns(shingles)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
        .select(
            *texts.columns,
            "start",
            reduce(lambda a, b: a.bitwiseXOR(b), minhashes).alias("key"),
        )
    )


def _find_best_regions(
    texts: DataFrame,
    templates: DataFrame,
    banding: BandingConfig,
    n_bands: int,
    min_containment: float,
) -> DataFrame:
    band_index = (
        _with_band_keys(
            templates.select("template_id", "words"), banding, n_bands, is_template=True
        )
        .groupBy("key", "template_id")
        .agg(F.min("start").alias("first_offset"), F.max("start").alias("last_offset"))
    )
    template_lookup = templates.withColumn("length", F.size("words")).drop("words")
    # Widen the region: colliding windows can be one window apart, and insertions lengthen a copy.
    margin = banding.window + F.ceil(F.col("length") * (1 - min_containment)).cast(
        "int"
    )
    first_word = F.greatest(F.col("start") - F.col("last_offset") - margin, F.lit(0))
    end_word = F.col("start") - F.col("first_offset") + F.col("length") + margin
    overlap = F.size(
        F.array_intersect("shingles", _build_shingles("region", banding.shingle_words))
    )
    region_score = F.col("shared").cast("long") * _POSITION_RANGE - F.col("first_word")
    group_keys = ["doc_id", "license", "template_id"]
    return (
        _with_band_keys(texts, banding, n_bands, is_template=False)
        .join(F.broadcast(band_index), "key")
        .join(F.broadcast(template_lookup), "template_id")
        .select(
            *group_keys,
            "shingles",
            first_word.alias("first_word"),
            F.slice("words", first_word + 1, end_word - first_word).alias("region"),
        )
        .select(
            *group_keys,
            "first_word",
            overlap.alias("shared"),
            F.size("shingles").alias("size"),
        )
        .groupBy(*group_keys)
        .agg(
            F.max(F.col("shared") / F.col("size")).alias("containment"),
            F.max_by("first_word", region_score).alias("first_word"),
        )
        .where(F.col("containment") >= min_containment)
    )
