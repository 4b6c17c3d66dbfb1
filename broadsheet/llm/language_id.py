"""Identify the language of texts by their cross-entropy under per-language character models.

Spark counts n-grams over a bounded sample of labelled texts. Part of the sample is held out to
calibrate the confidence score and the cross-entropy threshold for rejecting unknown languages.
Prediction is a projection over whole texts and needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError, InputError
from broadsheet.llm.arrays import flatten_list_array, list_sums, to_list_array
from broadsheet.llm.frames import (
    repartition_if_small,
    text_or_empty,
    with_struct_fields,
)
from broadsheet.llm.kneser_ney import CharacterModel, TextNgrams, extract_ngrams
from broadsheet.llm.words import Texts, slices
from broadsheet.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CALIBRATION_INTERVAL = 5
_MIN_SAMPLED_CHARS = 100
_OVERSAMPLING_FACTOR = 1.5
# Above roughly this many characters, topic affects cross-entropy more than sampling noise does.
_NOISE_FLOOR_CHARS = 300
_SLICE_BYTES = 1 << 20
_CHUNK_CHARS = 1 << 17
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """One character model for each of `languages`, plus calibration parameters.

    Log-likelihoods are divided by `temperature` to compute the confidence. A text is rejected if
    its cross-entropy exceeds its language's baseline (`usual_bits`) by more than `tolerance`,
    scaled for the text's length.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    temperature: float = 1.0
    usual_bits: np.ndarray | float = 0.0
    tolerance: float = np.inf

    def cross_entropies(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and each text's scored length."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for text_idx, (ngrams, codes, counts) in _iter_ngram_chunks(texts, self.order):
            totals = [
                list_sums(model.bits(ngrams)[codes], counts) for model in self.models
            ]
            np.add.at(bits, text_idx, np.transpose(totals))
            np.add.at(lengths, text_idx, counts)
        return bits / lengths.clip(1)[:, None], lengths

    def predict(self, texts: Texts) -> pa.StructArray:
        """Return a struct array with the prediction fields described in `identify_languages`."""
        bits, lengths = self.cross_entropies(texts)
        best_idx = bits.argmin(axis=1)
        is_blank = lengths == 0
        excess_bits = np.take_along_axis(
            bits - self.usual_bits, best_idx[:, None], axis=1
        )[:, 0]
        confidence = _posteriors(bits, lengths, self.temperature).max(axis=1)
        fields = {
            "lang_pred": np.where(
                is_blank, UNDETERMINED, np.array(self.languages)[best_idx]
            ),
            "score": np.where(is_blank, 0.0, confidence),
            "cross_entropy": pa.array(bits.min(axis=1), mask=is_blank),
            "rejected": is_blank
            | (excess_bits > self.tolerance * _cross_entropy_spread(lengths)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    sample_chars: int = 16_000_000,
    false_rejection_rate: float = 0.01,
) -> LanguageModels:
    """Train on the rows whose `lang` is not null and whose `text` contains a letter.

    The `sample_chars` budget is split equally among the languages. Whole texts are deduplicated and
    sampled by hash until each budget is exhausted, which bounds both the data collected to the
    driver and the model size. About `false_rejection_rate` of the texts in a known language will be
    rejected.
    """
    if order < 1 or sample_chars < 1 or not 0 < false_rejection_rate < 1:
        raise ConfigurationError(
            "The order and sample must be positive, and the rate below 1."
        )
    sample = materialize(_sample_by_language(docs, sample_chars), "language-sample")
    ngram_counts = (
        repartition_if_small(sample.where(~F.col("calibrates")))
        .mapInArrow(
            partial(_count_ngrams, order=order),
            "lang string, gram array<long>, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = ngram_counts.filter(pc.field("lang") == language)
        ngrams = flatten_list_array(lang_counts["gram"])[0].reshape(-1, order)
        models.append(CharacterModel.estimate(ngrams, np.asarray(lang_counts["count"])))
    fitted = LanguageModels(tuple(languages), tuple(models), order)
    return _calibrate(fitted, sample.where("calibrates"), false_rejection_rate)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the `lang_pred`, `score`, `cross_entropy` and `rejected` columns.

    `lang_pred` is the language with the lowest cross-entropy, with ties broken alphabetically.
    `score` is its calibrated probability among the known languages. `rejected` flags texts that fit
    even that language poorly. A text that is null or has no letters is rejected as `und` with score
    0, as is every text if no languages were learned. Only `text` is read, all rows are kept, and
    input columns with the same names as the output columns are replaced.
    """
    if not models.languages:
        unknown = F.struct(*map(F.lit, (UNDETERMINED, 0.0, None, True)))
        return with_struct_fields(docs, unknown.cast(f"struct<{_PREDICTION_SCHEMA}>"))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return models.predict(texts)

    return with_struct_fields(repartition_if_small(docs), predict(text_or_empty()))


def _sample_by_language(docs: DataFrame, sample_chars: int) -> DataFrame:
    """Sample texts, stratified by `lang`.

    Every fifth text of a language is held out (`calibrates`), so its first is always training data.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = (F.xxhash64("text") / 2.0**64 + 0.5).alias("ticket")
    char_cost = F.greatest(F.length("text"), F.lit(_MIN_SAMPLED_CHARS)).alias("cost")
    lang_stats = (
        labelled.select("lang", sample_key, char_cost)
        .distinct()
        .groupBy("lang")
        .agg(F.sum("cost"), F.min("ticket"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise InputError(
            f"The column 'lang' has over {MAX_LANGUAGES} values, so it's no language."
        )
    budget = sample_chars / max(len(lang_stats), 1)
    key_thresholds = docs.sparkSession.createDataFrame(
        [
            (lang, max(_OVERSAMPLING_FACTOR * budget / total, min_key))
            for lang, total, min_key in lang_stats
        ],
        "lang string, last_ticket double",
    )
    window = (
        Window.partitionBy("lang")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        labelled.join(F.broadcast(key_thresholds), "lang")
        .where(sample_key <= F.col("last_ticket"))
        .select("lang", "text")
        .distinct()
        .withColumn("spent", F.sum(char_cost).over(window) - char_cost)
        .withColumn(
            "calibrates", F.row_number().over(window) % _CALIBRATION_INTERVAL == 0
        )
        .where(F.col("spent") < budget)
    )


def _iter_ngram_chunks(
    texts: Texts, order: int
) -> Iterator[tuple[np.ndarray, TextNgrams]]:
    """Split texts into bounded chunks and yield batches of (source text indices, n-grams)."""
    strings = texts.to_pylist()
    chunk_offsets = [
        (i, start)
        for i, text in enumerate(strings)
        for start in range(0, len(text or ""), _CHUNK_CHARS)
    ]
    chunks = pa.array(
        [strings[i][start : start + _CHUNK_CHARS] for i, start in chunk_offsets],
        pa.string(),
    )
    for batch_slice in slices(chunks, _SLICE_BYTES):
        yield np.array(chunk_offsets[batch_slice])[:, 0], extract_ngrams(
            chunks[batch_slice], order
        )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, (ngrams, codes, _) in _iter_ngram_chunks(texts, order):
                ngram_array = to_list_array(ngrams.ravel(), np.full(len(ngrams), order))
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngram_array,
                    np.bincount(codes),
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _calibrate(
    models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Fit the rejection tolerance, and the temperature by Brier score (robust to label noise)."""

    @F.arrow_udf("bits array<double>, length long")
    def score_texts(texts: pa.Array) -> pa.Array:
        bits, lengths = models.cross_entropies(texts)
        bits_per_text = to_list_array(bits.ravel(), np.full(len(bits), bits.shape[1]))
        return pa.StructArray.from_arrays([bits_per_text, lengths], ["bits", "length"])

    scored = (
        with_struct_fields(holdout, score_texts("text"))
        .select("lang", "bits", "length")
        .toArrow()
    )
    if not len(scored):
        return models
    bits = flatten_list_array(scored["bits"])[0].reshape(len(scored), -1)
    lengths = np.asarray(scored["length"])
    one_hot = np.asarray(scored["lang"])[:, None] == np.array(models.languages)
    temperature = min(
        np.geomspace(1, 64, 25),
        key=lambda candidate: np.sum(
            (_posteriors(bits, lengths, candidate) - one_hot) ** 2
        ),
    )
    samples = [
        col[mask] if mask.any() else bits[one_hot]
        for col, mask in zip(bits.T, one_hot.T)
    ]
    median_bits = np.array([np.median(sample) for sample in samples])
    # Conformal quantile. With too few texts for the requested rate, fall back to the maximum.
    residuals = np.sort((bits - median_bits)[one_hot] / _cross_entropy_spread(lengths))
    rank = math.ceil((len(residuals) + 1) * (1 - false_rejection_rate))
    tolerance = residuals[min(rank, len(residuals)) - 1]
    return replace(
        models, temperature=temperature, usual_bits=median_bits, tolerance=tolerance
    )


def _posteriors(
    bits: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    weights = np.exp2(
        (bits.min(axis=1, keepdims=True) - bits) * lengths[:, None] / temperature
    )
    return weights / weights.sum(axis=1, keepdims=True)


def _cross_entropy_spread(lengths: np.ndarray) -> np.ndarray:
    """Estimate the standard deviation of cross-entropy by text length, up to a constant factor."""
    return np.sqrt(1 / lengths.clip(1) + 1 / _NOISE_FLOOR_CHARS)
