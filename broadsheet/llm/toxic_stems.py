"""Learn word stems that indicate toxicity from labelled texts in any language.

A stem is a word prefix, so it also matches inflected forms. Spark scores every stem in the sample,
and the top candidates then go through greedy selection. A toxic text is down-weighted each time it
contains a selected stem, so benign words that co-occur with toxic ones are not selected too.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import parent_indices
from broadsheet.llm.toxicity_features import tokenize

STEM_LENGTHS = range(4, 11)

# Cap on the occurrences of a stem counted per text. Occurrences are down-weighted when the stem's
# density is below `_INFORMATIVE_DENSITY`, since a long text contains almost every stem.
_MAX_EVIDENCE = 8
_INFORMATIVE_DENSITY = 0.01
# Assumed precision of a toxic stem, interpolated between the toxic base rate (0) and perfect (1).
_ASSUMED_PRECISION = 0.9
# Minimum toxic-to-neutral log-likelihood ratio. About 1 in 150,000 stems reaches it by chance.
_MIN_LOG_RATIO = 12.0
# Cap each text's contribution so that a single, possibly mislabelled, text cannot select a stem.
_MAX_LOG_RATIO_PER_TEXT = 9.0
_EXPLAINED_TEXT_WEIGHT = 0.4
_EVIDENCE_SCHEMA = "example long, toxic int, fold int, stem string, evidence long"


@dataclass(frozen=True)
class StemEvidence:
    """Evidence for the candidate stems, with one row per (text, stem) pair."""

    table: pa.Table
    toxic_share: float

    def choose(self, without_fold: int | None = None) -> tuple[str, ...]:
        """Greedily select the toxic stems, optionally holding out the fold `without_fold`."""
        rows = self.table.filter(np.asarray(self.table["fold"]) != without_fold)
        stems, stem_ids = np.unique(
            np.asarray(rows["stem"]).astype(str), return_inverse=True
        )
        example_ids = np.asarray(rows["example"])
        is_toxic = np.asarray(rows["toxic"]) == 1
        scores = np.asarray(rows["evidence"]) * np.where(
            is_toxic, *_log_likelihood_ratios(self.toxic_share)
        )
        scores = np.minimum(scores, _MAX_LOG_RATIO_PER_TEXT)
        selected = []
        while (gains := np.bincount(stem_ids, scores).round(6)).max(
            initial=0
        ) >= _MIN_LOG_RATIO:
            selected.append(str(stems[gains.argmax()]))
            is_best_stem = stem_ids == gains.argmax()
            scores[
                np.isin(example_ids, example_ids[is_best_stem & is_toxic])
            ] *= _EXPLAINED_TEXT_WEIGHT
            scores[is_best_stem] = 0
        return tuple(selected)


def compute_stem_evidence(
    examples: DataFrame, toxic_share: float, max_candidates: int
) -> StemEvidence:
    """Score all stems and collect the per-text evidence for the top candidates.

    `examples` must be a bounded sample with columns `example` (the id), `text`, `toxic` and `fold`.
    """
    toxic_llr, clean_llr = _log_likelihood_ratios(toxic_share)
    score = F.col("evidence") * F.when(F.col("toxic") == 1, toxic_llr).otherwise(
        clean_llr
    )
    candidates = (
        examples.mapInArrow(
            _sum_evidence_by_stem, "stem string, toxic int, evidence long"
        )
        .groupBy("stem")
        .agg(F.round(F.sum(score), 6).alias("gain"))
        .where(F.col("gain") >= _MIN_LOG_RATIO)
        .orderBy(F.desc("gain"), "stem")
        .limit(max_candidates)
        .toArrow()["stem"]
    )
    extract_fn = partial(
        _extract_candidate_evidence, candidates=candidates.combine_chunks()
    )
    return StemEvidence(
        examples.mapInArrow(extract_fn, _EVIDENCE_SCHEMA).toArrow(), toxic_share
    )


def _log_likelihood_ratios(toxic_share: float) -> tuple[float, float]:
    """Return the log-likelihood ratios of one stem occurrence in a toxic and in a clean text."""
    precision = toxic_share + _ASSUMED_PRECISION * (1 - toxic_share)
    return math.log(precision / toxic_share), math.log(1 - _ASSUMED_PRECISION)


def _extract_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per (text, stem) pair. A trailing space marks a whole word."""
    for batch in batches:
        for rows, tokens in tokenize(batch["text"]):
            examples = batch[rows].select(["example", "toxic", "fold"])
            words = pc.binary_join_element_wise(tokens.plain, "", " ")
            token_rows = parent_indices(tokens.counts)
            word_lengths = np.asarray(pc.utf8_length(words))[tokens.codes]
            for length in STEM_LENGTHS:
                stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
                is_long_enough = word_lengths >= length
                token_stem_ids = np.asarray(stems.indices, np.int64)[
                    tokens.codes[is_long_enough]
                ]
                pair_keys = token_stem_ids * len(examples) + token_rows[is_long_enough]
                pair_keys, counts = np.unique(pair_keys, return_counts=True)
                stem_ids, row_indices = np.divmod(pair_keys, len(examples))
                evidence = _weight_occurrences(counts, tokens.counts[row_indices])
                has_evidence = evidence > 0
                result = examples.take(row_indices[has_evidence])
                result = result.append_column(
                    "stem", stems.dictionary.take(stem_ids[has_evidence])
                )
                yield result.append_column("evidence", pa.array(evidence[has_evidence]))


def _weight_occurrences(occurrences: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    weight = np.minimum(occurrences / n_words / _INFORMATIVE_DENSITY, 1)
    return np.rint(np.minimum(occurrences, _MAX_EVIDENCE) * weight).astype(np.int64)


def _sum_evidence_by_stem(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for evidence_batch in _extract_evidence(batches):
        grouped = pa.table(evidence_batch).group_by(
            ["stem", "toxic"], use_threads=False
        )
        totals = grouped.aggregate([("evidence", "sum")])
        yield from totals.rename_columns({"evidence_sum": "evidence"}).to_batches()


def _extract_candidate_evidence(
    batches: Iterable[pa.RecordBatch], candidates: pa.Array
) -> Iterator[pa.RecordBatch]:
    for evidence_batch in _extract_evidence(batches):
        yield evidence_batch.filter(pc.is_in(evidence_batch["stem"], candidates))
