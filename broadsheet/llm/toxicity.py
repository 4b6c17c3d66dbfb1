"""Score texts for toxicity with gradient-boosted trees and isotonic calibration.

Spark draws a bounded sample of labelled texts, computes word stem statistics and extracts a small
feature vector per text. Only these features are collected to the driver to fit the trees. Scoring
is a projection over whole texts, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import flatten_list_array, to_list_array
from broadsheet.llm.boosting import BoostedTrees, Isotonic
from broadsheet.llm.expressions import let
from broadsheet.llm.frames import (
    hash_sample,
    select_id_and_text,
    repartition_if_small,
    text_or_empty,
)
from broadsheet.llm.toxic_stems import compute_stem_evidence
from broadsheet.llm.toxicity_features import FEATURES, extract_features
from broadsheet.llm.words import Texts
from broadsheet.operators.ranking import top_k_per_group
from broadsheet.scratch import materialize

THRESHOLD = 0.3

_NUM_FOLDS = 4
_FINGERPRINT_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned word stems, boosted trees, and the calibration from margins to probabilities."""

    stems: tuple[str, ...]
    trees: BoostedTrees
    calibration: Isotonic

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration.predict(
            self.trees.margins(extract_features(texts, self.stems))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_candidate_stems: int = 5_000,
    n_trees: int = 30,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents that `labels` marks as `toxic` 0 or 1.

    Documents are sampled by a hash of `doc_id`. Exact duplicates and most near-duplicates count
    once. Null ids and other labels are ignored, and a document with conflicting labels is toxic.
    With fewer than four examples of either class, the model predicts the toxic rate for every text.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples), "toxicity-examples"
    )
    label_table = examples.select("example", "toxic").toArrow().sort_by("example")
    toxic = np.asarray(label_table["toxic"])
    toxic_rate = toxic.sum() / max(len(toxic), 1)
    if np.bincount(toxic, minlength=2).min() < _NUM_FOLDS:
        return ToxicityModel(
            (), BoostedTrees(0.0), Isotonic(np.zeros(1), np.array([toxic_rate]))
        )

    folds = np.empty(len(toxic), np.int32)
    folds[np.argsort(toxic, kind="stable")] = np.arange(len(toxic)) % _NUM_FOLDS
    fold_table = pa.table({"example": label_table["example"], "fold": folds})
    folds_df = F.broadcast(docs.sparkSession.createDataFrame(fold_table))
    examples = repartition_if_small(examples).join(folds_df, "example")
    evidence = compute_stem_evidence(examples, toxic_rate, max_candidate_stems)

    # Each fold uses stems and trees learned from the other folds, so both the trees and the
    # calibration are fitted on out-of-fold inputs that reflect performance on unseen texts.
    features = _build_feature_matrix(
        examples, [evidence.choose(fold) for fold in range(_NUM_FOLDS)]
    )
    margins = np.empty(len(toxic))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        fold_trees = BoostedTrees.fit(
            features[~held_out], toxic[~held_out], n_trees, depth
        )
        margins[held_out] = fold_trees.margins(features[held_out])
    trees = BoostedTrees.fit(features, toxic, n_trees, depth)
    return ToxicityModel(evidence.choose(), trees, Isotonic.fit(margins, toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the toxicity probability `score`, and `predicted`: 1 if `score` >= `threshold`, else 0.

    Null text is scored as empty. Only `text` is read, every row is kept, and existing `score` and
    `predicted` columns are overwritten.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored = repartition_if_small(docs).withColumn("score", score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by a MinHash fingerprint, the `example` id."""
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = hash_sample(valid_labels, max_examples, F.xxhash64("doc_id"))
    shingle_hashes = let(
        F.split(text_or_empty(), " "),
        lambda words: F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(words) - _FINGERPRINT_WORDS + 1, F.lit(1))
            ),
            lambda start: F.xxhash64(F.slice(words, start, _FINGERPRINT_WORDS)),
        ),
    )
    texts = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    keyed = texts.withColumn("example", F.xxhash64(F.array_min(shingle_hashes)))
    return top_k_per_group(keyed, ["example"], 1, "doc_id", "text").select(
        "example", "text", "toxic"
    )


def _build_feature_matrix(
    examples: DataFrame, stems_by_fold: list[tuple[str, ...]]
) -> np.ndarray:
    """Collect the feature matrix, sorted by example id, using each example's fold's stems."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for fold, stems in enumerate(stems_by_fold):
            in_fold = np.asarray(folds) == fold
            matrix[in_fold] = extract_features(texts.filter(in_fold), stems)
        return to_list_array(matrix.ravel(), np.full(len(texts), len(FEATURES)))

    feature_table = examples.select(
        "example", featurize("text", "fold").alias("features")
    ).toArrow()
    return flatten_list_array(feature_table.sort_by("example")["features"])[0].reshape(
        -1, len(FEATURES)
    )
