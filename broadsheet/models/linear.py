"""A self-contained linear text classifier for scoring cleaned paragraphs."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import softmax
from broadsheet.functions.vectors import vector_sum
from broadsheet.labels import DEMOCRATIC, LABEL_NAMES, PARTIES, REPUBLICAN
from broadsheet.operators.features import count_terms, scale_vectors


@dataclass(frozen=True, eq=False)
class LinearModel:
    """IDF weights and per-label softmax coefficients, indexed by hash bucket.

    Scoring is a projection: each paragraph is scored independently, with no join or shuffle.

    Attributes:
        labels: The label codes that the model can predict, in ascending order.
        idf: The IDF weight of each hash bucket.
        weights: One row of coefficients per label.
        intercepts: One intercept per label.
    """

    labels: tuple[float, ...]
    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def from_log_odds(
        cls,
        idf: np.ndarray,
        weights: np.ndarray,
        intercept: float,
        labels: tuple[float, ...] = PARTIES,
    ) -> "LinearModel":
        """Build a binary softmax model from the log-odds coefficients of its second label."""
        label_factors = np.array([-0.5, 0.5])
        return cls(
            labels, idf, np.outer(label_factors, weights), label_factors * intercept
        )

    def with_margins(self, paragraphs: DataFrame) -> DataFrame:
        """Add `margins`, an array with the raw score for each of `labels`.

        Uses the `term_counts` column if present, and otherwise derives it from `cleaned_paragraph`.
        """
        columns = paragraphs.columns
        df = (
            paragraphs
            if "term_counts" in columns
            else count_terms(paragraphs, *columns)
        )
        dot_products: list[Column] = []
        for index, weights in enumerate(self.weights):
            if index and np.array_equal(weights, -self.weights[0]):
                # Binary models usually have opposite weights, so negating saves a pass over the terms.
                dot_products.append(-dot_products[0])
                continue
            temp_col = f"_terms_{index}"
            df = scale_vectors(df, "term_counts", self.idf * weights, temp_col)
            df = df.withColumn(temp_col, vector_sum(F.col(temp_col)))
            dot_products.append(F.col(temp_col))
        margins = [
            dot + intercept
            for dot, intercept in zip(dot_products, self.intercepts.tolist())
        ]
        # Exploding a one-element array stops Spark from inlining this computation into score filters.
        return df.select(
            *columns, F.explode(F.array(F.array(*margins))).alias("margins")
        )

    def probabilities(self) -> dict[float, Column]:
        """Return each label code's probability from `margins`, or 0 if it is not in the model."""
        label_probs = softmax(
            [F.col("margins")[index] for index in range(len(self.labels))]
        )
        return dict.fromkeys(LABEL_NAMES, F.lit(0.0)) | dict(
            zip(self.labels, label_probs)
        )

    def score(self, paragraphs: DataFrame) -> DataFrame:
        """Add the prediction columns. Ties are broken in favor of the smaller label."""
        margins = F.col("margins")
        probabilities = self.probabilities()
        margin_by_label = F.map_from_arrays(F.lit(list(self.labels)), margins)
        scores = {
            "margin": margin_by_label[REPUBLICAN],
            "prediction": argmax_label(self.labels, margins),
            "max_prob": F.greatest(*probabilities.values()),
            "democrat_probability": probabilities[DEMOCRATIC],
            "republican_probability": probabilities[REPUBLICAN],
        }
        return (
            self.with_margins(paragraphs)
            .withColumns(scores)
            .drop("margins", "term_counts")
        )

    def score_vectors(self, features_df: DataFrame) -> DataFrame:
        """Like `score`, but for precomputed TF-IDF `features`. Drops the `features` column."""
        unit_idf_model = replace(self, idf=np.ones_like(self.idf))
        return unit_idf_model.score(
            features_df.withColumnRenamed("features", "term_counts")
        )


def argmax_label(labels: tuple[float, ...], values: Column) -> Column:
    """Return the label with the largest entry in the array `values`, taking the first on ties."""
    position = F.array_position(values, F.array_max(values)).cast("int")
    return F.get(F.lit(list(labels)), position - 1)


def log_odds(margins: Column) -> Column:
    """Return the log odds of the second label of a binary model."""
    return margins[1] - margins[0]
