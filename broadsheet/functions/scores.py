"""Decision rules and aggregates over the columns of a predictions table."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.labels import DEMOCRATIC, LABEL_NAMES, PARTIES, REPUBLICAN

MIN_CONFIDENCE = 0.7

# At this scale, every probability of at least 2^-10 converts exactly to an integer.
_FIXED_POINT_SCALE = float(1 << 62)
_FIXED_POINT_THRESHOLD = 1e-6


def is_confident(min_confidence: float = MIN_CONFIDENCE) -> Column:
    """Check whether the highest class probability is at least `min_confidence`."""
    return F.col("max_prob") >= min_confidence


def has_party_label() -> Column:
    """Check whether the label is one of the two parties that the classifier can predict."""
    return F.col("issue_label").isin(*PARTIES)


def is_correct() -> Column:
    """Check whether the prediction equals the label; null if either is null."""
    return F.col("prediction") == F.col("issue_label")


def label_name(label: Column) -> Column:
    """Map a label code to its name."""
    return F.coalesce(
        *[F.when(label == code, name) for code, name in LABEL_NAMES.items()]
    )


def exact_sum(probability_col: str) -> Column:
    """Sum probabilities in fixed point so that the result is independent of row order."""
    return F.sum(
        (F.col(probability_col) * _FIXED_POINT_SCALE)
        .cast("long")
        .cast("decimal(28, 0)")
    )


def mean_from_exact_sum(exact_total: Column, count: Column) -> Column:
    """Compute the mean from an `exact_sum` result, or from a sum of such results."""
    return F.try_divide(exact_total.cast("double"), count * _FIXED_POINT_SCALE)


def exact_mean(probability_col: str) -> Column:
    """Average probabilities so that a tie is exactly 0.5 for any row order or partitioning."""
    mean = mean_from_exact_sum(exact_sum(probability_col), F.count(probability_col))
    return F.when(mean < _FIXED_POINT_THRESHOLD, F.avg(probability_col)).otherwise(mean)


def leaning_label(mean_democrat_probability: Column) -> Column:
    """Return DEMOCRATIC if the mean exceeds 0.5, else REPUBLICAN (including for 0.5 and null)."""
    return F.when(mean_democrat_probability > 0.5, DEMOCRATIC).otherwise(REPUBLICAN)


def select_by_leaning(democratic_col: str, republican_col: str) -> Column:
    """Select the column that matches the row's `leaning`."""
    is_democratic = F.col("leaning") == LABEL_NAMES[DEMOCRATIC]
    return F.when(is_democratic, F.col(democratic_col)).otherwise(F.col(republican_col))


def vote_counts(min_confidence: float = MIN_CONFIDENCE) -> list[Column]:
    """Count the confident predictions for each party as `dem_count` and `rep_count`."""
    vote = F.when(is_confident(min_confidence), F.col("prediction"))
    return [
        F.count_if(vote == DEMOCRATIC).alias("dem_count"),
        F.count_if(vote == REPUBLICAN).alias("rep_count"),
    ]


def majority_vote() -> Column:
    """Return 1 if `dem_count` exceeds `rep_count`, else 0. This is a flag, not a label code."""
    return (F.col("dem_count") > F.col("rep_count")).cast("int")


def winner_label() -> Column:
    """Return the label code of the party with more votes, or null for a tie."""
    vote_margin = F.col("dem_count") - F.col("rep_count")
    return F.when(vote_margin > 0, DEMOCRATIC).when(vote_margin < 0, REPUBLICAN)


def softmax(margins: Sequence[Column]) -> list[Column]:
    """Convert margins to class probabilities that stay finite for arbitrarily large margins."""
    return [1 / sum(F.exp(other - margin) for other in margins) for margin in margins]


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the log loss (base e) of Republican log odds for a party label, avoiding overflow."""
    wrong_class_logit = F.when(label == REPUBLICAN, -log_odds).otherwise(log_odds)
    return F.greatest(wrong_class_logit, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_logit))
    )
