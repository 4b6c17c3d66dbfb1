"""Rankings, misclassifications and issue-level majority votes from high-confidence predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.ordering import ranking_order
from broadsheet.functions.scores import (
    MIN_CONFIDENCE,
    is_confident,
    is_correct,
    majority_vote,
    vote_counts,
    winner_label,
)
from broadsheet.operators.paragraphs import attach_labels
from broadsheet.operators.ranking import with_row_number, top_k_rows
from broadsheet.schemas import PARAGRAPH_KEY, SCORE_COLUMNS

REPORT_COLUMNS = (*PARAGRAPH_KEY, "issue_date", "cleaned_paragraph", *SCORE_COLUMNS)


def confident(
    predictions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter to predictions whose highest party probability is at least `min_confidence`."""
    return predictions.where(is_confident(min_confidence))


def rank_confident(
    predictions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rank all confident predictions by descending `max_prob`, with the rank in `place`."""
    df = confident(predictions, min_confidence).select(*PARAGRAPH_KEY, "max_prob")
    return with_row_number(df, ranking_order("max_prob", *PARAGRAPH_KEY))


def top_paragraphs(
    predictions: DataFrame, k: int = 10, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the top `k` confident paragraphs by `max_prob`.

    Ties at 1.0 are common, so all other report columns are used as tiebreakers.
    """
    df = confident(predictions, min_confidence).select(*REPORT_COLUMNS)
    return top_k_rows(
        df, k, "max_prob", *[name for name in REPORT_COLUMNS if name != "max_prob"]
    )


def with_catalog_label(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the stored `issue_label` with the current catalog's, giving one row per match."""
    return attach_labels(
        predictions.drop("issue_label"), labels.select("series", "issue_label")
    )


def find_mistakes(
    predictions: DataFrame, labels: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the confident rows whose prediction is null or differs from a catalog label."""
    return (
        with_catalog_label(confident(predictions, min_confidence), labels)
        .where(~is_correct().eqNullSafe(True))
        .select(*PARAGRAPH_KEY, "cleaned_paragraph", *SCORE_COLUMNS, "issue_label")
    )


def issue_votes(
    predictions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Compute the majority vote of confident predictions per `issue`. Supports streaming input.

    `majority_vote` is 1 for democratic and 0 for republican or tied.
    """
    return (
        confident(predictions, min_confidence)
        .groupBy("issue")
        .agg(*vote_counts(min_confidence))
        .withColumn("majority_vote", majority_vote())
    )


def with_winner(votes: DataFrame) -> DataFrame:
    """Add `winner_label`: the label code with the most votes, or null for a tie."""
    return votes.withColumn("winner_label", winner_label())


def vote_totals(votes: DataFrame) -> DataFrame:
    """Count issues and sum their paragraph votes, grouped by `majority_vote`."""
    return votes.groupBy("majority_vote").agg(
        F.count("*").alias("n_issues"),
        F.sum("dem_count").alias("total_dem_count"),
        F.sum("rep_count").alias("total_rep_count"),
    )


def issue_overview(
    votes: DataFrame, mistakes: DataFrame, top_df: DataFrame
) -> DataFrame:
    """Combine each issue's votes with its counts of misclassified and top-ranked paragraphs."""
    count_cols = ["dem_count", "rep_count", "n_mistakes", "n_top"]
    mistake_flags = mistakes.select("issue", F.lit(1).alias("n_mistakes"))
    top_flags = top_df.select("issue", F.lit(1).alias("n_top"))
    return (
        votes.select("issue", "dem_count", "rep_count")
        .unionByName(mistake_flags, allowMissingColumns=True)
        .unionByName(top_flags, allowMissingColumns=True)
        .fillna(0, count_cols)
        .groupBy("issue")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn("majority_vote", majority_vote())
        .select(
            "issue", "dem_count", "rep_count", "majority_vote", "n_mistakes", "n_top"
        )
    )


def find_vote_streaks(
    predictions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Find each series' runs of issue dates with the same winning party, skipping tied dates."""
    winner = F.col("winner_label")
    # The window runs over daily aggregates, so its size is bounded by the number of dates however
    # large the series is.
    date_window = Window.partitionBy("series").orderBy("issue_date")
    return (
        confident(predictions, min_confidence)
        .dropna(subset=["series", "issue_date"])
        .groupBy("series", "issue_date")
        .agg(*vote_counts(min_confidence))
        .transform(with_winner)
        .where(winner.isNotNull())
        .withColumn("starts_run", ~winner.eqNullSafe(F.lag(winner).over(date_window)))
        .withColumn("run_no", F.count_if("starts_run").over(date_window).cast("int"))
        .groupBy("series", "run_no", "winner_label")
        .agg(
            F.min("issue_date").alias("first_date"),
            F.max("issue_date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
    )
