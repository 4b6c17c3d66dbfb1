"""Queries on high-confidence paragraph predictions and per-issue votes."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import votes
from broadsheet.operators.ranking import with_row_index
from broadsheet.plans import reports
from broadsheet.queries.tables import InputTables
from broadsheet.schemas import PARAGRAPH_KEY
from broadsheet.scratch import scratch_path
from broadsheet.sources.csv import write_csv


def issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return each issue's vote, misclassifications and top paragraphs."""
    tables = InputTables(spark, data_dir)
    output_dir = scratch_path(spark, "issue-report")
    write_csv(tables.labels(), f"{output_dir}/labels")
    return reports.issue_report(
        spark, tables.path("scored_paragraphs"), f"{output_dir}/labels", output_dir
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored paragraphs to CSV for other tools and read them back losslessly."""
    return write_csv(
        InputTables(spark, data_dir).predictions(), scratch_path(spark, "predictions")
    )


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from the scored paragraphs."""
    return InputTables(spark, data_dir).predictions().select(*votes.REPORT_COLUMNS)


def filter_confident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraphs whose predicted party has a probability of at least 0.7."""
    return votes.confident(InputTables(spark, data_dir).predictions())


def confident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all high-confidence paragraphs globally, most partisan first."""
    return votes.rank_confident(InputTables(spark, data_dir).predictions())


def top_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most partisan paragraphs across both parties."""
    return votes.top_paragraphs(InputTables(spark, data_dir).predictions())


def reattach_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each high-confidence prediction to every current catalog label of its publication."""
    tables = InputTables(spark, data_dir)
    labelled = votes.with_catalog_label(
        votes.confident(tables.predictions()), tables.labels()
    )
    return labelled.select(*PARAGRAPH_KEY, "prediction", "issue_label")


def find_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-confidence predictions that disagree with the catalog label."""
    tables = InputTables(spark, data_dir)
    return votes.find_mistakes(tables.predictions(), tables.labels())


def issue_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each issue's high-confidence paragraphs by predicted party."""
    return issue_majority_vote(spark, data_dir).drop("majority_vote")


def issue_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's vote counts and whether the Democratic count is greater."""
    return votes.issue_votes(InputTables(spark, data_dir).predictions())


def issue_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each issue's vote and winner to CSV with a leading row index, and read them back."""
    vote_results = votes.with_winner(issue_majority_vote(spark, data_dir))
    exported = write_csv(with_row_index(vote_results), scratch_path(spark, "votes"))
    return exported.select(*vote_results.columns, "row_index")


def vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the paragraph votes, grouped by whether the issue has a Democratic majority."""
    return votes.vote_totals(issue_majority_vote(spark, data_dir))


def vote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's streaks of consecutive votes for the same party."""
    return votes.find_vote_streaks(InputTables(spark, data_dir).predictions())
