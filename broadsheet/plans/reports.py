"""Stages three and four: write the issue-level and series-level CSV reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.files import require_disjoint_paths
from broadsheet.functions.scores import MIN_CONFIDENCE
from broadsheet.operators import votes
from broadsheet.operators.distributions import density, histogram
from broadsheet.operators.leanings import series_exemplars
from broadsheet.operators.ranking import with_row_index
from broadsheet.scratch import checkpoint
from broadsheet.session import run_concurrently
from broadsheet.sources.csv import read_csv, write_csv
from broadsheet.sources.parquet import read_table

_BASE_EXEMPLAR_COLUMNS = ("series", "issue", "issue_date", "cleaned_paragraph")
EXEMPLAR_COLUMNS = {
    "democratic": (*_BASE_EXEMPLAR_COLUMNS, "republican_probability"),
    "republican": _BASE_EXEMPLAR_COLUMNS,
}


def issue_report(
    spark: SparkSession,
    predictions_path: str,
    labels_path: str,
    output_dir: str,
    top_k: int = 10,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Write the most partisan paragraphs, high-confidence errors and votes, with summaries.

    Returns each issue's vote with its counts of reported misclassifications and top paragraphs.
    """
    detail_paths = [f"{output_dir}/mistakes", f"{output_dir}/top_paragraphs"]
    output_paths = [
        f"{output_dir}/votes",
        f"{output_dir}/vote_totals",
        *detail_paths,
        *_distribution_paths(*detail_paths),
    ]
    require_disjoint_paths(spark, [predictions_path, labels_path], output_paths)
    predictions = read_table(spark, predictions_path, schemas.PREDICTIONS)
    labels = read_csv(spark, labels_path, schemas.LABELS)

    def write_votes() -> DataFrame:
        vote_counts = with_row_index(votes.issue_votes(predictions, min_confidence))
        write_csv(votes.vote_totals(vote_counts), f"{output_dir}/vote_totals")
        return write_csv(vote_counts, f"{output_dir}/votes")

    def write_misclassified() -> DataFrame:
        misclassified = with_row_index(
            votes.find_mistakes(predictions, labels, min_confidence)
        )
        write_distribution(misclassified, f"{output_dir}/mistakes")
        return write_csv(misclassified, f"{output_dir}/mistakes")

    def write_top_paragraphs() -> DataFrame:
        top_paragraphs = checkpoint(
            votes.top_paragraphs(predictions, top_k, min_confidence)
        )
        write_distribution(top_paragraphs, f"{output_dir}/top_paragraphs")
        return write_csv(top_paragraphs, f"{output_dir}/top_paragraphs")

    return votes.issue_overview(
        *run_concurrently(
            spark, [write_votes, write_misclassified, write_top_paragraphs]
        )
    )


def series_report(
    spark: SparkSession, predictions_path: str, output_dir: str
) -> DataFrame:
    """Write each party's exemplars and each series' score distribution.

    Returns each series' leaning and exemplar, the paragraph most representative of that leaning.
    """
    exemplar_paths = [
        f"{output_dir}/{leaning}_exemplars" for leaning in EXEMPLAR_COLUMNS
    ]
    require_disjoint_paths(
        spark,
        [predictions_path],
        [*exemplar_paths, *_distribution_paths(f"{output_dir}/series")],
    )
    predictions = read_table(spark, predictions_path, schemas.PREDICTIONS)

    def write_exemplars() -> DataFrame:
        exemplars = checkpoint(series_exemplars(predictions))
        for leaning, columns in EXEMPLAR_COLUMNS.items():
            party_exemplars = exemplars.where(F.col("leaning") == leaning).select(
                *columns
            )
            write_csv(party_exemplars, f"{output_dir}/{leaning}_exemplars")
        return exemplars

    def write_score_distribution() -> DataFrame:
        return write_distribution(predictions, f"{output_dir}/series", "series")

    exemplars, _ = run_concurrently(spark, [write_exemplars, write_score_distribution])
    return exemplars


def write_distribution(df: DataFrame, prefix: str, *group_cols: str) -> DataFrame:
    """Write `<prefix>_histogram` and `<prefix>_density` for the scores. Returns the histogram."""

    def write_histogram() -> DataFrame:
        return write_csv(histogram(df, group_cols), f"{prefix}_histogram")

    def write_density() -> DataFrame:
        points = density(df, group_cols).sortWithinPartitions(*group_cols, "point_no")
        return write_csv(points, f"{prefix}_density")

    bin_counts, _ = run_concurrently(df.sparkSession, [write_histogram, write_density])
    return bin_counts


def _distribution_paths(*prefixes: str) -> list[str]:
    return [
        f"{prefix}_{suffix}"
        for prefix in prefixes
        for suffix in ("histogram", "density")
    ]
