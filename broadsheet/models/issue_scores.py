"""Score raw issues by aggregating their paragraph-level predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import MIN_CONFIDENCE, majority_vote, vote_counts
from broadsheet.functions.text import format_phrases
from broadsheet.models.linear import LinearModel
from broadsheet.operators.paragraphs import CleaningConfig


def score_issues(
    issues: DataFrame,
    row_id_col: str,
    model: LinearModel,
    cleaning: CleaningConfig,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's count of valid paragraphs, their mean score and their majority vote.

    `row_id_col` must uniquely identify each row, since series and issue may not be a unique key.
    """
    issues, normalized_paragraphs = cleaning.normalized_pieces(issues)
    valid_paragraphs = F.filter(normalized_paragraphs, cleaning.keeps)
    group_keys = [row_id_col, "series", "issue", "issue_date"]
    # An issue with no paragraphs is kept as one placeholder row, which the aggregates exclude.
    paragraphs = issues.select(
        *group_keys, F.explode_outer(valid_paragraphs).alias("normalized")
    ).withColumn(
        "cleaned_paragraph", F.coalesce(format_phrases(F.col("normalized")), F.lit(""))
    )
    has_paragraph = F.col("normalized").isNotNull()
    probability = F.when(has_paragraph, F.col("democrat_probability"))
    return (
        model.score(paragraphs)
        .withColumn("prediction", F.when(has_paragraph, F.col("prediction")))
        .groupBy(*group_keys)
        .agg(
            F.count_if(has_paragraph).alias("n_paragraphs"),
            F.avg(probability).alias("mean_democrat_probability"),
            *vote_counts(min_confidence),
        )
        .withColumn("majority_vote", majority_vote())
        .drop(row_id_col)
    )
