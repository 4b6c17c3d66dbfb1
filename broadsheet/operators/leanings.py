"""Aggregate paragraph scores into publication-level political leanings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.ordering import ranking_order, ranking_key
from broadsheet.functions.scores import (
    exact_mean,
    label_name,
    leaning_label,
    select_by_leaning,
)
from broadsheet.labels import PARTIES
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import with_group_row_number
from broadsheet.scratch import checkpoint

EXEMPLAR_DETAILS = ("issue", "para_pos", "issue_date", "cleaned_paragraph")

_DEMOCRAT_PROB_COL = "democrat_probability"
_REPUBLICAN_PROB_COL = "republican_probability"
_MEAN_PROB_COL = "mean_democrat_probability"


def _leaning_name(mean_col: str) -> Column:
    return label_name(leaning_label(F.col(mean_col)))


def _summarize_series(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per series with its paragraph counts, mean score, leaning and `extra_aggs`."""
    return (
        predictions.where(F.col("series").isNotNull())
        .groupBy("series")
        .agg(
            F.count("*").alias("n_paragraphs"),
            F.count(_DEMOCRAT_PROB_COL).alias("n_scored"),
            exact_mean(_DEMOCRAT_PROB_COL).alias(_MEAN_PROB_COL),
            *extra_aggs,
        )
        .withColumn("leaning", _leaning_name(_MEAN_PROB_COL))
    )


def series_leaning(predictions: DataFrame) -> DataFrame:
    """Classify each series by the mean score of all its paragraphs, regardless of confidence."""
    return _summarize_series(predictions)


def series_means(predictions: DataFrame) -> DataFrame:
    """Return each series' `leaning` and its mean probability for that party as `series_mean`."""
    summary = _summarize_series(
        predictions, F.avg(_REPUBLICAN_PROB_COL).alias("republican_mean")
    )
    return summary.select(
        "series",
        "leaning",
        select_by_leaning(_MEAN_PROB_COL, "republican_mean").alias("series_mean"),
    )


def series_exemplars(
    predictions: DataFrame, details: tuple[str, ...] = EXEMPLAR_DETAILS
) -> DataFrame:
    """Return each series' leaning and its top-scoring paragraph for that party.

    The `details` columns are included in the output and used as tie-breakers. A single aggregation
    tracks the top paragraph for both parties and one is selected afterwards, which avoids joining
    or ranking paragraphs. Also supports streaming DataFrames.
    """

    def top_paragraph(score_col: str, other_score_col: str) -> Column:
        paragraph = F.struct(*details, _DEMOCRAT_PROB_COL, _REPUBLICAN_PROB_COL)
        return F.min_by(paragraph, ranking_key(score_col, *details, other_score_col))

    summary = _summarize_series(
        predictions,
        top_paragraph(_DEMOCRAT_PROB_COL, _REPUBLICAN_PROB_COL).alias(
            "most_democratic"
        ),
        top_paragraph(_REPUBLICAN_PROB_COL, _DEMOCRAT_PROB_COL).alias(
            "most_republican"
        ),
    )
    return summary.withColumn(
        "exemplar", select_by_leaning("most_democratic", "most_republican")
    ).select("series", "n_paragraphs", "leaning", _MEAN_PROB_COL, "exemplar.*")


def with_side_probability(df: DataFrame) -> DataFrame:
    """Add `side_probability`: the row's probability for the party in its `leaning` column."""
    return df.withColumn(
        "side_probability", select_by_leaning(_DEMOCRAT_PROB_COL, _REPUBLICAN_PROB_COL)
    )


def with_series_leaning(predictions: DataFrame) -> DataFrame:
    """Join each paragraph with its series' `leaning` and `series_mean`; add `side_probability`."""
    keyed = predictions.where(F.col("series").isNotNull())
    return with_side_probability(
        lookup_join(keyed, checkpoint(series_means(keyed)), ["series"])
    )


def rank_in_series(predictions: DataFrame) -> DataFrame:
    """Rank paragraphs within each series by their probability for the party it leans towards."""
    details = ["issue", "para_pos", "leaning", "side_probability", "series_mean"]
    enriched = with_series_leaning(predictions).select("series", *details)
    sort_order = ranking_order("side_probability", "issue", "para_pos")
    return with_group_row_number(enriched, ["series"], sort_order).select(
        "series", "place", *details
    )


def yearly_leaning(predictions: DataFrame) -> DataFrame:
    """Compute each series' leaning per issue year. Undated paragraphs are grouped under null."""
    return (
        predictions.where(F.col("series").isNotNull())
        .groupBy("series", F.year("issue_date").alias("issue_year"))
        .agg(
            F.count("*").alias("n_paragraphs"),
            exact_mean(_DEMOCRAT_PROB_COL).alias(_MEAN_PROB_COL),
        )
        .withColumn("leaning", _leaning_name(_MEAN_PROB_COL))
    )


def leaning_changes(rescored: DataFrame) -> DataFrame:
    """Compare each series' leaning under its previous (`old_` prefix) and current scores."""
    n_flipped = F.count_if(F.col("prediction") != F.col("old_prediction")).alias(
        "n_flipped"
    )
    summary = _summarize_series(
        rescored, n_flipped, exact_mean(f"old_{_DEMOCRAT_PROB_COL}").alias("old_mean")
    )
    return summary.select(
        "series",
        "n_paragraphs",
        F.col("n_scored").alias("n_rescored"),
        "n_flipped",
        "old_mean",
        _leaning_name("old_mean").alias("old_leaning"),
        F.col(_MEAN_PROB_COL).alias("new_mean"),
        F.col("leaning").alias("new_leaning"),
        (_leaning_name("old_mean") != F.col("leaning")).alias("changed_side"),
    )


def monthly_leaning(predictions: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute each series' monthly mean score and its rolling mean over `window_months` months."""
    # The window has one row per calendar month, so partitions stay small even for large series.
    trailing_window = (
        Window.partitionBy("series")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(1 - window_months, Window.currentRow)
    )
    score_sum = F.col("score_sum")
    count = F.col("n_paragraphs")
    return (
        predictions.dropna(subset=["series", "issue_date", _DEMOCRAT_PROB_COL])
        .groupBy("series", F.trunc("issue_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_paragraphs"),
            F.sum(_DEMOCRAT_PROB_COL).alias("score_sum"),
        )
        .withColumn(_MEAN_PROB_COL, score_sum / count)
        .withColumn(
            "trailing_mean",
            F.sum(score_sum).over(trailing_window) / F.sum(count).over(trailing_window),
        )
        .drop("score_sum")
    )


def territory_leaning(leanings: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate series leanings by territory. Series with no territory are grouped under null."""
    territories = directory.select("series", "territory").distinct()
    return (
        leanings.join(territories, "series", "left")
        .groupBy("territory")
        .agg(
            F.count("*").alias("n_series"),
            F.count_if(F.col("leaning") == "democratic").alias("n_democratic"),
            F.sum("n_paragraphs").alias("n_paragraphs"),
            F.avg(_MEAN_PROB_COL).alias("mean_of_series"),
        )
    )


def catalog_labels(labelled: DataFrame) -> DataFrame:
    """Return each series' minimum label as `catalog_label`."""
    return labelled.groupBy("series").agg(F.min("issue_label").alias("catalog_label"))


def compare_with_catalog(leanings: DataFrame, labels: DataFrame) -> DataFrame:
    """Report whether each scored series' predicted leaning matches its catalog label."""
    label = F.col("catalog_label")
    verdict = (
        F.when(label.isNull(), "unlabelled")
        .when(~label.isin(*PARTIES), "no_party_tag")
        .when(label_name(label) == F.col("leaning"), "agrees")
        .otherwise("contradicts")
    )
    return (
        leanings.where(F.col(_MEAN_PROB_COL).isNotNull())
        .join(catalog_labels(labels), "series", "left")
        .select(
            "series",
            _MEAN_PROB_COL,
            "leaning",
            "catalog_label",
            verdict.alias("verdict"),
        )
    )
