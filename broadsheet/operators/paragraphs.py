"""Transform raw issues into labelled, cleaned paragraphs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import text
from broadsheet.functions.dates import in_year
from broadsheet.operators.catalog import resolve_labels
from broadsheet.operators.joins import lookup_join
from broadsheet.scratch import checkpoint

DEFAULT_YEAR = 1869

_STOP_WORDS_COL = "_stop_words"


@dataclass(frozen=True)
class CleaningConfig:
    """Issue filtering and text cleaning options for a dataset.

    Attributes:
        stop_words: Words to remove. Pass a DataFrame with a `word` column if the list is too large
            to inline in the query plan.
        year: The year to keep. None keeps all issues, including undated ones.
        one_label_per_series: Resolve duplicate catalog entries to one label. Otherwise the join
            duplicates a series' paragraphs for each of its entries.
        stop_words_any_case: Match stop words case-insensitively.
        drop_blank: Drop paragraphs that have no phrases left after cleaning.
    """

    stop_words: frozenset[str] | DataFrame
    year: int | None = DEFAULT_YEAR
    one_label_per_series: bool = False
    stop_words_any_case: bool = False
    drop_blank: bool = False

    def settings(self) -> dict:
        """Return the config as a comparable dict, replacing a stop word table with its checksum."""
        if not isinstance(self.stop_words, DataFrame):
            return vars(self)
        checksum = (
            self.stop_words.distinct().agg(F.bit_xor(F.xxhash64("word"))).first()[0]
        )
        return vars(self) | {"stop_words": checksum}

    def stop_words_in(
        self, df: DataFrame, text_col: str, tokens: Column
    ) -> tuple[DataFrame, text.StopWords]:
        """Return the DataFrame and the stop words to remove from the `tokens` of `text_col`.

        A stop word table is joined against the tokens, and each row's matches are added as an
        array column.
        """
        if not isinstance(self.stop_words, DataFrame):
            return df, self.stop_words
        fold_case = F.lower if self.stop_words_any_case else F.col
        keyed_df = df.withColumn("_digest", text.text_digest(F.col(text_col)))
        tokens_df = keyed_df.select(
            "_digest", F.explode(F.array_distinct(tokens)).alias("piece")
        )
        stop_words_df = self.stop_words.select(
            fold_case("word").alias("word")
        ).distinct()
        matched_df = lookup_join(
            tokens_df.withColumn("word", fold_case("piece")),
            stop_words_df,
            ["word"],
            "semi",
        )
        per_text_df = matched_df.groupBy("_digest").agg(
            F.collect_set("piece").alias(_STOP_WORDS_COL)
        )
        joined_df = lookup_join(
            keyed_df, checkpoint(per_text_df), ["_digest"], "left"
        ).drop("_digest")
        return joined_df, F.coalesce(_STOP_WORDS_COL, F.array())

    def normalized_pieces(self, issues: DataFrame) -> tuple[DataFrame, Column]:
        """Return the issues and an array expression of the normalized paragraphs in `text`."""
        paragraphs = text.split_paragraphs(F.col("text"))
        tokens = F.flatten(
            F.transform(
                paragraphs,
                lambda raw: F.split(text.remove_punctuation_and_short_words(raw), " "),
            )
        )
        issues, stop_words = self.stop_words_in(issues, "text", tokens)
        return issues, F.transform(
            paragraphs,
            lambda raw: text.normalize(raw, stop_words, self.stop_words_any_case),
        )

    def keeps(self, normalized: Column) -> Column:
        """Return the predicate that selects which normalized paragraphs to keep."""
        is_valid = text.has_multiple_tokens(normalized)
        return (
            is_valid & (text.format_phrases(normalized) != "")
            if self.drop_blank
            else is_valid
        )

    def labels_to_attach(self, labels: DataFrame) -> DataFrame:
        """Return the labels to join to issues, resolved to one per series if configured."""
        if self.one_label_per_series:
            return resolve_labels(labels).select(*labels.columns)
        return labels


def select_year(issues: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Filter to issues published in `year`."""
    return issues.where(in_year(F.col("issue_date"), year))


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join to `labels` on `series`, giving one row per match and dropping unmatched rows."""
    return lookup_join(df, labels, ["series"])


def split_paragraphs(issues: DataFrame) -> DataFrame:
    """Explode `text` into one row per raw `paragraph`, with a zero-based `para_pos`."""
    return _explode_paragraphs(
        issues, text.split_paragraphs(F.col("text")), "paragraph"
    )


def normalize_paragraphs(issues: DataFrame, cleaning: CleaningConfig) -> DataFrame:
    """Explode `text` into one row per `normalized` paragraph, with a zero-based `para_pos`."""
    # Normalize before exploding so Spark doesn't duplicate the expression in downstream filters.
    return _explode_paragraphs(*cleaning.normalized_pieces(issues), "normalized").drop(
        _STOP_WORDS_COL
    )


def drop_short_paragraphs(
    normalized_df: DataFrame, cleaning: CleaningConfig
) -> DataFrame:
    """Drop normalized paragraphs that are empty or contain a single token."""
    return normalized_df.where(cleaning.keeps(F.col("normalized")))


def clean_text(issues: DataFrame, cleaning: CleaningConfig) -> DataFrame:
    """Explode `text` into one row per valid `cleaned_paragraph`, with no date or series filter."""
    return (
        drop_short_paragraphs(normalize_paragraphs(issues, cleaning), cleaning)
        .withColumn("cleaned_paragraph", text.format_phrases(F.col("normalized")))
        .drop("normalized")
    )


def clean_paragraphs(
    issues: DataFrame, labels: DataFrame, cleaning: CleaningConfig
) -> DataFrame:
    """Return the labelled, cleaned paragraphs of the configured year, used as model input."""
    labelled_df = attach_labels(
        select_year(issues, cleaning.year), cleaning.labels_to_attach(labels)
    )
    return clean_text(labelled_df, cleaning)


def _explode_paragraphs(
    issues: DataFrame, paragraphs: Column, output_col: str
) -> DataFrame:
    return issues.select(
        "*", F.posexplode(paragraphs).alias("para_pos", output_col)
    ).drop("text")
