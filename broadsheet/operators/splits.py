"""Train/test splitting by series, so that no publication appears in both sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import has_party_label

TRAIN = "train"
TEST = "test"
UNUSED = "unused"


@dataclass(frozen=True)
class SeriesSplit:
    """Assigns each series to the train or test split using a seeded hash of its key.

    This requires no join, and assignments stay stable as the archive grows or is repartitioned.
    """

    train_share: float = 0.8
    seed: int = 0

    def fraction(self) -> Column:
        """Hash the series key to a deterministic value in [0, 1)."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), F.col("series")))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32

    def series_side(self) -> Column:
        """Return the series' split: train or test."""
        return F.when(self.fraction() < self.train_share, TRAIN).otherwise(TEST)

    def row_side(self) -> Column:
        """Return a labelled row's split. Train keeps only the two party labels; test keeps all."""
        train_or_unused = F.when(has_party_label(), TRAIN).otherwise(UNUSED)
        return F.when(self.series_side() == TEST, TEST).otherwise(train_or_unused)

    def fold(self, num_folds: int) -> Column:
        """Return the series' zero-based cross-validation fold."""
        return F.floor(self.fraction() * num_folds).cast("int")


def with_side(paragraphs: DataFrame, split: SeriesSplit = SeriesSplit()) -> DataFrame:
    """Add a `side` column with each row's split: train, test or unused."""
    return paragraphs.withColumn("side", split.row_side())


def select_side(paragraphs: DataFrame, side: str) -> DataFrame:
    """Filter paragraphs to one split. Requires the `side` column."""
    return paragraphs.where(F.col("side") == side)


def summarize_split(paragraphs: DataFrame) -> DataFrame:
    """Return each series' split, its paragraph count, and how many paragraphs the split keeps."""
    series_side = F.when(F.col("side") == TEST, TEST).otherwise(TRAIN)
    return paragraphs.groupBy("series", series_side.alias("side")).agg(
        F.count("*").alias("n_paragraphs"),
        F.count_if(F.col("side") != UNUSED).alias("n_kept"),
    )


def label_counts(paragraphs: DataFrame) -> DataFrame:
    """Count paragraphs per label in the train and test sets."""
    return (
        paragraphs.where(F.col("side") != UNUSED)
        .groupBy("side", "issue_label")
        .agg(F.count("*").alias("n_paragraphs"))
    )
