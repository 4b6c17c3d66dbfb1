"""Tests for the date and scoring functions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from broadsheet.functions import scores
from broadsheet.functions.dates import in_year, parse_iso_date
from tests.support import assert_same_rows, table

# Some of these dates are intentionally malformed.
DATE_PARSING_CASES = {
    "1869-05-11": date(1869, 5, 11),
    " 1868-02-29 ": date(1868, 2, 29),
    "1869-12-31T23:59:59-11:00": date(1869, 12, 31),
    "1869-03-20 at dawn": date(1869, 3, 20),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "0000-01-01": None,
    "1900-02-29": None,
    "1869-3-4": None,
    "1869-05-14\n": None,
    "\t1869-05-14": None,
    "1869-05-145": None,
    "1869": None,
    "": None,
    None: None,
}


def test_parse_iso_date_accepts_only_valid_dates(spark):
    df = table(spark, "text string", [(text,) for text in DATE_PARSING_CASES])
    assert_same_rows(
        df.withColumn("day", parse_iso_date(F.col("text"))), DATE_PARSING_CASES.items()
    )


def test_in_year_includes_first_and_last_day(spark):
    days = [
        date(1868, 12, 31),
        date(1869, 1, 1),
        date(1869, 12, 31),
        date(1870, 1, 1),
        None,
    ]
    df = table(spark, "day date", [(day,) for day in days])
    assert_same_rows(df.where(in_year(F.col("day"), 1869)), [(days[1],), (days[2],)])
    assert df.where(in_year(F.col("day"), None)).count() == len(days)


def test_extreme_margins_give_finite_probabilities_and_losses(spark):
    probabilities = scores.softmax([F.lit(-5000.0), F.lit(5000.0)])
    losses = [
        scores.log_loss(F.lit(log_odds), F.lit(1.0))
        for log_odds in (-5000.0, 0.0, 5000.0)
    ]
    row = spark.range(1).select(*probabilities, *losses).first()
    assert list(row) == pytest.approx([0.0, 1.0, 5000.0, math.log(2), 0.0])


def test_majority_vote_and_winner_label_use_different_encodings(spark):
    counts_df = table(spark, "dem_count long, rep_count long", [(2, 1), (1, 2), (1, 1)])
    result_df = counts_df.select("*", scores.majority_vote(), scores.winner_label())
    assert_same_rows(result_df, [(2, 1, 1, 0.0), (1, 2, 0, 1.0), (1, 1, 0, None)])
