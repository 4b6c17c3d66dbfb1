"""Tests for text cleaning. All sample text, including the noisy text, is synthetic."""

import unicodedata
from itertools import groupby

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.functions import text
from tests.made_up_tables import EDGE_CASE_PARAGRAPHS
from tests.support import table

STOP_WORDS = {"which", "would", "abab", "BABA"}

# Each case is (paragraph, normalized text, cleaned text or None if the paragraph is dropped).
NORMALIZATION_CASES = [
    ("The Senate passed the bill.", "senate passed bill", "senate passed bill, "),
    (
        "Which party, which ticket",
        "which party,which ticket",
        "which party, which ticket, ",
    ),
    ("which party would vote", "party vote", "party vote, "),
    ("Grant, Colfax", "grant,colfax", None),
    ("gold, and silver coin", "gold, silver coin", "gold, silver coin, "),
    ("Tax of $1,250 in 1869!", ", 1869", "1869, "),
    ("re-election isn't lawful", "election lawful", "election lawful, "),
    ("Señor café año", "señor café", "señor café, "),
    ("free_trade\nTARIFF", "free_trade tariff", "free_trade tariff, "),
    ("vote vote vote", "vote vote vote", "vote vote vote, "),
    ("a, b c, d", ", ,", ""),
    ("   ", "   ", ""),
    ("\u00a0", "\u00a0", None),
    ("", "", None),
    ("!!!", "", None),
]

NOISY_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"ab_1é½𝔞Я ,.-\n\t\r\x1c\x85\xa0\u0301\x00", "ab", "ab", "BA", " ", "which"]
    ),
    max_size=25,
).map("".join)


def evaluate(spark, values, expression):
    df = table(spark, "value string", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def is_word_character(char):
    return char == "_" or unicodedata.category(char)[0] in "LN"


def reference_normalize(paragraph, ignore_case=False):
    """Normalize a paragraph in pure Python by scanning runs of word and separator characters.

    A separator run is reduced to its commas. If it has none, it ends the current token.
    """
    if all(char.isspace() for char in paragraph):
        return paragraph
    tokens = [""]
    for is_word, chars in groupby(paragraph, is_word_character):
        run = "".join(chars)
        if is_word:
            tokens[-1] += run if len(run) > 3 else ""
        elif "," in run:
            tokens[-1] += "," * run.count(",")
        else:
            tokens.append("")
    fold_case = str.lower if ignore_case else str
    return " ".join(
        t for t in tokens if fold_case(t) not in {"", *map(fold_case, STOP_WORDS)}
    ).lower()


def test_normalizes_and_cleans_example_paragraphs(spark):
    def apply_cleaning_steps(paragraph):
        normalized = text.normalize(paragraph, STOP_WORDS)
        cleaned = F.when(
            text.has_multiple_tokens(normalized), text.format_phrases(normalized)
        )
        return F.struct(paragraph, normalized, cleaned)

    assert (
        evaluate(spark, [case[0] for case in NORMALIZATION_CASES], apply_cleaning_steps)
        == NORMALIZATION_CASES
    )


@pytest.mark.parametrize("any_case", [False, True])
@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(noisy_texts=st.lists(NOISY_TEXT_STRATEGY, min_size=40, max_size=40))
def test_normalize_matches_reference_implementation(spark, any_case, noisy_texts):
    paragraphs = [*noisy_texts, *EDGE_CASE_PARAGRAPHS]
    normalized = evaluate(
        spark, paragraphs, lambda p: text.normalize(p, STOP_WORDS, any_case)
    )
    assert normalized == [
        reference_normalize(paragraph, any_case) for paragraph in paragraphs
    ]


@pytest.mark.parametrize("unit", ["señor ", "word, ", "aé", "of ", "?! ", ","])
def test_normalize_handles_very_long_paragraphs(spark, unit):
    paragraph = unit * 100_000 + " last"
    normalized = evaluate(spark, [paragraph], lambda p: text.normalize(p, STOP_WORDS))
    assert normalized == [reference_normalize(paragraph)]


def test_format_phrases_strips_unicode_whitespace(spark):
    paragraphs = [*EDGE_CASE_PARAGRAPHS, text.WHITE_SPACE]
    for space in text.WHITE_SPACE:
        paragraphs += [
            space * 2,
            space.join(["", "gold", "coin", ",", ",", "free", "trade", ""]),
        ]

    def reference_format(paragraph):
        phrases = map(str.strip, reference_normalize(paragraph).split(","))
        return "".join(f"{phrase}, " for phrase in phrases if phrase)

    cleaned = evaluate(
        spark,
        [*paragraphs, None],
        lambda p: text.format_phrases(text.normalize(p, STOP_WORDS)),
    )
    assert cleaned == [*map(reference_format, paragraphs), None]


def test_split_paragraphs_splits_only_on_double_line_feed(spark):
    paragraphs = evaluate(
        spark, ["a\n\n\nb\n\n\n\nc\r\n\r\nd\n\n", "", None], text.split_paragraphs
    )
    assert paragraphs == [["a", "\nb", "", "c\r\n\r\nd", ""], [""], None]


def test_tokenize_splits_on_non_ascii_letters(spark):
    tokens = evaluate(spark, ["señor free_trade, 1869, ", "слово, ", ""], text.tokenize)
    assert tokens == [["se", "or", "free_trade", "1869"], [], []]


def test_empty_stop_list_removes_no_words(spark):
    assert evaluate(spark, ["which  party"], lambda p: text.normalize(p, [])) == [
        "which party"
    ]
