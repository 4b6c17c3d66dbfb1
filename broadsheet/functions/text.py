"""Cleaning functions for OCR newspaper text.

Word characters are Unicode letters, Unicode numbers and the underscore. Combining marks are not.
"""

from collections.abc import Collection
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_BREAK = "\n\n"
MIN_WORD_LENGTH = 4

# A collection of stop words, or an array column of each row's stop words in their original case.
StopWords = Collection[str] | Column

# Unicode separators and whitespace control characters.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# These patterns match long runs to keep instead of each substring to remove, and try ASCII before
# the Unicode classes, which is much faster than the equivalent regexp_replace. Java checks literal
# characters in a single lookup, but evaluates each range or class separately.
_NO_PUNCTUATION_PATTERN = rf"(?:[{ascii_letters}{digits}_ ,]+|[\p{{L}}\p{{N}}]+)++"
_SHORT_WORD_PATTERN = rf"((?:[^ ,]{{{MIN_WORD_LENGTH},}}[ ,]*|[ ,]+)*+)[^ ,]*"


def split_paragraphs(text: Column) -> Column:
    """Split text on blank lines, without trimming or dropping empty paragraphs."""
    return F.split(text, PARAGRAPH_BREAK)


def is_blank(text: Column) -> Column:
    """Check whether text is all Unicode whitespace, stopping at the first other character."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def strip_punctuation(text: Column) -> Column:
    """Keep word characters, commas and spaces, replacing anything between them with a space."""
    single_line = F.replace(text, F.lit("\n"), F.lit(" "))
    return F.array_join(
        F.regexp_extract_all(single_line, F.lit(_NO_PUNCTUATION_PATTERN), 0), " "
    )


def _split_on_commas(text: Column) -> Column:
    return F.transform(F.split(text, ","), lambda phrase: F.trim(phrase))


def trim_around_commas(text: Column) -> Column:
    """Remove leading and trailing spaces and spaces around commas."""
    return F.array_join(_split_on_commas(text), ",")


def normalize_spacing(text: Column) -> Column:
    """Collapse repeated spaces and remove spaces around commas."""
    return F.regexp_replace(trim_around_commas(text), " {2,}", " ")


def drop_short_words(text: Column) -> Column:
    """Remove words of up to three characters from punctuation-stripped text, keeping commas."""
    return F.array_join(F.regexp_extract_all(text, F.lit(_SHORT_WORD_PATTERN), 1), "")


def drop_stop_words(
    text: Column, stop_words: StopWords, ignore_case: bool = False
) -> Column:
    """Remove space-separated tokens that are stop words and join the rest with single spaces."""

    def should_keep(token: Column) -> Column:
        if isinstance(stop_words, Column):
            return (token != "") & ~F.array_contains(stop_words, token)
        excluded = sorted(
            {word.lower() if ignore_case else word for word in stop_words} | {""}
        )
        return ~(F.lower(token) if ignore_case else token).isin(excluded)

    return F.array_join(F.filter(F.split(text, " "), should_keep), " ")


def remove_punctuation_and_short_words(text: Column) -> Column:
    """Remove punctuation and short words to prepare text for stop word matching."""
    return drop_short_words(trim_around_commas(strip_punctuation(text)))


def normalize(text: Column, stop_words: StopWords, ignore_case: bool = False) -> Column:
    """Remove punctuation, short words and stop words, then lowercase the text.

    Blank text is returned unchanged. Stop words are matched before lowercasing, and words joined
    by a comma form one token, so the stop word "which" removes neither "Which" nor "party,which".
    """
    filtered = drop_stop_words(
        remove_punctuation_and_short_words(text), stop_words, ignore_case
    )
    return F.when(is_blank(text), text).otherwise(F.lower(filtered))


def has_multiple_tokens(normalized: Column) -> Column:
    """Check whether the text contains ASCII whitespace. Single words carry no party signal."""
    return normalized.contains(" ") | normalized.rlike(r"\s")


def format_phrases(normalized: Column) -> Column:
    """Join the non-empty comma-separated phrases with ", ", including a trailing separator."""
    phrases = F.array_remove(_split_on_commas(normalized), "")
    formatted = F.array_join(F.concat(phrases, F.array(F.lit(""))), ", ")
    # After normalization, only blank text can contain whitespace other than spaces.
    return F.when(is_blank(normalized), "").otherwise(formatted)


def tokenize(cleaned: Column) -> Column:
    """Extract lowercase runs of ASCII word characters. Accented letters act as delimiters."""
    return F.regexp_extract_all(F.lower(cleaned), F.lit(r"\w+"), 0)


def text_digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest for comparing texts without shuffling or storing them."""
    return F.unhex(F.sha2(text, 256))
