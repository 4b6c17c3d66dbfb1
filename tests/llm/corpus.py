"""Helpers for building small synthetic corpora and reading the sample tables."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import physical_plan, get_sample_dir, table

Doc = tuple[int | None, str | None]

# Synthetic edge cases: null, blank and very long texts, and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 34 !?",
    "ÀB àb Straße İstanbul 𝒜𝓁𝓅𝒽𝒶 😀 é a b c d\x1ce\x85f \x00 nul\x00",
    "long" * 30_000,
    "again and " * 20_000,
]


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def assign_ids(texts: Iterable[str | None], start: int = 0) -> list[Doc]:
    """Assign consecutive IDs to texts."""
    return list(enumerate(texts, start))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words from a synthetic vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with up to `n_edits` random positions replaced by new words."""
    edited = list(words)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.getrandbits(40)}"
    return edited


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet")
    return list(zip(*[arrow_table[column].to_pylist() for column in columns]))


def assert_no_python_workers(df: DataFrame) -> None:
    """Assert that the physical plan has no operators that require a Python worker."""
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))
