"""Check the array, word and span helpers against pure Python equivalents."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.llm.blocks import build_text_blocks
from broadsheet.llm.components import connected_components
from broadsheet.llm.expressions import merge_spans, replace_spans
from broadsheet.llm.frames import hash_sample
from broadsheet.llm.overlaps import OverlapIndex
from broadsheet.llm.words import Words, slices
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words
from tests.support import table


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é😀 \n ", max_size=40)))
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    joined_texts = words.joined(np.ones(len(expected), bool)).to_pylist()
    assert joined_texts == [" ".join(split_words(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(-4, 4)), max_size=12))
def test_overlap_index_returns_intersection_sizes(sets):
    values = np.array([value for members in sets for value in members], np.int64)
    overlaps = OverlapIndex(
        values, np.array([len(members) for members in sets], np.int64)
    )
    for i, members in enumerate(sets):
        assert overlaps.of(i).tolist() == [len(members & other) for other in sets]


def test_slices_cover_every_row_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    row_slices = list(slices(texts, 100_000))
    assert len(row_slices) > 3
    assert [
        text for row_slice in row_slices for text in texts[row_slice].to_pylist()
    ] == EDGE_CASE_TEXTS * 3


def test_merged_spans_cover_the_same_positions(spark):
    rng = random.Random(0)
    starts_per_case = [[rng.randrange(55) for _ in range(count)] for count in range(20)]
    cases = [
        [{"start": pos, "end": pos + rng.randint(1, 5)} for pos in starts]
        for starts in starts_per_case
    ]
    df = table(spark, "spans array<struct<start: int, end: int>>", zip(cases))
    replaced = replace_spans(
        F.array_repeat(F.lit("."), 60), merge_spans(F.col("spans")), "#"
    )
    for spans, text in df.select("spans", replaced).collect():
        covered = {pos for start, end in spans for pos in range(start, end)}
        expected_chars = [
            "#" * (pos - 1 not in covered) if pos in covered else "."
            for pos in range(60)
        ]
        assert text == "".join(expected_chars)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-50, 250), 300)
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [*zip(chain, chain[1:]), *star, *star, (5000, 5000), (None, 7000)]
    actual = connected_components(
        table(spark, "doc_id long, other_id long", edges)
    ).collect()
    expected = dict.fromkeys(range(-49, 250), -50) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert sorted(actual) == sorted(expected.items())


def test_block_size_is_bounded_when_half_of_rows_are_duplicates(spark):
    docs = [(doc_id, "x" * 84) for doc_id in range(2000)] + [(None, "y" * 84)] * 2000
    blocks = build_text_blocks(documents(spark, docs), block_bytes=10_000)
    sizes = [count for _, count in blocks.rows.groupBy("block").count().collect()]
    assert sum(sizes) == len(docs) and max(sizes) < 150


def test_hash_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(50_000)
    hash_col = F.xxhash64("id")
    assert hash_sample(df, 30, hash_col).collect() == df.orderBy(hash_col).take(30)
