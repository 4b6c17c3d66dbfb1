"""Tests that sequence packing preserves every token and keeps padding low."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from broadsheet.errors import ConfigurationError
from broadsheet.llm import queries
from broadsheet.llm.packing import (
    TOKEN_TYPE,
    PackingConfig,
    Piece,
    assemble_sequences,
    merge_leftovers,
    pack_documents,
    pack_online,
)
from broadsheet.llm.tokenizer import Encoder, read_vocabulary
from tests.llm import corpus
from tests.support import get_sample_dir

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
VOCABULARY = read_vocabulary(TOKENIZER_PATH)
ENCODER = Encoder(VOCABULARY)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\x85",
    "'s",
    "'",
    "the",
    "é",
    "12",
    "<|endoftext|>",
    "< >",
]


def expected_ids(texts):
    encoded = TOKENIZER.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def make_pieces(lengths):
    return [
        Piece(key, 0, size, np.zeros(size, TOKEN_TYPE))
        for key, size in enumerate(lengths)
    ]


def contents(sequences):
    return [[len(piece.ids) for piece in sequence.pieces] for sequence in sequences]


def sequence_lengths(rows):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join))
)
def test_token_ids_match_reference_tokenizer(texts):
    actual = [ids.tolist() for ids in ENCODER.encode(pa.array(texts, pa.string()))]
    assert actual == expected_ids(texts)


def test_encoding_matches_reference_tokenizer_across_code_points():
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    lines = [f"{char}'s a{char}'t \n\n{char}" for char in map(chr, code_points)]
    texts = [
        " ".join(lines[start : start + 256]) for start in range(0, len(lines), 256)
    ]
    cases = zip(
        ENCODER.encode(pa.array(texts)), expected_ids(texts), code_points[::256]
    )
    assert [
        hex(code_point)
        for actual, expected, code_point in cases
        if actual.tolist() != expected
    ] == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ConfigurationError):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_best_fit_closes_the_fullest_sequence():
    no_split_config = PackingConfig(length=10, open_sequences=2, max_padding=10)
    assert contents(pack_online(make_pieces([5, 7, 2, 6, 4]), no_split_config)) == [
        [7, 2],
        [6, 4],
        [5],
    ]
    no_padding_config = PackingConfig(length=10, open_sequences=2, max_padding=0)
    assert contents(pack_online(make_pieces([5, 7, 2, 16]), no_padding_config)) == [
        [10],
        [7, 2, 1],
        [5, 5],
    ]


def test_buffers_only_open_sequences():
    rng = random.Random(0)
    config = PackingConfig(length=100, open_sequences=4)
    buffered = Counter()

    def generate_pieces():
        for piece in make_pieces([rng.randint(1, 100) for _ in range(1000)]):
            assert buffered["tokens"] <= config.length * config.open_sequences
            buffered["tokens"] += len(piece.ids)
            yield piece

    for sequence in pack_online(generate_pieces(), config):
        buffered["tokens"] -= config.length - sequence.room
    assert buffered["tokens"] == 0


def test_merges_partial_sequences_across_partitions():
    config = PackingConfig(length=10, max_padding=0)
    partial_sequences = [
        next(pack_online(make_pieces([size]), config)) for size in (6, 6, 6, 4, 3)
    ]
    assert sorted(map(sum, contents(merge_leftovers(partial_sequences, config)))) == [
        5,
        10,
        10,
    ]


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs = corpus.assign_ids(corpus.EDGE_CASE_TEXTS) + [
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), "ids", "offset", "length"
    )
    pieces_df = pack_documents(
        input_df, VOCABULARY, PackingConfig(length=100, open_sequences=3)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 100, 7).collect()
    }
    restored = defaultdict(list)
    for row in pieces_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[row.sequence_id].ids, TOKEN_TYPE)
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected = defaultdict(list)
    for (doc_id, _), ids in zip(docs, expected_ids([text for _, text in docs])):
        expected[doc_id] += [*ids, 1]
    assert restored == expected
    for row in sequences.values():
        padding = np.frombuffer(row.ids, TOKEN_TYPE)[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        )


def test_empty_table(spark):
    assert pack_documents(corpus.documents(spark, []), VOCABULARY).collect() == []


def test_query_on_sample_data(spark):
    rows = (
        queries.packed_pieces(spark, get_sample_dir("sf0.01"))
        .orderBy("start")
        .collect()
    )
    doc_ids, texts = zip(*corpus.read_sample_rows("documents", "doc_id", "text"))
    tokens = dict(
        zip(doc_ids, (np.array([*ids, 1], TOKEN_TYPE) for ids in expected_ids(texts)))
    )
    packed_counts = Counter()
    for row in rows:
        ids = tokens[row.doc_id]
        assert (row.start, row.doc_tokens) == (packed_counts[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(
            ids[row.start : row.start + row.length].tobytes()
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    lengths = sequence_lengths(rows)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
