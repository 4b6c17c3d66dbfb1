"""Tests that substring deduplication matches a brute-force lookup of every sliding window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.arrays import hash_pair, find_runs
from broadsheet.llm.recompression import window_anchors
from broadsheet.llm.substring_dedup import remove_duplicate_spans
from tests.llm import corpus
from tests.support import get_sample_dir


def brute_force(docs, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*[words[shift:] for shift in range(window)]))

    min_doc_id = {}
    for doc_id, text in docs:
        for _, words in enumerate_ngrams(
            corpus.split_words(text) if doc_id is not None else []
        ):
            min_doc_id[words] = min(min_doc_id.get(words, doc_id), doc_id)
    for doc_id, text in docs:
        words = corpus.split_words(text)
        dup_starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            pos + shift for pos in dup_starts for shift in range(window)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduplicated_text, len(words), len(removed_positions)


def assert_matches_brute_force(spark, docs, window=13, **options):
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), "block", "n_words"
    )
    actual = (
        remove_duplicate_spans(input_df, window, **options).drop("removed").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(brute_force(docs, window))


@pytest.mark.parametrize("window", [1, 2, 3, 7, 13, 50])
@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_window_anchor_is_independent_of_context(window, vocabulary):
    rng = np.random.default_rng(window)

    def random_word_hashes(count):
        return hash_pair(rng.integers(vocabulary, size=count), 1)

    for _ in range(100):
        passage = random_word_hashes(window + 5)
        prefix = random_word_hashes(rng.integers(20))
        document = np.concatenate(
            [prefix, passage, random_word_hashes(rng.integers(20))]
        )
        anchors = window_anchors(document, window)[len(prefix) :][:6]
        assert (
            anchors.all()
            and anchors.tolist() == window_anchors(passage, window).tolist()
        )


def test_anchors_are_sparse_and_rarely_collide():
    word_hashes = hash_pair(np.random.default_rng(0).integers(200, size=200_000), 1)
    anchors = window_anchors(word_hashes, 13)
    run_anchors = anchors[find_runs(anchors)[0]]
    assert len(run_anchors) < 0.4 * len(word_hashes)
    assert len(np.unique(run_anchors)) > 0.99 * len(run_anchors)


def test_removes_only_full_windows_seen_in_an_earlier_document(spark):
    words = [f"w{i}" for i in range(13)]
    passage = " ".join(words)
    docs = [
        (5, f"{passage} and {passage}"),
        (7, " ".join(words[:12])),
        (9, f"a\n{passage}\tb"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_spans(corpus.documents(spark, docs)).collect()
    }
    assert [rows_by_id[doc_id].n_removed for doc_id in (5, 7, 9)] == [0, 0, 13]
    assert (rows_by_id[9].text, rows_by_id[9].removed) == ("a b", [(1, 14)])


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(13, 2), (13, 3000), (4, 12), (50, 3000)]
)
def test_overlapping_passages_across_many_blocks(spark, window, vocabulary):
    rng = random.Random(window)
    source = corpus.random_words(rng, 600, vocabulary)
    texts = []
    for _ in range(150):
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randrange(3 * window)]
        texts.append(
            " ".join(
                corpus.random_words(rng, 9, vocabulary)
                + passage
                + corpus.random_words(rng, 3)
            )
        )
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(spark, docs, window, block_bytes=999)


def test_handles_edge_case_rows(spark):
    passage = " ".join(corpus.random_words(random.Random(0), 40))
    extra_docs = [
        (None, passage),
        (None, None),
        (3, passage),
        (3, passage),
        (2**62, passage.upper()),
    ]
    assert_matches_brute_force(
        spark,
        corpus.assign_ids(corpus.EDGE_CASE_TEXTS * 2 + [passage] * 300, 10)
        + extra_docs,
    )


def test_duplicate_rows_exceeding_block_size(spark):
    passage = " ".join(corpus.random_words(random.Random(0), 20))
    assert_matches_brute_force(
        spark, [(1, passage), (2, f"and {passage}")] * 100, block_bytes=2000
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "two words")]])
def test_inputs_shorter_than_one_window(spark, docs):
    assert_matches_brute_force(spark, docs)


def test_query_on_sample_data_scans_input_once(spark):
    result_df = queries.repeated_passages(spark, get_sample_dir("sf0.01"))
    expected = brute_force(corpus.read_sample_rows("documents", "doc_id", "text"), 13)
    assert sorted(result_df.collect()) == sorted(
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, deduplicated_text, n_words, n_removed in expected
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
