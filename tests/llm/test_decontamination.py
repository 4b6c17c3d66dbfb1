"""Check decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from broadsheet.llm import queries
from broadsheet.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm import corpus
from tests.support import (
    FIXED_PARTITIONS,
    NO_BROADCAST,
    max_partition_fraction,
    get_sample_dir,
    settings,
    table,
)


def tokenize(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    )


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if words[start : start + ngram_size] in ngram_index:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= ngram_index[words[start : start + ngram_size]]
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, item_ids - {None}))
        )


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def assert_matches_brute_force(spark, docs, items, **options):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), "words", "hash", "item_id"
    )
    rows = find_contamination(docs_df, benchmark(spark, items), **options).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows]
    assert Counter(actual) == Counter(brute_force(docs, items))


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 6000])
def test_matches_variable_length_items_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    rng = random.Random(0)
    items = corpus.assign_ids(
        ", ".join(corpus.random_words(rng, size, 2)) for size in range(4, 20)
    )
    docs = corpus.assign_ids(
        " ".join(corpus.random_words(rng, size, 2)).upper() for size in range(80)
    )
    assert_matches_brute_force(
        spark, docs, items, max_broadcast_bytes=max_broadcast_bytes
    )


def test_handles_edge_case_rows(spark):
    items = [
        *corpus.assign_ids(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        (10, "x"),
        (10, "x"),
        (11, "àb"),
    ]
    docs = [(None, "no ID"), (None, "X"), (50, "x-ray"), (50, "x-ray"), (50, "ÀB")]
    assert_matches_brute_force(
        spark, corpus.assign_ids(corpus.EDGE_CASE_TEXTS) + docs, items
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs = corpus.assign_ids(["clean text"] * 500) + [(None, "a leaked item")] * 500
    items = [(1, "leaked item")]
    with settings(spark, FIXED_PARTITIONS):
        docs_df = corpus.documents(spark, docs).repartition(16)
        assert (
            max_partition_fraction(find_contamination(docs_df, benchmark(spark, items)))
            <= 0.5
        )
    with settings(spark, NO_BROADCAST):
        assert_matches_brute_force(spark, docs, items)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a b"), (2, None)], [])]
)
def test_handles_empty_tables(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_removes_contaminated_documents_or_spans(spark):
    docs = [
        (1, "Keep this. What is, TWO plus two? And this!"),
        (None, "what is two plus two"),
    ]
    docs += [(1, "What is two?"), (3, None)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, docs), "spans")
    contamination_df = find_contamination(
        docs_df, benchmark(spark, [(7, "What is two plus two?")])
    )
    assert {
        row.text for row in drop_contaminated(docs_df, contamination_df).collect()
    } == {"What is two?", None}
    cleaned_df = remove_contaminated_spans(docs_df, contamination_df)
    assert cleaned_df.columns == docs_df.columns
    assert {row.text for row in cleaned_df.collect()} == {
        "Keep this. And this!",
        "",
        "What is two?",
        None,
    }


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark):
    result_df = queries.benchmark_overlap(spark, get_sample_dir("sf0.01"))
    docs = corpus.read_sample_rows("documents", "doc_id", "text")
    expected = brute_force(
        docs, corpus.read_sample_rows("benchmark", "item_id", "text")
    )
    assert sorted(result_df.collect()) == sorted(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in expected
    )
    corpus.assert_no_python_workers(result_df)
