"""Tests that the license scan matches exactly the templates each document contains."""

import random
import re

import pytest

from broadsheet.errors import ConfigurationError
from broadsheet.llm import queries
from broadsheet.llm.license_templates import TEMPLATES
from broadsheet.llm.licenses import BandingConfig, find_licenses
from tests.llm import corpus
from tests.support import get_sample_dir, table

LICENSE_NOTICES = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


def normalize_text(text):
    return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "


def brute_force(docs):
    """Return the (doc_id, license) pairs where a template appears verbatim after normalization."""
    notices = [(name, normalize_text(text)) for name, text in LICENSE_NOTICES]
    texts = [(doc_id, normalize_text(text)) for doc_id, text in docs]
    return {
        (doc_id, name)
        for doc_id, text in texts
        for name, notice in notices
        if notice in text
    }


def collect_matches(result_df):
    return {(row.doc_id, row.license) for row in result_df.collect()}


def test_band_count_bounds_miss_probability_for_worst_case_window():
    banding = BandingConfig()
    similarities = [banding.assured_similarity(n) for n in (1, 2, 3, 4, 5, 99)]
    assert similarities == [0.25, 0.5, 0.75, 0.6, 1, 1]
    for n_shingles in range(1, 9):
        collision_prob = banding.assured_similarity(n_shingles) ** banding.rows
        assert (1 - collision_prob) ** banding.bands_for(
            n_shingles
        ) <= banding.miss_chance
    with pytest.raises(ConfigurationError):
        BandingConfig(window=4, stride=5)


@pytest.mark.parametrize("max_broadcast_bytes", [64 << 20, 300_000])
def test_every_notice_is_found_at_every_offset(spark, max_broadcast_bytes):
    rng = random.Random(0)
    docs = corpus.assign_ids(
        " ".join(
            [
                *corpus.random_words(rng, n_before),
                text.upper(),
                *corpus.random_words(rng, n_after),
            ]
        )
        for _, text in LICENSE_NOTICES
        for n_before, n_after in [(0, 0), (0, 9), (1, 0), (2, 1), (7, 9), (3000, 2)]
    )
    matches_df = find_licenses(
        corpus.documents(spark, docs), max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_matches(matches_df) == brute_force(docs)


def test_containment_is_exact_and_local(spark):
    rng = random.Random(0)
    terms = [f"term{i}" for i in range(101)]
    docs = {
        "one word changed": [
            *corpus.random_words(rng, 500),
            *terms[:50],
            "other",
            *terms[51:],
        ],
        "just enough": terms[:91],
        "too little": terms[:90],
        "far apart": [*terms[:51], *corpus.random_words(rng, 500), *terms[50:]],
    }
    input_df = corpus.documents(spark, corpus.assign_ids(map(" ".join, docs.values())))
    templates_df = table(
        spark, "license string, text string", [("own", " ".join(terms))]
    )
    matches = sorted(find_licenses(input_df, templates_df).collect())
    assert [(row.doc_id, row.containment) for row in matches] == [(0, 0.98), (1, 0.9)]
    assert 475 <= matches[0].first_word <= 500


def test_handles_edge_case_rows_and_templates(spark):
    docs = (
        corpus.assign_ids(corpus.EDGE_CASE_TEXTS)
        + [(None, "Straße frei")]
        + [(20, "STRAßE, frei!")] * 2
    )
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), "license", "words", "key"
    )
    templates = [
        ("a", None),
        ("b", ""),
        ("c", "x"),
        (None, "straße frei"),
        (None, "Straße frei."),
    ]
    matches_df = find_licenses(
        input_df, table(spark, "license string, text string", templates)
    )
    assert matches_df.count() == 2 and collect_matches(matches_df) == {
        (None, None),
        (20, None),
    }


def test_empty_tables(spark):
    assert find_licenses(corpus.documents(spark, [])).collect() == []
    empty_templates_df = table(spark, "license string, text string", [])
    assert (
        find_licenses(
            corpus.documents(spark, [(1, "a b")]), empty_templates_df
        ).collect()
        == []
    )


def test_query_on_sample_data(spark):
    result_df = queries.license_notices(spark, get_sample_dir("sf0.01"))
    expected = brute_force(corpus.read_sample_rows("documents", "doc_id", "text"))
    assert expected and collect_matches(result_df) == expected
    corpus.assert_no_python_workers(result_df)
