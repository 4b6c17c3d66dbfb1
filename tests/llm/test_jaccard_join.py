"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.arrays import hash_pair
from broadsheet.llm.jaccard_join import jaccard_join, keep_first_of_groups
from broadsheet.llm.prefix_signatures import TokenSets, compute_signatures
from tests.llm import corpus
from tests.support import NO_BROADCAST, get_sample_dir, settings


def shingles(text, width):
    words = corpus.split_words(corpus.ascii_lower(text))
    return set(zip(*[words[shift:] for shift in range(min(width, len(words)))]))


def brute_force(docs, width=5, percent=80):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in sets}
    for (left_id, left_set), (right_id, right_set) in combinations(sets.items(), 2):
        smaller, larger = sorted([len(left_set), len(right_set)])
        if (
            component[left_id] != component[right_id]
            and 100 * smaller >= percent * larger > 0
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= percent * (smaller + larger - overlap):
                low, high = sorted([component[left_id], component[right_id]])
                component = {
                    key: low if label == high else label
                    for key, label in component.items()
                }
    return sorted((doc_id, len(sets[doc_id]), component[doc_id]) for doc_id in sets)


def sign(token_sets, percent, classify_tokens):
    """Return the signatures of each set of integer tokens, treating lower values as rarer."""
    sorted_tokens = np.concatenate([sorted(tokens) for tokens in token_sets])
    sizes = np.array([len(tokens) for tokens in token_sets])
    sets = TokenSets(
        sizes, sizes, hash_pair(sorted_tokens, 1), classify_tokens(sorted_tokens)
    )
    signatures, set_indices = compute_signatures(sets, percent, n_classes=3)
    return [set(signatures[set_indices == i]) for i in range(len(token_sets))]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = random.Random(percent)
    for union_size in [*range(1, 70), *rng.sample(range(70, 400), 40)]:
        n_differing = union_size * (100 - percent) // 100
        # Differing in the rarest tokens is the worst case for prefix filtering.
        differing = rng.sample(
            range(min(n_differing + rng.randrange(9), union_size)), n_differing
        )
        split = rng.choice([0, rng.randint(0, n_differing)])
        pair = [
            set(range(union_size)) - set(missing)
            for missing in (differing[:split], differing[split:])
        ]
        class_bounds = sorted(
            rng.randint(-union_size // 4, union_size // 2) for _ in range(2)
        )
        left, right = sign(
            pair, percent, lambda tokens: np.searchsorted(class_bounds, tokens) + 1
        )
        assert left & right


def test_token_combinations_reduce_candidate_pairs_for_frequent_tokens():
    rng = random.Random(0)
    token_sets = [set(rng.sample(range(2000), 100)) for _ in range(60)]

    def count_candidates(token_class):
        signatures = sign(
            token_sets, 80, lambda tokens: np.full(len(tokens), token_class)
        )
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert count_candidates(3) < count_candidates(2) / 3 < count_candidates(1) / 9


def test_links_pairs_at_the_threshold_but_not_below(spark):
    words = [f"w{i}" for i in range(14)]
    docs = corpus.assign_ids(
        [" ".join(words), " ".join(words[:12]).upper(), " ".join(words[3:])]
    )
    result = jaccard_join(corpus.documents(spark, docs))
    assert sorted(result.documents.collect()) == [(0, 10, 0), (1, 8, 0), (2, 7, 2)]
    assert [link.similarity for link in result.links.collect()] == [0.8]


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary"), [(5, 80, 5000), (1, 60, 45)]
)
@pytest.mark.parametrize("all_links", [False, True])
def test_near_duplicate_chains_match_brute_force_with_small_blocks(
    spark, width, percent, vocabulary, all_links
):
    rng = random.Random(width)
    versions = [
        corpus.random_words(rng, rng.randint(15, 90), vocabulary) for _ in range(12)
    ]
    while len(versions) < 220:
        words = list(rng.choice(versions))
        for _ in range(rng.randrange(12 // width)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(2 * vocabulary)}"
        versions.append(
            words[rng.randrange(2) :]
            + corpus.random_words(rng, rng.randrange(3), vocabulary)
        )
    docs = list(
        zip(rng.sample(range(-999, 999), len(versions)), map(" ".join, versions))
    )
    with settings(spark, NO_BROADCAST):
        input_df = corpus.documents(spark, docs)
        result = jaccard_join(
            input_df, width, percent, all_links, (3, 12), block_bytes=100_000
        )
        assert sorted(result.documents.collect()) == brute_force(docs, width, percent)
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    similar_pairs = {
        (
            high_id,
            low_id,
            len(sets[high_id] & sets[low_id]) / len(sets[high_id] | sets[low_id]),
        )
        for low_id, high_id in combinations(sorted(sets), 2)
        if 100 * len(sets[high_id] & sets[low_id])
        >= percent * len(sets[high_id] | sets[low_id])
    }
    links = set(result.links.collect())
    duplicate_ids = {high_id for high_id, _, score in similar_pairs if score == 1}
    assert links <= similar_pairs
    if all_links:
        assert all(
            high_id in duplicate_ids or low_id in duplicate_ids
            for high_id, low_id, _ in similar_pairs - links
        )


def test_large_components_are_connected_with_few_links(spark):
    rng = random.Random(0)
    template = corpus.random_words(rng, 200)
    duplicate = " ".join(corpus.random_words(rng, 50))
    texts = [
        " ".join(corpus.replace_random_words(rng, template, 1)) for _ in range(2000)
    ] + [duplicate] * 2000
    result = jaccard_join(corpus.documents(spark, corpus.assign_ids(texts)))
    assert dict(result.documents.groupBy("component_id").count().collect()) == {
        0: 2000,
        2000: 2000,
    }
    assert result.links.count() < 4 * len(texts)


def test_insertions_and_deletions_near_the_threshold_match_brute_force(spark):
    rng = random.Random(0)
    template = corpus.random_words(rng, 150)
    versions = [list(template) for _ in range(500)]
    for words in versions:
        for pos in rng.sample(range(140), rng.randint(1, 6)):
            words[pos : pos + rng.randrange(2)] = corpus.random_words(
                rng, rng.randrange(2), 20
            )
    docs = corpus.assign_ids(map(" ".join, versions))
    result = jaccard_join(corpus.documents(spark, docs), block_bytes=500_000)
    assert sorted(result.documents.collect()) == brute_force(docs)


def test_handles_edge_case_rows(spark):
    docs = corpus.assign_ids(
        [*corpus.EDGE_CASE_TEXTS * 2, "A b", "a\tB", "b a", "a b a"]
    )
    extra_docs = [
        (None, "a b"),
        (None, "a b"),
        (100, "twice"),
        (100, "twice"),
        (101, "twice"),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs + extra_docs), "count", "tokens"
    )
    result = jaccard_join(input_df)
    extra_expected = [(None, 1, None)] * 2 + [(100, 1, 100)] * 2 + [(101, 1, 100)]
    actual = map(tuple, result.documents.collect())
    assert sorted(actual, key=repr) == sorted(
        brute_force(docs) + extra_expected, key=repr
    )

    deduplicated_df = keep_first_of_groups(input_df, result)
    canonical_ids = [
        doc_id for doc_id, _, component in brute_force(docs) if doc_id == component
    ]
    assert deduplicated_df.columns == input_df.columns
    retained_ids = [row.doc_id for row in deduplicated_df.collect()]
    assert sorted(retained_ids, key=repr) == sorted(
        [*canonical_ids, 100, None, None], key=repr
    )


def test_empty_table(spark):
    result = jaccard_join(corpus.documents(spark, []))
    assert result.documents.collect() == result.links.collect() == []


def test_query_on_sample_data(spark):
    actual = queries.near_duplicates(spark, get_sample_dir("sf0.01")).collect()
    assert sorted(actual) == brute_force(
        corpus.read_sample_rows("documents", "doc_id", "text")
    )
