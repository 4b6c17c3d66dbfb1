"""Represent documents as sets of word shingles, ordered by document frequency."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from broadsheet.llm.arrays import (
    hash_pair,
    hash_windows,
    lengths_to_offsets,
    to_list_array,
)
from broadsheet.llm.blocks import KeyLookup, build_text_blocks
from broadsheet.llm.prefix_signatures import min_overlap
from broadsheet.llm.words import Texts, Words, slices

_SCHEMA = "doc_id long, n_shingles long, digest binary, tokens array<long>, classes array<byte>"


def shingle_sets(
    texts: DataFrame,
    width: int,
    percent: int,
    class_limits: Sequence[int],
    block_bytes: int,
) -> DataFrame:
    """Return one row per text with its distinct shingle count.

    A set is a candidate if it shares enough shingles with other texts to possibly reach `percent`
    similarity with one of them. Only candidates have a `digest`. Their shared shingles are listed
    as 64-bit `tokens`, rarest first, with their frequency `classes`, unless a document with a
    smaller id in the same block has an identical set.
    """
    build_sets = partial(
        _build_shingle_sets, width=width, percent=percent, class_limits=class_limits
    )
    blocks = build_text_blocks(texts, block_bytes)
    return blocks.with_counts(partial(_all_shingles, width=width)).apply(
        build_sets, _SCHEMA
    )


def _distinct_shingles(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than `width` words is treated as a single shingle.
    """
    words = Words.of(texts, fold_case=True)
    word_hashes = words.hashes()
    shingles = hash_windows(word_hashes, width)
    sets = []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count >= width:
            hashes = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
            )
        else:
            text_hash = hash_windows(word_hashes[start : start + count], max(count, 1))
            sets.append(hash_pair(text_hash, count))
    return sets


def _all_shingles(block: pa.Table, width: int) -> np.ndarray:
    texts = block["text"]
    return np.concatenate(
        [
            np.concatenate(_distinct_shingles(texts[rows], width))
            for rows in slices(texts)
        ]
    )


def _build_shingle_sets(
    block: pa.Table,
    frequencies: KeyLookup,
    width: int,
    percent: int,
    class_limits: Sequence[int],
) -> pa.Table:
    block = block.sort_by("doc_id")
    n_non_null_ids = len(block) - block["doc_id"].null_count
    set_sizes, n_tokens = np.zeros((2, len(block)), np.int64)
    digests, seen_digests = [None] * len(block), set()
    tokens = [np.zeros(0, np.int64)]
    doc_freqs = [np.zeros(0, np.int64)]
    for rows in slices(block["text"]):
        sets = _distinct_shingles(block["text"][rows], width)
        set_sizes[rows] = [len(shingles) for shingles in sets]
        shingles = np.concatenate(sets)
        shared_indices, matches = frequencies.look_up(shingles)
        offsets = np.searchsorted(shared_indices, lengths_to_offsets(set_sizes[rows]))
        is_candidate = np.diff(offsets) >= min_overlap(set_sizes[rows], percent).clip(1)
        for i in np.flatnonzero(is_candidate[: max(n_non_null_ids - rows.start, 0)]):
            digest = digests[rows.start + i] = xxhash.xxh3_128_digest(sets[i].tobytes())
            if digest not in seen_digests:
                seen_digests.add(digest)
                doc_slice = slice(offsets[i], offsets[i + 1])
                freq_order = np.argsort(matches["count"][doc_slice], kind="stable")
                tokens.append(shingles[shared_indices[doc_slice]][freq_order])
                doc_freqs.append(matches["count"][doc_slice][freq_order])
                n_tokens[rows.start + i] = len(freq_order)
    classes = (
        np.searchsorted(class_limits, np.concatenate(doc_freqs)).astype(np.int8) + 1
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": set_sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": to_list_array(np.concatenate(tokens), n_tokens),
            "classes": to_list_array(classes, n_tokens),
        }
    )
