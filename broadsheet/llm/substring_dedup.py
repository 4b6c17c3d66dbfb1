"""Substring deduplication: remove passages that already appear in an earlier document.

The job makes three passes over the same document blocks:

1. Recompression assigns each window a high-level symbol as its anchor. Adjacent windows usually
   share an anchor. Anchors are counted across the corpus.
2. Only windows with a shared anchor can be duplicates. These candidates are verified with a 64-bit
   hash of all their words, which also identifies the first document containing each window.
3. Each document drops the words of any window that occurs in an earlier document.

Window hashes are compared only within a bucket of bounded size, so the false match probability per
window stays below one in 10¹² regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadsheet.errors import ConfigurationError
from broadsheet.llm.arrays import (
    concat_parts,
    hash_pair,
    hash_windows,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    to_list_array,
)
from broadsheet.llm.blocks import BLOCK_BYTES, KeyLookup, KeyOwners, build_text_blocks
from broadsheet.llm.frames import select_id_and_text
from broadsheet.llm.recompression import window_anchors
from broadsheet.llm.words import Words, slices

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


class _Windows(NamedTuple):
    """A batch of documents with their words, and each window's start index and document id."""

    docs: pa.Table
    words: Words
    word_hashes: np.ndarray
    starts: np.ndarray
    doc_ids: np.ndarray


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are kept. Returns one row per input row:
    `doc_id`, `text` (the remaining words joined by single spaces), `n_words`, `n_removed` and the
    `removed` word spans.

    A null text has no words and becomes an empty string. Rows with the same id are not deduplicated
    against each other. Rows with a null id are excluded from matching and keep all their words.
    Other columns are ignored.
    """
    if window < 1:
        raise ConfigurationError(f"A window must have at least one word, not {window}.")
    return (
        build_text_blocks(select_id_and_text(docs), block_bytes)
        .with_counts(partial(_compute_anchors, window=window))
        .with_first_holders(
            partial(_find_candidate_windows, window=window), ["first_doc_id"]
        )
        .apply(partial(_deduplicate_block, window=window), _RESULT_SCHEMA)
    )


def _iter_windows(block: pa.Table, window: int) -> Iterator[_Windows]:
    block = block.sort_by("doc_id")
    for rows in slices(block["text"]):
        docs = block[rows]
        words = Words.of(docs["text"])
        starts, windows_per_doc = words.window_starts(window)
        has_id = np.repeat(np.asarray(docs["doc_id"].is_valid()), windows_per_doc)
        doc_ids = np.repeat(np.asarray(docs["doc_id"].fill_null(0)), windows_per_doc)
        yield _Windows(docs, words, words.hashes(), starts[has_id], doc_ids[has_id])


def _compute_anchors(block: pa.Table, window: int) -> np.ndarray:
    """Return one hashed anchor per run of windows with the same anchor and document id."""
    anchor_hashes = []
    for windows in _iter_windows(block, window):
        anchors = window_anchors(windows.word_hashes, window)[windows.starts]
        anchor_hashes.append(
            hash_pair(anchors[find_runs(anchors, windows.doc_ids)[0]], 0)
        )
    return np.concatenate(anchor_hashes)


def _find_candidate_windows(
    block: pa.Table, shared_anchors: KeyLookup, window: int
) -> KeyOwners:
    def select_candidates(windows: _Windows) -> tuple[np.ndarray, ...]:
        anchors = window_anchors(windows.word_hashes, window)[windows.starts]
        shared_indices, _ = shared_anchors.look_up(hash_pair(anchors, 0))
        hashes = hash_windows(windows.word_hashes, window)[
            windows.starts[shared_indices]
        ]
        return (
            hashes,
            hash_pair(hashes, anchors[shared_indices]),
            windows.doc_ids[shared_indices],
        )

    hashes, bucket_keys, doc_ids = concat_parts(
        map(select_candidates, _iter_windows(block, window))
    )
    return KeyOwners(hashes, bucket_keys, [doc_ids])


def _deduplicate_block(
    block: pa.Table, first_holders: KeyLookup, window: int
) -> pa.Table:
    tables = []
    for windows in _iter_windows(block, window):
        hashes = hash_windows(windows.word_hashes, window)[windows.starts]
        shared_indices, owners = first_holders.look_up(hashes)
        duplicate_starts = windows.starts[
            shared_indices[owners["first_doc_id"] < windows.doc_ids[shared_indices]]
        ]
        coverage_deltas = np.zeros(len(windows.word_hashes) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + window] -= 1
        tables.append(
            _build_result_table(windows, removed=np.cumsum(coverage_deltas[:-1]) > 0)
        )
    return pa.concat_tables(tables)


def _build_result_table(windows: _Windows, removed: np.ndarray) -> pa.Table:
    word_counts = windows.words.counts
    word_rows = parent_indices(word_counts)
    run_starts, run_lengths = find_runs(removed, word_rows)
    run_starts, run_lengths = (
        run_starts[removed[run_starts]],
        run_lengths[removed[run_starts]],
    )
    span_rows = word_rows[run_starts]
    span_starts = run_starts - lengths_to_offsets(word_counts)[span_rows]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + run_lengths], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": windows.docs["doc_id"],
            "text": windows.words.joined(~removed),
            "n_words": word_counts,
            "n_removed": list_sums(removed, word_counts),
            "removed": to_list_array(
                spans, np.bincount(span_rows, minlength=len(word_counts))
            ),
        }
    )
