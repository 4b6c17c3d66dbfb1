"""Locally consistent parsing by recompression (Jeż, 2015).

Each round replaces runs of the same symbol, then adjacent (left, right) symbol pairs, with new
symbols. A symbol's name is a hash of its children, and hashing that name assigns it to the left or
right set, so all tasks agree on both without a shared dictionary.

Identical passages are parsed identically except near their boundaries. Every symbol therefore
tracks its context: the range of words that determined how it was formed. If a window contains a
symbol's entire context, the symbol is interior to that window and to every copy of it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from broadsheet.llm.arrays import concat_parts, hash_pair, hash_windows, find_runs

# An anchor packs a symbol's priority into its high bits and its truncated hash into these low bits.
_SYMBOL_HASH_BITS = 47
_MAX_PRIORITY = 255
# Symbols per phrase. Individual symbols in a short window are too short to be distinctive.
_PHRASE_SYMBOLS = 3


class Symbols(NamedTuple):
    """Symbols in text order: hash, width in words, and first and last word index of the context."""

    names: np.ndarray
    widths: np.ndarray
    context_first: np.ndarray
    context_last: np.ndarray


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Select a high-level interior symbol as the anchor of each sliding window of `window` words.

    Identical windows get identical anchors. Symbols wider than a third of the window have the
    highest priority, since they rarely recur by chance. Ties go to the shortest context, since it
    fits in more windows.
    """
    width_cap = min(window // 3 + 1, _MAX_PRIORITY)
    hashes, widths, first, last = concat_parts(_iter_level_phrases(word_hashes, window))
    spans = np.minimum(last - first + 1, window + 1)
    priorities = np.minimum(widths, width_cap) << 8 | (window - spans).clip(
        0, _MAX_PRIORITY
    )
    anchors = priorities.astype(np.int64) << _SYMBOL_HASH_BITS | hashes & (
        (1 << _SYMBOL_HASH_BITS) - 1
    )

    span_order = np.argsort(spans.astype(np.min_scalar_type(window + 1)), kind="stable")
    span_offsets = np.cumsum(np.bincount(spans, minlength=window + 1))
    best_anchors = np.zeros(len(word_hashes) + 1, np.int64)
    for span in range(1, window + 1):
        best_anchors = np.maximum(best_anchors[:-1], best_anchors[1:])
        indices = span_order[span_offsets[span - 1] : span_offsets[span]]
        np.maximum.at(best_anchors, first[indices], anchors[indices])
    return best_anchors


def _iter_level_phrases(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the phrases of each parse level, up to the level where symbols exceed the window."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, np.ones_like(positions), positions, positions)
    yield _hash_phrases(level, min(_PHRASE_SYMBOLS, window))
    for round_number in range(window.bit_length() - 1):
        level = _merge_pairs(_merge_runs(level, window), round_number, window)
        yield _hash_phrases(level, _PHRASE_SYMBOLS)


def _hash_phrases(level: Symbols, length: int) -> Symbols:
    """Hash every `length` consecutive symbols into one, regardless of the next round's merges."""
    hashes = hash_windows(level.names, length)
    count = len(hashes)
    widths = sum(level.widths[shift : shift + count] for shift in range(length))
    return Symbols(
        hashes, widths, level.context_first[:count], level.context_last[length - 1 :]
    )


def _merge_runs(level: Symbols, window: int) -> Symbols:
    """Merge each run of identical symbols. Both neighbours delimit a run, so its context grows."""
    starts, lengths = find_runs(level.names)
    hashes = level.names[starts]
    hashes[lengths > 1] = hash_pair(hashes[lengths > 1], lengths[lengths > 1])
    expanded_first, expanded_last = _expand_context(level, window)
    widths = level.widths[starts] * lengths.astype(np.int32)
    return Symbols(
        hashes, widths, expanded_first[starts], expanded_last[starts + lengths - 1]
    )


def _merge_pairs(level: Symbols, round_number: int, window: int) -> Symbols:
    """Merge each adjacent (left, right) pair of symbols into a new symbol."""
    is_left = hash_pair(level.names, round_number) < 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    # An unmerged symbol still depends on the neighbour it could have merged with.
    expanded_first, expanded_last = _expand_context(level, window)
    first = np.where(is_left, level.context_first, expanded_first)
    last = np.where(is_left, expanded_last, level.context_last)
    hashes = level.names.copy()
    widths = level.widths.copy()
    hashes[pair_starts] = hash_pair(hashes[pair_starts], hashes[pair_starts + 1])
    widths[pair_starts] += widths[pair_starts + 1]
    remaining = np.delete(np.arange(len(hashes)), pair_starts + 1)
    return Symbols(
        hashes[remaining], widths[remaining], first[remaining], last[remaining]
    )


def _expand_context(level: Symbols, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Extend each symbol's context to include its neighbours' contexts.

    The first and last symbols are padded so that their contexts never fit in a window.
    """
    first = level.context_first
    last = level.context_last
    return np.append(first[:1] - window, first[:-1]), np.append(
        last[1:], last[-1:] + window
    )
