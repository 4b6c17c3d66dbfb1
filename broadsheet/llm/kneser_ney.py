"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays.

An n-gram is a row of code points; the last one is predicted from the preceding context.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from broadsheet.llm.arrays import (
    hash_pair,
    hash_windows,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from broadsheet.llm.words import Texts

_SPACE = ord(" ")
_N_CODE_POINTS = 0x110000


class TextNgrams(NamedTuple):
    """Dictionary-encoded n-grams: `distinct` values, `codes` in text order, `counts` per text."""

    distinct: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def extract_ngrams(texts: Texts, order: int) -> TextNgrams:
    """Extract one lowercased n-gram per letter and one per word ending.

    Runs of anything other than letters and combining marks collapse to a single space. A text
    without letters has no n-grams.
    """
    strings = [f"{text or ''} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, strings), np.int64)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    folded, is_letter = _fold_code_points(code_points)
    keep_mask = (folded != _SPACE) | (np.roll(folded, 1) != _SPACE)
    keep_mask &= np.repeat(list_sums(is_letter, lengths) > 0, lengths)
    counts = list_sums(keep_mask, lengths)

    starts = concat_ranges(lengths_to_offsets(counts + order - 1)[:-1], counts)
    padded = np.full(counts.sum() + len(counts) * (order - 1), _SPACE)
    padded[starts + order - 1] = folded[keep_mask]
    codes, unique_hashes = pd.factorize(hash_windows(padded, order)[starts])
    start_by_code = np.zeros(len(unique_hashes), np.int64)
    start_by_code[codes] = starts
    return TextNgrams(padded[start_by_code[:, None] + np.arange(order)], codes, counts)


def _fold_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    occurrences = np.bincount(code_points)
    folded = np.full(len(occurrences), _SPACE, np.int32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            folded[code_point] = ord(chr(code_point).lower()[0])
    return folded[code_points], is_letter[code_points]


class NgramTable(NamedTuple):
    """A lookup table from n-gram hash to value, sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Look up each n-gram by binary search, returning `default` for missing ones."""
        query_hashes = _hash_ngrams(ngrams)
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            0, len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities (`shares`) and backoff weights (`leftovers`) by order, from 1."""

    shares: tuple[NgramTable, ...]
    leftovers: tuple[NgramTable, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit to the distinct highest-order n-grams. Lower orders use continuation counts."""
        prob_tables, backoff_tables = [], []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_idx = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            hashes, sort_idx = np.unique(_hash_ngrams(ngrams), return_index=True)
            discounted_probs = (counts - discount) / totals[context_idx]
            backoff_weights = discount * np.bincount(context_idx) / totals
            prob_tables.append(
                NgramTable(hashes, discounted_probs[sort_idx].astype(np.float32))
            )
            backoff_tables.append(
                NgramTable(contexts, backoff_weights.astype(np.float32))
            )

            suffix_hashes = _hash_ngrams(ngrams[:, 1:])
            _, first_idx, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(tuple(reversed(prob_tables)), tuple(reversed(backoff_tables)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last character of each n-gram."""
        probs = np.full(len(ngrams), 1 / _N_CODE_POINTS)
        for order, (discounted, backoff) in enumerate(
            zip(self.shares, self.leftovers), start=1
        ):
            suffixes = ngrams[:, -order:]
            probs = (
                discounted.get(suffixes, 0.0)
                + backoff.get(suffixes[:, :-1], 1.0) * probs
            )
        return -np.log2(probs)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.int64)
    for column in ngrams.T:
        hashes = hash_pair(hashes, column)
    return hashes
