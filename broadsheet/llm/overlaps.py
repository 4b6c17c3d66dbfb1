"""Compute intersection sizes between one set and many others using an inverted index."""

import numpy as np
import pandas as pd

from broadsheet.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


class OverlapIndex:
    """An inverted index over sets given as flattened `values` and per-set `lengths`.

    Each value's posting list holds the sets that contain it, or the complement if most sets do.
    The lookup cost for near-duplicates therefore depends on how much they differ, not their size.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self._codes, uniques = pd.factorize(values)
        self._offsets = lengths_to_offsets(lengths)
        self._n_sets = len(lengths)
        self._is_usual = (
            2 * np.bincount(self._codes, minlength=len(uniques)) > self._n_sets
        )

        set_ids = parent_indices(lengths)
        is_frequent = self._is_usual[self._codes]
        frequent_codes = np.flatnonzero(self._is_usual)
        is_absent = np.ones((len(frequent_codes), self._n_sets), bool)
        is_absent[
            np.cumsum(self._is_usual)[self._codes[is_frequent]] - 1,
            set_ids[is_frequent],
        ] = False
        absent_rows, absent_set_ids = np.nonzero(is_absent)

        codes = np.concatenate((self._codes[~is_frequent], frequent_codes[absent_rows]))
        # Offset complement postings by the number of sets so that one bincount covers both kinds.
        self._posted = np.concatenate(
            (set_ids[~is_frequent], absent_set_ids + self._n_sets)
        )[np.argsort(codes)]
        self._list_lengths = np.bincount(codes, minlength=len(uniques))
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def of(self, set_id: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at index `set_id`."""
        codes = self._codes[self._offsets[set_id] : self._offsets[set_id + 1]]
        postings = self._posted[
            concat_ranges(self._list_starts[codes], self._list_lengths[codes])
        ]
        n_present, n_absent = np.bincount(postings, minlength=2 * self._n_sets).reshape(
            2, -1
        )
        return n_present + np.count_nonzero(self._is_usual[codes]) - n_absent
