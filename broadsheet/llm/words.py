"""Vectorized tokenization that represents words as offsets into a UTF-8 buffer."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.arrays import (
    hash_pair,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

WHITESPACE = b" \t\n\v\f\r"
# Intermediate arrays are dozens of times larger than their text and should fit in the CPU cache.
SLICE_BYTES = 1 << 19

Texts = pa.Array | pa.ChunkedArray


def slices(texts: Texts, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` each, without splitting any text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0)) + 1
    for start, length in zip(
        *find_runs(lengths_to_offsets(sizes)[:-1] // target_bytes)
    ):
        yield slice(int(start), int(start + length))


def to_utf8_buffer(texts: Texts, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by `ending`, and return the buffer and its offsets.

    Nulls are treated as empty strings.
    """
    encoded = [
        (text or b"") + ending for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(encoded), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64)
    )


def to_string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 `data` and `offsets` without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte ranges of a shared buffer.

    Word `i` spans `lengths[i]` bytes of `data` from `starts[i]`. Text `j` has `counts[j]` words.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, separators: bytes = WHITESPACE, fold_case: bool = False
    ) -> "Words":
        """Split texts on runs of ASCII `separators`. `fold_case` lowercases ASCII letters only."""
        data, offsets = to_utf8_buffer(texts, ending=separators[:1])
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(data.lower() if fold_case else data, starts, ends - starts, counts)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word, in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<i8", self.data + bytes(8), strides=(1,))

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return hash_pair(
                hash_pair(lengths, 0), chunks[starts] << 8 * (8 - lengths).clip(0)
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] = hash_pair(
            hashes[long_words], list_sums(tail_hashes, n_tail_chunks)
        )
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window, and the window count per text.

        Windows do not cross text boundaries.
        """
        window_counts = (self.counts - width + 1).clip(0)
        return (
            concat_ranges(lengths_to_offsets(self.counts)[:-1], window_counts),
            window_counts,
        )

    def strings(self) -> pa.StringArray:
        """Return the words as a flat string array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts, self.lengths)
        ]
        return to_string_array(word_bytes, lengths_to_offsets(self.lengths))

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by `mask`, joined by single spaces."""
        sizes = self.lengths[mask] + 1
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[mask], sizes)
        ]
        word_offsets = lengths_to_offsets(sizes)
        word_bytes[word_offsets[1:] - 1] = ord(" ")
        text_offsets = word_offsets[lengths_to_offsets(list_sums(mask, self.counts))]
        return pc.ascii_rtrim(to_string_array(word_bytes, text_offsets), " ")
