"""NumPy and Arrow helpers for executor tasks. All hashes are signed 64-bit, as in Spark."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers from the SplitMix64 finalizer.
_MIX_CONSTANTS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
ODD_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively so that each output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_CONSTANTS[0]
    bits = (bits ^ (bits >> np.uint64(27))) * _MIX_CONSTANTS[1]
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def hash_pair(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine a hash and another integer into a new, order-dependent hash."""
    return mix64(first * ODD_MULTIPLIER + second)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by its start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.int64)
    for offset in range(width):
        combined *= ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in a flattened array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list in a flattened array. Empty lists sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def concat_parts(parts: Iterable[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Concatenate partial results column by column."""
    return tuple(np.concatenate(column) for column in zip(*parts))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array."""
    lengths = np.asarray(pc.list_value_length(list_array), np.int64)
    return np.asarray(pc.list_flatten(list_array)), lengths
