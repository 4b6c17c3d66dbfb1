"""Sparse vectors packed into NumPy blocks and cached on the executors between passes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import vector_indices, vector_values

_FIELD_DTYPES = {
    "lengths": np.int32,
    "indices": np.int32,
    "values": np.float64,
    "copies": np.float64,
}


@dataclass(frozen=True, eq=False)
class Block:
    """Concatenated sparse vectors. Vector `i` has `lengths[i]` entries and weight `copies[i]`."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(
        cls, indices: pa.Array, values: pa.Array, copies: pa.Array | None = None
    ) -> "Block":
        """Build a block from Arrow list arrays of indices and values. Weights default to 1."""
        return cls(
            indices.value_lengths().to_numpy().astype(np.int32),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            np.ones(len(indices)) if copies is None else copies.to_numpy(),
        )

    def starts(self) -> np.ndarray:
        """Return the offset of each vector's first entry."""
        return np.cumsum(self.lengths) - self.lengths

    def where(self, mask: np.ndarray) -> "Block":
        """Return a block of the vectors selected by the boolean `mask`."""
        entry_mask = np.repeat(mask, self.lengths)
        return Block(
            self.lengths[mask],
            self.indices[entry_mask],
            self.values[entry_mask],
            self.copies[mask],
        )


def feature_lists() -> tuple[Column, Column]:
    """Return the indices and values of `features` as the array columns `Block.of` expects."""
    return vector_indices(F.col("features")), vector_values(F.col("features"))


@contextmanager
def cached_blocks(
    rows: DataFrame, copies: Column, entries: int
) -> Iterator["RDD[Block]"]:
    """Pack each partition's `features` into an RDD of blocks that is persisted until exit.

    A block is flushed once it holds at least `entries` entries.
    """
    vectors_df = rows.select(*feature_lists(), copies.cast("double")).toDF(
        *list(_FIELD_DTYPES)[1:]
    )
    schema = ", ".join(f"`{name}` binary" for name in _FIELD_DTYPES)
    blocks = vectors_df.mapInArrow(partial(_serialize_blocks, entries), schema).rdd.map(
        lambda row: Block(*map(np.frombuffer, row, _FIELD_DTYPES.values()))
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _serialize_blocks(
    entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(blocks: list[Block]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: [b"".join(getattr(block, name).tobytes() for block in blocks)]
                for name in _FIELD_DTYPES
            }
        )

    buffered = []
    for batch in batches:
        buffered.append(Block.of(*batch.columns))
        if sum(len(block.indices) for block in buffered) >= entries:
            yield to_record_batch(buffered)
            buffered = []
    if buffered:
        yield to_record_batch(buffered)
