"""Corpus-wide aggregation of keys, such as shingles, that are too numerous to explode into rows.

Rows are partitioned into blocks of bounded size. Each block pre-aggregates its keys and shuffles
them as one message (a row of arrays) per hash bucket. Buckets return results only for keys that
occur more than once, and the results are cogrouped with the blocks. Each block sends a key at most
once, which avoids hot keys. The input rows are shuffled only once, however many passes follow.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import (
    flatten_list_array,
    list_sums,
    find_runs,
    to_list_array,
)
from broadsheet.llm.frames import apply_in_arrow
from broadsheet.scratch import materialize

BLOCK_BYTES = 8 << 20

_KEY_BITS = 32
_KEY_MASK = (1 << _KEY_BITS) - 1


class KeyOwners(NamedTuple):
    """Keys and their owners, sorted by owner in ascending order.

    Each column in `holders` has one owner value per key. `addresses` are the hashes used for
    bucketing. Keys are compared only within a bucket, so these hashes also reduce key collisions.
    """

    keys: np.ndarray
    addresses: np.ndarray
    holders: Sequence[np.ndarray]


class KeyLookup:
    """Lookup table of the corpus-wide aggregation results for one block's keys."""

    def __init__(self, parcels: pa.Table, key_range: int | None) -> None:
        self._columns = _unpack_messages(parcels)
        self._keys = pd.Index(self._columns["key"])
        self._key_range = key_range

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the positions of the matched keys and their result columns."""
        indices = self._keys.get_indexer(
            keys % self._key_range if self._key_range else keys
        )
        matched = np.flatnonzero(indices >= 0)
        return matched, {
            name: values[indices[matched]] for name, values in self._columns.items()
        }


@dataclass(frozen=True)
class AnsweredBlocks:
    """Blocks of rows paired with the aggregation results for their keys."""

    rows: DataFrame
    parcels: DataFrame
    n_blocks: int
    key_range: int | None = None

    def apply(
        self, func: Callable[[pa.Table, KeyLookup], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and its key lookup."""
        key_range = self.key_range
        cogrouped = self.rows.groupBy("block").cogroup(self.parcels.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, parcels: func(block, KeyLookup(parcels, key_range)), schema
        )

    def with_first_holders(
        self,
        owners_fn: Callable[[pa.Table, KeyLookup], KeyOwners],
        owner_cols: Sequence[str],
    ) -> "AnsweredBlocks":
        """Like `Blocks.with_first_holders`, but `owners_fn` also receives the current lookup."""
        n_blocks = self.n_blocks
        local_owners = self.apply(
            lambda block, lookup: _emit_local_owners(
                block, owners_fn(block, lookup), owner_cols, n_blocks
            ),
            _owner_schema(owner_cols),
        )
        return AnsweredBlocks(
            self.rows, _resolve_owners(local_owners, owner_cols), n_blocks
        )


@dataclass(frozen=True)
class Blocks:
    """Rows with a `block` ID that is stable across passes and task retries."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, row_bytes: Column, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        """Partition rows of `row_bytes` bytes each into blocks, with at least one block per core."""
        row_hash = F.xxhash64(*df.columns)
        hash_stats = df.groupBy(row_hash).agg(
            F.max(row_bytes).alias("size"), F.count("*").alias("count")
        )
        total_bytes, max_duplicate_bytes = hash_stats.selectExpr(
            "sum(size * count)", "max(size * (count - 1))"
        ).first()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), n_cores)

        def assign_blocks(hash_col: Column) -> DataFrame:
            return df.withColumn("block", F.pmod(hash_col, F.lit(n_blocks)).cast("int"))

        if (max_duplicate_bytes or 0) <= block_bytes // 2:
            return cls(assign_blocks(row_hash), n_blocks)
        # Duplicate rows differ only by position, which must be materialized to stay deterministic.
        position_hash = F.xxhash64(F.monotonically_increasing_id())
        return cls(materialize(assign_blocks(position_hash), "blocks"), n_blocks)

    def with_counts(self, keys_fn: Callable[[pa.Table], np.ndarray]) -> AnsweredBlocks:
        """Attach the corpus-wide `count` of each key that occurs more than once.

        Only the bucket ID and 32 bits of each key are shuffled, so fewer than 0.1% of keys collide.
        Counts are never underestimated, and equal keys always get equal counts.
        """
        key_range = self.n_blocks << _KEY_BITS
        partial_counts = apply_in_arrow(
            self.rows.groupBy("block"),
            lambda block: _emit_key_counts(block, keys_fn(block) % key_range),
            _message_schema(key="int", count="int"),
        )
        total_counts = apply_in_arrow(
            partial_counts.groupBy("block"),
            _sum_key_counts,
            _message_schema(key="long", count="long"),
        )
        return AnsweredBlocks(self.rows, total_counts, self.n_blocks, key_range)

    def with_first_holders(
        self, owners_fn: Callable[[pa.Table], KeyOwners], owner_cols: Sequence[str]
    ) -> AnsweredBlocks:
        """Attach the minimum owner, as `owner_cols`, of each key that has multiple owners."""
        n_blocks = self.n_blocks
        local_owners = apply_in_arrow(
            self.rows.groupBy("block"),
            lambda block: _emit_local_owners(
                block, owners_fn(block), owner_cols, n_blocks
            ),
            _owner_schema(owner_cols),
        )
        return AnsweredBlocks(
            self.rows, _resolve_owners(local_owners, owner_cols), n_blocks
        )


def build_text_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Partition a DataFrame with `doc_id` and `text` columns into blocks."""
    row_overhead = 16
    return Blocks.of(
        df, F.zeroifnull(F.octet_length("text")) + row_overhead, block_bytes
    )


def _emit_key_counts(block: pa.Table, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    return _pack_messages(
        block,
        keys >> _KEY_BITS,
        key=keys.astype(np.int32),
        count=counts.astype(np.int32),
    )


def _sum_key_counts(parcels: pa.Table) -> pa.Table:
    received, lengths = _group_by_key(parcels)
    totals = np.repeat(list_sums(received["count"], lengths), lengths)
    is_repeated = totals > 1
    low_bits = received["key"][is_repeated].astype(np.int64) & _KEY_MASK
    keys = parcels["block"][0].as_py() << _KEY_BITS | low_bits
    return _pack_messages(
        parcels, received["sender"][is_repeated], key=keys, count=totals[is_repeated]
    )


def _emit_local_owners(
    block: pa.Table, owners: KeyOwners, owner_cols: Sequence[str], n_blocks: int
) -> pa.Table:
    """Emit each key's first owner in this block; `rivals` flags keys with multiple local owners."""
    order = np.argsort(owners.keys, kind="stable")
    starts, lengths = find_runs(owners.keys[order])
    first, last = order[starts], order[starts + lengths - 1]
    # Sort by owner so that repeated owner values are adjacent and compress well.
    owner_order = np.argsort(first)
    first, last = first[owner_order], last[owner_order]
    return _pack_messages(
        block,
        owners.addresses[first] % n_blocks,
        key=owners.keys[first],
        rivals=np.any(
            [column[first] != column[last] for column in owners.holders], axis=0
        ),
        **{name: column[first] for name, column in zip(owner_cols, owners.holders)},
    )


def _resolve_owners(local_owners: DataFrame, owner_cols: Sequence[str]) -> DataFrame:
    def select_first_owners(parcels: pa.Table) -> pa.Table:
        received, lengths = _group_by_key(parcels)
        shared_idx = np.flatnonzero(
            np.repeat(lengths > 1, lengths) | received["rivals"]
        )
        order = np.lexsort(
            [received[name][shared_idx] for name in reversed(["key", *owner_cols])]
        )
        shared_idx = shared_idx[order]
        keys = received["key"][shared_idx]
        first_owner_idx = shared_idx[np.repeat(*find_runs(keys))]
        first_owners = {name: received[name][first_owner_idx] for name in owner_cols}
        return _pack_messages(
            parcels, received["sender"][shared_idx], key=keys, **first_owners
        )

    schema = _message_schema(key="long", **dict.fromkeys(owner_cols, "long"))
    return apply_in_arrow(local_owners.groupBy("block"), select_first_owners, schema)


def _owner_schema(owner_cols: Sequence[str]) -> str:
    return _message_schema(
        key="long", rivals="boolean", **dict.fromkeys(owner_cols, "long")
    )


def _message_schema(**element_types: str) -> str:
    array_fields = [
        f"{name} array<{element_type}>" for name, element_type in element_types.items()
    ]
    return ", ".join(["block int", "sender int", *array_fields])


def _pack_messages(
    source_table: pa.Table, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per receiving block or bucket, with its slice of each column as an array."""
    receiver_ids = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(receiver_ids, kind="stable")
    starts, lengths = find_runs(receiver_ids[order])
    return pa.table(
        {
            "block": receiver_ids[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), source_table["block"][0].as_py(), np.int32),
            **{
                name: to_list_array(values[order], lengths)
                for name, values in columns.items()
            },
        }
    )


def _unpack_messages(parcels: pa.Table) -> dict[str, np.ndarray]:
    payload = parcels.drop_columns(["block", "sender"])
    return {name: flatten_list_array(payload[name])[0] for name in payload.column_names}


def _group_by_key(parcels: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the unpacked columns and `sender` sorted by key, and the size of each key group."""
    columns = _unpack_messages(parcels)
    columns["sender"] = np.repeat(
        np.asarray(parcels["sender"]), flatten_list_array(parcels["key"])[1]
    )
    order = np.argsort(columns["key"])
    columns = {name: values[order] for name, values in columns.items()}
    return columns, find_runs(columns["key"])[1]
