"""Pack tokenized documents into training sequences using bounded-space online bin packing.

Each partition keeps a fixed number of sequences open and places pieces by best fit. When a piece
fits in none of them, the fullest sequence is closed and a new one is opened. Raw text and closed
sequences are never shuffled; only sequences still open at the end are shuffled and merged.
"""

import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.errors import ConfigurationError
from broadsheet.llm.frames import (
    select_id_and_text,
    apply_in_arrow,
    repartition_if_small,
)
from broadsheet.llm.tokenizer import Encoder, Vocabulary
from broadsheet.llm.words import slices
from broadsheet.scratch import materialize

TOKEN_TYPE = np.dtype("<u4")

_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")],
        *[(name, pa.int64()) for name in ("sequence_id", "offset")],
        ("ids", pa.binary()),
        ("is_leftover", pa.bool_()),
    ]
)
# A sequence id holds the partition id in its high bits and a counter in this many low bits.
_SEQUENCE_BITS = 32
_PARTITIONS_PER_MERGE = 8
_ENCODE_BATCH_BYTES = 8 << 20
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Packing parameters: `length` tokens per sequence and `open_sequences` open per partition.

    A sequence that would be closed with more than `max_padding` unused positions is first filled
    with the head of the next piece. With `max_padding=length`, only documents longer than `length`
    are split.
    """

    length: int = 2048
    end_id: int = 1
    open_sequences: int = 64
    max_padding: int = 16


class Piece(NamedTuple):
    """A contiguous span of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class PackedSequence:
    """An ordered list of pieces, where `room` is the remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.room -= len(piece.ids)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded as its token ids followed by `end_id`; null or empty text yields only
    `end_id`. The output columns are `doc_id`, the piece's `start` and `length`, `doc_tokens`,
    `sequence_id` (unique per sequence, but not consecutive), `offset` within the sequence (pieces
    are contiguous), and `ids` as little-endian uint32 bytes. Every row is packed, including those
    with null or duplicate ids. Other input columns are ignored.
    """
    if min(packing.length, packing.open_sequences) < 1 or packing.max_padding < 0:
        raise ConfigurationError(f"{packing} leaves no room for a token.")
    schema = from_arrow_schema(_SCHEMA)
    pack = partial(_pack_partition, vocabulary=vocabulary, packing=packing)
    pieces = materialize(
        repartition_if_small(select_id_and_text(docs)).mapInArrow(pack, schema),
        "pieces",
    )
    merge_group = F.floor(
        F.shiftright("sequence_id", _SEQUENCE_BITS) / _PARTITIONS_PER_MERGE
    )
    leftovers = pieces.where("is_leftover").groupBy(merge_group)
    merged = apply_in_arrow(
        leftovers, partial(_merge_leftover_group, packing=packing), schema
    )
    return pieces.where(~F.col("is_leftover")).union(merged).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`.

    Each row has `n_tokens`, `ids` and the `piece_offsets` for attention masking. A sequence is
    padded to `length` unless its token count is a power of two.
    """
    n_tokens = F.sum("length")
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(length)
    padding = F.lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        F.rpad(ids, (padded_length * TOKEN_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def pack_online(
    documents: Iterable[Piece], packing: PackingConfig
) -> Iterator[PackedSequence]:
    """Pack documents by bounded-space best fit, yielding any still-open sequences last."""
    open_sequences: list[PackedSequence] = []
    for piece in documents:
        while len(piece.ids) > packing.length:
            head, piece = piece.cut(packing.length)
            yield PackedSequence(0, [head])
        while not _place_best_fit(open_sequences, piece):
            if len(open_sequences) == packing.open_sequences:
                fullest = open_sequences.pop(0)
                if fullest.room > packing.max_padding:
                    head, piece = piece.cut(fullest.room)
                    fullest.add(head)
                yield fullest
            else:
                open_sequences.append(PackedSequence(packing.length))
    for sequence in open_sequences:
        sequence.is_leftover = sequence.room > 0
        yield sequence


def merge_leftovers(
    leftovers: Iterable[PackedSequence], packing: PackingConfig
) -> list[PackedSequence]:
    """Move pieces from the least-filled sequences into the others while capacity remains."""
    remaining = sorted(leftovers, key=attrgetter("room"))
    merged = []
    while remaining:
        overflow = PackedSequence(packing.length)
        for piece in sorted(remaining.pop().pieces, key=lambda piece: -len(piece.ids)):
            while not _place_best_fit(remaining, piece):
                if not remaining or remaining[-1].room <= packing.max_padding:
                    overflow.add(piece)
                    break
                head, piece = piece.cut(remaining[-1].room)
                _place_best_fit(remaining, head)
        if overflow.pieces:
            merged.append(overflow)
    return merged


def _place_best_fit(sorted_sequences: list[PackedSequence], piece: Piece) -> bool:
    """Add the piece to the best-fit sequence and return True, or return False if none fits.

    `sorted_sequences` must be sorted by remaining capacity, and that order is preserved.
    """
    index = bisect.bisect_left(sorted_sequences, len(piece.ids), key=attrgetter("room"))
    if index == len(sorted_sequences):
        return False
    sequence = sorted_sequences.pop(index)
    sequence.add(piece)
    bisect.insort(sorted_sequences, sequence, key=attrgetter("room"))
    return True


def _pack_partition(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    documents = _tokenize(batches, vocabulary, packing.end_id)
    sequences_with_ids = enumerate(pack_online(documents, packing), start=first_id)
    while chunk := list(islice(sequences_with_ids, _SEQUENCES_PER_BATCH)):
        yield _to_batch(chunk)


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[Piece]:
    encoder = None
    eos = np.array([end_id], TOKEN_TYPE)
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        for row_slice in slices(batch["text"], _ENCODE_BATCH_BYTES):
            docs = batch[row_slice]
            for doc_id, ids in zip(
                docs["doc_id"].to_pylist(), encoder.encode(docs["text"])
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(ids) + 1,
                    np.concatenate((ids, eos), dtype=TOKEN_TYPE),
                )


def _merge_leftover_group(pieces: pa.Table, packing: PackingConfig) -> pa.Table:
    """Merge one group of leftover sequences, reusing the input sequence ids.

    Rows are sorted first so that the result is deterministic across task retries.
    """
    leftovers: dict[int, PackedSequence] = {}
    for row in pieces.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        ids = np.frombuffer(row["ids"], TOKEN_TYPE)
        sequence = leftovers.setdefault(
            row["sequence_id"], PackedSequence(packing.length)
        )
        sequence.add(Piece(row["doc_id"], row["start"], row["doc_tokens"], ids))
    merged = merge_leftovers(leftovers.values(), packing)
    return pa.Table.from_batches([_to_batch(zip(leftovers, merged))])


def _to_batch(sequences: Iterable[tuple[int, PackedSequence]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in sequences:
        offset = 0
        for doc_id, start, doc_tokens, ids in sequence.pieces:
            placement = sequence_id, offset, ids.tobytes(), sequence.is_leftover
            rows.append((doc_id, start, len(ids), doc_tokens, *placement))
            offset += len(ids)
    return pa.record_batch([list(column) for column in zip(*rows)], schema=_SCHEMA)
