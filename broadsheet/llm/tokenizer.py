"""Token ids of many texts at once, under a byte-level BPE vocabulary in `tokenizers` format.

Texts are cut at spaces that always begin a token, and each distinct chunk of a batch is encoded
once, by `tiktoken`'s faster implementation of the same algorithm. The ids equal those of
`tokenizers.Tokenizer.encode(text, add_special_tokens=False)`.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from broadsheet.errors import ConfigurationError
from broadsheet.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_list_array,
)
from broadsheet.llm.words import Texts, slices, to_string_array, to_utf8_buffer

# How the byte-level pre-tokenizer splits a text before any merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No chunk holds this, since a space after a visible character begins a new chunk.
_TEXT_SEPARATOR = "< >"


@dataclass(frozen=True)
class Vocabulary:
    """The ids of byte sequences, and those of special strings that are never divided."""

    ranks: dict[bytes, int]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file on the machine that runs the job. Executors don't need the file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _is_plain_byte_bpe(spec):
        raise ConfigurationError(
            f"{path} is no plain byte-level BPE with ids in order of merging."
        )
    # The file spells each byte as a visible character: itself, or the next one from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = dict(enumerate(sorted(set(range(0x100)) - set(visible)), start=0x100))
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(moved).encode("latin-1"): number
        for token, number in spec["model"]["vocab"].items()
        if token not in special
    }
    return Vocabulary(ranks, special)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or spec["normalizer"]
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and merged_ids == sorted(merged_ids)
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in spec["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._border_id = (
            max(*vocabulary.ranks.values(), *vocabulary.special.values()) + 1
        )
        self._encoding = tiktoken.Encoding(
            "byte-level BPE",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={**vocabulary.special, _TEXT_SEPARATOR: self._border_id},
        )

    def encode(self, texts: Texts) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers. A null text has none."""
        chunks, first_chunks = _split_into_chunks(texts)
        ids, lengths = self._encode_each(chunks.dictionary)
        starts = lengths_to_offsets(lengths)
        codes = np.asarray(chunks.indices)
        for rows in slices(texts):
            borders = first_chunks[rows.start : rows.stop + 1]
            used = codes[borders[0] : borders[-1]]
            ends = np.cumsum(list_sums(lengths[used], np.diff(borders)))
            yield from np.split(
                ids[concat_ranges(starts[used], lengths[used])], ends[:-1]
            )

    def _encode_each(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks laid end to end, and how many each has."""
        joined = pc.binary_join(
            to_list_array(chunks, np.array([len(chunks)])), _TEXT_SEPARATOR
        )[0].as_py()
        ids = self._encoding.encode_to_numpy(
            joined + _TEXT_SEPARATOR, allowed_special="all"
        )
        is_border = ids == self._border_id
        return ids[~is_border], np.diff(np.flatnonzero(is_border), prepend=-1) - 1


def _split_into_chunks(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts in order, and the position of each text's first chunk."""
    data, offsets = to_utf8_buffer(texts)
    codes = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(codes[1:-1] == ord(" "))
    before = codes[spaces]
    after = codes[spaces + 2] | 0x20
    begins_token = (ord("!") <= before) & (before <= ord("~"))
    begins_token |= (ord("a") <= after) & (after <= ord("z"))
    cuts = np.sort(np.concatenate((spaces[begins_token] + 1, offsets)), kind="stable")
    cuts = cuts[find_runs(cuts)[0]]
    return to_string_array(data, cuts).dictionary_encode(), np.searchsorted(
        cuts, offsets
    )
