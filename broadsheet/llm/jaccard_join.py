"""Exact Jaccard self-join on word shingles, for clustering near-duplicate documents.

1. Shingles are counted across the corpus, and identical sets are deduplicated to a representative.
2. Sets are indexed by signatures: token combinations from their extended prefixes. For each
   signature, the set with the fewest private shingles (found in no other document) is the leader,
   and the other sets with that signature join its neighbourhood. Any two similar sets share at
   least one neighbourhood.
3. Members are verified against their leader. This connects a large cluster of near-duplicates with
   one comparison per member, whereas enumerating its pairs would be quadratic.
4. If a neighbourhood still spans several components, its members are verified pairwise in tiles of
   bounded size. Pairs that are already connected are skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import ConfigurationError
from broadsheet.llm.blocks import BLOCK_BYTES, KeyLookup, Blocks, KeyOwners
from broadsheet.llm.components import connected_components
from broadsheet.llm.frames import select_id_and_text, apply_in_arrow, temp_column_name
from broadsheet.llm.overlaps import OverlapIndex
from broadsheet.llm.prefix_signatures import TokenSets, compute_signatures
from broadsheet.llm.shingle_sets import shingle_sets
from broadsheet.scratch import materialize

# Document frequency limits. Shingles are indexed in pairs above the first, triples above the second.
CLASS_LIMITS = (64, 4096)

_TOKEN_BYTES = 8
# Per-set overhead in tokens, which bounds the number of very small sets in a tile.
_ROW_OVERHEAD_TOKENS = 64
# Signature generation and verification need several arrays per token, so they use smaller blocks.
_SET_BLOCK_SHARE = 3
_LINK_SCHEMA = "doc_id long, other_id long, similarity double"


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `jaccard_join`.

    `documents` has one row per input row: `doc_id`, `n_shingles` and `component_id`, the minimum id
    in its connected component. `links` has verified pairs of a `doc_id` and a smaller `other_id`,
    with their `similarity`. Among documents with identical sets, the minimum id is the
    representative, and the others are linked only to it.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    all_links: bool = False,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. A null or blank text has no shingles and no links.
    Rows with the same id form one node with the links of all their texts. A row with a null id has
    no links and a null component. Other columns are ignored.

    The components are always exact, but by default only enough links to connect them are returned.
    `all_links` returns every pair of similar representatives, which is quadratic in the size of a
    near-duplicate cluster. `class_limits` and `block_bytes` affect only speed and memory.
    """
    if shingle_words < 1 or not 50 <= percent <= 100:
        raise ConfigurationError(
            "Shingles need a word, and the similarity 50 to 100 percent."
        )
    limits = sorted(class_limits)
    shingled = shingle_sets(
        select_id_and_text(docs), shingle_words, percent, limits, block_bytes
    )
    shingled = materialize(shingled, "shingle-sets")
    sets = materialize(_deduplicate_sets(shingled), "distinct-sets")
    exact_links = (
        shingled.join(
            sets.select("digest", F.col("doc_id").alias("other_id")), "digest"
        )
        .where(F.col("doc_id") != F.col("other_id"))
        .select("doc_id", "other_id", F.lit(1.0).alias("similarity"))
    )

    sets = sets.drop("digest")
    set_bytes = block_bytes // _SET_BLOCK_SHARE
    params = {"percent": percent, "n_classes": len(limits) + 1}
    members = materialize(
        _build_neighbourhoods(sets, set_bytes, params), "neighbourhoods"
    )
    links = materialize(
        _verify_leader_links(members, sets, percent).union(exact_links), "links"
    )
    # Pairs within a component are skipped, so with `all_links` each set starts as a singleton.
    components = connected_components(links.where(F.lit(not all_links)))

    tiles = _build_unresolved_tiles(members, components, sets, set_bytes).groupBy(
        "leader_id", "row", "column"
    )
    verify_tile = partial(_verify_tile_pairs, all_links=all_links, **params)
    tile_links = materialize(apply_in_arrow(tiles, verify_tile, _LINK_SCHEMA), "links")
    pending_links = links.union(tile_links) if all_links else tile_links
    if not pending_links.isEmpty():
        components = connected_components(
            components.union(pending_links.drop("similarity"))
        )
    ends = {
        "doc_id": F.greatest("doc_id", "other_id"),
        "other_id": F.least("doc_id", "other_id"),
    }
    return NearDuplicates(
        _with_component_id(shingled.select("doc_id", "n_shingles"), components),
        links.union(tile_links).withColumns(ends).distinct(),
    )


def keep_first_of_groups(docs: DataFrame, near_duplicates: NearDuplicates) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id of each component.

    Among rows that share an id, the one with the smallest text hash is kept. All rows with a null
    id are kept.
    """
    id_counts = (
        near_duplicates.documents.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("is_first"))
        .count()
    )
    # Most ids are unaffected, so only the duplicates are joined with the documents.
    duplicates = materialize(
        id_counts.where(~F.col("is_first") | (F.col("count") > 1)), "duplicates"
    )
    unique_docs = docs.join(duplicates.select("doc_id"), "doc_id", "anti").select(
        docs["*"]
    )
    repeated_ids = duplicates.where("is_first").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    row_col = temp_column_name("row")
    deduplicated = (
        docs.withColumn(row_col, F.struct("*"))
        .join(repeated_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min_by(row_col, F.xxhash64("text")).alias(row_col))
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    """Deduplicate sets by digest, keeping the minimum id. Sets that can't be linked are dropped."""
    first_values = [
        F.first(name).alias(name) for name in ("n_shingles", "tokens", "classes")
    ]
    non_empty = shingled.where(F.size("tokens") > 0)
    return non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.select(
        *df.columns, F.coalesce("other_id", "doc_id").alias("component_id")
    )


def _build_neighbourhoods(
    sets: DataFrame, block_bytes: int, params: dict[str, int]
) -> DataFrame:
    """Pair each set's `doc_id` and `n_shingles` with the `leader_id` of each of its signatures."""
    return (
        Blocks.of(sets, F.size("tokens") * _TOKEN_BYTES, block_bytes)
        .with_first_holders(
            partial(_build_signature_owners, **params), ["count", "leader_id"]
        )
        .apply(
            partial(_assign_leaders, **params),
            "doc_id long, n_shingles long, leader_id long",
        )
    )


def _build_signature_owners(block: pa.Table, percent: int, n_classes: int) -> KeyOwners:
    """Rank each signature's sets by private shingle count, and its complement's by set size."""
    sets = TokenSets.from_table(block)
    signatures, set_idx = compute_signatures(sets, percent, n_classes)
    keys = np.concatenate((signatures, ~signatures))
    counts = np.concatenate(
        ((sets.sizes - sets.n_shared)[set_idx], sets.sizes[set_idx])
    )
    doc_ids = np.tile(np.asarray(block["doc_id"])[set_idx], 2)
    order = np.lexsort((doc_ids, counts))
    return KeyOwners(keys[order], keys[order], [counts[order], doc_ids[order]])


def _assign_leaders(
    block: pa.Table, leaders: KeyLookup, percent: int, n_classes: int
) -> pa.Table:
    sets = TokenSets.from_table(block)
    signatures, set_idx = compute_signatures(sets, percent, n_classes)
    matched, leader = leaders.look_up(signatures)
    _, smallest_set = leaders.look_up(~signatures)
    member_idx = set_idx[matched]
    doc_ids = np.asarray(block["doc_id"])[member_idx]
    sizes = sets.sizes[member_idx]
    # Lower bound on the shingles that any set with this signature adds to the member's union.
    min_added = np.maximum(
        leader["count"], smallest_set["count"] - sets.n_shared[member_idx]
    )
    is_candidate = 100 * sets.n_shared[member_idx] >= percent * (sizes + min_added)
    pairs = pa.table(
        {"doc_id": doc_ids, "n_shingles": sizes, "leader_id": leader["leader_id"]}
    )
    pairs = pairs.filter(is_candidate & (doc_ids != leader["leader_id"]))
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])


def _verify_leader_links(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the member-leader pairs that meet the similarity threshold.

    All inputs are materialized, so Spark's skew join can split a leader with many members.
    """
    leaders = sets.select("doc_id", "n_shingles", "tokens").toDF(
        "leader_id", "size", "its_tokens"
    )
    sizes = F.col("n_shingles"), F.col("size")
    overlap = F.size(F.array_intersect("tokens", "its_tokens")).cast("long")
    union_size = sizes[0] + sizes[1] - F.col("overlap")
    return (
        members.join(leaders, "leader_id")
        .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .join(sets.select("doc_id", "tokens"), "doc_id")
        .withColumn("overlap", overlap)
        .where(100 * F.col("overlap") >= percent * union_size)
        .select("doc_id", "leader_id", F.col("overlap") / union_size)
        .toDF("doc_id", "other_id", "similarity")
    )


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, sets: DataFrame, tile_bytes: int
) -> DataFrame:
    """Partition the sets of each neighbourhood that spans several components into tiles.

    Members outside the largest component are hashed into the first slices, and those inside it into
    the rest. A tile compares one of the first slices (`row`) with the same or a later slice
    (`column`), so the largest component is never compared with itself.
    """
    labelled = _with_component_id(members, components)
    n_slices = F.sum(F.col("n_shingles") + _ROW_OVERHEAD_TOKENS) * (
        2 * _TOKEN_BYTES / tile_bytes
    )
    largest = F.max(F.struct("slices", "component_id"))
    n_rows = F.greatest(F.ceil(F.sum("slices") - largest["slices"]), F.lit(1))
    tile_plans = (
        labelled.groupBy("leader_id", "component_id")
        .agg(n_slices.alias("slices"))
        .groupBy("leader_id")
        .agg(
            F.count("*").alias("n_components"),
            largest["component_id"].alias("largest_id"),
            n_rows.alias("n_rows"),
            F.ceil(largest["slices"]).alias("n_further"),
        )
        .where(F.col("n_components") > 1)
    )
    n_rows = F.col("n_rows")
    n_further = F.col("n_further")
    in_largest = F.col("component_id") == F.col("largest_id")
    id_hash = F.xxhash64("doc_id")
    slice_id = F.when(in_largest, n_rows + F.pmod(id_hash, n_further)).otherwise(
        F.pmod(id_hash, n_rows)
    )
    n_partners = F.when(in_largest, n_rows).otherwise(n_rows + n_further)
    return (
        labelled.drop("n_shingles")
        .join(materialize(tile_plans, "tile-plans"), "leader_id")
        .join(sets, "doc_id")
        .withColumn("slice", slice_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            *sets.columns,
            "component_id",
            "leader_id",
            "slice",
            F.least("slice", "partner").alias("row"),
            F.greatest("slice", "partner").alias("column"),
        )
    )


def _verify_tile_pairs(
    tile: pa.Table, percent: int, n_classes: int, all_links: bool
) -> pa.Table:
    """Verify pairs that share a signature. Unless `all_links`, keep only links that merge components."""
    sets = TokenSets.from_table(tile)
    signatures, set_idx = compute_signatures(sets, percent, n_classes)
    signature_index = OverlapIndex(
        signatures, np.bincount(set_idx, minlength=len(tile))
    )
    token_index = OverlapIndex(sets.tokens, sets.n_shared)
    doc_ids = np.asarray(tile["doc_id"])
    component_ids = np.asarray(tile["component_id"]).copy()
    in_row, unvisited = (
        np.equal(tile["slice"], tile[side]) for side in ("row", "column")
    )

    links = []
    for i in np.flatnonzero(in_row):
        unvisited[i] = False
        is_candidate = (
            unvisited
            & (component_ids != component_ids[i])
            & (signature_index.of(i) > 0)
        )
        if not is_candidate.any():
            continue
        overlaps = token_index.of(i)
        union_sizes = sets.sizes[i] + sets.sizes - overlaps
        matches = np.flatnonzero(
            is_candidate & (100 * overlaps >= percent * union_sizes)
        )
        if not all_links:
            matched_components, first_idx = np.unique(
                component_ids[matches], return_index=True
            )
            matches = matches[first_idx]
            component_ids[np.isin(component_ids, matched_components)] = component_ids[i]
        links += [
            (doc_ids[i], doc_ids[j], overlaps[j] / union_sizes[j]) for j in matches
        ]
    records = np.array(
        links, [("doc_id", np.int64), ("other_id", np.int64), ("similarity", float)]
    )
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )
