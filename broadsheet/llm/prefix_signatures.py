"""Prefix filtering with k-wise token signatures over extended prefixes (Wang et al., SIGMOD 2016).

Tokens are sorted from rarest to most frequent and partitioned into classes by frequency. Each
class 1 token is a signature on its own. Class k tokens are hashed into groups, and every
k-combination within a group forms a signature.

To match no signature from a group of n tokens, another set must be missing at least n - k + 1 of
them. The prefix is extended until this coverage, summed over all groups, exceeds the number of
tokens a similar set can be missing. Similar sets therefore always share a signature, while sets
that only have a few frequent tokens in common rarely do.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from broadsheet.llm.arrays import (
    concat_parts,
    flatten_list_array,
    hash_pair,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)


class TokenSets(NamedTuple):
    """A batch of token sets, storing only tokens that also occur in other sets, rarest first.

    `sizes` holds the full size of each set. `tokens` and `classes` are flattened arrays with
    `n_shared` entries per set.
    """

    sizes: np.ndarray
    n_shared: np.ndarray
    tokens: np.ndarray
    classes: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "TokenSets":
        """Build token sets from the `n_shingles`, `tokens` and `classes` columns."""
        tokens, n_shared = flatten_list_array(table["tokens"])
        return cls(
            np.asarray(table["n_shingles"]),
            n_shared,
            tokens,
            flatten_list_array(table["classes"])[0],
        )


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return each set's minimum overlap with a similar set, which is also that set's minimum size."""
    return -(-sizes * percent // 100)


def compute_signatures(
    sets: TokenSets, percent: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all signatures, ordered by set, and the index of the set each one belongs to.

    Larger sets need more groups, or the number of combinations would grow polynomially with set
    size. The group count therefore depends on a size tier, floor(log2(size)). Each set gets
    signatures for every tier that a similar set of equal or smaller size could fall into.
    """
    max_tiers = np.frexp(sets.sizes)[1] - 1
    min_tiers = np.frexp(min_overlap(sets.sizes, percent))[1] - 1
    n_tiers = max_tiers - min_tiers + 1
    set_ids = parent_indices(n_tiers)
    tiers = concat_ranges(min_tiers, n_tiers)
    signatures, variants = _compute_variant_signatures(
        sets, set_ids, tiers, percent, n_classes
    )
    order = np.argsort(variants, kind="stable")
    return signatures[order], set_ids[variants[order]]


def _compute_variant_signatures(
    sets: TokenSets,
    set_ids: np.ndarray,
    tiers: np.ndarray,
    percent: int,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and their variant indices. Variant `i` is set `set_ids[i]` at `tiers[i]`."""
    # Each class k group extends the prefix by up to k - 1 tokens. Limit the groups per class so the
    # prefix fits even the smallest set in the tier. With zero groups, all tokens count as class 1.
    extension_per_group = n_classes * (n_classes - 1) // 2
    n_groups = (percent << tiers) // (100 * (extension_per_group + 1))
    # Tokens unique to one set sort first and each add one to the coverage, so they can be omitted.
    min_coverage = (sets.n_shared - min_overlap(sets.sizes, percent) + 1)[set_ids]
    lengths = (min_coverage + n_groups * extension_per_group).clip(
        0, sets.n_shared[set_ids]
    )

    positions = concat_ranges(lengths_to_offsets(sets.n_shared)[set_ids], lengths)
    variant = parent_indices(lengths)
    tokens = sets.tokens[positions]
    classes = np.where(n_groups[variant] > 0, sets.classes[positions], 1)
    group = (
        np.where(classes > 1, tokens % n_groups[variant].clip(1), 0) * n_classes
        + classes
    )
    group_order = np.lexsort((group, variant))
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[group_order] = concat_ranges(
        0, find_runs(variant[group_order], group[group_order])[1]
    )

    coverage = lengths_to_offsets(rank_in_group >= classes - 1)
    in_prefix = (
        coverage[:-1] - coverage[lengths_to_offsets(lengths)[variant]]
        < min_coverage[variant]
    )
    prefix = group_order[in_prefix[group_order]]
    signatures, token_indices = _hash_combinations(
        hash_pair(tokens[prefix], tiers[variant[prefix]]),
        classes[prefix],
        group_sizes=find_runs(variant[prefix], group[prefix])[1],
    )
    return signatures, variant[prefix[token_indices]]


def _hash_combinations(
    tokens: np.ndarray, classes: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last token index of every k-combination within each class k group."""
    n_following = np.repeat(group_sizes, group_sizes) - concat_ranges(1, group_sizes)
    hashes = tokens
    last_indices = np.arange(len(tokens))
    results = []
    for k in range(1, int(classes.max(initial=1)) + 1):
        is_complete = classes[last_indices] == k
        results.append((hashes[is_complete], last_indices[is_complete]))
        n_extensions = n_following[last_indices[~is_complete]]
        last_indices = concat_ranges(last_indices[~is_complete] + 1, n_extensions)
        hashes = hash_pair(
            np.repeat(hashes[~is_complete], n_extensions), tokens[last_indices]
        )
    return concat_parts(results)
