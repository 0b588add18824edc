"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a fixed depth.

Multikey quicksort separates suffixes that differ early. Groups still tied at the shallow depth have long common
prefixes, on which quicksort is slow, so each is sorted with a blind trie. Both phases are vectorized across all
unresolved groups.

A suffix's *rank* is the number of suffixes known to be smaller, so a group is the set of suffixes with the same rank.
"""

import numpy as np

from tillhouse.llm.batches import sliding_uint64

SHALLOW_BYTES = 16

_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(9)], np.uint64
)
_BYTE_THRESHOLDS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def rank_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes at `starts` by their first `depth` bytes, which must lie within `data`.

    Sorting the starts by rank gives the suffix array. Equal ranks mean a common prefix of at least `depth` bytes.
    """
    words = sliding_uint64(data, ">").astype(np.uint64)
    # Pivots are chosen by position, so shuffle the input to randomize them.
    permutation = np.random.default_rng(0).permutation(len(starts))
    shallow_depth = min(SHALLOW_BYTES, depth) // 8 * 8
    shuffled_ranks = np.zeros(len(starts), np.int64)
    tied = _multikey_quicksort(
        words, starts[permutation], shuffled_ranks, shallow_depth
    )
    _order_by_blind_tries(
        words, starts[permutation], shuffled_ranks, tied, shallow_depth, depth
    )
    ranks = np.empty_like(shuffled_ranks)
    ranks[permutation] = shuffled_ranks
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, ranks: np.ndarray, shallow_depth: int
) -> np.ndarray:
    """Update `ranks` in place by three-way partitioning on 8-byte keys. Return the indices of suffixes still tied."""
    count = len(starts)
    members = np.arange(count if shallow_depth else 0)
    group = ranks[members]
    offsets = starts[members]
    limit = starts[members] + shallow_depth
    pivots = np.zeros(count, np.uint64)
    sizes = np.zeros(3 * count, np.int64)
    while len(members):
        keys = words[offsets]
        pivots[group] = keys
        pivot = pivots[group]
        equal, greater = keys == pivot, keys > pivot
        left_partition = 3 * group
        partition = left_partition + equal + 2 * greater
        np.add.at(sizes, partition, 1)
        group = (
            group
            + sizes[left_partition] * (equal | greater)
            + sizes[left_partition + 1] * greater
        )
        offsets = offsets + 8 * equal
        ranks[members] = group
        unresolved = np.flatnonzero((sizes[partition] > 1) & (offsets < limit))
        sizes[partition] = 0
        members = members[unresolved]
        group = group[unresolved]
        offsets = offsets[unresolved]
        limit = limit[unresolved]
    return np.flatnonzero(np.bincount(ranks, minlength=1)[ranks] > 1)


def _order_by_blind_tries(
    words: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    members: np.ndarray,
    shallow_depth: int,
    depth: int,
) -> None:
    """Build a blind trie top-down over each tied group, and rank its leaves from left to right.

    Nodes store no text. Each skips the common prefix of its suffixes, found by comparing them with an arbitrary one
    of its leaves, and branches on the next byte.
    """
    offsets = starts[members] + shallow_depth
    limit = starts[members] + depth
    leaf_keys, mismatches = np.zeros((2, len(starts)), np.uint64)
    while len(members):
        node = ranks[members]
        keys = words[offsets] & _HIGH_BYTE_MASKS[np.minimum(limit - offsets, 8)]
        leaf_keys[node], mismatches[node] = keys, 0
        np.maximum.at(mismatches, node, keys ^ leaf_keys[node])
        mismatch = mismatches[node]
        branching = np.flatnonzero(mismatch)
        trailing_bytes = (
            np.searchsorted(_BYTE_THRESHOLDS, mismatch[branching], "right") - 1
        )
        edges = node[branching] << 8 | (
            keys[branching].view(np.int64) >> 8 * trailing_bytes & 255
        )

        edges, child, sizes = np.unique(edges, return_inverse=True, return_counts=True)
        child_offsets = np.cumsum(sizes) - sizes
        first_sibling = np.searchsorted(edges, edges & ~255)
        ranks[members[branching]] += (child_offsets - child_offsets[first_sibling])[
            child
        ]

        offsets += 8
        offsets[branching] -= trailing_bytes
        is_unresolved = offsets < limit
        is_unresolved[branching] &= sizes[child] > 1
        members = members[is_unresolved]
        offsets = offsets[is_unresolved]
        limit = limit[is_unresolved]
