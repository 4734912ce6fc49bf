"""Deep-shallow sorting of selected suffixes of a byte array (Manzini and Ferragina, 2004).

Suffixes are bucketed by their first two bytes, and multikey quicksort refines the buckets to a
shallow depth. Groups that are still tied share a long prefix, which makes quicksort slow, so each
is sorted with a blind trie instead. Every step is vectorized across all groups.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_DEPTH = 28
# Data bytes per quicksort key. One more trailing byte stores how many of them are valid.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n) for n in range(_KEY_BYTES + 1)], np.uint64
)
# Tries encode each byte as nine bits, with the leading bit set until the end of the suffix. Bit
# b of byte n has the address 16 * n + b.
_SYMBOL_BITS = 9
_NO_DIFFERENCE = np.iinfo(np.int64).max
_COMPARED_BYTES = 1 << 19


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Rank each suffix, truncated to its length, by the number of suffixes that sort before it.

    Equal suffixes have equal ranks, and sorting ``starts`` by rank gives the suffix array.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    # Randomize the order so that any group member is a good pivot and the tries stay shallow.
    order = np.random.default_rng(0).permutation(len(starts))
    padded = np.concatenate([data, np.zeros(lengths.max() + 8, np.uint8)])
    suffixes = _Suffixes(padded, starts[order], lengths[order])

    ranks, tied = _multikey_quicksort(suffixes, shallow_depth)
    if len(tied):
        groups = np.cumsum(np.bincount(ranks[tied]) > 0)[ranks[tied]] - 1
        ranks[tied] += _BlindTries(suffixes.tails(tied, shallow_depth), groups).ranks()
    unshuffled = np.empty_like(ranks)
    unshuffled[order] = ranks
    return unshuffled


class _Suffixes:
    """Indexed slices of a byte array, which is padded so that reads can run past a slice's end."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._data = data
        self._starts = starts
        self._lengths = lengths

    def __len__(self) -> int:
        return len(self._starts)

    def tails(self, indices: np.ndarray, depth: int) -> "_Suffixes":
        return _Suffixes(
            self._data, self._starts[indices] + depth, self._lengths[indices] - depth
        )

    def keys(self, indices: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Pack up to ``_KEY_BYTES`` bytes of each suffix at the given depth into a sort key."""
        words = np.ndarray(len(self._data) - 7, ">u8", self._data, strides=(1,))
        n_valid = np.minimum(self._lengths[indices] - depths, _KEY_BYTES)
        return words[self._starts[indices] + depths] & _KEY_MASKS[
            n_valid
        ] | n_valid.astype("u8")

    def bits(self, indices: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        return (
            self._symbols(indices, addresses >> 4)
            >> (_SYMBOL_BITS - 1 - (addresses & 15))
            & 1
        )

    def first_differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the address of each pair's first differing bit, or ``_NO_DIFFERENCE`` if equal."""
        min_lengths = np.minimum(self._lengths[left], self._lengths[right])
        windows = sliding_window_view(self._data, min_lengths.max() + 1)
        depths = np.empty(len(left), np.int64)
        for batch in _slices(len(left), 1 + _COMPARED_BYTES // windows.shape[1]):
            mismatches = (
                windows[self._starts[left[batch]]]
                != windows[self._starts[right[batch]]]
            )
            mismatches[np.arange(len(mismatches)), min_lengths[batch]] = True
            depths[batch] = mismatches.argmax(axis=1)
        differing_bits = self._symbols(left, depths) ^ self._symbols(right, depths)
        addresses = 16 * depths + _SYMBOL_BITS - np.frexp(differing_bits)[1]
        return np.where(differing_bits > 0, addresses, _NO_DIFFERENCE)

    def _symbols(self, indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        symbols = self._data[self._starts[indices] + depths] | np.int16(256)
        return symbols * (depths < self._lengths[indices])


def _multikey_quicksort(
    suffixes: _Suffixes, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix ranks by prefix, and the indices of suffixes still tied at ``shallow_depth``.

    Each pass partitions every group into keys less than, equal to and greater than a pivot. Only
    the equal partition advances to the next key (Bentley and Sedgewick, 1997).
    """
    active = np.arange(len(suffixes))
    ranks = np.empty_like(active)
    is_tied = np.zeros(len(active), bool)
    keys = suffixes.keys(active, 0)

    buckets = (keys >> np.uint64(48)).astype(np.int64)
    sizes = np.bincount(buckets)
    groups = np.cumsum(sizes > 0)[buckets] - 1
    first_ranks = (np.cumsum(sizes) - sizes)[sizes > 0]
    depths = np.zeros_like(first_ranks)

    while len(active):
        pivots = np.empty(len(depths), np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        partitions = 3 * groups + (keys >= pivot) + (keys > pivot)

        sizes = np.bincount(partitions, minlength=3 * len(depths)).reshape(-1, 3)
        first_ranks = (first_ranks[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depths = (depths[:, None] + [0, _KEY_BYTES, 0]).ravel()
        is_unresolved = sizes > 1
        # A partial key marks the end of a suffix, so suffixes that share one are equal.
        is_unresolved[:, 1] &= pivots & np.uint64(0xFF) == _KEY_BYTES
        is_unresolved = is_unresolved.ravel()
        needs_sort = is_unresolved & (depths < shallow_depth)

        is_active = needs_sort[partitions]
        done = np.flatnonzero(~is_active)
        remaining = np.flatnonzero(is_active)
        ranks[active[done]] = first_ranks[partitions[done]]
        is_tied[active[done]] = is_unresolved[partitions[done]]

        advancing = np.flatnonzero(is_active & (keys == pivot))
        keys[advancing] = suffixes.keys(
            active[advancing], depths[partitions[advancing]]
        )
        active = active[remaining]
        keys = keys[remaining]
        groups = np.cumsum(needs_sort)[partitions[remaining]] - 1
        first_ranks = first_ranks[needs_sort]
        depths = depths[needs_sort]
    return ranks, np.flatnonzero(is_tied)


class _BlindTries:
    """One binary blind trie per group of suffixes.

    An internal node stores only the address of its branching bit. Insertion follows those bits to
    a leaf, skipping the bits in between, then compares the suffix in full with that leaf to find
    the branch point.

    Inserting suffix ``n`` creates internal node ``n``, with children in slots ``2 * n`` and
    ``2 * n + 1``. Roots follow all child slots. A slot holds a node index, or ``~n`` for a leaf.
    """

    def __init__(self, suffixes: _Suffixes, groups: np.ndarray):
        self._suffixes = suffixes
        indices = np.arange(len(suffixes))
        roots = 2 * len(suffixes) + groups
        self._slots = np.empty(roots.max() + 1, np.int64)
        self._addresses = np.empty_like(indices)
        # Equal suffixes share the leaf of the one that was inserted first.
        self._leaves = indices.copy()

        self._slots[roots] = ~indices
        pending = np.flatnonzero(self._slots[roots] != ~indices)
        cursors = roots[pending]
        while len(pending):
            pending, cursors = self._insert(pending, cursors)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank in its trie: the number of suffixes in leaves to its left."""
        slots = self._slots
        counts = np.bincount(self._leaves, minlength=len(self._leaves))
        sizes = np.zeros_like(slots)
        slot_ranks = np.zeros_like(slots)
        leaf_slots = counts.copy()
        levels = []
        level = np.arange(2 * len(counts), len(slots))
        while len(level):
            leaves = level[slots[level] < 0]
            parents = level[slots[level] >= 0]
            sizes[leaves], leaf_slots[~slots[leaves]] = counts[~slots[leaves]], leaves
            left = 2 * slots[parents]
            levels.append((parents, left))
            level = np.concatenate([left, left + 1])
        for parents, left in reversed(levels):
            sizes[parents] = sizes[left] + sizes[left + 1]
        for parents, left in levels:
            slot_ranks[left], slot_ranks[left + 1] = (
                slot_ranks[parents],
                slot_ranks[parents] + sizes[left],
            )
        return slot_ranks[leaf_slots[self._leaves]]

    def _insert(
        self, pending: np.ndarray, cursors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one suffix per target edge, and return the rest with the slots to resume from."""
        leaves = ~self._slots[
            self._descend(pending, cursors, np.full_like(cursors, _NO_DIFFERENCE))
        ]
        addresses = self._suffixes.first_differences(pending, leaves)
        is_equal = addresses == _NO_DIFFERENCE
        self._leaves[pending[is_equal]] = leaves[is_equal]

        pending = pending[~is_equal]
        addresses = addresses[~is_equal]
        cursors = self._descend(pending, cursors[~is_equal], addresses)
        displaced = self._slots[cursors]
        self._slots[cursors] = pending
        is_inserted = self._slots[cursors] == pending

        nodes = pending[is_inserted]
        self._addresses[nodes] = addresses[is_inserted]
        leaf_slots = 2 * nodes + self._suffixes.bits(nodes, addresses[is_inserted])
        self._slots[leaf_slots], self._slots[leaf_slots ^ 1] = (
            ~nodes,
            displaced[is_inserted],
        )
        return pending[~is_inserted], cursors[~is_inserted]

    def _descend(
        self, indices: np.ndarray, cursors: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the slots reached by following each suffix's bits at addresses below its limit."""
        cursors, active = cursors.copy(), np.arange(len(cursors))
        while len(active):
            nodes = self._slots[cursors[active]]
            can_descend = (nodes >= 0) & (self._addresses[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            cursors[active] = 2 * nodes + self._suffixes.bits(
                indices[active], self._addresses[nodes]
            )
        return cursors


def _slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))
