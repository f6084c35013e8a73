"""Deep-shallow suffix sorting within a single task.

Follows Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Suffixes
are bucketed, and each bucket is sorted with multikey quicksort, which is fast when common prefixes are short.
The quicksort stops at a shallow depth. Groups that are still tied are sorted with a blind trie, which inspects
only the positions where the group's suffixes diverge. Both steps are vectorized across all groups.
"""

import numpy as np

from fleetspark.llm.arrays import (
    sizes_to_offsets,
    argsort_labels,
    splitmix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)

# Number of bytes in each quicksort key.
WORD_BYTES = 8


class SuffixPrefixes:
    """Access to the first ``depth`` bytes of any suffix of ``data``, zero-padded past the end."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        self._bytes = np.concatenate([data, np.zeros(depth + WORD_BYTES, np.uint8)])
        self._lanes = np.ndarray(len(data) + depth, "<u8", self._bytes, strides=(1,))

    def keys(self, starts: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Return the word at byte ``offset`` of each suffix, as an integer that preserves lexicographic order."""
        excess_bits = np.maximum(8 * (offset + WORD_BYTES - self.depth), 0).astype(
            np.uint64
        )
        return (
            self._lanes[starts + offset].byteswap(inplace=True)
            >> excess_bits
            << excess_bits
        )

    def bits(self, starts: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return self._bytes[starts + (bit_offsets >> 3)] >> (7 - (bit_offsets & 7)) & 1

    def common_bits(
        self, left: np.ndarray, right: np.ndarray, matched_bytes: int = 0
    ) -> np.ndarray:
        """Return each suffix pair's common prefix length in bits, assuming the first ``matched_bytes`` are equal."""
        lcp_bits = np.full(len(left), 8 * self.depth)
        active_pairs = np.arange(len(left))
        for offset in range(matched_bytes, self.depth, WORD_BYTES):
            difference = self.keys(left, offset) ^ self.keys(right, offset)
            mismatched = np.flatnonzero(difference)
            matched = np.flatnonzero(difference == 0)
            lcp_bits[active_pairs[mismatched]] = 8 * offset + _count_leading_zeros(
                difference[mismatched]
            )
            active_pairs = active_pairs[matched]
            left = left[matched]
            right = right[matched]
        return lcp_bits

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return a non-negative 63-bit hash of each prefix."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, self.depth, WORD_BYTES):
            hashes = splitmix64(hashes + self.keys(starts, offset))
        return (hashes >> 1).view(np.int64)


def sort_suffixes(
    text: SuffixPrefixes,
    starts: np.ndarray,
    shallow_depth: int,
    buckets: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes at ``starts``, and their longest common prefix (LCP) array in bytes.

    Suffixes compare equal if their first ``text.depth`` bytes match. They are bucketed by their first two bytes,
    unless ``buckets`` assigns each a small integer, which then becomes the primary sort key. ``shallow_depth`` is
    rounded up to a multiple of ``WORD_BYTES``.
    """
    if buckets is None:
        buckets = text.keys(starts, 0) >> 48
    shallow_depth = min(-(-shallow_depth // WORD_BYTES) * WORD_BYTES, text.depth)
    order = argsort_labels(buckets)
    group_starts, sizes = _multikey_quicksort(
        text, starts, order, *find_runs(buckets[order]), shallow_depth
    )

    lcp_bits = np.zeros(len(order), np.int64)
    tied_positions = concat_ranges(group_starts, sizes)
    tied_suffixes = order[tied_positions]
    trie_order, lcp_bits[tied_positions] = _BlindTries(
        text, starts[tied_suffixes], sizes, shallow_depth
    ).traverse()
    order[tied_positions] = tied_suffixes[trie_order]

    boundaries = np.flatnonzero(lcp_bits[1:] == 0)
    lcp_bits[boundaries + 1] = text.common_bits(
        starts[order[boundaries]], starts[order[boundaries + 1]]
    )
    return order, lcp_bits // 8


def _multikey_quicksort(
    text: SuffixPrefixes,
    starts: np.ndarray,
    order: np.ndarray,
    group_starts: np.ndarray,
    sizes: np.ndarray,
    shallow_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the given ranges of ``order`` in place by ``shallow_depth`` bytes, and return the ranges still tied.

    Each round does a three-way partition of every group around a pivot key; the equal part advances to its next word.
    """
    suffixes = order.copy()
    depths = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(0)
    keys = text.keys(starts[suffixes], 0)
    tied = [np.zeros((2, 0), np.int64)]
    while len(sizes):
        offsets = sizes_to_offsets(sizes)[:-1]
        pivots = keys[offsets + rng.integers(sizes)].repeat(sizes)
        parts, part_starts = [], group_starts
        for mask, step in (
            (keys < pivots, 0),
            (keys == pivots, WORD_BYTES),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            next_depths = depths + step
            is_active = (counts > 1) & (next_depths < shallow_depth)
            selected = np.flatnonzero(mask)
            is_suffix_active = is_active.repeat(counts)
            finished = np.stack([part_starts, counts]).compress(
                ~is_active & (counts > 0), axis=1
            )
            order[concat_ranges(*finished)] = suffixes[selected[~is_suffix_active]]
            tied.append(finished.compress(finished[1] > 1, axis=1))

            selected = selected[is_suffix_active]
            next_sizes = counts[is_active]
            next_depths = next_depths[is_active]
            next_keys = (
                text.keys(starts[suffixes[selected]], next_depths.repeat(next_sizes))
                if step
                else keys[selected]
            )
            parts.append(
                (
                    suffixes[selected],
                    next_keys,
                    part_starts[is_active],
                    next_sizes,
                    next_depths,
                )
            )
            part_starts = part_starts + counts
        suffixes, keys, group_starts, sizes, depths = map(np.concatenate, zip(*parts))
    return tuple(np.concatenate(tied, axis=1))


class _BlindTries:
    """One Patricia trie per group of consecutive suffixes that share their first ``matched_bytes`` bytes.

    Nodes store no text, only the offset of the bit they test. Node ``i`` is created by inserting suffix ``i``, and
    its children are in slots ``2i`` and ``2i + 1``; the root slots come last. Leaf ``i`` is encoded as ``~i``.
    """

    def __init__(
        self,
        text: SuffixPrefixes,
        starts: np.ndarray,
        sizes: np.ndarray,
        matched_bytes: int,
    ):
        num_suffixes = len(starts)
        group_starts = sizes_to_offsets(sizes)[:-1]
        self._text, self._starts = text, starts
        self._slots = np.concatenate(
            [np.zeros(2 * num_suffixes, np.int64), ~group_starts]
        )
        self._tested = np.zeros(num_suffixes, np.int64)
        self._leaf_of = np.arange(num_suffixes)
        pending = np.delete(np.arange(num_suffixes), group_starts)
        slots = 2 * num_suffixes + sizes_to_segment_ids(sizes - 1)
        while len(pending):
            pending, slots = self._insert(pending, slots, matched_bytes)

    def traverse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes in sorted order, and each one's LCP in bits with its predecessor (0 at a group start)."""
        nodes = self._slots[2 * len(self._starts) :]
        branch_bits = np.zeros(len(nodes), np.int64)
        while (is_internal := nodes >= 0).any():
            parents = nodes[is_internal]
            left_positions = sizes_to_offsets(1 + is_internal)[:-1][is_internal]
            nodes = nodes.repeat(1 + is_internal)
            branch_bits = branch_bits.repeat(1 + is_internal)
            nodes[left_positions], nodes[left_positions + 1] = (
                self._slots[2 * parents],
                self._slots[2 * parents + 1],
            )
            branch_bits[left_positions + 1] = self._tested[parents]
        ranks = np.zeros(len(self._starts), np.int64)
        ranks[~nodes] = np.arange(len(nodes))
        ranks = ranks[self._leaf_of]
        lcp_bits = np.full(len(ranks), 8 * self._text.depth)
        lcp_bits[sizes_to_offsets(np.bincount(ranks))[:-1]] = branch_bits
        return np.argsort(ranks, kind="stable"), lcp_bits

    def _insert(
        self, pending: np.ndarray, slots: np.ndarray, matched_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each pending suffix with the leaf it reaches, and add a branch at the first differing bit.

        If several suffixes collide on the same slot, one is inserted and the rest are returned with that slot to retry.
        """
        max_bits = 8 * self._text.depth
        leaves = ~self._slots[
            self._descend(pending, slots, np.full(len(pending), max_bits))
        ]
        branch_bits = self._text.common_bits(
            self._starts[pending], self._starts[leaves], matched_bytes
        )
        differs = branch_bits < max_bits
        self._leaf_of[pending] = np.where(differs, pending, leaves)
        pending = pending[differs]
        branch_bits = branch_bits[differs]
        slots = self._descend(pending, slots[differs], branch_bits)

        unique_slots, first_indices = np.unique(slots, return_index=True)
        new_nodes = pending[first_indices]
        self._tested[new_nodes] = branch_bits[first_indices]
        sides = self._text.bits(self._starts[new_nodes], branch_bits[first_indices])
        self._slots[2 * new_nodes + sides], self._slots[2 * new_nodes + 1 - sides] = (
            ~new_nodes,
            self._slots[unique_slots],
        )
        self._slots[unique_slots] = new_nodes
        return np.delete(pending, first_indices), np.delete(slots, first_indices)

    def _descend(
        self, suffixes: np.ndarray, slots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Follow each suffix's bits to the slot of a leaf, or of the first node testing a bit at or past its limit."""
        slots, active = slots.copy(), np.arange(len(slots))
        while len(active := active[self._slots[slots[active]] >= 0]):
            nodes = self._slots[slots[active]]
            below_limit = self._tested[nodes] < bit_limits[active]
            active = active[below_limit]
            nodes = nodes[below_limit]
            slots[active] = 2 * nodes + self._text.bits(
                self._starts[suffixes[active]], self._tested[nodes]
            )
        return slots


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(~values).astype(np.int64)
