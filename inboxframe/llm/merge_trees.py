"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` packs the rank of the pair starting at symbol ``i`` into its high bits and ``i`` into its
low bits. Each internal node holds the minimum of its children, so the root identifies the leftmost
pair with the lowest rank. A merge updates three leaves, each in O(log n) time.
"""

from bisect import bisect_left

import numpy as np

GONE = -1
# Trees with up to this many leaves are processed as a vectorized batch, one matrix row per word.
MAX_LOCKSTEP_LEAVES = 256

_PLACE_BITS = 32
_PLACE_MASK = (1 << _PLACE_BITS) - 1


class Merges:
    """A vocabulary's BPE merge rules, given in rank order as (left, right, merged) token IDs."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._no_rank = len(merges)
        rank_by_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for *_, merged in merges], np.int64)
        entries = sorted(
            (left << 32 | right, rank) for (left, right), rank in rank_by_pair.items()
        )
        sentinel = (np.iinfo(np.int64).max, self._no_rank)
        self._keys, self._ranks = np.array([*entries, sentinel], np.int64).T.copy()

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges in place to concatenated words, marking removed symbols as ``GONE``."""
        starts = np.cumsum(lengths) - lengths
        # Pad each tree with a leaf at both ends so that every symbol has two neighbours.
        leaf_counts = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for size in np.unique(leaf_counts[lengths > 1]).tolist():
            word_indices = np.flatnonzero((leaf_counts == size) & (lengths > 1))
            offsets = np.arange(size) - 1
            is_symbol = (offsets >= 0) & (offsets < lengths[word_indices, None])
            symbol_indices = (starts[word_indices, None] + offsets)[is_symbol]
            matrix = np.full(is_symbol.shape, GONE, np.int64)
            matrix[is_symbol] = symbols[symbol_indices]
            if size <= MAX_LOCKSTEP_LEAVES:
                self._merge_in_lockstep(matrix)
            else:
                matrix[:] = [self._merged_alone(row) for row in matrix.tolist()]
            symbols[symbol_indices] = matrix[is_symbol]

    def _merged_alone(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        prev_pos = list(range(-1, size - 1))
        next_pos = list(range(1, size + 1))
        tree = [self._no_rank << _PLACE_BITS] * (2 * size)
        keys = memoryview(self._keys)
        ranks = memoryview(self._ranks)

        def update_leaf(pos: int) -> None:
            key_index = bisect_left(
                keys, key := symbols[pos] << 32 | symbols[next_pos[pos]]
            )
            rank = ranks[key_index] if keys[key_index] == key else self._no_rank
            node = size + pos
            min_value = rank << _PLACE_BITS | pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        for pos in range(size - 1):
            update_leaf(pos)
        while (rank := tree[1] >> _PLACE_BITS) < self._no_rank:
            left = tree[1] & _PLACE_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), GONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                update_leaf(pos)
        return symbols

    def _merge_in_lockstep(self, symbols: np.ndarray) -> None:
        num_words, size = symbols.shape
        positions = np.arange(size)
        prev_pos = np.tile(positions - 1, (num_words, 1))
        next_pos = np.tile(positions + 1, (num_words, 1))
        tree = np.empty((num_words, 2 * size), np.int64)
        tree[:, size:] = self._leaves(symbols, np.roll(symbols, -1, axis=1), positions)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        active = np.arange(num_words)
        while len(active := active[tree[active, 1] >> _PLACE_BITS < self._no_rank]):
            root = tree[active, 1]
            left = root & _PLACE_MASK
            right = next_pos[active, left]
            previous = prev_pos[active, left]
            following = next_pos[active, right]
            merged = self._merged[root >> _PLACE_BITS]
            symbols[active, left], symbols[active, right] = merged, GONE
            next_pos[active, left], prev_pos[active, following] = following, left
            tree[active, size + previous] = self._leaves(
                symbols[active, previous], merged, previous
            )
            tree[active, size + left] = self._leaves(
                merged, symbols[active, following], left
            )
            tree[active, size + right] = self._no_rank << _PLACE_BITS
            nodes = size + np.stack([previous, left, right])
            for _ in range(size.bit_length() - 1):
                nodes >>= 1
                tree[active, nodes] = np.minimum(
                    tree[active, 2 * nodes], tree[active, 2 * nodes + 1]
                )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        keys = left << 32 | right
        key_indices = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[key_indices] == keys, self._ranks[key_indices], self._no_rank
        )
        return ranks << _PLACE_BITS | positions
