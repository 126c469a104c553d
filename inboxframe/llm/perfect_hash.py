"""A minimal perfect hash function that maps ``n`` known keys to the indices 0 to ``n - 1``.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (SEA 2017). Keys are hashed into a bit array. Collision-free keys set their bit,
and colliding keys are rehashed into a smaller array at the next level. A key's index is its rank:
the number of set bits before its own. This takes about 3.3 bits per key and fewer than two probes
on average, without storing the keys.
"""

import numpy as np

from inboxframe.llm.hashing import mix64

BITS_PER_KEY = 2
MAX_LEVELS = 64
ABSENT = -1

_WORD_DTYPE = np.dtype("<u8")


class PerfectHash:
    """A minimal perfect hash over keys given as rows of two unsigned 64-bit hashes."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        self._bits_before = np.cumulative_sum(
            np.bitwise_count(words), dtype=np.int64, include_initial=True
        )

    @classmethod
    def of_keys(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function. Raises ``ValueError`` on duplicate keys."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys of a perfect hash function must be distinct")
            num_words = -(-len(keys) * BITS_PER_KEY // 64)
            positions = _bit_position(keys, len(levels), num_words).astype(np.int64)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD_DTYPE))
            keys = keys[~is_unique[positions]]
        level_words = np.array(list(map(len, levels)), _WORD_DTYPE)
        return cls(level_words, np.hstack([np.empty(0, _WORD_DTYPE), *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, _WORD_DTYPE)
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level lengths, then bit arrays."""
        num_levels = np.array([len(self._level_words)], _WORD_DTYPE)
        return np.hstack([num_levels, self._level_words, self._words]).tobytes()

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index. An unknown key gets ``ABSENT`` or the index of a known key."""
        indices = np.full(len(keys), ABSENT)
        pending, offset = np.arange(len(keys)), 0
        for level, num_words in enumerate(self._level_words.tolist()):
            word, bit = np.divmod(
                _bit_position(keys[pending], level, num_words) + 64 * offset, 64
            )
            prefix_bits = self._words[word] << (63 - bit)
            is_set = prefix_bits >> 63 == 1
            rank = self._bits_before[word] + np.bitwise_count(prefix_bits) - 1
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            offset = offset + num_words
            if not len(pending):
                break
        return indices


def _bit_position(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % np.uint64(64 * words)
