"""Word shingling and MinHash signatures of shingle sets."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import xxhash

from inboxframe.llm.hashing import mix64
from inboxframe.llm.workers import run_start_mask

SHINGLES_PER_BATCH = 512
# Keeps hash collisions rare across billions of documents. A collision only costs a comparison.
VALUE_BITS = 40


def shingles(text: bytes, size: int) -> Iterator[tuple[bytes, ...]]:
    """Return all ``size``-word shingles, ASCII-lowercased. Shorter text forms a single shingle."""
    words = text.lower().split()
    return zip(*(words[offset:] for offset in range(min(size, len(words)))))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the 64-bit hashes of the distinct ``shingles``, in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - size + 1, 1)
    hashes = mix64(word_hashes[:n_shingles])
    for offset in range(1, min(size, len(words))):
        hashes = mix64(hashes + word_hashes[offset : offset + n_shingles])
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """Return the minimum hash per permutation, packed with its coordinate into one integer.

    Two sets match at a coordinate with probability equal to their Jaccard similarity.
    """
    if not len(hashes):
        return np.empty(0, np.int64)
    min_hashes = np.full(coordinates, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        permuted = hashes[start : start + SHINGLES_PER_BATCH, None] * _odd_factors(
            coordinates
        )
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes % (1 << VALUE_BITS)).astype(np.int64) * coordinates + np.arange(
        coordinates
    )


@cache
def _odd_factors(coordinates: int) -> np.ndarray:
    return mix64(np.arange(coordinates, dtype=np.uint64)) | 1
