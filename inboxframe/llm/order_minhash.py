"""Order MinHash: document signatures that are sensitive to edit distance.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(Bioinformatics 2019). Each k-mer is paired with its occurrence index to account for repeats. Each
signature slot ranks these pairs with its own hash function, selects the lowest few, sorts them by
text position and hashes the resulting tuple. Two texts match in a slot only if they share those
k-mers in the same order, so unlike plain MinHash, it detects reordered sentences.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    lit,
    lower,
    lpad,
    size,
    transform,
)

from inboxframe.llm.corpus import adds_columns
from inboxframe.llm.hashing import sliding_uint64_view, mix64
from inboxframe.llm.workers import prepare_workers, run_start_mask, iter_utf8_bytes

# Slots are ranked in batches sized to fit in the CPU cache.
RANKS_PER_BATCH = 1 << 16

_PADDING_BYTE = b"\xff"  # Never appears in valid UTF-8.
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of ``slots`` hashes, each over ``tuple_size`` k-mers of ``kmer_bytes`` bytes."""

    slots: int = 64
    tuple_size: int = 2
    kmer_bytes: int = 8
    seed: int = 0

    def __post_init__(self):
        if self.slots < 1 or self.tuple_size < 1 or not 1 <= self.kmer_bytes <= 8:
            raise ValueError(
                "slots and tuple_size must be positive, and kmer_bytes from 1 to 8"
            )

    def signature(self, text: bytes) -> np.ndarray:
        """Return a 32-bit hash per slot. A k-mer starts at every byte; trailing ones are padded."""
        padded = text.ljust(max(len(text), self.tuple_size) + 7, _PADDING_BYTE)
        kmers = mix64(sliding_uint64_view(padded) & np.uint64(256**self.kmer_bytes - 1))
        positions, hashes = _hash_kmer_occurrences(kmers)
        slot_hashes = np.zeros(self.slots, np.uint64)
        for kmer_positions in np.sort(positions[self._lowest(hashes)], axis=0):
            slot_hashes = mix64(slot_hashes ^ kmers[kmer_positions])
        return slot_hashes.astype(np.int32)

    @cached_property
    def _factors(self) -> np.ndarray:
        """One odd multiplier per slot, each defining a permutation of the 32-bit integers."""
        counter = np.arange(self.slots, dtype=np.uint64) + mix64(np.uint64([self.seed]))
        return (mix64(counter).astype(np.uint32) | 1)[:, None]

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the lowest-ranked hashes, with one column per slot."""
        indices = np.empty((self.tuple_size, self.slots), np.intp)
        batch_size = max(RANKS_PER_BATCH // len(hashes), 1)
        for start in range(0, self.slots, batch_size):
            ranks = self._factors[start : start + batch_size] * hashes
            slots = np.arange(len(ranks))
            for row in indices:
                row[start : start + batch_size] = min_indices = ranks.argmin(axis=1)
                ranks[slots, min_indices] = 0xFFFFFFFF
        return indices


def with_signatures(
    docs: DataFrame,
    columns: dict[str, str] | None = None,
    scheme: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a ``signature`` column for ``text``, or one per input-to-output mapping in ``columns``.

    A signature is an integer array that depends only on the full text, so identical texts and
    duplicate rows get the same one. Null text is treated as empty. No shuffle is needed, and other
    columns pass through unless they share an output column's name. Empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    columns = columns or {"text": "signature"}

    @arrow_udf("array<int>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(scheme.signature, iter_utf8_bytes(texts)), pa.list_(pa.int32())
        )

    @adds_columns(reads=list(columns), writes=list(columns.values()))
    def add_signatures(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {target: signature_udf(source) for source, target in columns.items()}
        )

    return add_signatures(docs)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots in which two signatures match, from 0 to 1."""
    matches = F.filter(left, lambda value, slot: value == get(right, slot))
    return size(matches) / size(left)


def as_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per slot."""
    digits = transform(
        signature, lambda value: F.right(lpad(F.hex(value), 16, "0"), lit(8))
    )
    return lower(array_join(digits, ""))


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return k-mer positions and the hash of each (k-mer, occurrence index) pair."""
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers & ~_LOW_32_BITS_MASK | index)
    kmer_ids = sorted_keys & ~_LOW_32_BITS_MASK
    occurrences = index - np.maximum.accumulate(index * run_start_mask(kmer_ids))
    return sorted_keys & _LOW_32_BITS_MASK, mix64(kmer_ids | occurrences).astype(
        np.uint32
    )
