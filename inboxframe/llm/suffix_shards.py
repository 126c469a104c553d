"""Executor tasks for the suffix index: partitioning suffixes into shards and processing each shard.

A row has a ``shard``, serialized ``entries`` and ``repeats``, the duplicate spans found so far.
During partitioning it also has ``key_bytes``, the length of the prefix used as the partition key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa

from inboxframe.llm.suffix_arrays import SPAN_DTYPE, SuffixArrays, merge_spans
from inboxframe.llm.workers import (
    split_ranges_by_size,
    flatten_to_bytes,
    find_runs,
    slices,
)

ROW_TYPE = "shard int, entries binary, repeats binary"
DEALT_TYPE = f"{ROW_TYPE}, key_bytes int"
SPAN_TYPE = "doc_id long, variant long, start long, end long"
PIECE_BYTES = 1 << 17
ENTRIES_PER_FLUSH = 1 << 18
# A flush is split into at most this many rows. Smaller rows would be slow and compress poorly.
MAX_FAN_OUT = 1 << 14

_ROW_FIELDS = {"shard": pa.int32(), "entries": pa.binary(), "repeats": pa.binary()}

type _Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning of suffixes by prefix, so that no match crosses shards.

    ``crowded`` lists skewed anchors that would overload their shard. Their windows are indexed
    individually and partitioned by their full content. If there are too many to list, the ``split``
    bitmap marks shards whose anchors are all handled this way. Neither affects the results.
    """

    arrays: SuffixArrays
    shards: int
    crowded: tuple[int, ...] = ()
    split: tuple[int, ...] = ()

    def count_anchors(self, documents: _Batches) -> _Batches:
        """Count the entries that ``deal`` would emit, by anchor hash within each flush."""
        for entries, _ in self._distinct_entries(documents):
            anchor_hashes = self.arrays.prefix_hashes(entries, self.arrays.anchor_bytes)
            yield pa.record_batch(
                list(np.unique_counts(anchor_hashes)), ["anchor", "entries"]
            )

    def strides(self) -> list[int]:
        """Return how many adjacent shards share a row in each partitioning pass. The last is 1."""
        n_passes = next(n for n in count(1) if MAX_FAN_OUT**n >= self.shards)
        fan_out = math.ceil(self.shards ** (1 / n_passes))
        return [fan_out**remaining for remaining in reversed(range(n_passes))]

    def deal(self, documents: _Batches, stride: int = 1) -> _Batches:
        """Partition entries into ranges of ``stride`` shards, deduplicating before the shuffle."""
        # Loop variables would keep each flush in memory while the next one is buffered.
        flushes = self._distinct_entries(documents)
        yield from chain.from_iterable(
            starmap(partial(self._deal_flush, stride), flushes)
        )

    def deal_finer(self, batches: _Batches, stride: int) -> _Batches:
        """Subpartition the previous pass's rows, which are sorted by ``key_bytes`` and shard."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for key_bytes, group in groupby(rows, itemgetter("key_bytes")):
            if key_bytes is None:
                yield from (_to_shard_batch([row]) for row in group)
                continue
            blocks = (self.arrays.unpacked(row["entries"]) for row in group)
            for entries, repeats in self._flushes(blocks):
                yield self._dealt(entries, repeats, key_bytes, stride)

    def sort(self, rows: pa.Table) -> pa.Table:
        """Build the suffix array for one shard of a new batch from the rows assigned to it."""
        entries, repeats = self.arrays.without_copies(
            self.arrays.joined(self._arrays(rows))
        )
        repeats = b"".join(
            [*rows["repeats"].drop_null().to_pylist(), repeats.tobytes()]
        )
        block = self.arrays.packed(self.arrays.merged([entries]))
        return pa.Table.from_batches(
            [_rows([(rows["shard"][0].as_py(), block, repeats)])]
        )

    def scan(self, first_new_id: int, shards: _Batches) -> _Batches:
        """Yield a new batch's duplicate spans from its ``entries`` joined with existing levels."""
        for shard in _iter_single_rows(shards):
            matches = self.arrays.repeats(
                self.arrays.merged(self._arrays(shard)), first_new_id
            )
            spans = merge_spans(
                np.append(
                    matches, np.frombuffer(shard["repeats"][0].as_py(), SPAN_DTYPE)
                )
            )
            yield pa.record_batch({name: spans[name] for name in SPAN_DTYPE.names})

    def merge(self, shards: _Batches) -> _Batches:
        """Merge the ``entries`` of several levels into one suffix array per shard."""
        for shard in _iter_single_rows(shards):
            entries, _ = self.arrays.without_copies(
                self.arrays.merged(self._arrays(shard))
            )
            yield _rows(
                [(shard["shard"][0].as_py(), self.arrays.packed(entries), None)]
            )

    def _deal_flush(
        self, stride: int, entries: np.ndarray, repeats: np.ndarray
    ) -> _Batches:
        anchor_hashes = self.arrays.prefix_hashes(entries, self.arrays.anchor_bytes)
        is_skewed = np.isin(anchor_hashes, np.array(self.crowded, np.int64))
        if self.split:
            word_idx, bit_idx = np.divmod(anchor_hashes % self.shards, 64)
            is_skewed |= np.array(self.split, np.int64)[word_idx] >> bit_idx & 1 == 1
        skewed_entries = entries.compress(is_skewed)
        if len(skewed_entries):
            entries = entries.compress(~is_skewed)
        yield self._dealt(entries, repeats, self.arrays.anchor_bytes, stride)
        chunk_size = ENTRIES_PER_FLUSH // (self.arrays.reach + 1)
        for start in range(0, len(skewed_entries), chunk_size):
            entries = self.arrays.single_windows(
                skewed_entries[start : start + chunk_size]
            )
            entries, repeats = self.arrays.without_copies(entries)
            yield self._dealt(entries, repeats, self.arrays.match_bytes, stride)

    def _arrays(self, rows: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        columns = (
            rows[name] for name in rows.schema.names if name.startswith("entries")
        )
        return (
            self.arrays.unpacked(block.as_py())
            for column in columns
            for block in column
        )

    def _distinct_entries(
        self, documents: _Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        groups = _pieces(documents, overlap=self.arrays.match_bytes - 1)
        return self._flushes(self.arrays.sampled(data, spans) for data, spans in groups)

    def _flushes(
        self, arrays: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield deduplicated entries and duplicate spans per ~``ENTRIES_PER_FLUSH`` entries."""
        remaining = iter(arrays)
        for first in remaining:
            flush = _take_until_flush(chain([first], remaining))
            yield self.arrays.without_copies(self.arrays.joined(flush))

    def _dealt(
        self, entries: np.ndarray, repeats: np.ndarray, key_bytes: int, stride: int
    ) -> pa.RecordBatch:
        shard_ids = (
            self.arrays.prefix_hashes(entries, key_bytes)
            % self.shards
            // stride
            * stride
        )
        order = np.argsort(shard_ids, kind="stable")
        serialize = self.arrays.packed
        rows = [
            (
                shard_ids[order[start]],
                serialize(entries.take(order[start:end])),
                None,
                key_bytes,
            )
            for start, end in find_runs(shard_ids[order])
        ]
        if len(repeats):  # These spans are only passed through, so any shard will do.
            rows.append(
                (repeats["doc_id"][0] % self.shards, None, repeats.tobytes(), None)
            )
        return _to_shard_batch(rows)


def _pieces(
    documents: _Batches, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunk texts into small groups of spans with their bytes. Every window fits within a span."""
    for batch in slices(documents, "text"):
        data, offsets = flatten_to_bytes(batch["text"])
        lengths = np.diff(offsets).astype(np.int64)
        n_spans = -(-lengths // PIECE_BYTES)
        row = np.repeat(np.arange(len(batch)), n_spans)
        spans = np.empty(len(row), SPAN_DTYPE)
        for name in ("doc_id", "variant"):
            spans[name] = batch[name].to_numpy()[row]
        spans["start"] = (
            np.arange(len(row)) - (np.cumsum(n_spans) - n_spans)[row]
        ) * PIECE_BYTES
        spans["end"] = np.minimum(spans["start"] + PIECE_BYTES + overlap, lengths[row])
        ranges = (
            offsets[row, None] + np.column_stack([spans["start"], spans["end"]])
        ).tolist()
        for first, last in split_ranges_by_size(
            spans["end"] - spans["start"], PIECE_BYTES
        ):
            content = np.concatenate(
                [data[start:end] for start, end in ranges[first:last]]
            )
            yield content, spans[first:last]


def _take_until_flush(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield arrays until they reach ``ENTRIES_PER_FLUSH`` entries, leaving the rest unconsumed."""
    n_entries = 0
    for entries in arrays:
        yield entries
        n_entries += len(entries)
        if n_entries >= ENTRIES_PER_FLUSH:
            return


def _iter_single_rows(batches: _Batches) -> _Batches:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _rows(rows: list[tuple[int, bytes | None, bytes | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ROW_FIELDS)))


def _to_shard_batch(rows: list[tuple | dict]) -> pa.RecordBatch:
    fields = _ROW_FIELDS | {"key_bytes": pa.int32()}
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
