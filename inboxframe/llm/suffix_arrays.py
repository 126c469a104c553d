"""Task-local operations on sparse suffix arrays: sampling, sorting, merging and scanning.

A *window* is a substring of ``match_bytes`` bytes within a document. Its *anchor* is the start of
its minimizer, the substring of ``anchor_bytes`` bytes with the lowest hash. The minimizer depends
only on the window's content, so equal windows have the same anchor offset. Indexing only the
suffixes that start at anchors, about one in eighteen, therefore loses no matches.

An entry stores its suffix and the preceding bytes, both limited to the windows that share its
anchor. Entries can therefore be compared byte by byte without rereading the documents.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from inboxframe.llm.hashing import GOLDEN_GAMMA, sliding_uint64_view, mix64
from inboxframe.llm.workers import run_start_mask

# ``variant`` distinguishes texts that share a ``doc_id``. Positions are byte offsets.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i8"), ("end", "<i8")]
)
# Chunk size for steps that make several copies of their entries. One chunk is under 1 MB.
ENTRIES_PER_CHUNK = 1 << 13


@dataclass(frozen=True)
class SuffixArrays:
    """Operations on arrays with the ``entry`` dtype."""

    match_bytes: int = 50
    anchor_bytes: int = 16

    def __post_init__(self):
        if not 8 <= self.anchor_bytes < self.match_bytes < 256:
            raise ValueError(
                "Lengths must satisfy 8 <= anchor_bytes < match_bytes < 256"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.match_bytes - self.anchor_bytes

    @cached_property
    def entry(self) -> np.dtype:
        """The structured dtype of an entry.

        The anchor is at offset ``reach`` in ``context``. Bytes beyond ``left`` and ``right`` are 0.
        """
        context_field = ("context", "u1", self.reach + self.match_bytes)
        source_fields = [("position", "<i4"), ("doc_id", "<i8"), ("variant", "<i8")]
        return np.dtype(
            [context_field, ("left", "u1"), ("right", "u1"), *source_fields]
        )

    def sampled(self, data: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Build entries for all windows in ``spans``, whose bytes are concatenated in ``data``."""
        lengths = spans["end"] - spans["start"]
        window_counts = np.maximum(lengths - self.match_bytes + 1, 0)
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        starts = np.flatnonzero(
            np.repeat(np.tile([True, False], len(spans)), run_lengths)
        )
        if not len(starts):
            return np.empty(0, self.entry)
        window_anchors = self._anchors(data)[starts]
        first = np.flatnonzero(run_start_mask(window_anchors))
        anchors = window_anchors[first]
        last = np.append(first[1:], len(starts)) - 1
        span_idx = np.searchsorted(np.cumsum(lengths), anchors, side="right")
        entries = np.empty(len(anchors), self.entry)
        entries["left"] = anchors - starts[first]
        entries["right"] = starts[last] + self.match_bytes - anchors
        entries["position"] = anchors + (spans["end"] - np.cumsum(lengths))[span_idx]
        entries["doc_id"], entries["variant"] = (
            spans["doc_id"][span_idx],
            spans["variant"][span_idx],
        )
        padded = np.pad(data, (self.reach, self.match_bytes))
        contexts = sliding_window_view(padded, self.reach + self.match_bytes)[anchors]
        entries["context"] = contexts * self._in_use(entries)
        return entries

    def single_windows(self, entries: np.ndarray) -> np.ndarray:
        """Expand the entries to one per window, as in a full suffix array."""
        offsets = np.arange(self.reach + 1)
        entry_idx, offsets = np.nonzero(
            (offsets <= entries["left"][:, None])
            & (self.match_bytes - offsets <= entries["right"][:, None])
        )
        windows = entries.take(entry_idx)
        shifted = sliding_window_view(entries["context"], self.match_bytes, axis=1)
        windows["context"][:, self.reach :] = shifted[entry_idx, self.reach - offsets]
        windows["context"][:, : self.reach] = windows["left"] = 0
        windows["right"], windows["position"] = (
            self.match_bytes,
            windows["position"] - offsets,
        )
        return windows

    def prefix_hashes(self, entries: np.ndarray, length: int) -> np.ndarray:
        """Return a signed hash of the first ``length`` bytes of each suffix."""
        return _row_hashes(self._suffixes(entries)[:, :length]).view(np.int64)

    def without_copies(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remove entries that exactly duplicate an entry of an earlier document.

        Returns the remaining entries and the spans of the duplicates. Duplicates are repeated in
        full, and no later match needs them.
        """
        content = _as_byte_matrix(entries)[:, : self.entry.fields["position"][1]]
        first_idx = _first_index_per_class(_row_hashes(content), entries["doc_id"])

        def filter_exact_matches(candidates: np.ndarray) -> np.ndarray:
            return candidates[
                (content[candidates] == content[first_idx[candidates]]).all(axis=1)
            ]

        is_later = entries["doc_id"] > entries["doc_id"][first_idx]
        dup_idx = _apply_in_chunks(filter_exact_matches, np.flatnonzero(is_later))
        spans = _build_spans(
            entries.take(dup_idx), entries["left"][dup_idx], entries["right"][dup_idx]
        )
        return entries.take(np.delete(np.arange(len(entries)), dup_idx)), spans

    def merged(self, arrays: Iterable[np.ndarray]) -> np.ndarray:
        """Merge arrays into one sorted by suffix. Takes linear time if the inputs are sorted."""
        entries = self.joined(arrays)
        return entries.take(_lexical_order(self._suffixes(entries)))

    def joined(self, arrays: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate arrays in order. Lazily generated inputs are held in memory one at a time."""
        buffer = bytearray()
        for entries in arrays:
            buffer += _as_byte_matrix(entries).ravel().data
        return np.frombuffer(buffer, self.entry)

    def repeats(self, entries: np.ndarray, first_new_id: int) -> np.ndarray:
        """Scan a suffix array for windows of new documents that also occur in an earlier document.

        Two windows are equal if they match both from the anchor onwards and before it. Entries
        that match for a given length are adjacent: in the suffix array for the first part, and
        when sorted by reversed left context for the second.
        """
        right_lcp = _common_prefix_lengths(self._suffixes(entries))
        starts = np.flatnonzero(right_lcp < self.anchor_bytes)
        max_ids = np.maximum.reduceat(entries["doc_id"], starts)
        has_multiple_docs = np.minimum.reduceat(entries["doc_id"], starts) < max_ids
        group_ids = np.cumsum(right_lcp < self.anchor_bytes) - 1
        candidates = np.flatnonzero(
            (has_multiple_docs & (max_ids >= first_new_id))[group_ids]
        )
        entries = entries.take(candidates)
        right_lcp = right_lcp[candidates]

        labels = group_ids[candidates].astype(">u4").view(np.uint8).reshape(-1, 4)
        left_keys = np.hstack([labels, entries["context"][:, self.reach - 1 :: -1]])
        order = _lexical_order(left_keys)
        left_lcp = _common_prefix_lengths(left_keys[order]) - labels.shape[1]
        rank = np.argsort(order)
        max_left = np.minimum(entries["left"], _max_neighbour_lcp(left_lcp)[rank])
        max_right = np.minimum(entries["right"], _max_neighbour_lcp(right_lcp))

        doc_ids = np.ascontiguousarray(entries["doc_id"])
        covered_left, covered_right = np.zeros((2, len(entries)), np.int16)
        for left_len in range(self.reach + 1):
            right_len = self.match_bytes - left_len
            eligible = np.flatnonzero((max_left >= left_len) & (max_right >= right_len))
            right_groups = np.cumsum(right_lcp < right_len)[eligible]
            left_groups = np.cumsum(left_lcp < left_len)[rank[eligible]]
            ids = doc_ids[eligible]
            min_ids = ids[_first_index_per_class(right_groups << 32 | left_groups, ids)]
            repeated = eligible[(ids > min_ids) & (ids >= first_new_id)]
            covered_left[repeated] = left_len
            covered_right[repeated] = np.maximum(covered_right[repeated], right_len)
        matched = np.flatnonzero(covered_right)
        return _build_spans(
            entries.take(matched), covered_left[matched], covered_right[matched]
        )

    def packed(self, entries: np.ndarray) -> bytes:
        """Serialize entries as a count, then compressed byte-shuffled numeric fields and text."""
        byte_planes = _as_byte_matrix(entries)[:, self.reach + self.match_bytes :].T
        compressor = zstandard.ZstdCompressor(level=3).compressobj()
        parts = [len(entries).to_bytes(8, "little")]
        text = _apply_in_chunks(
            lambda chunk: chunk["context"][self._in_use(chunk)], entries
        )
        for section in (byte_planes, text):
            parts.append(compressor.compress(section.ravel()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, compressor.flush()])

    def unpacked(self, block: bytes | None) -> np.ndarray:
        """Deserialize a block written by ``packed``. A null block gives an empty array."""
        entries = np.zeros(
            int.from_bytes(block[:8], "little") if block else 0, self.entry
        )
        if len(entries):
            payload = zstandard.ZstdDecompressor().decompressobj().decompress(block[8:])
            byte_planes = _as_byte_matrix(entries)[:, self.reach + self.match_bytes :].T
            numeric_bytes, text = np.split(
                np.frombuffer(payload, np.uint8), [byte_planes.size]
            )
            byte_planes[:] = numeric_bytes.reshape(byte_planes.shape)
            entries["context"][self._in_use(entries)] = text
        return entries

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each position, taking the leftmost on hash ties."""
        words = sliding_uint64_view(data)
        count = len(data) - self.anchor_bytes + 1
        hashes = np.zeros(count, np.uint64)
        for offset in (*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8):
            hashes ^= hashes >> 32
            hashes += words[offset : offset + count]
            hashes *= GOLDEN_GAMMA
        hashes.view(np.uint32)[::2] = np.arange(count, dtype=np.uint32)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes.view(np.int32)[::2]

    def _suffixes(self, entries: np.ndarray) -> np.ndarray:
        return entries["context"][:, self.reach :]

    def _in_use(self, entries: np.ndarray) -> np.ndarray:
        mask_idx = (
            entries["left"].astype(np.intp) * (self.match_bytes + 1) + entries["right"]
        )
        return self._masks.take(mask_idx, axis=0)

    @cached_property
    def _masks(self) -> np.ndarray:
        """A lookup table of the context bytes covered by each ``(left, right)`` pair."""
        size = self.match_bytes
        left, right, offset = np.ogrid[: self.reach + 1, : size + 1, -self.reach : size]
        return ((-left <= offset) & (offset < right)).reshape(-1, self.reach + size)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans, and return them sorted by document and start."""
    spans = spans.take(
        np.lexsort([spans[name] for name in ("start", "variant", "doc_id")])
    )
    doc_offsets = (
        np.cumsum(run_start_mask(spans["doc_id"]) | run_start_mask(spans["variant"]))
        << 32
    )
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    run_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(0, running_max_end)[:-1]
    )
    merged = spans.take(run_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], run_starts)
    return merged


def _build_spans(
    entries: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(entries), SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = entries["doc_id"], entries["variant"]
    spans["start"], spans["end"] = (
        entries["position"] - left,
        entries["position"] + right,
    )
    return merge_spans(spans)


def _first_index_per_class(classes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each item, return the index of an item in its class with the smallest ``doc_id``."""
    order = np.argsort(classes)
    sorted_ids = doc_ids[order]
    is_start = run_start_mask(classes[order])
    group_ids = np.cumsum(is_start) - 1
    starts = np.flatnonzero(is_start)
    is_min = sorted_ids == np.minimum.reduceat(sorted_ids, starts)[group_ids]
    first_idx = np.empty_like(order)
    first_idx[order] = np.maximum.reduceat(order * is_min, starts)[group_ids]
    return first_idx


def _as_byte_matrix(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(len(entries), entries.itemsize)


def _words(rows: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to 64-bit words, padding each row with at least one zero byte."""
    padded = np.zeros((len(rows), rows.shape[1] // 8 * 8 + 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view("<u8")


def _apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], items: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to ``ENTRIES_PER_CHUNK`` items at a time and concatenate the results."""
    split_points = range(ENTRIES_PER_CHUNK, len(items), ENTRIES_PER_CHUNK)
    return np.concatenate([func(chunk) for chunk in np.split(items, split_points)])


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    def hash_chunk(chunk: np.ndarray) -> np.ndarray:
        words = _words(chunk)
        words ^= words >> 32
        return mix64(words @ (mix64(np.arange(words.shape[1], dtype=np.uint64)) | 1))

    return _apply_in_chunks(hash_chunk, rows)


def _lexical_order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0], kind="stable"
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.int16)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))
