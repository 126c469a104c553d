"""Process one tile of the MinHash join: count posting list collisions and verify candidate pairs.

Collision counting uses DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms
for approximate string searches" (ICDE 2008).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from inboxframe.llm.shingles import shingles
from inboxframe.llm.workers import iter_utf8_bytes

LISTS_PER_SKIP = 16


class PostingLists:
    """An inverted index over a tile, built from each member's list IDs (shortest list first).

    A posting is encoded as ``list_index * num_members + member``. All lists therefore share one
    sorted array, and a binary search can locate any member in any list.
    """

    def __init__(self, lists: pa.ListArray, is_indexed: np.ndarray):
        self._members = len(lists)
        lengths = lists.value_lengths().to_numpy()
        list_keys = (
            np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
            * self._members
        )
        member_ids = np.repeat(np.arange(self._members), lengths)
        self._lists_of = np.split(list_keys, np.cumsum(lengths)[:-1])
        postings = np.sort((list_keys + member_ids)[is_indexed[member_ids]])
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def colliding(
        self, probe: int, is_eligible: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return eligible members in at least ``threshold`` of the probe's lists, most hits first.

        Any such member must appear in a prefix list, so only those lists are merged. The longer
        lists are binary-searched, pruning candidates that can no longer reach the threshold.
        """
        lists = self._lists_of[probe]
        prefix_len = max(len(lists) - threshold + 1, 0)
        counts = np.bincount(self._merged(lists[:prefix_len]), minlength=self._members)
        candidates = np.flatnonzero(is_eligible & (counts > 0))
        counts = counts[candidates]
        for start in range(prefix_len, len(lists), LISTS_PER_SKIP):
            if not len(candidates):
                break
            end = min(start + LISTS_PER_SKIP, len(lists))
            keys = lists[start:end, None] + candidates
            counts += (self._postings[self._postings.searchsorted(keys)] == keys).sum(
                axis=0
            )
            can_reach_threshold = counts + (len(lists) - end) >= threshold
            candidates = candidates[can_reach_threshold]
            counts = counts[can_reach_threshold]
        return candidates[np.argsort(-counts, kind="stable")]

    def _merged(self, lists: np.ndarray) -> np.ndarray:
        starts, ends = self._postings.searchsorted([lists, lists + self._members])
        lengths = ends - starts
        indices = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        return self._postings[indices] % self._members


class ShingleSets:
    """The full shingle sets of a tile's texts, compared by exact value rather than by hash."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._texts = list(iter_utf8_bytes(texts))
        self._shingle_words = shingle_words
        self._numbers: dict[bytes, int] = {}
        self._sets: dict[int, np.ndarray] = {}
        self._is_in_probe = np.zeros(sum(map(len, self._texts)), bool)
        self._probe: int | None = None

    def are_similar(self, probe: int, candidate: int, min_similarity: Fraction) -> bool:
        """Return whether two members' Jaccard similarity is at least ``min_similarity``."""
        probe_set = self._set_of(probe)
        candidate_set = self._set_of(candidate)
        if probe != self._probe:
            if self._probe is not None:
                self._is_in_probe[self._set_of(self._probe)] = False
            self._is_in_probe[probe_set], self._probe = True, probe
        intersection = np.count_nonzero(self._is_in_probe[candidate_set])
        union = len(probe_set) + len(candidate_set) - intersection
        return (
            intersection * min_similarity.denominator
            >= union * min_similarity.numerator
        )

    def _set_of(self, member: int) -> np.ndarray:
        if member not in self._sets:
            vocabulary = self._numbers
            distinct = set(
                map(b" ".join, shingles(self._texts[member], self._shingle_words))
            )
            shingle_ids = [
                vocabulary.setdefault(shingle, len(vocabulary)) for shingle in distinct
            ]
            self._sets[member] = np.array(shingle_ids, np.intp)
        return self._sets[member]


def link_clusters(
    tile: pa.Table, shingle_words: int, min_similarity: Fraction, threshold: int
) -> pa.Table:
    """Join a tile's probes with its targets and return edges that merge cluster ``a`` into ``b``.

    Already connected members are skipped, so a group of near-duplicates takes one comparison and
    one row per member. The cluster of the first member (a hub, if there is one) keeps its ID.
    """
    tile = tile.sort_by([("is_hub", "descending"), ("node", "ascending")])
    clusters, sizes, is_probe, is_target = (
        tile[name].to_numpy()
        for name in ("cluster", "n_shingles", "is_probe", "is_target")
    )
    index = PostingLists(tile["lists"].combine_chunks(), is_target)
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), shingle_words)
    _, initial_roots, inverse = np.unique(
        clusters, return_index=True, return_inverse=True
    )
    roots = initial_roots[inverse]
    is_pending = np.ones(len(tile), bool)
    for probe in np.flatnonzero(is_probe).tolist():
        smaller = np.minimum(sizes, sizes[probe])
        larger = np.maximum(sizes, sizes[probe])
        is_eligible = (
            smaller * min_similarity.denominator >= larger * min_similarity.numerator
        )
        is_eligible &= is_pending & (roots != roots[probe])
        is_pending[probe] = False
        if not is_eligible.any():
            continue
        for candidate in index.colliding(probe, is_eligible, threshold).tolist():
            min_root, max_root = sorted((roots[probe], roots[candidate]))
            if min_root != max_root and shingle_sets.are_similar(
                probe, candidate, min_similarity
            ):
                roots[roots == max_root] = min_root
    merged = initial_roots[roots[initial_roots] != initial_roots]
    return pa.table({"a": clusters[merged], "b": clusters[roots[merged]]})
