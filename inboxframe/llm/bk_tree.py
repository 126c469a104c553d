"""A Burkhard-Keller tree over 64-bit fingerprints under the Hamming distance."""

from collections.abc import Iterable, Iterator

_UNSIGNED = (1 << 64) - 1


def hamming_distance(left: int, right: int) -> int:
    """Count the bits that differ between two signed or unsigned 64-bit integers."""
    return ((left ^ right) & _UNSIGNED).bit_count()


class BKTree:
    """A BK-tree rooted at node 0, with each child keyed by its distance from its parent."""

    def __init__(self, fingerprints: Iterable[int] = ()):
        self.fingerprints: list[int] = []
        self.parents: list[int] = []
        self._children: list[dict[int, int]] = []
        for fingerprint in sorted(set(fingerprints)):
            self._attach(fingerprint, self._parent_for(fingerprint))

    @classmethod
    def restored(cls, fingerprints: list[int], parents: list[int]) -> "BKTree":
        """Rebuild a tree from its ``fingerprints`` and ``parents`` lists."""
        tree = cls()
        for fingerprint, parent in zip(fingerprints, parents):
            tree._attach(fingerprint, parent)
        return tree

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield all fingerprints that differ from ``query`` in at most ``radius`` bits.

        By the triangle inequality, the search only needs to follow edges whose distance is within
        ``radius`` of the distance between the query and the current node.
        """
        stack = [0] if self.fingerprints else []
        while stack:
            node = stack.pop()
            distance = hamming_distance(query, self.fingerprints[node])
            if distance <= radius:
                yield self.fingerprints[node]
            if children := self._children[node]:
                edges = range(distance - radius, distance + radius + 1)
                stack += [children[edge] for edge in edges if edge in children]

    def _parent_for(self, fingerprint: int) -> int:
        parent = -1
        child = 0 if self.fingerprints else None
        while child is not None:
            parent = child
            distance = hamming_distance(fingerprint, self.fingerprints[parent])
            child = self._children[parent].get(distance)
        return parent

    def _attach(self, fingerprint: int, parent: int) -> None:
        if parent >= 0:
            distance = hamming_distance(fingerprint, self.fingerprints[parent])
            self._children[parent][distance] = len(self.fingerprints)
        self.fingerprints.append(fingerprint)
        self.parents.append(parent)
        self._children.append({})
