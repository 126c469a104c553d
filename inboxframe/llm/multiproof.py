"""Octopus Merkle multiproofs: the additional nodes needed to prove inclusion of a set of leaves.

Based on Aumasson and Endignoux, "Improving stateless hash-based signatures" (CT-RSA 2018). Nodes on
the leaf-to-root paths can be recomputed, so only siblings outside those paths must be supplied.
"""

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# ID of the top-level tree, whose leaves are the subroots of all other trees.
TOP_TREE = -1
PROOF_TYPE = "array<struct<before:string,after:string>>"


class Node(NamedTuple):
    """Coordinates of a Merkle tree node. Leaves are at level 0, and positions are zero-based."""

    tree: int
    level: int
    position: int


class Multiproof:
    """Merkle paths for a set of leaves, each given as a (tree, position, tree width) tuple."""

    def __init__(
        self, leaf_locations: Iterable[tuple[int, int, int]], trees: int, fan_in: int
    ):
        leaf_locations = list(leaf_locations)
        self._fan_in = fan_in
        self._widths = {TOP_TREE: trees} | {
            tree: width for tree, _, width in leaf_locations
        }
        self.leaves = [
            self._named(tree, 0, position) for tree, position, _ in leaf_locations
        ]
        self._parent_of: dict[Node, Node] = {}
        self._children_of: dict[Node, list[Node]] = {}
        for node in self.leaves:
            while (
                node not in self._parent_of and self._width(node.tree, node.level) > 1
            ):
                parent = self._named(node.tree, node.level + 1, node.position // fan_in)
                if parent not in self._children_of:
                    self._children_of[parent] = self._run(node)
                self._parent_of[node], node = parent, parent

    def missing(self) -> list[Node]:
        """Return the minimal set of additional nodes needed to build every leaf's proof."""
        sibling_groups = self._children_of.values()
        return [
            node
            for siblings in sibling_groups
            for node in siblings
            if node not in self._parent_of
        ]

    def expand(self, known_digests: dict[Node, str]) -> pa.ListArray:
        """Build each leaf's proof: the sibling digests before and after its path at every level.

        ``known_digests`` must cover the leaves and the ``missing`` nodes. Each internal node is
        hashed once and each proof step is built once, regardless of how many leaves share it.
        """
        digests = dict(known_digests)

        def get_digest(node: Node) -> str:
            if node not in digests:
                child_digests = "".join(map(get_digest, self._children_of[node]))
                digests[node] = hashlib.sha256(child_digests.encode()).hexdigest()
            return digests[node]

        step_index_by_node, before, after = {}, [], []
        for siblings in self._children_of.values():
            sibling_digests = list(map(get_digest, siblings))
            for i, node in enumerate(siblings):
                if node in self._parent_of:
                    step_index_by_node[node] = len(step_index_by_node)
                    before.append("".join(sibling_digests[:i]))
                    after.append("".join(sibling_digests[i + 1 :]))
        step_indices, offsets = [], [0]
        for node in self.leaves:
            while node in step_index_by_node:
                step_indices.append(step_index_by_node[node])
                node = self._parent_of[node]
            offsets.append(len(step_indices))
        field_arrays = [pa.array(values, pa.string()) for values in (before, after)]
        steps = pa.StructArray.from_arrays(field_arrays, ["before", "after"]).take(
            np.array(step_indices, int)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps)

    def _width(self, tree: int, level: int) -> int:
        return -(-self._widths[tree] // self._fan_in**level)

    def _named(self, tree: int, level: int, position: int) -> Node:
        """Return a node's canonical coordinates, mapping a subroot to its leaf in the top tree."""
        if tree != TOP_TREE and self._width(tree, level) == 1:
            return Node(TOP_TREE, 0, tree)
        return Node(tree, level, position)

    def _run(self, node: Node) -> list[Node]:
        start = node.position - node.position % self._fan_in
        end = min(start + self._fan_in, self._width(node.tree, node.level))
        return [Node(node.tree, node.level, position) for position in range(start, end)]
