"""Merkle manifest with one root hash for the corpus and an inclusion proof for each document.

Each source has its own tree, and a top-level tree combines their subroots, so a source can be
published or verified independently. Digests are lowercase hex SHA-256, and a parent is the hash of
its children's concatenated hex digests. Only digests and positions are shuffled, never documents.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import join_salted, lookup
from inboxframe.distributed.ordered import sort_with_position
from inboxframe.llm.multiproof import PROOF_TYPE, TOP_TREE, Multiproof, Node
from inboxframe.llm.workers import prepare_workers
from inboxframe.sources.folders import Folder
from inboxframe.sources.tables import table_location, write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_IN = 16
LEAVES_PER_PARTITION = 1024

_HEADER_FILE = "manifest.json"
_COORDINATES = list(Node._fields)
_COORDINATES_SCHEMA = "tree long, level long, position long"


@dataclass(frozen=True)
class Header:
    """Manifest metadata required for verification. ``root`` is None for an empty corpus."""

    root: str | None
    fields: Sequence[str]
    fan_in: int
    trees: int
    levels: Sequence[str]


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (concat(octet_length(value), lit(":"), value) for value in values)
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and the sibling digests in its proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests from leaf to root, left to right within each level."""
    siblings_by_level = transform(
        proof, lambda step: concat(step["before"], step["after"])
    )
    return array_join(siblings_by_level, "")


class Manifest:
    """A manifest stored in a folder as leaf, source and node Parquet tables plus a JSON header."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.header = Header(
            **json.loads(Folder(spark, folder).read_text(_HEADER_FILE))
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        fan_in: int = FAN_IN,
    ) -> "Manifest":
        """Write a manifest over ``fields`` of every row to a new folder, with the header last.

        Sources are sorted in byte order, nulls first. Leaves within a source are sorted by
        ``doc_id``, nulls first, then by digest. Duplicate rows each get a leaf. Text is hashed in
        full, and null and empty values hash differently in every field. Other columns are ignored
        regardless of name. Empty input produces a manifest with no leaves or root.
        """
        if fan_in < 2:
            raise ValueError("A node needs room for two children")
        hashed = docs.select("doc_id", "source", leaf_digest(fields).alias("digest"))
        sort_keys = [asc(name) for name in ("source", "doc_id", "digest")]
        ordered = sort_with_position(materialize(hashed, "leaves"), sort_keys).rows
        source_ranges = ordered.groupBy("source").agg(
            F.min("position").alias("first"), count("*").alias("width")
        )
        source_ranges = sort_with_position(
            source_ranges, [asc("first")]
        ).rows.withColumn("tree", col("position") - 1)
        source_ranges = materialize(source_ranges.drop("position"), "sources")
        num_trees, max_width = source_ranges.agg(
            count("*"), zeroifnull(F.max("width"))
        ).first()
        leaf_coords = {
            "level": lit(0).cast("long"),
            "position": col("position") - col("first"),
        }
        leaves = (
            join_salted(ordered, source_ranges, ["source"], "inner")
            .withColumns(leaf_coords)
            .drop("first")
        )
        levels = dict(_write_levels(leaves, max_width, fan_in, folder, "level"))
        roots_by_level = (
            level.filter("width = 1").select("tree", "digest")
            for level in levels.values()
        )
        subroots = reduce(DataFrame.unionByName, roots_by_level).select(
            lit(TOP_TREE).cast("long").alias("tree"),
            lit(0).cast("long").alias("level"),
            col("tree").alias("position"),
            lit(num_trees).cast("long").alias("width"),
            "digest",
        )
        top_levels = dict(
            _write_levels(subroots, num_trees, fan_in, folder, "top_level")
        )
        subroot_level, root_level = (list(top_levels.values())[i] for i in (0, -1))
        subroot_by_tree = subroot_level.select(
            col("position").alias("tree"), col("digest").alias("subroot")
        )
        write_table(
            source_ranges.drop("first").join(subroot_by_tree, "tree"), folder, "sources"
        )
        root = root_level.first().digest if num_trees else None
        header = Header(root, list(fields), fan_in, num_trees, [*levels, *top_levels])
        Folder(docs.sparkSession, folder).publish_text(
            _HEADER_FILE, json.dumps(asdict(header))
        )
        return cls(docs.sparkSession, folder)

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``tree`` index, leaf count (``width``) and ``subroot``."""
        return self._spark.read.parquet(table_location(self._folder, "sources"))

    def leaves(self) -> DataFrame:
        """Return each leaf's ``doc_id``, ``source``, ``digest`` and tree coordinates."""
        return self._spark.read.parquet(table_location(self._folder, "level_0"))

    def prove(
        self, leaves: DataFrame, per_partition: int = LEAVES_PER_PARTITION
    ) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to any rows of ``leaves``, including duplicates.

        Adjacent leaves are grouped into partitions. Each partition identifies the nodes it cannot
        derive, fetches them in a single join, and uses them to build a proof for each leaf.
        """
        prepare_workers(self._spark)
        num_trees = self.header.trees
        fan_in = self.header.fan_in

        def build_multiproof(partition: pa.Table) -> Multiproof:
            leaf_locations = zip(
                *(partition[name].to_pylist() for name in ("tree", "position", "width"))
            )
            return Multiproof(leaf_locations, num_trees, fan_in)

        def find_missing_nodes(partition: pa.Table) -> pa.Table:
            rows = [
                (partition["_partition"][0].as_py(), *node)
                for node in build_multiproof(partition).missing()
            ]
            names = ["_partition", *_COORDINATES]
            columns = [
                pa.array([row[i] for row in rows], pa.int64())
                for i in range(len(names))
            ]
            return pa.table(columns, names)

        def add_proofs(partition: pa.Table, siblings: pa.Table) -> pa.Table:
            multiproof = build_multiproof(partition)
            nodes = map(Node, *(siblings[name].to_pylist() for name in _COORDINATES))
            known_digests = dict(zip(nodes, siblings["digest"].to_pylist()))
            known_digests.update(
                zip(multiproof.leaves, partition["digest"].to_pylist())
            )
            return partition.append_column("proof", multiproof.expand(known_digests))

        with_subroots = lookup(
            leaves, self.sources().select("tree", "subroot"), ["tree"]
        )
        with_subroots = with_subroots.withColumnRenamed("position", "_place")
        partitioned = (
            sort_with_position(with_subroots, [asc("tree"), asc("_place")])
            .rows.withColumn("_partition", floor((col("position") - 1) / per_partition))
            .withColumn("position", col("_place"))
            .drop("_place")
        )
        grouped_leaves = partitioned.select(
            "_partition", "tree", "position", "width"
        ).groupBy("_partition")
        missing_nodes = grouped_leaves.applyInArrow(
            find_missing_nodes, f"_partition long, {_COORDINATES_SCHEMA}"
        )
        siblings = lookup(
            materialize(missing_nodes, "missing"), self._nodes(), _COORDINATES, "inner"
        )
        schema = StructType(
            [*partitioned.schema, *StructType.fromDDL(f"proof {PROOF_TYPE}")]
        )
        cogrouped = partitioned.groupBy("_partition").cogroup(
            siblings.groupBy("_partition")
        )
        root = lit(self.header.root).cast("string").alias("root")
        with_proofs = cogrouped.applyInArrow(add_proofs, schema)
        return with_proofs.select(*leaves.columns, "subroot", root, "proof")

    def verify(
        self, docs: DataFrame, per_partition: int = LEAVES_PER_PARTITION
    ) -> DataFrame:
        """Verify each row of a full or partial copy of the corpus against the Merkle root.

        Returns ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the
        ``folded_root`` computed from the row's current values, and a ``verified`` flag. Each row is
        matched to the first leaf with the same digest, falling back to the first with the same ID
        (null-safe). Rows with unknown IDs get nulls and fail verification. Duplicate rows are
        preserved, other columns are ignored, and empty input produces an empty result.
        """
        hashed = docs.select("doc_id", leaf_digest(self.header.fields).alias("claimed"))
        hashed = materialize(hashed, "claims")
        leaves = self.leaves()
        first_leaf = F.min(struct("tree", "position", "width", "digest"))
        by_id = leaves.groupBy("doc_id").agg(
            first_leaf.alias("by_id"), count("*").alias("uses")
        )
        by_id = materialize(by_id, "places")
        duplicate_id_leaves = join_salted(
            leaves, by_id.filter("uses > 1"), ["doc_id"], "left_semi"
        )
        by_digest = duplicate_id_leaves.groupBy(col("digest").alias("claimed")).agg(
            first_leaf.alias("by_digest")
        )
        hashed = lookup(hashed, materialize(by_digest, "ties"), ["claimed"])
        with_leaves = join_salted(hashed, by_id, ["doc_id"], "left")
        with_leaves = with_leaves.select(
            "doc_id", "claimed", coalesce("by_digest", "by_id").alias("place")
        )
        with_leaves = materialize(
            with_leaves.select("doc_id", "claimed", "place.*"), "placed"
        )
        with_proofs = self.prove(with_leaves.filter(isnotnull("tree")), per_partition)
        return (
            with_proofs.unionByName(
                with_leaves.filter(isnull("tree")), allowMissingColumns=True
            )
            .select(
                "doc_id",
                col("digest").alias("leaf"),
                "subroot",
                "root",
                "proof",
                folded_root(col("claimed"), col("proof")).alias("folded_root"),
            )
            .withColumn(
                "verified", (col("folded_root") == col("root")).eqNullSafe(True)
            )
        )

    def _nodes(self) -> DataFrame:
        locations = (table_location(self._folder, name) for name in self.header.levels)
        return self._spark.read.schema(f"{_COORDINATES_SCHEMA}, digest string").parquet(
            *locations
        )


def _write_levels(
    nodes: DataFrame, max_width: int, fan_in: int, folder: str, prefix: str
) -> Iterator[tuple[str, DataFrame]]:
    """Write each tree level from the leaves up, yielding its table name and DataFrame."""
    child_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    level = 0
    while True:
        nodes = write_table(nodes, folder, f"{prefix}_{level}")
        yield f"{prefix}_{level}", nodes
        if max_width <= fan_in**level:
            return
        level += 1
        sibling_groups = nodes.filter("width > 1").groupBy(
            "tree", "width", floor(col("position") / fan_in).alias("run")
        )
        nodes = sibling_groups.agg(
            sha2(array_join(child_digests, ""), 256).alias("digest")
        ).select(
            "tree",
            lit(level).cast("long").alias("level"),
            col("run").alias("position"),
            ceil(col("width") / fan_in).alias("width"),
            "digest",
        )
