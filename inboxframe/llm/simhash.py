"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so any number of exact duplicates adds no search cost. Two
fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit
blocks. Shards are built by bucketing on these blocks, so each fingerprint probes only a few small
trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.components import connected_components
from inboxframe.distributed.joins import fits_broadcast, join_salted, lookup
from inboxframe.distributed.slicing import long_array
from inboxframe.llm.bk_tree import BKTree
from inboxframe.llm.corpus import adds_columns
from inboxframe.llm.workers import map_column, prepare_workers, iter_utf8_bytes

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimHash:
    """Matching settings. ``shard_size``, the target nodes per tree, does not affect results."""

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 1024


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Text is never truncated. Null,
    empty or blank text has fingerprint 0 and is matched normally. Duplicate rows and ids are
    preserved. Rows with a null id are also matched, but ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    return _with_components(_compute_fingerprints(docs, simhash), simhash).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


@adds_columns(reads=["doc_id", "text"], writes=[])
def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``: the one with the lowest id.

    Null ids sort last. Ties are broken by text hash, then by a hash of the full row. All columns
    pass through, regardless of name.
    """
    fingerprinted = _compute_fingerprints(docs, simhash)
    is_first = col("first") == _precedence()
    grouped = _with_components(fingerprinted, simhash).groupBy(
        *_ROW_KEY, is_first.alias("stays")
    )
    dup_keys = materialize(
        grouped.count().filter(~col("stays") | (col("count") > 1)), "copies"
    )
    df = docs.withColumn("text_hash", xxhash64("text"))
    unique_df = join_salted(
        df, dup_keys.select(_ROW_KEY), _ROW_KEY, "left_anti", like=fingerprinted
    )
    tied_keys = dup_keys.filter("stays").select(_ROW_KEY)
    if tied_keys.isEmpty():
        return unique_df
    row_struct = struct(*df.columns)
    resolved_ties = (
        join_salted(
            df,
            materialize(tied_keys, "ties"),
            _ROW_KEY,
            "left_semi",
            like=fingerprinted,
        )
        .groupBy(_ROW_KEY)
        .agg(min_by(row_struct, xxhash64(to_json(row_struct))).alias("row"))
    )
    return unique_df.unionByName(resolved_ties.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    A shingle is a sequence of consecutive words, ASCII-lowercased and joined by spaces. Text with
    fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def hamming_links(fingerprints: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    The per-shard trees are materialized and broadcast-joined to their probes if their measured
    size allows it. Otherwise, both sides are shuffled by shard. The shard count grows with the
    corpus but the task count is capped: each task handles many shards, loading one tree at a time.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    bucketed = _bucketed(fingerprints, simhash)
    n_shards = max(math.ceil(bucketed.count() / simhash.shard_size), 1)
    # Without an explicit count, Spark would coalesce these small but compute-heavy partitions.
    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probes = (
        bucketed.select(pmod("bucket", n_shards).alias("shard"), "fingerprint")
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .agg(collect_set("fingerprint").alias("probes"))
    )
    tree_schema = "shard long, fingerprints array<long>, parents array<long>"
    trees = materialize(probes.mapInArrow(_build_bk_trees, tree_schema), "bk-trees")
    joined_df = probes.join(
        broadcast(trees) if fits_broadcast(trees) else trees, "shard"
    )
    return joined_df.mapInArrow(
        partial(_search_bk_trees, radius=simhash.max_distance), "a long, b long"
    )


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        values = [
            fingerprint(text, simhash.shingle_words) for text in iter_utf8_bytes(texts)
        ]
        return [pa.array(values, pa.int64())]

    keyed_df = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    return materialize(
        map_column(keyed_df, "text", hash_batch, "fingerprint long"), "fingerprints"
    )


def _precedence() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *_ROW_KEY)


def _with_components(fingerprinted: DataFrame, simhash: SimHash) -> DataFrame:
    """Add ``first``, the minimum ``_precedence`` in each row's connected component."""
    nodes = fingerprinted.groupBy("fingerprint").agg(
        F.min(_precedence()).alias("first")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    labels = connected_components(hamming_links(nodes.select("fingerprint"), simhash))
    labeled = nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    labeled = materialize(labeled, "linked-fingerprints")
    min_keys = materialize(
        labeled.groupBy("component").agg(F.min("first").alias("lead")), "leaders"
    )
    node_min_keys = lookup(labeled.drop("first"), min_keys, ["component"])
    representatives = nodes.join(node_min_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("lead", "first").alias("first")
    )
    return lookup(fingerprinted, representatives, ["fingerprint"])


def _bucketed(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every near-duplicate pair shares one.

    A bucket holds the fingerprints that match on the bits of a ``mask``. Oversized buckets are
    split the same way on the remaining bits. Singleton buckets are dropped.
    """
    is_oversized = col("count") > max(simhash.shard_size, 2**simhash.max_distance)
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    pending_df, masks, result_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        extended = array(
            *(long_array(_extend_mask(mask, simhash.max_distance)) for mask in masks)
        )
        row_masks = map_from_arrays(long_array(masks), extended)[col("mask")]
        assigned = pending_df.select("fingerprint", explode(row_masks).alias("mask"))
        assigned = (assigned.distinct() if result_dfs else assigned).withColumn(
            "bucket", bucket
        )
        sizes = materialize(
            assigned.groupBy("mask", "bucket").count().filter("count > 1"), "sizes"
        )
        with_sizes = materialize(
            lookup(assigned, sizes, ["mask", "bucket"], "inner"), "buckets"
        )
        result_dfs.append(with_sizes.filter(~is_oversized))
        pending_df = with_sizes.filter(is_oversized)
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]
    return reduce(DataFrame.unionByName, result_dfs)


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unset bits into ``max_distance + 1`` blocks and return the mask ORed with each."""
    bits = np.int64(1) << np.arange(64)
    blocks = np.array_split(bits[bits & mask == 0], max_distance + 1)
    return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _rows(batches):
        tree = BKTree(shard["probes"])
        tree_columns = {"fingerprints": [tree.fingerprints], "parents": [tree.parents]}
        yield pa.record_batch({"shard": [shard["shard"]], **tree_columns})


def _search_bk_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Traverse each cluster in a shard from its minimum fingerprint, linking the rest to it."""
    for shard in _rows(batches):
        tree = BKTree.restored(shard["fingerprints"], shard["parents"])
        root_by_node = {}
        for root in sorted(shard["probes"]):
            stack = [] if root in root_by_node else [root]
            while stack:
                for neighbour in tree.within(stack.pop(), radius):
                    if neighbour != root and neighbour not in root_by_node:
                        root_by_node[neighbour] = root
                        stack.append(neighbour)
        if root_by_node:
            yield pa.record_batch(
                {"a": list(root_by_node), "b": list(root_by_node.values())}
            )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
