"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one node, and add it to a posting list for
   each (coordinate, value) in its signature. Prune nodes that share too few lists to have a match.
2. Apply prefix filtering. With lists sorted by length, two nodes with enough collisions must share
   one of their first lists, so the long lists caused by boilerplate generate no candidates.
3. Partition nodes into blocks by hub, the most frequent leader of their prefix lists. Join each
   block with itself and its hub, which connects nearly all of a group in linear time.
4. Repartition nodes, giving large clusters dedicated blocks and pooling the rest by district to
   fill blocks. Join any two blocks that share a prefix list, unless both are already in one cluster.

Each join runs as a bounded-size tile in ``posting_lists``. Lists are never truncated and candidate
pairs are never shuffled. Text is shuffled only for nodes that pass the first step.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import (
    SALTS_PER_SLICE,
    join_skewed_lookup,
    lookup,
    prefilter_by_keys,
)
from inboxframe.distributed.slicing import find_skewed_groups
from inboxframe.llm.clusters import merge_clusters
from inboxframe.llm.corpus import adds_columns
from inboxframe.llm.posting_lists import link_clusters
from inboxframe.llm.shingles import shingle_hashes, signature
from inboxframe.llm.workers import map_column, iter_utf8_bytes

# Estimated size of a block member, excluding its text.
MEMBER_OVERHEAD_BYTES = 2048

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, signature array<long>"
_MAX_LIST_LENGTH = 2**63 - 1


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate settings. ``block_bytes``, the target block size, does not affect results.

    ``miss_rate`` bounds the probability that a pair at exactly ``similarity`` has too few
    collisions to become a candidate. That probability is much lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: Fraction = Fraction(4, 5)
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be in (0, 1]"
            )
        if not self.threshold:
            raise ValueError("This similarity and miss rate need more coordinates")

    @property
    def threshold(self) -> int:
        """Minimum collision count for a candidate pair, derived from the binomial distribution."""
        n, p = self.coordinates, Fraction(self.similarity)
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked when the Jaccard similarity of their full shingle sets meets the configured
    minimum. ``component_id`` is the smallest ID in the connected component, and rows with that ID
    are kept. Text is never truncated. Null, empty or blank text has no shingles and never matches.
    Duplicate rows and IDs are all returned, each evaluated on its own text. Rows with null IDs are
    linked too but never supply the component ID, so a component of only such rows has a null ID and
    is kept. Other columns are ignored regardless of name, and empty input produces an empty result.
    """
    return _flag_duplicates(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


@adds_columns(reads=["doc_id", "text"], writes=[])
def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all columns unchanged."""
    duplicate_keys = (
        _flag_duplicates(docs, minhash).filter(~col("kept")).select("key").distinct()
    )
    return lookup(
        _with_row_key(docs),
        materialize(duplicate_keys, "dropped"),
        ["key"],
        "left_anti",
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a non-null join ``key`` shared only by rows with the same ID and text."""
    return docs.withColumn("key", concat_ws(":", "doc_id", xxhash64("text")))


def _flag_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = _with_row_key(docs.select("doc_id", "text"))
    doc_signatures = _compute_signatures(texts, minhash)
    by_digest = doc_signatures.filter("n_shingles > 0").groupBy("digest")
    node_id = F.min("row").alias("node")
    nodes = by_digest.agg(
        node_id,
        F.min("key").alias("key"),
        F.min("n_shingles").alias("n_shingles"),
        F.min("doc_id").alias("first_id"),
    )
    signatures = by_digest.agg(node_id, any_value("signature").alias("signature"))
    candidates = _find_shared_posting_lists(signatures, like=doc_signatures).filter(
        size("lists") >= minhash.threshold
    )
    candidates = materialize(candidates.join(nodes, "node"), "posted")
    rank = struct(size("lists").alias("shared"), "node").alias("rank")
    prefixes = candidates.select("node", rank, _explode_prefix_lists(minhash))
    candidate_texts = prefilter_by_keys(
        texts.drop("doc_id"), candidates.select("key")
    ).dropDuplicates(["key"])
    members = materialize(
        candidates.join(_assign_hubs(prefixes), "node").join(candidate_texts, "key"),
        "members",
    )
    clusters = _build_initial_clusters(members, minhash)
    block_members = materialize(
        members.join(_assign_blocks(clusters, minhash), "node"), "blocks"
    )
    components = merge_clusters(
        clusters,
        _link_within_tiles(
            _build_block_pair_tiles(block_members, prefixes, minhash), minhash
        ),
    )
    leaders = components.groupBy("cluster").agg(F.min("first_id").alias("leader"))
    leader_by_digest = lookup(components, leaders, ["cluster"]).select(
        "digest", "leader"
    )
    canonical_ids = nodes.select("digest", "first_id").join(
        leader_by_digest, "digest", "left"
    )
    return (
        lookup(doc_signatures.drop("signature"), canonical_ids, ["digest"])
        .withColumn("component_id", coalesce("leader", "first_id", "doc_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's shingle count, shingle set digest, signature and unique ``row`` ID."""

    def hash_batch(column: pa.Array) -> list[pa.Array]:
        shingle_sets = [
            shingle_hashes(text, minhash.shingle_words)
            for text in iter_utf8_bytes(column)
        ]
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            pa.array(
                [signature(shingles, minhash.coordinates) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            ),
        ]

    signatures = map_column(texts, "text", hash_batch, _SIGNATURE_SCHEMA)
    return materialize(
        signatures.withColumn("row", monotonically_increasing_id()), "signatures"
    )


def _find_shared_posting_lists(signatures: DataFrame, like: DataFrame) -> DataFrame:
    """Return the posting ``lists`` that each node shares with other nodes, shortest first.

    Skewed lists that are too long for one task are salted and treated as having maximum length.
    """
    list_id = explode("signature").alias("list")
    is_skewed, num_slices = find_skewed_groups(like.select(list_id), ["list"])
    salt = when(is_skewed, pmod(F.hash("node"), num_slices * SALTS_PER_SLICE))
    list_length = count("*").over(Window.partitionBy("list", salt))
    return (
        signatures.select("node", list_id)
        .withColumn("length", when(is_skewed, _MAX_LIST_LENGTH).otherwise(list_length))
        .filter("length > 1")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("length", "list")))["list"].alias("lists"))
    )


def _explode_prefix_lists(minhash: MinHash) -> Column:
    return explode(F.slice("lists", 1, size("lists") - minhash.threshold + 1)).alias(
        "list"
    )


def _assign_hubs(prefixes: DataFrame) -> DataFrame:
    """Return each node's most frequent (``hub``) and highest-ranked (``foremost``) list leader.

    A list's leader is its node with the most shared lists, typically the original among copies.
    The ``foremost`` leader is the same across a wide neighbourhood of nodes.
    """
    leaders = prefixes.groupBy("list").agg(F.max("rank").alias("leader"))
    return (
        lookup(prefixes, leaders, ["list"])
        .groupBy("node")
        .agg(mode("leader.node", True).alias("hub"), F.max("leader").alias("foremost"))
    )


def _build_initial_clusters(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each member a ``cluster`` from the per-hub joins and flag those linked to their hub."""
    anchors = materialize(
        _link_within_tiles(_build_hub_tiles(members, minhash), minhash), "anchors"
    )
    # Each node links to at most one anchor, so chains form only when an anchor has its own anchor.
    chains = anchors.join(anchors.select(col("b").alias("a")).distinct(), "a")
    clusters = (
        members.select(
            "node",
            "digest",
            "first_id",
            "hub",
            "foremost",
            _member_weight().alias("weight"),
        )
        .join(anchors.toDF("node", "anchor"), "node", "left")
        .withColumn("cluster", coalesce("anchor", "node"))
        .withColumn("is_settled", col("cluster") == col("hub"))
    )
    return materialize(merge_clusters(clusters, chains), "clusters")


def _member_weight() -> Column:
    return octet_length("text") + MEMBER_OVERHEAD_BYTES


def _block_count(size_bytes: Column | str, minhash: MinHash) -> Column:
    return ceil(F.sum(size_bytes) / minhash.block_bytes)


def _assign_blocks(clusters: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each node a ``block``, recording the cluster and hub tile if uniform within the block.

    A neighbourhood's tile count is quadratic in its block count, so a hub gets dedicated blocks
    only if its linked members exceed one block. All other nodes are pooled by district.
    """
    size_bytes = col("weight")
    is_linked_to_hub = col("is_settled")
    linked_bytes = when(is_linked_to_hub, size_bytes).otherwise(0)
    num_hub_blocks = _block_count(linked_bytes, minhash)
    hub_stats = clusters.groupBy("hub").agg(
        F.max("foremost")["node"].alias("district"),
        when(num_hub_blocks > 1, num_hub_blocks).alias("own_parts"),
        (
            F.sum(size_bytes)
            - when(num_hub_blocks > 1, F.sum(linked_bytes)).otherwise(0)
        ).alias("pooled"),
        when(_block_count(size_bytes, minhash) == 1, col("hub")).alias("home"),
    )
    pool_sizes = hub_stats.groupBy("district").agg(
        _block_count("pooled", minhash).alias("pool_parts")
    )
    districts = clusters.select(col("foremost.node").alias("district"))
    hub_stats = lookup(hub_stats, pool_sizes, ["district"], like=districts)
    block_id = when(
        is_linked_to_hub & isnotnull("own_parts"),
        concat_ws(":", lit("hub"), "hub", pmod(F.hash("node"), "own_parts")),
    ).otherwise(concat_ws(":", "district", pmod(F.hash("node"), "pool_parts")))

    def value_if_uniform(name: str) -> Column:
        value_struct = struct(name)
        block_window = Window.partitionBy("block")
        is_uniform = F.min(value_struct).over(block_window) == F.max(value_struct).over(
            block_window
        )
        return when(is_uniform, col(name)).alias(f"whole_{name}")

    block_members = lookup(clusters, hub_stats, ["hub"]).withColumn("block", block_id)
    return block_members.select(
        "node",
        "cluster",
        "block",
        value_if_uniform("cluster"),
        value_if_uniform("home"),
    )


def _build_hub_tiles(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Partition each hub's members into tiles and replicate the hub to each of them."""
    non_hubs = members.filter(col("node") != col("hub"))
    tile_counts = non_hubs.groupBy("hub").agg(
        _block_count(_member_weight(), minhash).alias("parts")
    )
    partitioned = lookup(non_hubs, tile_counts, ["hub"]).withColumn(
        "part", pmod(F.hash("node"), "parts")
    )
    hubs = members.withColumn("hub", col("node")).join(tile_counts, "hub")
    replicated_hubs = hubs.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return partitioned.unionByName(replicated_hubs).withColumns(
        {
            "tile": concat_ws(":", "hub", "part"),
            "cluster": col("node"),
            "is_probe": lit(True),
            "is_target": lit(True),
        }
    )


def _build_block_pair_tiles(
    block_members: DataFrame, prefixes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a tile for each pair of blocks that share a prefix list and may contain a new link.

    Within a list, only blocks outside its largest cluster probe for matches. This keeps the tile
    count linear in the length of a list that has one huge cluster and a few outliers.
    """
    block_cols = ["block", "whole_cluster", "whole_home"]
    postings = block_members.select(
        _explode_prefix_lists(minhash), *block_cols
    ).distinct()
    largest_clusters = (
        postings.filter(isnotnull("whole_cluster"))
        .groupBy("list", "whole_cluster")
        .count()
        .groupBy("list")
        .agg(F.max(struct("count", "whole_cluster"))["whole_cluster"].alias("largest"))
    )
    with_largest = lookup(postings, largest_clusters, ["list"], like=prefixes)
    probe_postings = with_largest.filter(_may_differ("whole_cluster", "largest"))
    other_postings = postings.toDF("list", *(f"other_{name}" for name in block_cols))
    left = least("block", "other_block")
    right = greatest("block", "other_block")
    tiles = (
        lookup(other_postings, probe_postings, ["list"], "inner", like=prefixes)
        .filter(_may_differ("whole_cluster", "other_whole_cluster"))
        .filter(_may_differ("whole_home", "other_whole_home"))
        .select(left.alias("left"), right.alias("right"))
        .distinct()
    )
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tile_blocks = tile_blocks.select(
        "block",
        concat_ws("|", "left", "right").alias("tile"),
        (col("block") == col("left")).alias("is_probe"),
        (col("block") == col("right")).alias("is_target"),
    )
    # Block sizes are bounded, so their members do not need to be sampled for skew.
    tile_blocks = materialize(tile_blocks, "tiles")
    empty_sample = block_members.limit(0)
    return join_skewed_lookup(
        block_members, tile_blocks, ["block"], like=empty_sample
    ).filter(isnotnull("tile"))


def _may_differ(left_col: str, right_col: str) -> Column:
    return coalesce(col(left_col) != col(right_col), lit(True))


def _link_within_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    settings = (
        minhash.shingle_words,
        Fraction(str(minhash.similarity)),
        minhash.threshold,
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return link_clusters(tile, *settings)

    is_hub = (col("node") == col("hub")).alias("is_hub")
    input_cols = (
        "node",
        "cluster",
        "n_shingles",
        "lists",
        "text",
        "is_probe",
        "is_target",
        is_hub,
    )
    return (
        tiles.select("tile", *input_cols)
        .groupBy("tile")
        .applyInArrow(find_links, "a long, b long")
    )
