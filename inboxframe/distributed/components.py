"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to the lowest-hash node among itself and its neighbours, then drops the
resulting self-loops. In expectation this removes a constant fraction of the nodes, so even a long
chain converges in a logarithmic number of iterations over a shrinking graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (columns ``a`` and ``b``) with its ``component``.

    The label is one of the component's nodes. Self-loops are ignored.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _find_min_hash_neighbours(edges, seed=len(mappings)), "moves"
        )
        contracted = _moved(_moved(edges, "a", mapping), "b", mapping, like=edges)
        edges = materialize(_normalize_edges(contracted), "edges")
        mappings.append(mapping)
    labels = mappings.pop()
    while mappings:
        labels = _moved(mappings.pop(), "target", labels)
    return labels.withColumnRenamed("target", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""
    hashed = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*hashed).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("target"))
    )


def _moved(
    df: DataFrame, column: str, mapping: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its target, leaving unmapped nodes unchanged."""
    targets = mapping.select(col("node").alias(column), col("target").alias("_moved"))
    return (
        lookup(df, targets, [column], like=like)
        .withColumn(column, coalesce("_moved", column))
        .drop("_moved")
    )
