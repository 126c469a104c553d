"""Merge linked clusters by computing connected components."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.components import connected_components
from inboxframe.distributed.joins import lookup
from inboxframe.llm.workers import prepare_workers

MAX_LINKS_IN_ONE_TASK = 200_000


def merge_clusters(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each row's ``cluster`` with its connected component, given edges ``a``, ``b``.

    The edges are counted first. Small graphs are resolved in a single task, which avoids the many
    small shuffles of graph contraction. Larger graphs use distributed contraction.
    """
    prepare_workers(edges.sparkSession)
    edges = materialize(edges, "links")
    if edges.count() > MAX_LINKS_IN_ONE_TASK:
        labels = connected_components(edges)
    else:
        labels = materialize(
            edges.repartition(1).mapInArrow(_resolve_local_components, edges.schema),
            "labels",
        )
    labelled = lookup(df, labels.toDF("cluster", "component"), ["cluster"])
    return labelled.withColumn("cluster", coalesce("component", "cluster")).drop(
        "component"
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Use union-find to map each non-root cluster to the smallest ID in its component."""
    parents: dict[int, int] = {}

    def find_root(cluster: int) -> int:
        while cluster in parents:
            parents[cluster] = parents.get(parents[cluster], parents[cluster])
            cluster = parents[cluster]
        return cluster

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
    if parents:
        yield pa.record_batch({"a": list(parents), "b": list(map(find_root, parents))})
