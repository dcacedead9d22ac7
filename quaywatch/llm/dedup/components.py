"""Distributed connected components.

Each task reduces its edges to local components, or *groups*: rows of a ``node`` and its ``root``, the smallest node
reachable through those edges. Roots that share a node form the edges of a much smaller graph, which is processed
recursively.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.operators.joins import lookup_join
from quaywatch.sources.workspace import materialize

GROUPS_SCHEMA = "node long, root long"


def find_local_components(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return each node and its component root for the undirected edges ``(src[i], dst[i])``."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"node": nodes, "root": nodes[roots]})


def _merge_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["root"], batch["component"]]) for batch in batches]:
        yield from find_local_components(*np.hstack(edges)).to_batches()


def find_connected_components(
    groups: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Merge overlapping groups into one row per node, with ``component`` set to the smallest reachable node.

    A node belongs to at most one group per task, and range partitioning spreads a high-degree node's edges across
    tasks, so no task has to hold a whole component. Recursion depth is logarithmic in the length of the longest chain.
    """
    min_root = F.min("root").over(Window.partitionBy("node"))
    labelled = materialize(groups.withColumn("component", min_root), "components")
    is_min_root = F.col("root") == F.col("component")
    members = labelled.filter(is_min_root).select("node", "component")
    edges = labelled.filter(~is_min_root)
    num_partitions = math.ceil(edges.count() / links_per_task)
    if not num_partitions:
        return members.distinct()
    root_groups = edges.repartitionByRange(
        num_partitions, "component", "root", "node"
    ).mapInArrow(_merge_partition_roots, GROUPS_SCHEMA)
    merged = find_connected_components(root_groups, links_per_task).toDF(
        "component", "merged"
    )
    relabelled = lookup_join(members, merged, ["component"])
    return relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).distinct()
