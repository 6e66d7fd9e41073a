"""Connected components over a distributed edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.operators.relational import salted_join
from ratemill.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component into a star, with an edge from every other node to the component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (`node`, `parent`) edges, map each node to the smallest node in its component. That root has no row.

    In each iteration, tasks contract about `links_per_task` edges each into stars. A node assigned parents by several
    tasks keeps the smallest and links the others to it, and every node is repointed to its grandparent. Each iteration
    is materialized to shared storage, and the loop ends when nothing changes.
    """
    edges = materialize(edges)
    while n_edges := edges.count():
        partitioned = edges.repartitionByRange(
            ceil(n_edges / links_per_task), "parent", "node"
        )
        # After contraction, a node has at most one row per task, regardless of its degree.
        min_parent = F.min("parent").over(Window.partitionBy("node"))
        candidates = materialize(
            partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA)
            .withColumn("smallest", min_parent)
            .distinct()
        )
        parent_edges = candidates.filter("parent = smallest").select("node", "parent")
        merge_edges = candidates.filter("parent != smallest").selectExpr(
            "parent as node", "smallest as parent", "true as moved"
        )
        grandparents = parent_edges.selectExpr("node as parent", "parent as above")
        compressed_edges = salted_join(
            parent_edges, grandparents, ["parent"], ["node"], "left"
        ).selectExpr(
            "node", "coalesce(above, parent) as parent", "above is not null as moved"
        )
        edges = materialize(compressed_edges.unionByName(merge_edges.distinct()))
        if edges.filter("moved").isEmpty():
            break
    return edges.select("node", "parent")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield contract_to_stars(edges["node"].to_numpy(), edges["parent"].to_numpy())
