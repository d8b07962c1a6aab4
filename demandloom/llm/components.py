"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, posexplode

from demandloom.shipping import ship_package
from demandloom.workspace import checkpoint_and_cleanup

EDGES_PER_TASK = 1_000_000


def connected_components(
    edge_list: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in a two-column integer edge list with its smallest reachable node, as `component`.

    Component roots are omitted from the output. Before each iteration, every task contracts up to `links_per_task`
    edges at a time into stars, which eliminates most iterations. No step collects a node's adjacency list, so
    components can be any size.
    """
    ship_package(edge_list.sparkSession)
    non_loop_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = non_loop_edges.selectExpr(
        "bigint(greatest(one, other)) AS node", "bigint(least(one, other)) AS component"
    )
    while True:
        edges = checkpoint_and_cleanup(edges)
        coalesced_df = edges.coalesce(math.ceil((edges.count() + 1) / links_per_task))
        edges = checkpoint_and_cleanup(
            coalesced_df.mapInArrow(
                partial(_contract_partition, links_per_task),
                "node long, component long",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint_and_cleanup(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(expr("min(side) = 0 AND count(*) > 1").alias("open"))
        .filter("open")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's minimum neighbour.

    The result is checkpointed because AQE only splits a skewed join key when both sides are read from a shuffle.
    """
    return checkpoint_and_cleanup(
        edges.groupBy(col("node").alias(join_key)).agg(
            F.min("component").alias("lowest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = edges.join(_min_neighbours(edges, "component"), "component", "left")
    return joined_df.select(
        "node", coalesce("lowest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = edges.join(_min_neighbours(edges, "node"), "node")
    return joined_df.selectExpr(
        "if(component = lowest, node, component) AS node", "lowest AS component"
    ).distinct()


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [column.to_numpy() for column in batch.columns]]
        )
        while edge_buffer.shape[1] >= limit:
            yield _local_components(edge_buffer[:, :limit])
            edge_buffer = edge_buffer[:, limit:]
    yield _local_components(edge_buffer)


def _local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Compute components in memory and return an edge from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while ((endpoint_roots := root[node_indices])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "component": nodes[root]}).filter(
        nodes != nodes[root]
    )
