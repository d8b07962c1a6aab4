"""Approximate nearest neighbours by greedy beam search over a neighbour graph, for all queries in parallel.

Each query keeps a beam of the best nodes seen so far. Each iteration joins the newly added nodes with the graph,
scores their neighbours and keeps the top nodes, until no beam changes. Neither the graph nor the queries are broadcast.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.neighbour_graph import (
    NeighbourGraph,
    block_count,
    direction,
    dot,
    random_nodes,
    unit_matrix,
    filter_valid_vectors,
    apply_with_unit_vectors,
)
from demandloom.operators.combining import union_by_name
from demandloom.operators.ordering import top_k
from demandloom.workspace import checkpoint_and_cleanup, checkpoint_and_reset_stats

BEAM_WIDTH = 160

_NODE_LIST_TYPE = pa.list_(pa.int64())
_BEAMS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "direction": pa.binary(),
        "members": _NODE_LIST_TYPE,
        "newcomers": _NODE_LIST_TYPE,
    }
)


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = BEAM_WIDTH,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the cosine similarity of the original vectors in double precision, and ties go to the smaller id. A
    wider `beam` improves recall. Queries that would be invalid as graph rows are dropped, and duplicate query ids
    keep the smallest vector. Other columns are ignored.
    """
    prepared_queries = prepare_queries(graph, queries, id_column, vector_column)
    candidates = _beam_search(graph, prepared_queries, max(beam, k + 1)).join(
        prepared_queries, "query_id"
    )

    # Among identical vectors, only the smallest ids can reach the top k. Keep one extra to allow for a self-match.
    top_ids_by_vector = top_k(
        graph.rows.distinct(), k + 1, ["vec_id"], by=["vector"]
    ).groupBy("vector")
    nodes_with_ids = graph.nodes.join(
        top_ids_by_vector.agg(collect_list("vec_id").alias("vec_ids")), "vector"
    )
    query, vector = col("query"), col("vector")
    cosine = dot(query, vector) / (sqrt(dot(query, query)) * sqrt(dot(vector, vector)))
    scored = candidates.join(nodes_with_ids, "node").select(
        "query_id", explode("vec_ids").alias("vec_id"), cosine.alias("score")
    )
    if exclude_own_id:
        scored = scored.where("vec_id != query_id")
    return top_k(scored, k, [desc("score"), "vec_id"], by=["query_id"]).select(
        "query_id", "rank", "vec_id", "score"
    )


def prepare_queries(
    graph: NeighbourGraph, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Drop invalid queries, deduplicate by `query_id` keeping the smallest vector as `query`, and checkpoint."""
    valid_queries = filter_valid_vectors(queries, id_column, vector_column).where(
        size("vector") == graph.dimensions
    )
    return checkpoint_and_cleanup(
        valid_queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("query")
        )
    )


def _beam_search(graph: NeighbourGraph, queries: DataFrame, width: int) -> DataFrame:
    """Return the final beams as (`query_id`, `node`) rows, starting from random nodes and any exact vector match."""
    queries_with_node = queries.join(
        graph.nodes.select("node", col("vector").alias("query")), "query", "left"
    )
    entry_points = array_union(
        array_compact(array("node")),
        random_nodes("query_id", width // 4 + 1, graph.size),
    )
    beams = checkpoint_and_cleanup(
        queries_with_node.select(
            "query_id",
            direction("query"),
            entry_points.alias("members"),
            entry_points.alias("newcomers"),
        )
    )
    converged = []
    fetch_count_expr = f"sum(size(members) + size(newcomers) * {2 * graph.degree}) FILTER (WHERE size(newcomers) > 0)"
    while graph.size and (num_vectors := beams.selectExpr(fetch_count_expr).first()[0]):
        converged.append(beams.where("size(newcomers) = 0"))
        active = beams.where("size(newcomers) > 0")
        expanded = active.select("query_id", explode("newcomers").alias("node")).join(
            graph.circles, "node"
        )
        node_lists = union_by_name([active.drop("newcomers"), expanded.drop("node")])
        num_blocks = block_count(num_vectors * graph.dimensions)
        bucketed = node_lists.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )
        beams = checkpoint_and_reset_stats(
            apply_with_unit_vectors(
                bucketed,
                graph.nodes,
                partial(_advance_beams, width),
                from_arrow_schema(_BEAMS_SCHEMA),
            )
        )
    return union_by_name([*converged, beams]).select(
        "query_id", explode("members").alias("node")
    )


def _advance_beams(
    width: int, lists: pa.Table, nodes: np.ndarray, units: np.ndarray
) -> pa.Table:
    """Advance each beam one step. A query's row with a non-null `direction` is its beam; the rest hold candidates."""
    ordered = lists.sort_by([("query_id", "ascending"), ("direction", "ascending")])
    starts = np.flatnonzero(ordered["direction"].is_valid().to_numpy())
    beams = ordered.take(starts)
    members = ordered["members"].combine_chunks()
    next_beams, frontiers = [], []
    for query, (start, stop) in zip(
        unit_matrix(beams["direction"]), pairwise([*starts, len(ordered)]), strict=True
    ):
        candidates = np.sort(members[start:stop].flatten().unique().to_numpy())
        # Unlike a matrix product, this gives a node the same score in every iteration, so a beam cannot cycle.
        cosines = (units[np.searchsorted(nodes, candidates)] * query).sum(axis=1)
        next_beams.append(candidates[np.argsort(-cosines, kind="stable")[:width]])
        frontiers.append(
            np.setdiff1d(
                next_beams[-1], members[start].values.to_numpy(), assume_unique=True
            )
        )
    return pa.table(
        [beams["query_id"], beams["direction"], next_beams, frontiers],
        schema=_BEAMS_SCHEMA,
    )
