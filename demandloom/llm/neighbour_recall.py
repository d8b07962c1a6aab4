"""Graph search with a recall target, tuning the beam width against the exact neighbours of sampled queries.

The beam width needed for a given recall grows with the number of vectors and their intrinsic dimension, so no fixed
width suits every table.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from demandloom.llm.neighbour_graph import NeighbourGraph
from demandloom.llm.neighbour_search import (
    BEAM_WIDTH,
    nearest_neighbours,
    prepare_queries,
)
from demandloom.operators.ordering import top_k
from demandloom.workspace import checkpoint_and_cleanup

log = logging.getLogger(__name__)

QUERIES_PER_BLOCK = 1024
ROWS_PER_BLOCK = 4096

# Scores within this tolerance count as a tie, since exact and approximate search sum in different orders.
_ROUNDING_TOLERANCE = 1e-12

_SCORES_SCHEMA = "query_id long, vec_id long, score double"


class SearchResult(NamedTuple):
    """The `neighbours` found, the final `beam` width, and the measured `recall` (None if no query has a neighbour)."""

    neighbours: DataFrame
    beam: int
    recall: float | None


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.95,
    probes: int = 256,
    beam: int = BEAM_WIDTH,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> SearchResult:
    """Run `nearest_neighbours` for all queries, doubling `beam` until the recall is at least `min_recall`.

    Recall is measured on `probes` queries, sampled by id hash. Their ground truth is computed in one pass over all
    indexed rows and is used only for evaluation, never in the result. The loop terminates because a beam as wide as
    the graph visits every node. Invalid rows, duplicates and empty input are handled as in `nearest_neighbours`.
    """
    if not 0 <= min_recall <= 1 or min(probes, beam) < 1:
        raise ValueError(
            "The recall must be from 0 to 1, and the probes and the beam at least 1"
        )
    prepared_queries = prepare_queries(graph, queries, id_column, vector_column)
    columns = ("query_id", "query")
    sampled_queries = prepared_queries.orderBy(xxhash64("query_id"), "query_id").limit(
        probes
    )
    ground_truth = checkpoint_and_cleanup(
        exact_neighbours(graph, sampled_queries, k, *columns)
    )
    while True:
        neighbours = checkpoint_and_cleanup(
            nearest_neighbours(graph, prepared_queries, k, beam, *columns)
        )
        measured_recall = recall(neighbours, ground_truth)
        log.info(
            "A beam of %d among %d vectors has a recall of %s",
            beam,
            graph.size,
            measured_recall,
        )
        if (
            measured_recall is None
            or measured_recall >= min_recall
            or beam >= graph.size
        ):
            return SearchResult(neighbours, beam, measured_recall)
        beam *= 2


def exact_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the exact `k` nearest neighbours by brute force, with the same output schema as `nearest_neighbours`.

    Query blocks are cross joined with blocks of indexed rows, so the cost is O(queries * rows).
    """
    rows = graph.rows.distinct()
    prepared_queries = prepare_queries(graph, queries, id_column, vector_column)
    block_counts = {
        "query_block": math.ceil((prepared_queries.count() + 1) / QUERIES_PER_BLOCK),
        "row_block": math.ceil((graph.rows.count() + 1) / ROWS_PER_BLOCK),
    }

    def assign_tiles(
        vectors: DataFrame, key: str, hashed_column: str, exploded_column: str
    ) -> DataFrame:
        bucketed = vectors.withColumn(
            hashed_column, pmod(F.hash(key), lit(block_counts[hashed_column]))
        )
        return bucketed.withColumn(
            exploded_column,
            explode(sequence(lit(0), lit(block_counts[exploded_column] - 1))),
        )

    tiled_queries = assign_tiles(
        prepared_queries, "query_id", "query_block", "row_block"
    )
    tiles = tiled_queries.groupBy(*block_counts).cogroup(
        assign_tiles(rows, "vec_id", "row_block", "query_block").groupBy(*block_counts)
    )
    candidates = tiles.applyInArrow(
        lambda query_block, row_block: _tile_top_k(k, query_block, row_block),
        _SCORES_SCHEMA,
    )
    ranked = top_k(
        candidates.filter("vec_id != query_id"),
        k,
        [desc("score"), "vec_id"],
        by=["query_id"],
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(neighbours: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the recall of `neighbours`, counting score ties as hits, or None if `ground_truth` is empty."""
    thresholds = ground_truth.groupBy("query_id").agg(
        count("*").alias("wanted"), (F.min("score") - _ROUNDING_TOLERANCE).alias("bar")
    )
    by_query = thresholds.join(neighbours, "query_id", "left").groupBy(
        "query_id", "wanted"
    )
    return (
        by_query.agg(expr("count_if(score >= bar) AS hits"))
        .selectExpr("sum(hits) / sum(wanted)")
        .first()[0]
    )


def _tile_top_k(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the top `k + 1` rows per query. The extra row allows for a self-match."""

    def to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
        matrix = np.stack(vectors.to_numpy()).astype(float)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    rows = rows.sort_by("vec_id")
    scores = (
        to_unit_vectors(queries["query"]) @ to_unit_vectors(rows["vector"]).T
        if queries and rows
        else np.empty((0, 0))
    )
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
    query_idx = np.repeat(np.arange(len(top_idx)), top_idx.shape[1])
    row_idx = top_idx.ravel()
    pairs = {
        "query_id": queries["query_id"].take(query_idx),
        "vec_id": rows["vec_id"].take(row_idx),
    }
    return pa.table(pairs | {"score": scores[query_idx, row_idx]})
