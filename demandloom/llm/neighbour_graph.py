"""Approximate k-NN graph under cosine similarity, built with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely a neighbour. Starting from random edges, each iteration
joins every node's neighbourhood (its neighbours and nearest reverse neighbours) with their vectors, compares the
members pairwise (the local join), and keeps each node's top edges. Identical vectors are deduplicated into one node
so that duplicates cannot fill the neighbour lists.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    arrow_udf,
    avg,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from demandloom.llm.arrays import run_indices_and_positions
from demandloom.operators.ordering import running_totals, top_k
from demandloom.shipping import ship_package
from demandloom.workspace import checkpoint_and_cleanup, checkpoint_and_reset_stats

# Approximate limit on the vector components fetched per task. MIN_BLOCKS keeps some parallelism for small inputs.
BLOCK_COMPONENTS = 2**25
MIN_BLOCKS = 12

# Number of nearest candidates that the local join emits for each member of a neighbourhood.
LOCAL_JOIN_CANDIDATES = 2

# Edges to random nodes, which let a search escape a cluster whose members only link to each other.
LONG_RANGE_EDGES = 3

_NEIGHBOURHOOD_BATCH_SIZE = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """An index of `size` distinct vectors with `dimensions` components and up to `degree` neighbours each.

    `rows` maps each `vec_id` to its `vector`. `nodes` maps each distinct `vector` to its `node` id and encoded unit
    vector (`direction`). `circles` holds the adjacency list (`members`) of each `node`.
    """

    rows: DataFrame
    nodes: DataFrame
    circles: DataFrame
    size: int
    dimensions: int
    degree: int


def build_neighbour_graph(
    vectors: DataFrame,
    degree: int = 32,
    min_change: float = 0.15,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourGraph:
    """Build a graph with `degree` neighbours per node, iterating until at most `min_change` of the edges are new.

    A row is dropped if its integer id is null, or if its vector is null, zero, contains a null or non-finite
    component, or does not have the most common length. Duplicate rows count once, and other columns are ignored.
    Empty input returns an empty graph.
    """
    ship_package(vectors.sparkSession)
    rows = filter_valid_vectors(vectors, id_column, vector_column)
    most_common = (
        rows.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else 0
    rows = rows.filter(F.size("vector") == dimensions)

    distinct = checkpoint_and_cleanup(
        rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    )
    numbered = running_totals(distinct, ["first_id", "vector"], {"nodes": lit(1)})
    nodes = checkpoint_and_cleanup(
        numbered.select(
            (col("running_nodes") - 1).alias("node"), "vector", direction("vector")
        )
    )
    num_nodes = nodes.count()

    neighbourhoods = nodes.select(
        "node", random_nodes("node", 2 * degree, num_nodes).alias("members")
    )
    edges = None
    num_blocks = block_count(num_nodes * 2 * degree * dimensions)
    change_rate = 1.0
    while change_rate > min_change:
        bucketed = neighbourhoods.select(
            (col("node") % num_blocks).alias("block"),
            array_union(array("node"), "members"),
        )
        candidates = apply_with_unit_vectors(
            bucketed.toDF("block", "members"),
            nodes,
            _local_join,
            "node long, other long, cosine float",
        )
        edges = checkpoint_and_cleanup(_select_top_edges(edges, candidates, degree))
        neighbourhoods = checkpoint_and_reset_stats(
            _build_neighbourhoods(edges, degree)
        )
        change_rate = edges.agg(avg(col("is_new").cast("int"))).first()[0] or 0.0

    # The edge to the next node id forms a ring, which makes every node reachable.
    extra_neighbours = array_append(
        random_nodes("node", LONG_RANGE_EDGES, num_nodes),
        (col("node") + 1) % max(num_nodes, 1),
    )
    neighbourhoods = neighbourhoods.withColumn(
        "members", array_union("members", extra_neighbours)
    )
    return NeighbourGraph(rows, nodes, neighbourhoods, num_nodes, dimensions, degree)


def filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a positive, finite norm in double precision."""
    rows = vectors.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    squared_norm = dot(col("vector"), col("vector"))
    return rows.filter(
        col("vec_id").isNotNull() & ~squared_norm.isin(0.0, math.inf, math.nan)
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product in double precision, or null if any component is null."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def direction(vector_column: str) -> Column:
    """Encode the unit vector as float16 bytes, which is precise enough for the graph and halves the shuffle size."""

    def encode_unit_vectors(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
        return pa.array(
            [unit.tobytes() for unit in _normalize_rows(matrix).astype(np.float16)],
            pa.binary(),
        )

    return arrow_udf(encode_unit_vectors, "binary")(vector_column).alias("direction")


def unit_matrix(directions: pa.ChunkedArray) -> np.ndarray:
    """Decode directions into matrix rows, renormalized so rounding does not dominate angles between near duplicates."""
    components = np.frombuffer(b"".join(directions.to_numpy()), np.float16)
    return _normalize_rows(components.astype(np.float32).reshape(len(directions), -1))


def random_nodes(seed_column: str, count: int, num_nodes: int) -> Column:
    """Sample node ids by hashing `seed_column`, so the result is deterministic across task retries."""
    indices = sequence(lit(1), lit(count))
    return transform(
        indices, lambda i: pmod(xxhash64(seed_column, i), lit(max(num_nodes, 1)))
    )


def block_count(num_components: int) -> int:
    return max(MIN_BLOCKS, math.ceil(num_components / BLOCK_COMPONENTS))


def apply_with_unit_vectors(
    node_lists: DataFrame,
    nodes: DataFrame,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` with each `block` of rows, the sorted node ids in its `members`, and their unit vectors.

    Each vector is fetched once per block, regardless of how many rows reference it.
    """

    def process_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
        ordered = vectors.sort_by("node")
        return func(
            block, ordered["node"].to_numpy(), unit_matrix(ordered["direction"])
        )

    block_nodes = node_lists.select(
        col("block").alias("asker"), explode("members").alias("node")
    ).distinct()
    block_vectors = block_nodes.join(nodes.select("node", "direction"), "node")
    return (
        node_lists.groupBy("block")
        .cogroup(block_vectors.groupBy("asker"))
        .applyInArrow(process_block, schema)
    )


def _local_join(circles: pa.Table, nodes: np.ndarray, units: np.ndarray) -> pa.Table:
    def iter_candidate_edges() -> Iterator[pa.RecordBatch]:
        for batch in circles.to_batches(_NEIGHBOURHOOD_BATCH_SIZE):
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            neighbourhood_idx, member_idx = run_indices_and_positions(sizes)
            members = np.full((len(sizes), sizes.max()), -1)
            members[neighbourhood_idx, member_idx] = np.searchsorted(
                nodes, batch["members"].flatten().to_numpy()
            )
            vectors = units[members]
            cosines = (vectors @ vectors.transpose(0, 2, 1))[
                neighbourhood_idx, member_idx
            ]
            cosines[members[neighbourhood_idx] < 0] = -np.inf
            row_idx = np.arange(len(member_idx))
            nearest_idx = member_idx
            for _ in range(LOCAL_JOIN_CANDIDATES):
                cosines[row_idx, nearest_idx] = -np.inf
                nearest_idx = cosines.argmax(axis=1)
                pairs = {
                    "node": nodes[members[neighbourhood_idx, member_idx]],
                    "other": nodes[members[neighbourhood_idx, nearest_idx]],
                }
                best_cosines = cosines[row_idx, nearest_idx]
                yield pa.record_batch(pairs | {"cosine": best_cosines}).filter(
                    np.isfinite(best_cosines)
                )

    return pa.Table.from_batches(iter_candidate_edges())


def _select_top_edges(
    edges: DataFrame | None, candidates: DataFrame, degree: int
) -> DataFrame:
    all_edges = candidates.withColumn("is_new", lit(True))
    if edges is not None:
        all_edges = all_edges.unionByName(edges.withColumn("is_new", lit(False)))
    distinct = all_edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    return top_k(
        distinct, degree, [desc("cosine"), xxhash64("node", "other")], by=["node"]
    ).drop("rank")


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Collect each node's forward and reverse neighbours: at most `2 * degree`, regardless of its in-degree."""
    reverse_edges = top_k(edges, degree, [desc("cosine"), "node"], by=["other"]).select(
        "other", "node"
    )
    all_edges = edges.select("node", "other").union(reverse_edges)
    return all_edges.groupBy("node").agg(
        sort_array(collect_set("other")).alias("members")
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix
