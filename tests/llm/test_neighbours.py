import math
import re

import numpy as np
import pyarrow as pa
import pytest

from demandloom.llm.neighbour_graph import build_neighbour_graph
from demandloom.llm.neighbour_recall import exact_neighbours, recall, search_to_recall
from demandloom.llm.neighbour_search import nearest_neighbours
from demandloom.llm.queries import nearest_embeddings
from tests.llm.corpus import write_data_dir, with_conflicting_columns


def embeddings(rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return pa.Table.from_pylist(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows], schema
    )


def cosine_similarities(queries, vectors):
    queries = queries.astype(float)
    vectors = vectors.astype(float)
    return (
        queries
        @ vectors.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    )


def check_scores_and_get_recall(results, exact_scores, k):
    """Assert that the result scores match the exact similarities, then return recall@k."""
    assert [row.score for row in results] == pytest.approx(
        [exact_scores[row.query_id][row.vec_id] for row in results], abs=1e-12
    )
    hits = sum(
        row.score >= np.sort(exact_scores[row.query_id])[-k] - 1e-12 for row in results
    )
    return hits / (k * len(exact_scores))


def test_query_has_high_recall_with_noise_near_duplicates_and_exact_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(3000, 48)) * rng.uniform(0.1, 9, (3000, 1))
    near_duplicates = noise[0] / np.abs(noise[0]).mean() + 0.05 * rng.normal(
        size=(1000, 48)
    )
    vectors = rng.permutation(
        np.vstack([noise, near_duplicates, np.tile(noise[1], (2000, 1))])
    ).astype(np.float32)
    exact_scores = dict(
        zip(
            range(0, 6000, 50), cosine_similarities(vectors[::50], vectors), strict=True
        )
    )
    for query_id, scores in exact_scores.items():
        scores[query_id] = -2
    results = nearest_embeddings(
        spark, write_data_dir(tmp_path, embeddings=embeddings(enumerate(vectors)))
    ).collect()
    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in exact_scores for rank in range(1, 6)
    ]
    assert check_scores_and_get_recall(results, exact_scores, 5) >= 0.97


def test_nn_descent_finds_neighbours_and_unseen_queries_have_high_recall(spread_spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(25, 12))[rng.integers(25, size=2540)] + 0.1 * rng.normal(
        size=(2540, 12)
    )
    queries, vectors = np.split(points.astype(np.float32), [40])
    graph = build_neighbour_graph(
        spread_spark.createDataFrame(embeddings(enumerate(vectors))), degree=12
    )
    nearest_ids = np.argsort(-cosine_similarities(vectors, vectors), axis=1)[:, 1]
    assert (
        np.mean(
            [nearest_ids[row.node] in row.members for row in graph.circles.collect()]
        )
        > 0.95
    )

    queries_df = spread_spark.createDataFrame(embeddings(enumerate(queries)))
    results = nearest_neighbours(
        graph, queries_df, k=10, beam=40, exclude_own_id=False
    ).collect()
    assert (
        check_scores_and_get_recall(
            results, dict(enumerate(cosine_similarities(queries, vectors))), 10
        )
        >= 0.95
    )


def test_recall_is_measured_against_blockwise_exact_search(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("demandloom.llm.neighbour_recall.QUERIES_PER_BLOCK", 2)
    monkeypatch.setattr("demandloom.llm.neighbour_recall.ROWS_PER_BLOCK", 90)
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    graph = build_neighbour_graph(df)
    queries_df = df.filter("vec_id % 50 = 0")
    vectors = np.array([row.embedding for row in df.orderBy("vec_id").collect()])
    exact_df = exact_neighbours(graph, queries_df, 5)
    approx_df = nearest_neighbours(graph, queries_df, 5)
    expected = np.argsort(-cosine_similarities(vectors[::50], vectors), axis=1)[:, 1:6]
    assert [
        row.vec_id for row in exact_df.orderBy("query_id", "rank").collect()
    ] == expected.ravel().tolist()
    assert (
        recall(approx_df, exact_df),
        recall(approx_df.filter("rank > 1 AND query_id > 0"), exact_df),
    ) == (1, 0.72)


def test_beam_width_increases_until_target_recall_is_met(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 32)).astype(np.float32)
    exact_scores = dict(
        zip(range(0, 1200, 6), cosine_similarities(vectors[::6], vectors), strict=True)
    )
    for query_id, scores in exact_scores.items():
        scores[query_id] = -2
    df = spark.createDataFrame(embeddings(enumerate(vectors)))
    graph = build_neighbour_graph(df, degree=6, min_change=0.6)
    result = search_to_recall(
        graph, df.filter("vec_id % 6 = 0"), k=5, min_recall=0.93, probes=100, beam=16
    )
    assert result.beam > 16
    assert result.recall >= 0.93
    assert check_scores_and_get_recall(
        result.neighbours.collect(), exact_scores, 5
    ) == pytest.approx(result.recall, abs=0.03)


def test_plan_size_estimates_stay_bounded_across_iterations(spark, capsys):
    vectors = np.random.default_rng(3).normal(size=(150, 4)).astype(np.float32)
    df = spark.createDataFrame(embeddings(enumerate(vectors)))
    graph = build_neighbour_graph(df, degree=4)
    for result_df in (
        graph.circles,
        nearest_neighbours(graph, df.filter("vec_id < 5"), k=2, beam=4),
    ):
        result_df.explain("cost")
        estimates = re.findall(r"sizeInBytes=(\S+)", capsys.readouterr().out)
        assert max(map(float, estimates)) < 1e100


def test_invalid_rows_are_excluded_and_ties_break_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    valid_rows = [
        (0, [1, 0]),
        (7, [1, 0]),
        (3, [2, 0]),
        (3, [2, 0]),
        (4, [0, 1]),
        (5, [-1, 0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            embeddings([*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])])
        )
    )
    result_df = nearest_neighbours(
        build_neighbour_graph(df), df.filter("vec_id NOT BETWEEN 1 AND 9"), k=5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 4, 0.0),
        (0, 4, 5, -1.0),
    ]


@pytest.mark.parametrize(
    ("ids", "neighbours"),
    [([], []), ([0], []), ([9, 8, 0, 7, 6, 5, 4], [4, 5, 6, 7, 8])],
)
def test_handles_zero_or_one_distinct_vector(spark, tmp_path, ids, neighbours):
    data_dir = write_data_dir(
        tmp_path, embeddings=embeddings((vec_id, [1, 2]) for vec_id in ids)
    )
    assert [
        row.vec_id
        for row in nearest_embeddings(spark, data_dir).orderBy("rank").collect()
    ] == neighbours
