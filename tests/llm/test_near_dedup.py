import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandloom.llm import near_dedup
from demandloom.llm.components import connected_components
from demandloom.llm.jaccard import symmetric_difference_lower_bound
from demandloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from demandloom.llm.queries import near_duplicates
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, shingle_size, threshold):
    def get_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (overlap := len(x & y)) >= threshold * (len(x) + len(y) - overlap)
    ]
    components = reference_connected_components(
        {doc_id for doc_id, _ in rows} - {None}, edges
    )
    return row_multiset(
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, rng, n_edits, vocab_size):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.fixture
def verified(monkeypatch):
    """Capture the pair verification results after each step of the similarity join."""
    results, verify = [], near_dedup._with_verified
    monkeypatch.setattr(
        near_dedup,
        "_with_verified",
        lambda *args: results.append(verify(*args)) or results[-1],
    )
    return results


def test_query_matches_brute_force_pairwise_comparison(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(
        near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(rows, 3, Fraction(9, 10))


@pytest.mark.parametrize(
    ("words", "threshold", "vocabulary"),
    [(1, "0.6", 60), (3, "0.9", 12), (5, "0.8", 4)],
)
def test_no_false_negatives_near_similarity_threshold(
    spread_spark, monkeypatch, verified, words, threshold, vocabulary
):
    monkeypatch.setattr(near_dedup, "TILE_POSTINGS", 4)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_POSTING", 4)
    rng = random.Random(words)
    texts = [random_text(seed, 25 + 9 * seed, vocabulary) for seed in range(8)]
    for _ in range(250):
        texts.append(
            apply_random_edits(
                rng.choice(texts), rng, rng.randrange(40 // words**2 + 2), vocabulary
            )
        )
    rng.shuffle(texts)
    rows = edge_case_rows(*texts)
    docs = with_conflicting_columns(documents(spread_spark, rows))
    result_df = find_near_duplicates(docs, words, float(threshold), shard_bytes=60_000)
    assert row_multiset(result_df) == brute_force_near_duplicates(
        rows, words, Fraction(threshold)
    )
    assert len(verified) > 1
    assert set(row_multiset(verified[-1].select("low", "high")).values()) == {1}


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_range_text(first, last):
        return " ".join(map(str, range(first, last + 1)))

    rows = [
        (5, make_range_text(1, 102)),
        (6, make_range_text(1, 92)),
        (2, make_range_text(1, 83)),
        (1, make_range_text(1, 74)),
        (0, "1 2"),
    ]
    result_df = find_near_duplicates(documents(spark, rows), words=3, threshold=0.9)
    assert sorted(row_multiset(result_df)) == [
        (0, 1, 0),
        (1, 72, 1),
        (2, 81, 2),
        (5, 100, 2),
        (6, 90, 2),
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, verified
):
    base = random_text(1, 150).split()
    variants = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(2000)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate([*variants, *[variants[7]] * 2000]))
    )
    assert row_multiset(result_df.select("component_id")) == {(0,): 4000}
    assert verified[-1].count() < 5 * 2000


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(2, 200)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (9, text.upper()),
        (4, None),
        (5, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        docs.filter("doc_id IS NULL OR doc_id IN (2, 4, 5)").distinct()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_near_duplicates(spark, rows):
    assert row_multiset(find_near_duplicates(documents(spark, rows))) == row_multiset(
        (doc_id, 0, doc_id) for doc_id, _ in rows
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 4))
def test_suffix_filter_never_overestimates_symmetric_difference(left, right, depth):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        symmetric_difference_lower_bound(*arrays, depth)
        <= len(left ^ right)
        == symmetric_difference_lower_bound(*arrays, depth=10)
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    chain = zip(nodes[:49], nodes[1:50])
    star = [(nodes[50], node) for node in nodes[50:100]]
    edges = random.Random(1).sample(
        [*chain, *star, *zip(nodes[100::2], nodes[101::2])], 109
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=16
    )
    assert row_multiset(result_df) == row_multiset(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
