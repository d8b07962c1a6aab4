import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from demandloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from demandloom.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpus import (
    row_multiset,
    document_table,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

HOT_KEY_ROWS = [(1000 + i, "Hot Text" if i % 2 else "hot TEXT") for i in range(60)]
ROWS = [
    *edge_case_rows("É", "é", "pair", "PAIR"),
    *HOT_KEY_ROWS,
    HOT_KEY_ROWS[-1],
    (None, "hot text"),
]


def run_reference_sql(table):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", table)
            .sql(EXACT_DUPLICATES_SQL)
            .to_arrow_table()
        )


def test_query_matches_reference_sql(spark, sample_dir):
    table = spark.read.parquet(f"{sample_dir}/documents.parquet").toArrow()
    assert_same_rows(exact_duplicates(spark, sample_dir), run_reference_sql(table))


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_edge_cases_match_reference_sql_regardless_of_heavy_hitters(
    spread_spark, counters
):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spread_spark, ROWS)), counters=counters
    )
    assert_same_rows(result_df, run_reference_sql(document_table(ROWS)))


def test_null_equals_empty_and_only_ascii_case_is_ignored(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, None), (2, ""), (3, "É"), (4, "é"), (6, "Ab"), (5, "aB")])
    )
    assert sorted(row_multiset(result_df.drop("text_sha256"))) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert (
        result_df.filter("doc_id = 6").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_heavy_hitters_are_exactly_the_digests_above_frequency_threshold(spark):
    digest = expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id > 7900 THEN 'late' ELSE string(id % 2000) END"
    )
    digests = spark.range(9000, numPartitions=5).select(
        col("id").alias("doc_id"), digest.alias("text_sha256")
    )
    assert row_multiset(find_heavy_hitters(digests, counters=19)) == Counter(
        [("third", 3000, 8997), ("late", 733, 8999)]
    )


@pytest.mark.parametrize("counters", [1, 1000])
def test_deduplication_keeps_one_complete_row_per_text(spark, counters):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs, counters=counters)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df) <= row_multiset(docs)
    expected_ids = [
        (row["doc_id"],)
        for row in run_reference_sql(document_table(ROWS)).to_pylist()
        if row["kept"]
    ]
    assert row_multiset(deduplicated_df.select("doc_id")) == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
