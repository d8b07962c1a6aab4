import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, floor, lit, xxhash64

from demandloom.operators.combining import (
    attach,
    fits_broadcast,
    lookup_join,
    union_with_label,
)
from demandloom.operators.ordering import running_totals, sample_rows, top_k
from demandloom.reports.demand import abc_classes
from demandloom.reports.rollups import SalesRollups
from demandloom.sources.schemas import PRODUCTS, SALES
from tests.datasets import month
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def skewed():
    """Build a skewed dataset where one group has most of the rows and about half of the amounts are zero."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "name": np.arange(3000),
            "group": rng.choice(["big", "small", "tiny"], 3000, p=[0.9, 0.099, 0.001]),
            "amount": np.where(rng.random(3000) < 0.5, 0, rng.integers(-5, 50, 3000)),
        }
    ).sort_values(["group", "amount", "name"], ascending=[True, False, True])


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_running_totals_match_pandas_cumsum(request, session, skewed):
    df = request.getfixturevalue(session).createDataFrame(skewed)
    totals_df = running_totals(
        df, [desc("amount"), "name"], {"amount": col("amount")}, by=["group"]
    )
    actual = totals_df.toPandas().set_index("name").loc[skewed["name"]]
    assert (
        actual["running_amount"].tolist()
        == skewed.groupby("group")["amount"].cumsum().tolist()
    )
    assert (
        actual["overall_amount"].tolist()
        == skewed.groupby("group")["amount"].transform("sum").tolist()
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_breaks_ties_by_the_given_order(spread_spark, skewed, k):
    top_df = top_k(
        spread_spark.createDataFrame(skewed), k, [desc("amount"), "name"], by=["group"]
    )
    names = [row.name for row in top_df.orderBy("group", "rank").collect()]
    assert names == skewed.groupby("group").head(k)["name"].tolist()


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([50, 30, 15, 5], "AABC"),
        ([90, 10], "BC"),
        ([5, -5], "CC"),
        ([60, 60, -20], "ACC"),
    ],
)
def test_abc_cumulative_share_includes_current_product(spark, totals, expected):
    sales = spark.createDataFrame(
        [("M", f"P{n}", month(0), float(q)) for n, q in enumerate(totals)], SALES.schema
    )
    abc_df = abc_classes(
        SalesRollups(sales, spark.createDataFrame([], PRODUCTS.schema))
    )
    assert (
        "".join(row.abc_class for row in abc_df.orderBy("rank").collect()) == expected
    )


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).withColumn("block", floor(col("id") / 4000))
    sample = sorted_rows(sample_rows(df, ["id"], 2000))
    assert len(set(sample)) == 2000
    assert np.abs(
        np.bincount([block for _, block in sample]) - 200
    ).max() < 5 * math.sqrt(200)
    assert sample == sorted_rows(sample_rows(df.repartition(7), ["id"], 2000))
    assert sample == sorted_rows(df.orderBy(xxhash64(lit(42), "id")).limit(2000))
    assert sample != sorted_rows(sample_rows(df, ["id"], 2000, seed=1))


@pytest.mark.parametrize("size", [0, 30])
def test_sample_of_small_table_returns_all_rows(spark, size):
    assert sample_rows(spark.range(size), ["id"]).count() == size


@pytest.mark.parametrize("limit_bytes", [0, 10**9], ids=["hot keys apart", "broadcast"])
def test_lookup_join_matches_left_join(spread_spark, monkeypatch, limit_bytes):
    monkeypatch.setattr("demandloom.operators.combining.HOT_KEYS", 10)
    df = spread_spark.range(900).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id end as key", "id % 2 as odd"
    )
    lookup = spread_spark.range(0, 600).selectExpr(
        "id as key", "concat('name ', id) as name"
    )
    assert sorted_rows(lookup_join(df, lookup, ["key"], limit_bytes)) == sorted_rows(
        df.join(lookup, "key", "left")
    )


def test_broadcast_check_measures_bytes_and_not_only_rows(spark):
    assert fits_broadcast(spark.range(10).selectExpr("id", "'short' as text"), 10_000)
    assert not fits_broadcast(
        spark.range(10).selectExpr("id", "repeat('x', 5000) as text"), 10_000
    )
    assert not fits_broadcast(spark.range(1000), 10_000)


def test_attaching_empty_summary_adds_null_columns(spark):
    assert sorted_rows(attach(spark.range(2), spark.range(0).toDF("other"))) == [
        (0, None),
        (1, None),
    ]


def test_union_fills_missing_columns_with_nulls(spark):
    union_df = union_with_label(
        "level", {"a": spark.range(1).toDF("x"), "b": spark.range(1).toDF("y")}
    )
    assert sorted_rows(union_df) == [("a", 0, None), ("b", None, 0)]
