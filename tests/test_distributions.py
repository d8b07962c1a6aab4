import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.operators import distributions
from demandloom.queries.common import MEMBER_ROWS_SQL
from demandloom.queries.dimensions import approx_distinct_skus
from demandloom.queries.quantities import approx_quantity_percentiles
from demandloom.reports import dimensions
from demandloom.reports.rollups import SalesRollups
from demandloom.sources.schemas import PRODUCTS
from tests.support import run_sql, sorted_rows


def make_values_df(spark, values):
    return spark.createDataFrame(
        [(None if x is None else float(x),) for x in values], "x double"
    )


def counts(spark, values):
    return distributions.value_counts(make_values_df(spark, values), "x")


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.sampled_from([0.0, 1.0]) | st.floats(-1e6, 1e6), min_size=2, max_size=200
    )
)
def test_describe_matches_numpy(spread_spark, values):
    actual = distributions.describe(counts(spread_spark, [*values, None])).first()
    expected = [
        *np.percentile(values, [0, 25, 50, 75, 100]),
        np.mean(values),
        np.std(values, ddof=1),
    ]
    assert [
        actual[name] for name in ("min", "q1", "median", "q3", "max", "mean", "std")
    ] == pytest.approx(expected)
    assert (actual.value_count, actual.distinct_values) == (
        len(values),
        len(set(values)),
    )


def test_whiskers_end_at_observed_values(spark):
    assert tuple(distributions.box_stats(counts(spark, [1, 2, 3, 4, 100])).first()) == (
        5,
        2,
        3,
        4,
        1,
        4,
        1,
    )


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(3).lognormal(size=500)
    bins = distributions.histogram(counts(spark, values), 20).orderBy("bin").toPandas()
    frequencies, edges = np.histogram(values, 20)
    assert bins["frequency"].tolist() == frequencies.tolist()
    np.testing.assert_allclose([*bins["bin_low"], bins["bin_high"].iloc[-1]], edges)


def test_histogram_of_constant_values_has_unit_range(spark):
    assert sorted_rows(distributions.histogram(counts(spark, [3, 3]), 2)) == [
        (0, 2.5, 3.0, 0),
        (1, 3.0, 3.5, 2),
    ]


def test_density_requires_two_distinct_values(spark):
    assert distributions.density_curve(counts(spark, [3, 3, 3])).isEmpty()


def test_trim_computes_quantile_bounds_before_dropping_zeros(spark):
    df = make_values_df(spark, [0, 0, 0, 0, 0, 0, 1, 2, 3, None])
    assert sorted_rows(
        distributions.trim_by_quantile(df, "x", (25, 75), positive_only=True)
    ) == [(1.0,)]


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    exact_counts_sql = f"""
        SELECT dimension, member, count(*), count(DISTINCT product_code) FROM {MEMBER_ROWS_SQL} GROUP BY 1, 2
        UNION ALL SELECT 'all', 'all', count(*), count(DISTINCT product_code) FROM sales_history"""
    expected = {
        tuple(row.values()) for row in run_sql(exact_counts_sql, odd_dir).to_pylist()
    }
    assert set(sorted_rows(approx_distinct_skus(spark, odd_dir))) == expected


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    sales = spark.range(300_000).selectExpr(
        "string(id % 2) market",
        "string(id % 100001) product_code",
        "date'2024-01-01' date",
        "1D quantity",
    )
    actual = dimensions.approx_distinct_skus(
        SalesRollups(sales, spark.createDataFrame([], PRODUCTS.schema))
    )
    assert [row.approx_skus for row in actual.collect()] == pytest.approx(
        [100_001] * 3, rel=0.03
    )
