"""Tests for cold starts, intermittent demand, reconciliation and forecast value added, using hand-computed cases."""

import math
from datetime import date

import numpy as np
import pytest

from demandloom.operators.cold_start import cold_start_forecast
from demandloom.operators.combining import semi_join
from demandloom.operators.intermittent import intermittent_forecasts
from demandloom.operators.reconciliation import reconcile
from demandloom.operators.series import demand_series
from demandloom.queries.demand import SKU_DEMAND_CLASSES_SQL
from demandloom.queries.panels import PRODUCT_MONTH_GRID_SQL
from demandloom.queries.planning import intermittent_demand_forecast
from demandloom.settings import Calendar
from demandloom.sources.schemas import PRODUCTS, SALES
from tests.datasets import month, product
from tests.support import run_sql, sorted_rows

CALENDAR = Calendar(month(0), month(2), horizon=2)


def test_croston_and_adida_on_two_sales(spark):
    series = spark.createDataFrame(
        [([0.0, 4.0, 0.0, 0.0, 14.0, 0.0, 0.0],)], "history array<double>"
    )
    adida, croston = sorted_rows(intermittent_forecasts(series, backtest_months=1))
    assert adida[1:] == pytest.approx((5 / 3, 5 / 3))
    assert croston[1:] == pytest.approx((5 / 2.1, 5 / 2.1))


def reference_forecast(method, history):
    def exp_smooth(values):
        level = values[0]
        for value in values[1:]:
            level += 0.1 * (value - level)
        return level

    nonzero_indices = np.flatnonzero(history)
    if not len(nonzero_indices):
        return 0
    intervals = np.diff(nonzero_indices, prepend=-1)
    if method == "croston":
        return exp_smooth(history[nonzero_indices]) / exp_smooth(
            intervals.astype(float)
        )
    bucket_size = math.ceil(intervals.mean())
    return (
        exp_smooth(
            history[len(history) % bucket_size :].reshape(-1, bucket_size).sum(axis=1)
        )
        / bucket_size
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_intermittent_forecasts_match_reference_implementation(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    histories_sql = f"""
        SELECT market, product_code, list(quantity ORDER BY date) AS history
        FROM ({PRODUCT_MONTH_GRID_SQL}) JOIN ({SKU_DEMAND_CLASSES_SQL}) USING (product_code)
        WHERE demand_class IN ('Intermittent', 'Sporadic') GROUP BY 1, 2"""
    histories = {
        row[1:3]: row.history
        for row in run_sql(histories_sql, data_dir).to_pandas().itertuples()
    }
    actual = intermittent_demand_forecast(spark, data_dir).collect()
    assert len(actual) == len({row[:3] for row in actual}) == 2 * len(histories)
    for row in actual:
        history = histories[row[:2]]
        abs_errors = [
            abs(reference_forecast(row.method, history[:cutoff]) - history[cutoff])
            for cutoff in (31, 32, 33)
        ]
        assert row[3:] == pytest.approx(
            (reference_forecast(row.method, history), np.mean(abs_errors)), abs=1e-9
        )


def test_intermittent_forecast_uses_shuffled_hash_join_without_sort(
    spread_spark, sample_dir, capsys
):
    intermittent_demand_forecast(spread_spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_semi_join_preserves_duplicates_and_never_matches_null_keys(request, session):
    spark = request.getfixturevalue(session)
    expected = [(None, "A"), ("M", ""), ("M", "A"), ("M", "A")]
    df = spark.createDataFrame(
        [*expected, ("M", None), ("M", "B")], "market string, product_code string"
    )
    keys_df = spark.createDataFrame(
        [("A",), ("A",), ("",), (None,), ("C",)], "product_code string"
    )
    assert sorted_rows(semi_join(df, keys_df)) == expected
    assert (
        sorted_rows(semi_join(df, keys_df.limit(0)))
        == sorted_rows(semi_join(df.limit(0), keys_df))
        == []
    )


def test_demand_series_partition_count_scales_with_input_splits(spark):
    rows = [
        (market, code, day, 2.0)
        for market in ("M", None)
        for code in ("A", None)
        for day in (month(1), None)
    ]
    sales = spark.createDataFrame(rows * 2, SALES.schema).repartition(20)
    series = demand_series(sales, CALENDAR, by_size=True)
    assert series.rdd.getNumPartitions() >= 20
    assert sorted_rows(series) == sorted_rows(demand_series(sales, CALENDAR))


def test_bottom_up_and_top_down_forecasts_sum_to_parent_totals(spark):
    master = [product("A", category="X"), product("B", category="X")]
    bases = {"A": [1.0, 0.0], "B": [3.0, 0.0], "UNLISTED": [5.0, 5.0]}
    series = [
        *(("product", "M", code, base) for code, base in bases.items()),
        ("category", "M", "X", [8.0, 6.0]),
    ]
    forecasts = spark.createDataFrame(
        series, "level string, market string, item string, forecast array<double>"
    )
    actual = reconcile(
        forecasts, spark.createDataFrame(master, PRODUCTS.schema), CALENDAR
    )
    assert [
        (row[0], *row[2:]) for row in sorted_rows(actual.drop("level", "market"))
    ] == [
        ("A", 1, 1, 2),
        ("A", 0, 0, 3),
        ("B", 3, 3, 6),
        ("B", 0, 0, 3),
        ("M", None, 9, 13),
        ("M", None, 5, 11),
        ("UNLISTED", 5, 5, 5),
        ("UNLISTED", 5, 5, 5),
        ("X", 8, 4, 8),
        ("X", 6, 0, 6),
    ]
