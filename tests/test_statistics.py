import numpy as np
import pandas as pd
import pytest

from demandloom.operators import timeseries
from demandloom.operators.distributions import value_counts
from demandloom.queries.common import MEMBER_ROWS_SQL, RANKED_MEMBERS_SQL
from demandloom.queries.demand import kruskal_wallis
from tests.datasets import month
from tests.support import run_sql, sorted_rows


def series(spark, history, first_month=month(0)):
    row = first_month, [float(x) for x in history]
    return spark.createDataFrame([row], "first_month date, history array<double>")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_kruskal_wallis_on_top_members_matches_row_level_ranking(
    request, spread_spark, folder
):
    data_dir = request.getfixturevalue(folder)
    top_members_sql = f"FROM {MEMBER_ROWS_SQL} JOIN {RANKED_MEMBERS_SQL} USING (dimension, member) WHERE rank <= 10"
    top_members_pdf = (
        run_sql(top_members_sql, data_dir).to_pandas().dropna(subset="quantity")
    )
    results = kruskal_wallis(spread_spark, data_dir).collect()
    assert {result.dimension for result in results} == {"market", "category"}
    for result in results:
        pdf = top_members_pdf[top_members_pdf["dimension"] == result.dimension]
        n = len(pdf)
        ties = pdf["quantity"].value_counts()
        groups = pdf["quantity"].rank().groupby(pdf["member"])
        uncorrected_h = 12 / (n * (n + 1)) * (
            groups.sum() ** 2 / groups.size()
        ).sum() - 3 * (n + 1)
        assert result.h_statistic == pytest.approx(
            uncorrected_h / (1 - (ties**3 - ties).sum() / (n**3 - n)), rel=1e-9
        )
        assert (result.group_count, result.value_count) == (groups.ngroups, n)


def test_kruskal_wallis_returns_null_statistics_for_empty_table(spark, empty_dir):
    assert [row[1:] for row in sorted_rows(kruskal_wallis(spark, empty_dir))] == [
        (0, 0, None, None, None)
    ] * 2


def test_decomposition_recovers_seasonality_regardless_of_start_month(spark):
    history = [10 * month(offset).month for offset in range(4, 40)]
    components = (
        timeseries.seasonal_decompose(series(spark, history, month(4)))
        .orderBy("date")
        .collect()
    )
    assert [row.trend for row in components] == [None] * 6 + [65] * 24 + [None] * 6
    assert [row.seasonal for row in components] == pytest.approx(
        [row.date.month / 6.5 for row in components]
    )
    assert [row.residual for row in components[6:30]] == pytest.approx([1] * 24)


def test_decomposition_with_odd_period(spark):
    components = (
        timeseries.seasonal_decompose(series(spark, [1, 2, 3] * 3), period=3)
        .orderBy("date")
        .collect()
    )
    assert [row.trend for row in components] == [None, *[2] * 7, None]
    assert [row.seasonal for row in components] == [0.5, 1, 1.5] * 3


@pytest.mark.parametrize(
    "history", [[5] * 23, [5] * 30 + [0]], ids=["short", "with a zero"]
)
def test_non_decomposable_series_keeps_rows_with_null_components(spark, history):
    components = timeseries.seasonal_decompose(series(spark, history)).collect()
    assert [row[2:] for row in components] == [(None, None, None)] * len(history)


def test_autocorrelation_matches_known_values(spark):
    lags = (
        timeseries.autocorrelation(series(spark, range(1, 9))).orderBy("lag").collect()
    )
    assert [row.lag for row in lags] == list(range(8))
    assert [row.acf for row in lags[:4]] == pytest.approx(
        [1, 0.625, 0.273810, -0.029762], abs=1e-6
    )
    assert [row.pacf for row in lags[:4]] == pytest.approx(
        [1, 0.625, -0.191697, -0.194022], abs=1e-6
    )


def test_partial_autocorrelation_solves_yule_walker_equations(spark):
    lags = (
        timeseries.autocorrelation(
            series(spark, np.random.default_rng(2).poisson(3, 34))
        )
        .orderBy("lag")
        .toPandas()
    )
    acf = lags["acf"].to_numpy()
    for order in range(1, 13):
        lag_matrix = np.abs(np.subtract.outer(range(order), range(order)))
        assert lags["pacf"][order] == pytest.approx(
            np.linalg.solve(acf[lag_matrix], acf[1 : order + 1])[-1]
        )


@pytest.mark.parametrize("history", [[7], [0.1] * 34])
def test_autocorrelation_is_null_for_constant_series(spark, history):
    assert {
        row[1:] for row in timeseries.autocorrelation(series(spark, history)).collect()
    } == {(None,) * 4}
