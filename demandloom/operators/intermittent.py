"""Croston's method and ADIDA for intermittent demand, computed row-wise on each series' history array."""

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from demandloom.functions.binding import let

SMOOTHING = 0.1


def intermittent_forecasts(
    series: DataFrame, smoothing: float = SMOOTHING, backtest_months: int = 3
) -> DataFrame:
    """Return one row per series and `method`, replacing `history` with a flat monthly demand `forecast`.

    `backtest_mae` is the mean absolute error of expanding-window, one-step forecasts over the last `backtest_months`.
    A history without demand is forecast as 0.
    """
    methods = {
        "croston": partial(_croston, smoothing=smoothing),
        "adida": partial(_adida, smoothing=smoothing),
    }
    forecasts = (
        _forecast_with_backtest(name, method, backtest_months)
        for name, method in methods.items()
    )
    return series.select(*series.drop("history").columns, inline(array(*forecasts)))


def _forecast_with_backtest(
    name: str, method: Callable[[Column], Column], backtest_months: int
) -> Column:
    history = col("history")

    def forecast(months: Column) -> Column:
        return when(array_max(months) > 0, method(months)).otherwise(0.0)

    def add_abs_error(acc: Column, offset: Column) -> Column:
        train_history = F.slice(history, 1, greatest(size(history) - offset, lit(0)))
        return acc + F.abs(
            let(train_history, forecast) - try_element_at(history, -offset)
        )

    mae = (
        aggregate(sequence(lit(1), lit(backtest_months)), lit(0.0), add_abs_error)
        / backtest_months
    )
    return struct(
        lit(name).alias("method"),
        forecast(history).alias("forecast"),
        mae.alias("backtest_mae"),
    )


def _croston(months: Column, smoothing: float) -> Column:
    """Divide the smoothed demand size by the smoothed demand interval. The first interval begins before the history."""

    def intervals(positions: Column) -> Column:
        return transform(
            positions,
            lambda position, i: position - coalesce(get(positions, i - 1), lit(0)),
        )

    sizes = F.filter(months, lambda quantity: quantity > 0)
    return _exponential_smoothing(sizes, smoothing) / _exponential_smoothing(
        let(_nonzero_demand_positions(months), intervals), smoothing
    )


def _adida(months: Column, smoothing: float) -> Column:
    """Sum demand in end-aligned buckets sized by the mean interval, smooth the totals and disaggregate to months."""

    def forecast_monthly(width: Column) -> Column:
        starts = sequence(size(months) % width + 1, size(months), width)
        totals = transform(
            starts,
            lambda start: aggregate(F.slice(months, start, width), lit(0.0), add),
        )
        return _exponential_smoothing(totals, smoothing) / width

    mean_interval = let(
        _nonzero_demand_positions(months),
        lambda positions: array_max(positions) / size(positions),
    )
    return let(ceil(mean_interval).cast("int"), forecast_monthly)


def _nonzero_demand_positions(months: Column) -> Column:
    """Return the 1-based positions of the months with positive demand."""
    return array_compact(
        transform(months, lambda quantity, i: when(quantity > 0, i + 1))
    )


def _exponential_smoothing(values: Column, smoothing: float) -> Column:
    initial = lit(None).cast("double")
    return aggregate(
        values,
        initial,
        lambda level, value: coalesce(level + smoothing * (value - level), value),
    )
