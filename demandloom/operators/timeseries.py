"""Time-series analysis for any number of monthly series at once.

Each series is one row with a `history` array of consecutive months, so processing is parallel across series and
needs no shuffle. The array length is bounded by the date range, not by the sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lag,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from demandloom.functions.numeric import growth_percent

MONTHS_PER_YEAR = 12
NORMAL_95 = 1.96


def moving_average(value_col: str, window: WindowSpec, periods: int) -> Column:
    """Return the trailing mean including the current period, or null if any period has no value."""
    frame = window.rowsBetween(1 - periods, 0)
    return when(count(value_col).over(frame) == periods, avg(value_col).over(frame))


def with_growth(
    totals: DataFrame,
    value_col: str,
    period: str,
    by: Sequence[str] = (),
    window_size: int = 3,
) -> DataFrame:
    """Add `growth_pct` relative to the previous available period, and its moving average `growth_avg_<window_size>`."""
    window = Window.partitionBy(*by).orderBy(period)
    growth_df = totals.withColumn(
        "growth_pct", growth_percent(value_col, lag(value_col).over(window))
    )
    return growth_df.withColumn(
        f"growth_avg_{window_size}", moving_average("growth_pct", window, window_size)
    )


def resample_months(
    totals: DataFrame, value_col: str, month_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Collect monthly totals into one row per series, with `first_month` and a zero-filled `history` array."""
    series = totals.groupBy(*by).agg(
        F.min(month_col).alias("first_month"),
        F.max(month_col).alias("last_month"),
        map_from_entries(collect_list(struct(month_col, value_col))).alias("known"),
    )
    months = sequence("first_month", "last_month", expr("interval 1 month"))
    history = transform(
        months, lambda month: coalesce(try_element_at("known", month), lit(0.0))
    )
    return series.dropna(subset="first_month").select(
        *by, "first_month", history.alias("history")
    )


def seasonal_decompose(
    series: DataFrame, by: Sequence[str] = (), period: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Classical multiplicative decomposition: one row per month, with quantity = trend * seasonal * residual.

    The trend is a centred moving average over one period, so it is null for half a period at both ends. A
    series shorter than two periods, or with a non-positive value, has null components.
    """
    half = period // 2
    window_starts = (1 - half, 2 - half) if period % 2 == 0 else (1 - half, 1 - half)
    window_sums = " + ".join(
        _array_sum_sql(f"slice(history, i + {start}, {period})")
        for start in window_starts
    )
    trend_sql = f"""if(size(history) >= {2 * period} and array_min(history) > 0,
        transform(history, (x, i) ->
            if(i between {half} and size(history) - {half + 1}, ({window_sums}) / {2 * period}, null)),
        null)"""
    ratios_sql = f"""transform(sequence(0, {period - 1}), season ->
        array_compact(transform(sequence(season, size(history) - 1, {period}), i -> history[i] / trends[i])))"""
    seasonal_sql = f"if(trends is null, null, transform({ratios_sql}, ratios -> {_array_sum_sql('ratios')} / size(ratios)))"
    return (
        series.withColumn("trends", expr(trend_sql))
        .withColumn("swings", expr(seasonal_sql))
        .withColumn("mean_swing", expr(f"{_array_sum_sql('swings')} / {period}"))
        .select("*", posexplode("history").alias("position", "quantity"))
        .select(
            *by,
            add_months("first_month", col("position")).alias("date"),
            "quantity",
            get("trends", "position").alias("trend"),
            (get("swings", col("position") % period) / col("mean_swing")).alias(
                "seasonal"
            ),
        )
        .withColumn("residual", col("quantity") / (col("trend") * col("seasonal")))
    )


def autocorrelation(
    series: DataFrame, by: Sequence[str] = (), max_lag: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute `acf`, `pacf` and their 95% confidence bands per series and `lag`; null for a constant series.

    The `acf` band uses Bartlett's formula, and `pacf` uses the Durbin-Levinson recursion.
    """
    autocov_sql = """transform(sequence(0, last_lag), k ->
        aggregate(sequence(k, n - 1), 0D, (sum, t) -> sum + centred[t] * centred[t - k]))"""
    # Step k extends `weights`, the coefficients of the best linear predictor, from order k - 1 to order k.
    predicted_acf_sql = "aggregate(transform(state.weights, (w, j) -> w * acfs[k - 1 - j]), 0D, (sum, x) -> sum + x)"
    pacf_sql = f"""aggregate(
        slice(sequence(0, last_lag), 2, last_lag),
        named_struct('weights', cast(array() as array<double>), 'error', 1D, 'partials', array(1D)),
        (state, k) -> transform(array(try_divide(acfs[k] - {predicted_acf_sql}, state.error)), partial -> named_struct(
            'weights', zip_with(state.weights, reverse(state.weights), (w, v) -> w - partial * v) || array(partial),
            'error', state.error * (1 - partial * partial),
            'partials', state.partials || array(partial)))[0],
        state -> state.partials)"""
    prior_sum_squares_sql = (
        "aggregate(slice(acfs, 2, greatest(lag - 1, 0)), 0D, (sum, r) -> sum + r * r)"
    )

    def confidence_band(variance: str) -> Column:
        return expr(
            f"if(acfs is null, null, if(lag = 0, 0D, {NORMAL_95}D * sqrt({variance} / n)))"
        )

    return (
        series.withColumns(
            {
                "n": size("history"),
                "mean": expr(f"{_array_sum_sql('history')} / size(history)"),
            }
        )
        .withColumn("last_lag", least(col("n") - 1, lit(max_lag)))
        .withColumn(
            "centred", expr("zip_with(history, array_repeat(mean, n), (x, m) -> x - m)")
        )
        .withColumn(
            "covariances",
            expr(f"if(array_min(history) < array_max(history), {autocov_sql}, null)"),
        )
        .withColumn(
            "acfs", expr("transform(covariances, c -> try_divide(c, covariances[0]))")
        )
        .withColumn("pacfs", expr(f"if(acfs is null, null, {pacf_sql})"))
        .select(
            *by,
            "n",
            "acfs",
            "pacfs",
            explode(sequence(lit(0), "last_lag")).alias("lag"),
        )
        .select(
            *by,
            "lag",
            get("acfs", "lag").alias("acf"),
            confidence_band(f"(1 + 2 * {prior_sum_squares_sql})").alias("acf_band"),
            get("pacfs", "lag").alias("pacf"),
            confidence_band("1").alias("pacf_band"),
        )
    )


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (sum, term) -> sum + term)"
