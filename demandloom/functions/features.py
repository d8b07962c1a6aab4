"""Forecasting features for one month of a series, as SQL expressions keyed by column name.

`lookback_columns` extracts the months before `position` from a `history` array, and the features are derived from
those columns and `date`. The same definitions therefore apply to a training month within the history and to the
forecast month immediately after it.
"""

from collections.abc import Collection

from demandloom.settings import SALE_PROBABILITY_MONTHS, ZERO_COUNT_MONTHS

# Momentum features: ratios of recent to longer-term demand, with a small offset to avoid division by zero.
MOMENTUM_RATIOS = {
    "lag_ratio_1_3": ("lag_1", "lag_3"),
    "roll_ratio_3_12": ("roll_mean_3", "roll_mean_12"),
}
RATIO_OFFSET = 1e-9


def lookback_columns(lookback: int) -> dict[str, str]:
    """Build helper columns for the previous months' quantities, using 0 before the start of the history.

    Reading each element once keeps the generated code small enough for the JVM to compile.
    """
    return {
        _lookback_column_name(lag): f"coalesce(get(history, position - {lag}), 0D)"
        for lag in range(1, lookback + 1)
    }


def lag_features(lags: Collection[int]) -> dict[str, str]:
    """Return the quantity at each monthly lag, using 0 before the start of the history."""
    return {f"lag_{lag}": _lookback_column_name(lag) for lag in lags}


def rolling_means(windows: Collection[int]) -> dict[str, str]:
    """Compute rolling means over the previous months, allowing partial windows; 0 in the first month."""
    return {
        f"roll_mean_{n}": _safe_divide(_window_sum(n), f"least(position, {n})")
        for n in windows
    }


def zero_count(months: int = ZERO_COUNT_MONTHS) -> dict[str, str]:
    """Count the previous months with zero demand; 0 until a full window is available."""
    return {
        f"rolling_zero_count_{months}": f"if(position < {months}, 0, {_window_sum(months, 'int({} = 0)')})"
    }


def sale_probability(months: int = SALE_PROBABILITY_MONTHS) -> dict[str, str]:
    """Compute the fraction of previous months with nonzero demand; 0 until a full window is available."""
    nonzero_count = _window_sum(months, "int({} != 0)")
    return {
        f"sale_probability_{months}": f"if(position < {months}, 0D, {_safe_divide(nonzero_count, months)})"
    }


def seasonal_features() -> dict[str, str]:
    """Return date parts and a cyclical month encoding that makes December adjacent to January."""
    return {
        "month": "month(date)",
        "year": "year(date)",
        "quarter": "quarter(date)",
        "month_sin": "sin(2 * pi() * month(date) / 12)",
        "month_cos": "cos(2 * pi() * month(date) / 12)",
    }


def momentum_ratios(available_columns: Collection[str]) -> dict[str, str]:
    """Return the momentum ratios whose inputs are both in `available_columns`."""
    return {
        name: _safe_divide(short_term, f"{long_term} + {RATIO_OFFSET}")
        for name, (short_term, long_term) in MOMENTUM_RATIOS.items()
        if short_term in available_columns and long_term in available_columns
    }


def months_since_launch() -> dict[str, str]:
    """Calendar months since `start_production_date`: negative before it, and 0 if it is unknown."""
    months = "12 * (year(date) - year(start_production_date)) + month(date) - month(start_production_date)"
    return {"start_prod_months": f"coalesce({months}, 0)"}


def _lookback_column_name(lag: int) -> str:
    return f"_earlier_{lag}"


def _safe_divide(dividend: str, divisor: str | int) -> str:
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def _window_sum(months: int, term: str = "{}") -> str:
    """Sum `term` over the previous months. Unlike `aggregate`, an unrolled sum supports codegen."""
    return (
        "("
        + " + ".join(
            term.format(_lookback_column_name(lag)) for lag in range(1, months + 1)
        )
        + ")"
    )
