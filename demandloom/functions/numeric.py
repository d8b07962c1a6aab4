"""Arithmetic helpers that return null for undefined results instead of raising or returning infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)


def total(amount: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def sample_std(value: str) -> Column:
    """Compute the sample standard deviation; exactly 0 for equal values despite rounding in partial aggregates."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(numerator, denominator) * 100


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    return (try_divide(current, previous) - 1) * 100


def two_places(value: Column) -> Column:
    """Round the binary value half to even at two decimals, matching NumPy. `bround` uses the decimal representation."""
    return rint(value * 100) / 100


def clip_negative(quantity: Column) -> Column:
    """Clip negative quantities to 0. Unlike `greatest`, this preserves nulls."""
    return when(quantity < 0, 0.0).otherwise(quantity)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)
