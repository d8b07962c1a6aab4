"""Tail probability functions not available in Spark SQL."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    floor,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

_TERMS = 200


def _erfc(x: Column) -> Column:
    """Compute erfc(x) for x >= 0, using a power series below 1 and Laplace's continued fraction otherwise."""
    descending_indices = sequence(lit(_TERMS), lit(1))
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, k: 1 + acc * 2 * x * x / (2 * k + 1)
    )
    fraction = aggregate(descending_indices, x, lambda acc, k: x + k / 2 / acc)
    gaussian = exp(-x * x) / math.sqrt(math.pi)
    return when(x < 1, 1 - 2 * x * gaussian * series).otherwise(gaussian / fraction)


def chi_squared_tail(statistic: Column, degrees: Column) -> Column:
    """Compute the chi-squared survival function P(X >= statistic) for integer degrees of freedom.

    Starts from the closed form for one or two degrees of freedom and adds two at a time with the recurrence
    Q(a + 1, x) = Q(a, x) + x^a e^-x / Gamma(a + 1). The added term is kept in log space to avoid underflow.
    """
    x = statistic / 2
    is_odd = degrees % 2 == 1
    initial_state = struct(
        when(is_odd, 0.5).otherwise(1.0).alias("a"),
        when(is_odd, _erfc(sqrt(x))).otherwise(exp(-x)).alias("tail"),
        (when(is_odd, log(x) / 2 - math.lgamma(1.5)).otherwise(log(x)) - x).alias(
            "log_term"
        ),
    )

    def apply_recurrence(state: Column, step: Column) -> Column:
        return struct(
            (state.a + step).alias("a"),
            (state.tail + exp(state.log_term)).alias("tail"),
            (state.log_term + log(x / (state.a + step))).alias("log_term"),
        )

    steps = array_repeat(lit(1.0), floor((degrees - 1) / 2).cast("int"))
    tail = least(aggregate(steps, initial_state, apply_recurrence).tail, lit(1.0))
    return when(statistic <= 0, 1.0).when(statistic > 0, tail)
