"""Exact quantiles, box plot statistics, histograms and densities.

These operate on value counts: tables of `value` and `frequency`, per group. Counting first collapses repeated
values before the shuffle and, unlike Spark's `percentile`, avoids holding a group's values in memory.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from demandloom.functions.numeric import total
from demandloom.operators.combining import attach
from demandloom.operators.ordering import running_totals
from demandloom.workspace import materialize

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
TRIM_LIMITS = (1, 99)
WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the occurrences of each non-null value, optionally weighted by the `weight` column."""
    value = col(value) if isinstance(value, str) else value
    frequency = F.sum(weight) if weight else count("*")
    return (
        df.groupBy(*by, value.alias("value"))
        .agg(frequency.alias("frequency"))
        .dropna(subset="value")
    )


def quantiles(
    counts: DataFrame, percentiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count` and one linearly interpolated column for each named percentile, per group."""
    return _interpolate_quantiles(_cumulative_counts(counts, by), percentiles, by)


def nearest_rank_quantiles(
    counts: DataFrame, percentiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Like `quantiles`, but return the smallest value whose cumulative percentage reaches each percentile."""

    def quantile(percentile: float) -> Column:
        return expr(
            f"min(value) FILTER (WHERE running_frequency * 100D >= {percentile}D * overall_frequency)"
        )

    groups = _cumulative_counts(counts, by).groupBy(*by)
    return groups.agg(
        total("frequency").alias("value_count"),
        *(quantile(p).alias(n) for n, p in percentiles.items()),
    )


def describe(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `value_count`, `min`, the quartiles, `max`, `distinct_values`, `mean` and sample `std` per group."""
    cumulative = _cumulative_counts(counts, by)
    five_number_summary = _interpolate_quantiles(
        cumulative, {"min": 0, **QUARTILES, "max": 100}, by
    )
    return attach(
        five_number_summary,
        _moments(cumulative, by).select(*by, "distinct_values", "mean", "std"),
        by,
    )


def box_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the quartiles, whiskers at the furthest values within 1.5 IQR of the box, and the outlier count."""
    cumulative = _cumulative_counts(counts, by)
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    with_quartiles = attach(
        cumulative, _interpolate_quantiles(cumulative, QUARTILES, by), by
    )
    return with_quartiles.groupBy(*by, "value_count", *QUARTILES).agg(
        F.min(when(is_inlier, col("value"))).alias("whisker_low"),
        F.max(when(is_inlier, col("value"))).alias("whisker_high"),
        total(when(~is_inlier, col("frequency"))).alias("outliers"),
    )


def trim_counts(
    counts: DataFrame, limits: tuple[float, float] = TRIM_LIMITS
) -> DataFrame:
    """Keep the value counts between two percentiles, inclusive."""
    cumulative = _cumulative_counts(counts, ())
    return _filter_between_percentiles(
        cumulative.select("value", "frequency"), "value", cumulative, limits
    )


def trim_by_quantile(
    df: DataFrame,
    column: str,
    limits: tuple[float, float] = TRIM_LIMITS,
    positive_only: bool = False,
) -> DataFrame:
    """Keep the rows between two percentiles, inclusive. `positive_only` applies after the bounds are computed."""
    trimmed = _filter_between_percentiles(
        df, column, _cumulative_counts(value_counts(df, column), ()), limits
    )
    return trimmed.filter(col(column) > 0) if positive_only else trimmed


def histogram(
    counts: DataFrame, bins: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `bin`, its edges and `frequency` for equal-width bins over each group's range, including empty bins.

    `bins` may be an expression of the group columns. A single distinct value gets a range of width 1.
    """
    counts = materialize(counts)
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = counts.groupBy(*by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    ranges = ranges.dropna(subset="low").withColumn("bins", lit(bins))
    low = col("low")
    width = col("high") - col("low")
    last_bin = col("bins") - 1

    bin_index = least(
        floor(try_divide(col("bins") * (col("value") - low), width)).cast("int"),
        last_bin,
    )
    filled = attach(counts, ranges, by).select(
        *ranges.columns, bin_index.alias("bin"), "frequency"
    )
    empty = ranges.select(
        "*", explode(sequence(lit(0), last_bin)).alias("bin"), lit(0).alias("frequency")
    )
    binned = (
        filled.unionByName(empty)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return binned.select(
        *by,
        "bin",
        (low + width * col("bin") / col("bins")).alias("bin_low"),
        (low + width * (col("bin") + 1) / col("bins")).alias("bin_high"),
        "frequency",
    )


def density_curve(counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Estimate Gaussian kernel density with Scott's bandwidth at evenly spaced points over the value range."""
    counts = materialize(counts)
    stats = _moments(counts, ()).withColumn("bandwidth", col("std") * F.pow("n", -0.2))
    x = col("min") + (col("max") - col("min")) * col("point") / (num_points - 1)
    kernel = exp(
        -F.pow((col("x") - col("value")) / col("bandwidth"), 2) / 2
    ) / math.sqrt(2 * math.pi)
    return (
        attach(counts, stats)
        .filter(col("distinct_values") > 1)
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", x)
        .groupBy("point", "x")
        .agg(
            F.sum(kernel * col("frequency") / (col("n") * col("bandwidth"))).alias(
                "density"
            )
        )
    )


def _cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return running_totals(counts, ["value"], {"frequency": col("frequency")}, by)


def _interpolate_quantiles(
    cumulative: DataFrame, percentiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    def quantile(percentile: float) -> Column:
        position = f"{percentile}D * (overall_frequency - 1) / 100"
        lower, upper = (
            f"min(if(running_frequency > {func}({position}), value, null))"
            for func in ("floor", "ceil")
        )
        return expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return cumulative.groupBy(*by).agg(
        total("frequency").alias("value_count"),
        *(quantile(p).alias(name) for name, p in percentiles.items()),
    )


def _moments(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute summary statistics per group, using a two-pass variance that stays accurate for large, close values."""
    value = col("value")
    frequency = col("frequency")
    means = counts.groupBy(*by).agg(
        (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean")
    )
    sum_of_squares = F.sum(F.pow(value - col("mean"), 2) * frequency)
    return (
        attach(counts, means, by)
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("n"),
            count("*").alias("distinct_values"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
        )
    )


def _filter_between_percentiles(
    df: DataFrame, column: str, cumulative: DataFrame, limits: tuple[float, float]
) -> DataFrame:
    bounds = _interpolate_quantiles(
        cumulative, {"_lowest": limits[0], "_highest": limits[1]}, ()
    ).drop("value_count")
    return (
        attach(df, bounds)
        .filter(col(column).between(col("_lowest"), col("_highest")))
        .select(*df.columns)
    )
