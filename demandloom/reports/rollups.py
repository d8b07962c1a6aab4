"""Base aggregates of the sales table, from which most reports are derived."""

from collections.abc import Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    lag,
    lit,
    shiftright,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from demandloom.functions.dates import month_start
from demandloom.functions.numeric import sample_std, total, clip_negative
from demandloom.operators.combining import union_by_name
from demandloom.operators.partitioning import (
    repartition_by_keys,
    estimate_partition_count,
)
from demandloom.operators.preparation import deduplicate_products
from demandloom.session import run_concurrently
from demandloom.workspace import materialize

# Additive measures common to the rollups, which can be reaggregated to any coarser grain.
MEASURES = ("row_count", "records", "zero_rows", "total_qty", "demand_qty")
ROLLUPS = (
    "products",
    "calendars",
    "market_months",
    "market_quantities",
    "market_products",
    "product_months",
    "skus",
)

# Rollups that can be derived from a materialized `calendars` without rescanning sales.
_CALENDAR_DERIVED_ROLLUPS = ("market_products", "skus")


def reaggregate(rollup: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum a rollup's measures to a coarser grain."""
    return rollup.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))


def mean_quantity() -> Column:
    """Return the mean quantity per sales record for a rollup row, or null if it has no records."""
    return try_divide("total_qty", "records")


def ranking_order(
    tiebreaker: str = "member", measure: str = "total_qty"
) -> list[Column]:
    """Return the sort order for rankings: `measure` descending with nulls last, then `tiebreaker` ascending."""
    return [desc_nulls_last(measure), asc(tiebreaker)]


class SalesRollups:
    """Sales and the product master, with their standard aggregates.

    Sales are always aggregated before joining to the master, which avoids join skew from best sellers. The
    rollups are lazy: a single report only computes the columns it uses. Call `share` before running many reports.

    The measures are `row_count`, `records` (rows with a non-null quantity), `zero_rows`, `total_qty` (net of
    returns) and `demand_qty` (returns clipped to 0).
    """

    def __init__(self, sales: DataFrame, master: DataFrame) -> None:
        self.sales = sales
        self.master = master
        self._shared: set[str] = set()
        self._needed_whole: set[str] = set()

    def share(self, names: Sequence[str] = ROLLUPS) -> Self:
        """Materialize the named rollups once, so that later reports read them instead of the sales table."""
        tasks = {
            name: partial(self._store, name)
            for name in names
            if name not in self._shared
        }
        dependent_tasks = {
            name: tasks.pop(name)
            for name in _CALENDAR_DERIVED_ROLLUPS
            if name in tasks and "calendars" in tasks
        }
        for batch in (tasks, dependent_tasks):
            for name, materialized in run_concurrently(
                self.sales.sparkSession, batch
            ).items():
                setattr(self, name, materialized)
                self._shared.add(name)
        return self

    def _store(self, name: str) -> DataFrame:
        """Rebuild a rollup's plan with all its columns required, then materialize it."""
        self._needed_whole.add(name)
        vars(self).pop(name, None)
        return materialize(getattr(self, name))

    @cached_property
    def products(self) -> DataFrame:
        return deduplicate_products(self.master)

    @property
    def span(self) -> DataFrame:
        """The `first_date` and `last_date` of sales, read from the smallest materialized rollup if there is one."""
        for name in ("market_months", "skus", "market_products", "product_months"):
            if name in self._shared:
                return getattr(self, name).selectExpr(
                    "min(first_sale) AS first_date", "max(last_sale) AS last_date"
                )
        return self.sales.agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date")
        )

    @cached_property
    def calendars(self) -> DataFrame:
        """The measures per market, product, `day` of month and 64-month bucket (`era`), with a `months` bitmask.

        Most sales are dated the first of the month, so this encodes every distinct date in about one row per series.
        """
        # Repartition first: any file may contain nearly all series, so map-side aggregation would hold them all per task.
        repartitioned = repartition_by_keys(self.sales, ["market", "product_code"])
        with_date_parts = repartitioned.selectExpr(
            "*", "day(date) AS day", "year(date) * 12 + month(date) AS month"
        )
        return _aggregate_sales(
            with_date_parts,
            ["market", "product_code", "day", shiftright("month", 6).alias("era")],
            expr("bit_or(shiftleft(1L, month & 63))").alias("months"),
            *_dispersion_aggs(),
        )

    @property
    def _calendars_by_product(self) -> DataFrame:
        """`calendars` partitioned by product. Tasks sort or aggregate in memory, so the partition count grows with sales."""
        return self.calendars.repartition(
            estimate_partition_count(self.sales), "product_code"
        )

    @property
    def markets(self) -> DataFrame:
        std_qty = stddev_samp("quantity").alias("std_qty")
        if self._shared.isdisjoint({"market_products", "calendars"}):
            return _aggregate_sales(
                self.sales,
                ["market"],
                std_qty,
                count_distinct("product_code").alias("skus"),
            )
        sku_counts = (
            self.market_products.groupBy("market")
            .agg(count("product_code"))
            .toDF("member", "skus")
        )
        join_condition = col("market").eqNullSafe(col("member"))
        return (
            _aggregate_sales(self.sales, ["market"], std_qty)
            .join(sku_counts, join_condition)
            .drop("member")
        )

    @cached_property
    def market_months(self) -> DataFrame:
        return _aggregate_sales(
            self.sales, ["market", month_start("date").alias("month_start")]
        )

    @cached_property
    def market_quantities(self) -> DataFrame:
        return self.sales.groupBy("market", "quantity").agg(
            count("*").alias("row_count")
        )

    @cached_property
    def market_products(self) -> DataFrame:
        keys = ["market", "product_code"]
        return (
            _reaggregate_with_date_range(self._calendars_by_product, keys)
            if "calendars" in self._shared
            else _aggregate_sales(self.sales, keys)
        )

    @cached_property
    def product_months(self) -> DataFrame:
        return _aggregate_sales(
            self.sales, ["product_code", month_start("date").alias("month_start")]
        )

    @cached_property
    def skus(self) -> DataFrame:
        """The measures per product, with quantity dispersion and distinct counts of sale dates and markets.

        Computing the distinct counts directly from sales makes each scan task hold every product's dates and markets.
        That plan is intended for reports that use only the other columns, where Spark prunes the counts.
        """
        if "skus" in self._needed_whole or "calendars" in self._shared:
            return _aggregate_sku_stats(self._calendars_by_product)
        return _aggregate_sales(
            self.sales,
            ["product_code"],
            *_dispersion_aggs(),
            count_distinct("date").alias("sale_dates"),
            count_distinct("market").alias("markets"),
        )

    @property
    def latest_date(self) -> Column:
        """The latest sale date, used as the as-of date for the analysis."""
        return self.span.select("last_date").scalar()

    def with_attributes(self, rollup: DataFrame) -> DataFrame:
        return rollup.join(self.products, "product_code", "left")

    def by_member(self, dimensions: Sequence[str], monthly: bool = False) -> DataFrame:
        """Aggregate the measures by `dimension` and non-null `member`, and by `month_start` if `monthly` is set.

        A dimension is 'market' or a string attribute of the product.
        """
        period_keys = ["month_start"] if monthly else []
        sources = []
        if "market" in dimensions:
            sources.append((self.market_months, ["market"]))
        if attributes := [name for name in dimensions if name != "market"]:
            sources.append(
                (
                    self.with_attributes(self.product_months if monthly else self.skus),
                    attributes,
                )
            )
        members = union_by_name(
            rollup.unpivot([*period_keys, *MEASURES], names, "dimension", "member")
            for rollup, names in sources
        )
        return reaggregate(
            members.dropna(subset="member"), "dimension", "member", *period_keys
        )


def _aggregate_sales(
    sales: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    quantity = col("quantity")
    return sales.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count(quantity).alias("records"),
        count_if(quantity == 0).alias("zero_rows"),
        total(quantity).alias("total_qty"),
        total(clip_negative(quantity)).alias("demand_qty"),
        F.min("date").alias("first_sale"),
        F.max("date").alias("last_sale"),
        *extra_aggs,
    )


def _dispersion_aggs() -> list[Column]:
    min_max_aggs = F.min("quantity").alias("min_qty"), F.max("quantity").alias(
        "max_qty"
    )
    return [sample_std("quantity").alias("std_qty"), *min_max_aggs]


def _reaggregate_with_date_range(
    rollup: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate like `reaggregate`, also keeping the first and last sale dates."""
    date_aggs = F.min("first_sale").alias("first_sale"), F.max("last_sale").alias(
        "last_sale"
    )
    return rollup.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES), *date_aggs, *extra_aggs
    )


def _aggregate_sku_stats(calendars: DataFrame) -> DataFrame:
    """Aggregate `calendars` to per-product statistics.

    Sums of squares are centered on the product mean to preserve precision for large quantities with low variance.
    """
    product_window = Window.partitionBy("product_code").orderBy("market")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_diff = mean_quantity() - try_divide(
        F.sum("total_qty").over(unbounded_window),
        F.sum("records").over(unbounded_window),
    )
    within_sum_squares = (col("records") - 1) * coalesce("std_qty", lit(0.0)) ** 2
    partial_stats = calendars.withColumns(
        {
            "squares": within_sum_squares + col("records") * mean_diff**2,
            "opens_market": ~col("market").eqNullSafe(
                lag("market").over(product_window)
            ),
        }
    )
    min_max_aggs = F.min("min_qty").alias("min_qty"), F.max("max_qty").alias("max_qty")
    day_stats = _reaggregate_with_date_range(
        partial_stats,
        ["product_code", "day", "era"],
        F.sum("squares").alias("squares"),
        *min_max_aggs,
        bit_count(bit_or("months")).alias("sale_dates"),
        count_if("opens_market").alias("markets"),
    )
    degrees_of_freedom = F.sum("records") - 1
    std = when(
        F.min("min_qty") < F.max("max_qty"), sqrt(F.sum("squares") / degrees_of_freedom)
    ).when(degrees_of_freedom > 0, 0.0)
    count_aggs = (total(name).alias(name) for name in ("sale_dates", "markets"))
    return _reaggregate_with_date_range(
        day_stats, ["product_code"], std.alias("std_qty"), *min_max_aggs, *count_aggs
    )
