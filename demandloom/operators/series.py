"""Demand series: one row per market and item, with the calendar's monthly quantities in a `history` array.

Sales are shuffled as narrow rows and then aggregated into fixed-width sums, so a task holds only the series in its
partition, and a best seller uses no more memory than any other product. Attributes are joined once per series, and
grids, features and forecasts are derived from the array without another shuffle or sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
)

from demandloom.functions.dates import calendar_months_between
from demandloom.operators.combining import fits_broadcast, union_with_label
from demandloom.operators.ordering import with_rank
from demandloom.operators.partitioning import repartition_by_keys
from demandloom.operators.preparation import deduplicate_products
from demandloom.settings import Calendar
from demandloom.workspace import materialize

MISSING_LABEL = "NA"
SERIES_ATTRIBUTES = (
    "category",
    "brand",
    "factory",
    "start_production_date",
    "end_production_date",
)


@dataclass(frozen=True)
class Level:
    """A grain at which demand is forecast, defined by its item column and static per-series features."""

    name: str
    item: str
    static_features: tuple[str, ...] = ()
    categorical_features: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return ["market", self.item]


PRODUCT = Level(
    "product", "product_code", ("brand_le", "factory_le"), ("brand_le", "factory_le")
)
CATEGORY = Level("category", "category", ("cat_product_count", "cat_brand_diversity"))
LEVELS = (PRODUCT, CATEGORY)


def demand_series(
    sales: DataFrame,
    calendar: Calendar = Calendar(),
    level: Level = PRODUCT,
    by_size: bool = False,
) -> DataFrame:
    """Aggregate sales into one `history` array per series. `sales` must contain the level's key columns.

    Each return or null quantity counts as 0. Sales outside the calendar create a series but add no quantity.
    `by_size` scales the partition count with the input size, and is meant for sales read directly from files.
    """
    demand = sales.select(
        *level.keys,
        calendar_months_between(lit(calendar.start), "date").alias("position"),
        greatest("quantity", lit(0.0)).alias("demand"),
    )
    # Any file may contain nearly all series, so map-side aggregation would hold them all in each task.
    partitioned = (
        repartition_by_keys(demand, level.keys)
        if by_size
        else demand.repartition(*level.keys)
    )
    return partitioned.groupBy(*level.keys).agg(
        sum_by_month("if(position = {}, demand, 0D)", calendar)
    )


def product_series(demand: DataFrame, master: DataFrame) -> DataFrame:
    """Add product attributes and label-encoded brand and factory columns to demand series.

    The distinct sold products are encoded first, so the series need only one join.
    """
    attributes = deduplicate_products(master, SERIES_ATTRIBUTES)
    sold_products = materialize(
        demand.select("product_code")
        .distinct()
        .join(attributes, "product_code", "left")
    )
    return demand.join(
        label_encode(sold_products, ["brand", "factory"]), "product_code", "left"
    )


def category_series(
    demand: DataFrame, master: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Sum demand series per market and category, adding product and distinct brand counts."""
    categories = join_categories(demand, master).groupBy(*CATEGORY.keys)
    counts = count("*").alias("cat_product_count"), count_distinct("brand").alias(
        "cat_brand_diversity"
    )
    return categories.agg(sum_by_month("history[{}]", calendar), *counts)


def join_categories(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add `category` and `brand` to aggregated rows, dropping products without a category."""
    return df.join(
        deduplicate_products(master, ["category", "brand"]).dropna(subset="category"),
        "product_code",
    )


def level_series(
    level: Level, demand: DataFrame, master: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the series for the given level, with its static features."""
    return (
        product_series(demand, master)
        if level == PRODUCT
        else category_series(demand, master, calendar)
    )


def series_from_sales(
    level: Level, sales: DataFrame, master: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build `level_series` with one shuffle of the sales. Product-level demand is read twice, so it is materialized."""
    demand = demand_series(sales, calendar)
    return level_series(
        level, materialize(demand) if level == PRODUCT else demand, master, calendar
    )


def all_series(
    sales: DataFrame, master: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Union the series of both levels, with columns `level`, `market`, `item`, `first_month` and `history`."""
    demand = materialize(demand_series(sales, calendar))
    series_by_level = {
        PRODUCT: demand,
        CATEGORY: category_series(demand, master, calendar),
    }
    first_month = lit(calendar.start).alias("first_month")
    return union_with_label(
        "level",
        {
            level.name: series.select(
                "market", col(level.item).alias("item"), first_month, "history"
            )
            for level, series in series_by_level.items()
        },
    )


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct `label` per `attribute`, with its 0-based index in sorted order as `code`."""
    labels = (
        df.unpivot([], list(columns), "attribute", "label")
        .fillna(MISSING_LABEL)
        .distinct()
    )
    ranked = with_rank(labels, ["label"], by=["attribute"])
    return ranked.select("attribute", "label", (col("rank") - 1).alias("code"))


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null labels with `MISSING_LABEL` and add each column's code as `<column>_le`."""
    codes = materialize(label_codes(df, columns))
    encoded = df.fillna(MISSING_LABEL, subset=list(columns))
    can_broadcast = fits_broadcast(codes)
    for column in columns:
        column_codes = (
            codes.filter(col("attribute") == column)
            .drop("attribute")
            .toDF(column, f"{column}_le")
        )
        encoded = encoded.join(
            broadcast(column_codes) if can_broadcast else column_codes, column, "left"
        )
    return encoded


def sum_by_month(sql_template: str, calendar: Calendar) -> Column:
    """Aggregate monthly sums of `sql_template` into a `history` array, substituting each month's position for `{}`."""
    sums = ", ".join(
        f"sum({sql_template.format(position)})" for position in range(calendar.months)
    )
    return expr(f"array({sums})").alias("history")
