"""Hierarchical reconciliation of product, category and market forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    transform,
    try_divide,
)

from demandloom.operators.combining import lookup_join, union_by_name
from demandloom.operators.preparation import deduplicate_products
from demandloom.operators.series import CATEGORY, PRODUCT
from demandloom.settings import Calendar
from demandloom.workspace import materialize

_FORECAST_VARIANTS = ("base", "bottom_up", "middle_out")


def reconcile(
    forecasts: DataFrame, master: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the `base` forecast and two reconciled forecasts per `level`, `market`, `item` and `date`.

    `forecasts` has a `forecast` array for every series of both levels. `bottom_up` keeps product forecasts and sums
    them. `middle_out` keeps category forecasts and allocates them to products in proportion to their base forecasts,
    or equally in a month where those are all 0. A product without a category rolls up directly to its market.
    """

    def sum_arrays(name: str) -> Column:
        return array(*(F.sum(col(name)[step]) for step in range(calendar.horizon)))

    def allocate(base: Column, step: Column) -> Column:
        proportion = coalesce(
            try_divide(base, col("products_sum")[step]), 1 / col("products")
        )
        return coalesce(col("category_base")[step] * proportion, base)

    nodes = materialize(forecasts.withColumnRenamed("forecast", "base"))
    category_lookup = deduplicate_products(master, ["category"]).withColumnRenamed(
        "product_code", "item"
    )
    products = nodes.filter(col("level") == PRODUCT.name).join(
        category_lookup, "item", "left"
    )
    rollup = products.groupBy(*CATEGORY.keys).agg(
        sum_arrays("base").alias("bottom_up"), count("*").alias("products")
    )
    categories = nodes.filter(col("level") == CATEGORY.name).withColumn(
        "category", col("item")
    )
    categories = materialize(
        categories.join(rollup, CATEGORY.keys).withColumn("middle_out", col("base"))
    )

    totals = categories.selectExpr(
        *CATEGORY.keys, "base AS category_base", "bottom_up AS products_sum", "products"
    )
    products = lookup_join(products, totals, CATEGORY.keys)
    products = products.withColumns(
        {"bottom_up": col("base"), "middle_out": transform("base", allocate)}
    )
    markets = union_by_name([categories, products.filter(isnull("category"))]).groupBy(
        "market"
    )
    markets = markets.agg(
        *(sum_arrays(name).alias(name) for name in _FORECAST_VARIANTS[1:])
    )
    markets = markets.withColumns({"level": lit("market"), "item": col("market")})

    monthly_df = union_by_name([products, categories, markets]).withColumn(
        "step", explode(lit(list(range(calendar.horizon))))
    )
    date_col = add_months(lit(calendar.forecast_start), col("step")).alias("date")
    return monthly_df.select(
        "level",
        "market",
        "item",
        date_col,
        *(get(name, "step").alias(name) for name in _FORECAST_VARIANTS)
    )
