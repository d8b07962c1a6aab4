"""Cold-start forecasts for products with no history in a market, based on similar products at the same age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    rint,
    struct,
    when,
)

from demandloom.functions.dates import horizon_step, calendar_months_between
from demandloom.operators.combining import attach, lookup_join
from demandloom.operators.preparation import deduplicate_products
from demandloom.operators.series import PRODUCT, sum_by_month
from demandloom.settings import Calendar
from demandloom.workspace import materialize

# Peer sets from most to least specific, each with the join keys it uses in addition to age.
PEER_SETS = {
    "market_category": ["market", "category"],
    "category": ["category"],
    "all": [],
}


def cold_start_forecast(
    routed_template: DataFrame,
    demand: DataFrame,
    master: DataFrame,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Forecast product-level template rows that have no demand series, using the most specific peer mean available.

    Peers are monthly observations of other series at the same age, in calendar months since the start of production.
    `basis` names the peer set used. Rows without peers or outside the horizon get basis 'none' and zero values.
    """
    demand = materialize(demand)
    launch_col = "start_production_date"
    products = materialize(deduplicate_products(master, ["category", launch_col]))
    product_rows = routed_template.filter(
        col("level") == PRODUCT.name
    ).withColumnRenamed("item", "product_code")
    unmatched = product_rows.join(demand, PRODUCT.keys, "left_anti").join(
        products, "product_code", "left"
    )
    age = when(
        horizon_step("date", calendar).isNotNull(),
        calendar_months_between(launch_col, "date"),
    )
    forecasts = targets = materialize(unmatched.withColumn("age", age))

    first_age = calendar_months_between(launch_col, lit(calendar.start)).alias(
        "first_age"
    )
    demand_with_launch = demand.join(products.dropna(subset=launch_col), "product_code")
    cohorts = demand_with_launch.select(
        "market", "category", first_age, lit(1).alias("series"), "history"
    )
    for basis, keys in PEER_SETS.items():
        sums = F.sum("series").alias("series"), sum_by_month("history[{}]", calendar)
        cohorts = materialize(cohorts.groupBy(*keys, "first_age").agg(*sums))
        estimate = struct(
            lit(basis).alias("basis"),
            F.sum("series").alias("peer_rows"),
            (F.sum("sold") / F.sum("series")).alias("peer_mean"),
        )
        peers = (
            _peer_sales_by_age(cohorts, targets, keys)
            .groupBy(*keys, "age")
            .agg(estimate.alias(f"by_{basis}"))
        )
        forecasts = lookup_join(forecasts, materialize(peers), [*keys, "age"])
    fallback = expr("named_struct('basis', 'none', 'peer_rows', 0L, 'peer_mean', 0D)")
    best_match = forecasts.withColumn(
        "peers", coalesce(*(f"by_{basis}" for basis in PEER_SETS), fallback)
    )
    return best_match.select("id", "unique_code", "date", "peers.*").withColumn(
        "quantity", rint("peer_mean")
    )


def _peer_sales_by_age(
    cohorts: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each launch cohort's `series` count and quantity `sold` at every target `age` with matching `keys`."""
    joined = attach(
        cohorts, targets.groupBy(*keys).agg(collect_set("age").alias("ages")), keys
    )
    sold = get("history", col("age") - col("first_age")).alias("sold")
    return (
        joined.withColumn("age", explode("ages"))
        .select(*keys, "age", "series", sold)
        .filter("sold IS NOT NULL")
    )
