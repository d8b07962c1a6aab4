"""Product age, launch and discontinuation reports. Ages are calculated as of the latest sale date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from demandloom.functions.classes import AGE_BANDS, age_band, lifecycle_stage
from demandloom.functions.dates import DAYS_PER_MONTH, DAYS_PER_YEAR
from demandloom.functions.numeric import percent, two_places
from demandloom.operators.combining import attach, expand_scopes
from demandloom.operators.distributions import (
    QUARTILES,
    box_stats,
    describe,
    quantiles,
    value_counts,
)
from demandloom.operators.matrices import complete_matrix
from demandloom.operators.ordering import top_k
from demandloom.reports.rollups import SalesRollups, ranking_order, reaggregate
from demandloom.workspace import materialize

NEW_PRODUCT_DAYS = 730


def products_with_lifecycle(data: SalesRollups) -> DataFrame:
    """Add age, production status and lifecycle stage columns to the deduplicated products."""
    age_days = col("product_age_days")
    is_discontinued = isnotnull("end_production_date")
    products_with_age = data.products.withColumn(
        "product_age_days", datediff(data.latest_date, "start_production_date")
    )
    return products_with_age.withColumns(
        {
            "product_age_months": age_days / DAYS_PER_MONTH,
            "product_age_years": age_days / DAYS_PER_YEAR,
            "is_discontinued": is_discontinued,
            "is_active": ~is_discontinued,
            "lifecycle_stage": lifecycle_stage(
                age_days / DAYS_PER_YEAR, is_discontinued
            ),
        }
    )


def product_lifecycle(data: SalesRollups) -> DataFrame:
    """Return each product's age, status and stage. Any end date, even a future one, counts as discontinued."""
    return products_with_lifecycle(data).drop(
        "business_line_code", "business_line", "sector", "structure_code"
    )


def portfolio_counts(data: SalesRollups) -> DataFrame:
    """Return one row with active and discontinued product counts, mean age and the count under one year old."""
    return products_with_lifecycle(data).agg(
        count("*").alias("products"),
        count_if("is_active").alias("active_products"),
        count_if("is_discontinued").alias("discontinued_products"),
        percent(count_if("is_discontinued"), count("*")).alias("discontinued_pct"),
        avg("product_age_years").alias("mean_age_years"),
        count_if(col("product_age_years") < 1).alias("under_one_year"),
    )


def portfolio_status(data: SalesRollups) -> DataFrame:
    """Return `portfolio_counts` with the exact median product age."""
    counts = portfolio_counts(data)
    median = quantiles(
        value_counts(products_with_lifecycle(data), "product_age_years"),
        {"median_age_years": 50},
    )
    return attach(counts, median).select(
        *counts.columns[:-1], "median_age_years", "under_one_year"
    )


def launches_and_exits(data: SalesRollups) -> DataFrame:
    """Count the products that start or end production in each year."""
    event_cols = [
        year("start_production_date").alias("launches"),
        year("end_production_date").alias("exits"),
    ]
    by_year = (
        data.products.unpivot([], event_cols, "event", "year").dropna().groupBy("year")
    )
    return by_year.agg(
        *(
            count_if(col("event") == event).alias(event)
            for event in ("launches", "exits")
        )
    )


def lifecycle_sales(data: SalesRollups) -> DataFrame:
    """Return volume, record and SKU counts and sales share per stage, excluding products not in the master."""
    stage_totals = (
        data.skus.join(products_with_lifecycle(data), "product_code")
        .groupBy("lifecycle_stage")
        .agg(
            two_places(F.sum("total_qty")).alias("total_qty"),
            two_places(try_divide(F.sum("total_qty"), F.sum("records"))).alias(
                "mean_qty"
            ),
            F.sum("records").alias("transactions"),
            count("*").alias("skus"),
        )
    )
    grand_total = F.sum("total_qty").over(
        Window.partitionBy()
    )  # At most six rows, one per stage.
    return stage_totals.withColumns(
        {
            "pct_of_sales": two_places(percent("total_qty", grand_total)),
            "qty_per_sku": two_places(col("total_qty") / col("skus")),
        }
    )


def lifecycle_trends(data: SalesRollups) -> DataFrame:
    """Return monthly totals per stage. All of a product's historical sales are attributed to its current stage."""
    keys = ["month_start", "lifecycle_stage"]
    sales_with_stage = data.product_months.join(
        products_with_lifecycle(data), "product_code"
    )
    monthly_totals = materialize(
        reaggregate(sales_with_stage, *keys).select(*keys, "total_qty")
    )
    return complete_matrix(
        monthly_totals, *(monthly_totals.select(key).distinct() for key in keys)
    ).fillna(0.0)


def lifespans(data: SalesRollups) -> DataFrame:
    """Return the `category` and `lifespan_days` of each product that has both production dates."""
    lifespan_days = datediff("end_production_date", "start_production_date")
    return data.products.select(
        "category", lifespan_days.alias("lifespan_days")
    ).dropna(subset="lifespan_days")


def lifespan_stats(data: SalesRollups, categories: int = 15) -> DataFrame:
    """Summarize the lifespans of discontinued products, overall (rank 0) and for the top categories by median."""
    keys = ["scope", "member"]
    stats = describe(
        value_counts(expand_scopes(lifespans(data), "category"), "lifespan_days", keys),
        keys,
    )
    return top_k(
        stats, categories, ranking_order(measure="median"), by=["scope"]
    ).select(
        *keys,
        when(col("scope") == "all", 0).otherwise(col("rank")).alias("rank"),
        col("value_count").alias("products"),
        *(
            (col(name) / DAYS_PER_YEAR).alias(f"{name}_years")
            for name in ("mean", "median", "min", "max")
        ),
    )


def top_new_products(
    data: SalesRollups, k: int = 20, days: int = NEW_PRODUCT_DAYS
) -> DataFrame:
    """Return the top `k` recently launched products by total quantity."""
    sold_products = _new_products(data, days).dropna(subset="total_qty")
    return top_k(sold_products, k, ranking_order("product_code")).select(
        "product_code", "rank", *sold_products.columns[1:]
    )


def new_product_performance(
    data: SalesRollups, days: int = NEW_PRODUCT_DAYS
) -> DataFrame:
    """Return one row with the new product count and the distribution of total quantity for those with sales."""
    products = materialize(_new_products(data, days).select("total_qty"))
    stats = describe(value_counts(products, "total_qty"))
    stats = stats.withColumnsRenamed(
        {name: f"{name}_total" for name in ("mean", "std", "min", "max")}
    )
    return attach(stats, products.agg(count("*").alias("new_products"))).select(
        "new_products",
        col("value_count").alias("with_sales"),
        "mean_total",
        "std_total",
        "min_total",
        *QUARTILES,
        "max_total",
    )


def age_band_sales(data: SalesRollups) -> DataFrame:
    """Return box plot statistics of product sales totals for each age band."""
    band = age_band(col("product_age_years"))
    product_totals = (
        data.skus.join(products_with_lifecycle(data), "product_code")
        .select(band.alias("age_band"), "total_qty")
        .dropna()
    )
    stats = box_stats(
        value_counts(product_totals, "total_qty", ["age_band"]), ["age_band"]
    )
    band_order = array_position(lit(list(AGE_BANDS)), col("age_band")).cast("int")
    return stats.select(
        "age_band",
        band_order.alias("band_order"),
        col("value_count").alias("skus"),
        *stats.columns[2:],
    )


def _new_products(data: SalesRollups, days: int) -> DataFrame:
    """Return products at most `days` old, including future launches. `total_qty` is null for those without sales."""
    recent_products = products_with_lifecycle(data).filter(
        col("product_age_days") <= days
    )
    return recent_products.join(data.skus, "product_code", "left").select(
        "product_code", "start_production_date", "total_qty"
    )
