"""Product-level reports on demand frequency, variability and volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    lit,
    try_divide,
    when,
)

from demandloom.functions.classes import (
    ABC_LIMITS,
    abc_class,
    activity_flags,
    demand_class,
)
from demandloom.functions.dates import DAYS_PER_MONTH, DAYS_PER_YEAR
from demandloom.functions.numeric import percent, total, two_places
from demandloom.operators.combining import union_by_name, union_with_label
from demandloom.operators.distributions import histogram, quantiles, value_counts
from demandloom.operators.ordering import running_totals, top_k
from demandloom.reports.lifecycle import products_with_lifecycle, lifespans
from demandloom.reports.rollups import SalesRollups, ranking_order, mean_quantity
from demandloom.sources.schemas import PRODUCT_ATTRIBUTES
from demandloom.workspace import materialize

# Coefficients of variation within this tolerance of the cutoff are treated as equal to it.
_CV_TOLERANCE = 1e-9


def sku_demand_classes(data: SalesRollups) -> DataFrame:
    """Return activity metrics and the demand class for each product with sales.

    The activity rate is the product's count of distinct sale dates as a percentage of the months between the
    dataset's first and last sale, so it is slightly above 100 for a product that sells every month.
    """
    data.share(["skus"])
    months_covered = data.span.select(
        datediff("last_date", "first_date") / DAYS_PER_MONTH
    ).scalar()
    activity = data.skus.select(
        "product_code",
        "total_qty",
        mean_quantity().alias("mean_qty"),
        "records",
        col("zero_rows").alias("zero_count"),
        "first_sale",
        "last_sale",
        col("sale_dates").alias("active_months"),
        "markets",
        two_places(percent("sale_dates", months_covered)).alias("activity_rate"),
        two_places(percent("zero_rows", "records")).alias("zero_rate"),
    )
    return activity.withColumn(
        "demand_class", demand_class(col("activity_rate"), col("zero_rate"))
    )


def sku_features(data: SalesRollups) -> DataFrame:
    """Return sales statistics, coefficient of variation, attributes and age for each product with sales."""
    data.share(["skus"])
    return data.skus.join(products_with_lifecycle(data), "product_code", "left").select(
        "product_code",
        "total_qty",
        mean_quantity().alias("mean_qty"),
        "std_qty",
        "min_qty",
        "max_qty",
        col("markets").alias("n_markets"),
        col("sale_dates").alias("n_months"),
        _coefficient_of_variation(),
        *PRODUCT_ATTRIBUTES,
        "product_age_years",
    )


def demand_variability(data: SalesRollups) -> DataFrame:
    """Return products with a coefficient of variation (CV) below the 99th percentile, and their median CV."""
    trimmed_skus = _filter_cv_outliers(data)
    return trimmed_skus.withColumn("median_cv", _cv_percentile(trimmed_skus, 50))


def abc_classes(
    data: SalesRollups, limits: tuple[float, float] = ABC_LIMITS
) -> DataFrame:
    """Compute the Pareto curve: products with sales ranked by volume, with cumulative share and ABC class."""
    totals = data.skus.select("product_code", "total_qty")
    ranked = running_totals(
        totals, ranking_order("product_code"), {"rows": lit(1), "qty": col("total_qty")}
    )
    running_pct = percent("running_qty", "overall_qty")
    return ranked.select(
        "product_code",
        col("running_rows").alias("rank"),
        col("total_qty").alias("quantity"),
        col("running_qty").alias("cumsum_qty"),
        running_pct.alias("cumsum_pct"),
        abc_class(running_pct, limits).alias("abc_class"),
    )


def pareto_top_skus(data: SalesRollups, k: int = 100) -> DataFrame:
    """Compute the Pareto curve for the top k products without ranking the remaining products."""
    totals = data.skus.select("product_code", col("total_qty").alias("quantity"))
    top_skus = top_k(totals, k, ranking_order("product_code", "quantity"))
    running_pct = percent(
        F.sum("quantity").over(Window.orderBy("rank")),
        totals.agg(F.sum("quantity")).scalar(),
    )
    return top_skus.select(
        "product_code", "rank", "quantity", running_pct.alias("cumsum_pct")
    )


def abc_summary(data: SalesRollups) -> DataFrame:
    """Summarize sales concentration: product count, volume and their percentage shares per ABC class."""
    skus_by_class = abc_classes(data).groupBy("abc_class")
    class_totals = skus_by_class.agg(
        count("*").alias("skus"), F.sum("quantity").alias("total_qty")
    )
    global_window = Window.partitionBy()
    share_columns = {"pct_skus": "skus", "pct_qty": "total_qty"}
    return class_totals.withColumns(
        {
            name: two_places(percent(column, F.sum(column).over(global_window)))
            for name, column in share_columns.items()
        }
    )


def sku_segments(data: SalesRollups) -> DataFrame:
    """Return the ABC class and demand class for each product with sales."""
    demand_classes = sku_demand_classes(data).select("product_code", "demand_class")
    return (
        abc_classes(data)
        .select("product_code", "abc_class")
        .join(demand_classes, "product_code")
    )


def class_mix(data: SalesRollups) -> DataFrame:
    """Compute product count and volume per demand class, activity flag and lifecycle stage."""
    flags = activity_flags(col("activity_rate"), col("zero_rate"))
    schemes = [array("demand_class").alias("demand"), flags.alias("activity")]
    demand_labels = sku_demand_classes(data).unpivot(
        "total_qty", schemes, "scheme", "labels"
    )
    demand_labels = demand_labels.select(
        "scheme", explode("labels").alias("label"), "total_qty"
    )
    stages = products_with_lifecycle(data).join(data.skus, "product_code", "left")
    stages = stages.select(
        lit("lifecycle").alias("scheme"),
        col("lifecycle_stage").alias("label"),
        "total_qty",
    )
    skus_by_label = demand_labels.unionByName(stages).groupBy("scheme", "label")
    return skus_by_label.agg(
        count("*").alias("products"), total("total_qty").alias("total_qty")
    )


def product_measure_histograms(data: SalesRollups) -> DataFrame:
    """Compute histograms of product age, lifespan, activity, zero rate, market coverage and variability."""
    data.share(["skus"])
    activity_columns = ["activity_rate", "zero_rate", "active_months", "markets"]
    other_measures = {
        "product_age_years": products_with_lifecycle(data).select("product_age_years"),
        "lifespan_years": lifespans(data).select(col("lifespan_days") / DAYS_PER_YEAR),
        "cv": _filter_cv_outliers(data).select("cv"),
    }
    values = union_by_name(
        [
            sku_demand_classes(data).unpivot([], activity_columns, "measure", "value"),
            union_with_label(
                "measure",
                {name: df.toDF("value") for name, df in other_measures.items()},
            ),
        ]
    )
    num_bins = when(col("measure") == "lifespan_years", 30).otherwise(50)
    histograms = histogram(
        value_counts(values, "value", ["measure"]), num_bins, ["measure"]
    )
    return histograms.withColumnRenamed("frequency", "products")


def _coefficient_of_variation() -> Column:
    return try_divide("std_qty", mean_quantity()).alias("cv")


def _filter_cv_outliers(data: SalesRollups) -> DataFrame:
    products = data.skus.select(
        "product_code",
        "total_qty",
        mean_quantity().alias("mean_qty"),
        _coefficient_of_variation(),
    )
    products_with_cv = materialize(products.dropna(subset="cv"))
    return products_with_cv.filter(
        col("cv") < _cv_percentile(products_with_cv, 99) - _CV_TOLERANCE
    )


def _cv_percentile(products: DataFrame, percentile: float) -> Column:
    return (
        quantiles(value_counts(products, "cv"), {"limit": percentile})
        .select("limit")
        .scalar()
    )
