"""Statistical analysis of sales: correlations, linear trends and significance tests across markets and categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from demandloom.functions.numeric import total
from demandloom.operators import statistics
from demandloom.operators.ordering import top_k
from demandloom.operators.preparation import enrich_sales
from demandloom.reports.demand import sku_features
from demandloom.reports.lifecycle import products_with_lifecycle
from demandloom.reports.rollups import SalesRollups, ranking_order
from demandloom.workspace import materialize

SKU_MEASURES = (
    "total_qty",
    "mean_qty",
    "std_qty",
    "n_markets",
    "n_months",
    "product_age_years",
    "cv",
)


def sku_correlations(data: SalesRollups) -> DataFrame:
    """Compute pairwise correlations between product volume, variability, market coverage, activity and age."""
    return statistics.pairwise_correlations(sku_features(data), SKU_MEASURES)


def sales_age_trend(data: SalesRollups) -> DataFrame:
    """Fit a linear regression of total sales per product on product age in years."""
    products = data.skus.join(products_with_lifecycle(data), "product_code")
    return statistics.linear_trend(
        products, "product_age_years", "total_qty"
    ).withColumnRenamed("points", "skus")


def kruskal_wallis(data: SalesRollups, k: int = 10) -> DataFrame:
    """Run Kruskal-Wallis tests on sales quantities across the top k markets and across the top k categories."""
    dimension_columns = ["market", "category"]
    keys = ["dimension", "member"]
    member_sales = enrich_sales(data.sales, data.master, ["category"]).unpivot(
        "quantity", dimension_columns, *keys
    )
    counts = member_sales.dropna(subset="member").groupBy(*keys, "quantity").count()
    counts = materialize(counts.toDF(*keys, "value", "frequency"))

    totals = counts.groupBy(*keys).agg(
        total(col("value") * col("frequency")).alias("total_qty")
    )
    top_members = top_k(totals, k, ranking_order(), by=["dimension"])
    top_member_counts = counts.dropna(subset="value").join(
        broadcast(top_members), keys, "left_semi"
    )
    test_results = statistics.kruskal_wallis(
        top_member_counts, "member", by=["dimension"]
    )

    dimensions = counts.sparkSession.tvf.explode(lit(dimension_columns)).toDF(
        "dimension"
    )
    return dimensions.join(test_results, "dimension", "left").fillna(
        0, ["group_count", "value_count"]
    )
