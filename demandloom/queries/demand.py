"""SKU-level demand queries and statistical tests."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.queries.common import (
    PRODUCTS_SQL,
    SKU_TOTALS_SQL,
    correlation_sql,
    histogram_sql,
    rollups,
    round_2dp_sql,
)
from demandloom.queries.lifecycle import PRODUCT_LIFECYCLE_SQL
from demandloom.reports import demand, inference


def sku_demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's activity and classify its demand as smooth, regular, intermittent or sporadic."""
    return demand.sku_demand_classes(rollups(spark, data_dir))


SKU_DEMAND_CLASSES_SQL = f"""
    SELECT product_code, coalesce(sum(quantity), 0) AS total_qty, avg(quantity) AS mean_qty,
           count(quantity) AS records, count(*) FILTER (quantity = 0) AS zero_count, min(date) AS first_sale,
           max(date) AS last_sale, count(DISTINCT date) AS active_months, count(DISTINCT market) AS markets,
           {round_2dp_sql("active_months / (nullif(span, 0) / 30.44::DOUBLE) * 100")} AS activity_rate,
           {round_2dp_sql("zero_count / nullif(records, 0) * 100")} AS zero_rate,
           CASE WHEN activity_rate >= 90 AND zero_rate < 10 THEN 'Smooth'
                WHEN activity_rate >= 70 AND zero_rate < 30 THEN 'Regular'
                WHEN activity_rate >= 40 THEN 'Intermittent' ELSE 'Sporadic' END AS demand_class
    FROM (SELECT *, (SELECT max(date) - min(date) FROM sales_history) AS span FROM sales_history)
    GROUP BY product_code, span"""


def sku_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of sales statistics, variability, attributes and age for each product with sales records."""
    return demand.sku_features(rollups(spark, data_dir))


SKU_FEATURES_SQL = f"""
    SELECT *, ((SELECT max(date) FROM sales_history) - start_production_date) / 365.25::DOUBLE AS product_age_years
    FROM (SELECT product_code, coalesce(sum(quantity), 0) AS total_qty, avg(quantity) AS mean_qty,
                 stddev_samp(quantity) AS std_qty, min(quantity) AS min_qty, max(quantity) AS max_qty,
                 count(DISTINCT market) AS n_markets, count(DISTINCT date) AS n_months,
                 std_qty / nullif(mean_qty, 0) AS cv
          FROM sales_history GROUP BY 1)
    LEFT JOIN {PRODUCTS_SQL} USING (product_code)"""


def demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's coefficient of variation, excluding values at or above the 99th percentile."""
    return demand.demand_variability(rollups(spark, data_dir))


DEMAND_VARIABILITY_SQL = f"""
    WITH skus AS ({SKU_FEATURES_SQL})
    SELECT product_code, total_qty, mean_qty, cv, median(cv) OVER () AS median_cv
    FROM skus WHERE (SELECT quantile_cont(cv, 0.99) FROM skus) - cv > 1e-9"""


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales, compute the cumulative share (Pareto curve) and assign ABC classes."""
    return demand.abc_classes(rollups(spark, data_dir))


ABC_CLASSES_SQL = f"""
    SELECT product_code, row_number() OVER w AS rank, total_qty AS quantity, sum(total_qty) OVER w AS cumsum_qty,
           cumsum_qty / nullif(sum(total_qty) OVER (), 0) * 100 AS cumsum_pct,
           CASE WHEN cumsum_pct <= 80 THEN 'A' WHEN cumsum_pct <= 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM {SKU_TOTALS_SQL} WINDOW w AS (ORDER BY total_qty DESC, product_code)"""


def pareto_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by sales with their cumulative share of total sales."""
    return demand.pareto_top_skus(rollups(spark, data_dir))


PARETO_TOP_SKUS_SQL = f"""
    SELECT product_code, rank::INT AS rank, quantity, cumsum_pct FROM ({ABC_CLASSES_SQL}) WHERE rank <= 100"""


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales concentration by ABC class."""
    return demand.abc_summary(rollups(spark, data_dir))


ABC_SUMMARY_SQL = f"""
    SELECT *, {round_2dp_sql("skus / sum(skus) OVER () * 100")} AS pct_skus,
           {round_2dp_sql("total_qty / nullif(sum(total_qty) OVER (), 0) * 100")} AS pct_qty
    FROM (SELECT abc_class, count(*) AS skus, sum(quantity) AS total_qty FROM ({ABC_CLASSES_SQL}) GROUP BY 1)"""


def class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts and total sales by demand class, activity flag and lifecycle stage."""
    return demand.class_mix(rollups(spark, data_dir))


CLASS_MIX_SQL = f"""
    WITH skus AS ({SKU_DEMAND_CLASSES_SQL})
    SELECT scheme, label, count(*) AS products, coalesce(sum(total_qty), 0) AS total_qty
    FROM (SELECT 'demand' AS scheme, demand_class AS label, total_qty FROM skus
          UNION ALL SELECT 'activity', 'full', total_qty FROM skus WHERE activity_rate >= 95
          UNION ALL SELECT 'activity', 'low', total_qty FROM skus WHERE activity_rate < 50
          UNION ALL SELECT 'activity', 'mostly_zero', total_qty FROM skus WHERE zero_rate > 50
          UNION ALL SELECT 'lifecycle', lifecycle_stage, total_qty
                    FROM ({PRODUCT_LIFECYCLE_SQL}) LEFT JOIN skus USING (product_code))
    GROUP BY 1, 2"""


def product_measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of product age, lifespan, activity, zero rate, market coverage and variability."""
    return demand.product_measure_histograms(rollups(spark, data_dir))


PRODUCT_MEASURE_HISTOGRAMS_SQL = histogram_sql(
    f"""WITH listed AS ({PRODUCT_LIFECYCLE_SQL}), sold AS ({SKU_DEMAND_CLASSES_SQL})
        SELECT 'product_age_years' AS measure, 50 AS bins, product_age_years AS x FROM listed
        UNION ALL SELECT 'lifespan_years', 30, (end_production_date - start_production_date) / 365.25::DOUBLE
                  FROM listed
        UNION ALL SELECT 'activity_rate', 50, activity_rate FROM sold
        UNION ALL SELECT 'zero_rate', 50, zero_rate FROM sold
        UNION ALL SELECT 'active_months', 50, active_months FROM sold
        UNION ALL SELECT 'markets', 50, markets FROM sold
        UNION ALL SELECT 'cv', 50, cv FROM ({DEMAND_VARIABILITY_SQL})""",
    "measure",
    "products",
)


def sku_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of product volume, variability, market coverage, activity and age."""
    return inference.sku_correlations(rollups(spark, data_dir))


SKU_CORRELATIONS_SQL = correlation_sql(
    SKU_FEATURES_SQL,
    "total_qty, mean_qty, std_qty, n_markets, n_months, product_age_years, cv",
)


def sales_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of total product sales on product age."""
    return inference.sales_age_trend(rollups(spark, data_dir))


SALES_AGE_TREND_SQL = f"""
    SELECT count(*) AS skus,
           if(skus > 10 AND count(DISTINCT product_age_years) > 1,
              covar_pop(total_qty, product_age_years) / var_pop(product_age_years), NULL) AS slope,
           avg(total_qty) - slope * avg(product_age_years) AS intercept
    FROM ({SKU_FEATURES_SQL}) WHERE product_age_years IS NOT NULL"""


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether quantities differ among the ten largest markets, and among the ten largest categories."""
    return inference.kruskal_wallis(rollups(spark, data_dir))
