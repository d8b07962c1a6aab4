"""Queries on product age, launches and discontinuations."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.queries.common import (
    MONTH_SQL,
    PRODUCTS_SQL,
    SKU_TOTALS_SQL,
    box_stats_sql,
    rollups,
    round_2dp_sql,
)
from demandloom.reports import lifecycle


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, production status and lifecycle stage for each product in the master, as of the latest sale."""
    return lifecycle.product_lifecycle(rollups(spark, data_dir))


PRODUCT_LIFECYCLE_SQL = f"""
    SELECT *, product_age_days / 30.44::DOUBLE AS product_age_months,
           product_age_days / 365.25::DOUBLE AS product_age_years,
           end_production_date IS NOT NULL AS is_discontinued, end_production_date IS NULL AS is_active,
           CASE WHEN is_discontinued THEN 'Discontinued' WHEN product_age_years IS NULL THEN 'Unknown'
                WHEN product_age_years <= 1 THEN 'New (0-1 yr)' WHEN product_age_years <= 3 THEN 'Growing (1-3 yrs)'
                WHEN product_age_years <= 7 THEN 'Mature (3-7 yrs)' ELSE 'Legacy (7+ yrs)' END AS lifecycle_stage
    FROM (SELECT product_code, category, brand, factory, start_production_date, end_production_date,
                 ((SELECT max(date) FROM sales_history) - start_production_date)::INT AS product_age_days
          FROM {PRODUCTS_SQL})"""


def portfolio_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the portfolio: active and discontinued products, their age and recent launches."""
    return lifecycle.portfolio_status(rollups(spark, data_dir))


PORTFOLIO_STATUS_SQL = f"""
    SELECT count(*) AS products, count(*) FILTER (is_active) AS active_products,
           products - active_products AS discontinued_products,
           100 * discontinued_products / nullif(products, 0) AS discontinued_pct,
           avg(product_age_years) AS mean_age_years, median(product_age_years) AS median_age_years,
           count(*) FILTER (product_age_years < 1) AS under_one_year
    FROM ({PRODUCT_LIFECYCLE_SQL})"""


def launches_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches and discontinuations per year."""
    return lifecycle.launches_and_exits(rollups(spark, data_dir))


LAUNCHES_AND_EXITS_SQL = f"""
    SELECT year::INT AS year, coalesce(started, 0) AS launches, coalesce(ended, 0) AS exits
    FROM (SELECT year(start_production_date) AS year, count(*) AS started FROM {PRODUCTS_SQL} GROUP BY 1)
    FULL JOIN (SELECT year(end_production_date) AS year, count(*) AS ended FROM {PRODUCTS_SQL} GROUP BY 1)
    USING (year) WHERE year IS NOT NULL"""


def lifecycle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by the lifecycle stage of the product sold."""
    return lifecycle.lifecycle_sales(rollups(spark, data_dir))


LIFECYCLE_SALES_SQL = f"""
    SELECT *, {round_2dp_sql("total_qty / nullif(sum(total_qty) OVER (), 0) * 100")} AS pct_of_sales,
           {round_2dp_sql("total_qty / skus")} AS qty_per_sku
    FROM (SELECT lifecycle_stage, {round_2dp_sql("coalesce(sum(quantity), 0)")} AS total_qty,
                 {round_2dp_sql("avg(quantity)")} AS mean_qty, count(quantity) AS transactions,
                 count(DISTINCT product_code) AS skus
          FROM sales_history JOIN ({PRODUCT_LIFECYCLE_SQL}) USING (product_code) GROUP BY 1)"""


def lifecycle_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales totals by lifecycle stage."""
    return lifecycle.lifecycle_trends(rollups(spark, data_dir))


LIFECYCLE_TRENDS_SQL = f"""
    WITH cells AS (
        SELECT {MONTH_SQL} AS month_start, lifecycle_stage, sum(quantity) AS qty
        FROM sales_history JOIN ({PRODUCT_LIFECYCLE_SQL}) USING (product_code) GROUP BY 1, 2)
    SELECT month_start, lifecycle_stage, coalesce(qty, 0) AS total_qty
    FROM (SELECT DISTINCT month_start, unnest(ARRAY(SELECT DISTINCT lifecycle_stage FROM cells)) AS lifecycle_stage
          FROM cells)
    LEFT JOIN cells USING (month_start, lifecycle_stage)"""


def lifespan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discontinued product lifespans, overall and for the top 15 categories by median lifespan."""
    return lifecycle.lifespan_stats(rollups(spark, data_dir))


LIFESPAN_STATS_SQL = f"""
    WITH spans AS (SELECT category, end_production_date - start_production_date AS span FROM {PRODUCTS_SQL})
    SELECT scope, member,
           if(scope = 'all', 0, row_number() OVER (PARTITION BY scope ORDER BY median(span) DESC, member))::INT AS rank,
           count(*) AS products, avg(span) / 365.25 AS mean_years, median(span) / 365.25 AS median_years,
           min(span)::DOUBLE / 365.25 AS min_years, max(span)::DOUBLE / 365.25 AS max_years
    FROM (SELECT 'all' AS scope, 'all' AS member, span FROM spans UNION ALL SELECT 'category', * FROM spans)
    WHERE member IS NOT NULL AND span IS NOT NULL GROUP BY 1, 2 QUALIFY rank <= 15"""

_NEW_PRODUCTS_SQL = f"""(
    SELECT * FROM {PRODUCTS_SQL} LEFT JOIN {SKU_TOTALS_SQL} USING (product_code)
    WHERE start_production_date >= (SELECT max(date) - 730 FROM sales_history))"""


def top_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 products launched in the last two years by units sold."""
    return lifecycle.top_new_products(rollups(spark, data_dir))


TOP_NEW_PRODUCTS_SQL = f"""
    SELECT product_code, row_number() OVER (ORDER BY total_qty DESC, product_code)::INT AS rank,
           start_production_date, total_qty
    FROM {_NEW_PRODUCTS_SQL} WHERE total_qty IS NOT NULL QUALIFY rank <= 20"""


def new_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products launched in the last two years and compute summary statistics of their total sales."""
    return lifecycle.new_product_performance(rollups(spark, data_dir))


NEW_PRODUCT_PERFORMANCE_SQL = f"""
    SELECT count(*) AS new_products, count(total_qty) AS with_sales, avg(total_qty) AS mean_total,
           stddev_samp(total_qty) AS std_total, min(total_qty) AS min_total, quantile_cont(total_qty, 0.25) AS q1,
           median(total_qty) AS median, quantile_cont(total_qty, 0.75) AS q3, max(total_qty) AS max_total
    FROM {_NEW_PRODUCTS_SQL}"""


def age_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of total sales per product across age bands."""
    return lifecycle.age_band_sales(rollups(spark, data_dir))


AGE_BAND_SALES_SQL = box_stats_sql(
    f"""SELECT age_band, band_order, total_qty AS x
        FROM {SKU_TOTALS_SQL} JOIN ({PRODUCT_LIFECYCLE_SQL}) USING (product_code)
        JOIN (VALUES ('0-1yr', 1, 0, 1), ('1-3yr', 2, 1, 3), ('3-5yr', 3, 3, 5), ('5-10yr', 4, 5, 10),
                     ('10+yr', 5, 10, 100)) bands(age_band, band_order, lo, hi)
        ON product_age_years > lo AND product_age_years <= hi""",
    "age_band, band_order",
    "skus",
)
