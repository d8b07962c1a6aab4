"""Queries by market, product hierarchy, factory and brand."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.queries.common import (
    ENRICHED_SQL,
    MEMBER_ROWS_SQL,
    RANKED_MEMBERS_SQL,
    rollups,
    round_2dp_sql,
)
from demandloom.reports import dimensions

_SKUS = "count(DISTINCT product_code) AS skus"
_MARKETS = "count(DISTINCT market) AS markets"
_CATEGORIES = "count(DISTINCT category) AS categories"


def _summary_sql(dimension: str, *measures: str) -> str:
    return f"""
        SELECT {dimension}, row_number() OVER (ORDER BY total_qty DESC, {dimension})::INT AS rank,
               * EXCLUDE {dimension},
               {round_2dp_sql("total_qty / nullif(sum(total_qty) OVER (), 0) * 100")} AS pct_of_total
        FROM (SELECT {dimension}, {round_2dp_sql("coalesce(sum(quantity), 0)")} AS total_qty,
                     {round_2dp_sql("avg(quantity)")} AS mean_qty, count(quantity) AS transactions,
                     {", ".join(measures)}
              FROM {ENRICHED_SQL} WHERE {dimension} IS NOT NULL GROUP BY 1)"""


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per market: volume, standard deviation, records, products and share."""
    return dimensions.dimension_summary(rollups(spark, data_dir), "market")


MARKET_SUMMARY_SQL = _summary_sql(
    "market", f"{round_2dp_sql('stddev_samp(quantity)')} AS std_qty", _SKUS
)


def business_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per business line code: volume, records, products, markets and share."""
    return dimensions.dimension_summary(rollups(spark, data_dir), "business_line_code")


BUSINESS_LINE_SUMMARY_SQL = _summary_sql("business_line_code", _SKUS, _MARKETS)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per sector: volume, records, products, categories and share."""
    return dimensions.dimension_summary(rollups(spark, data_dir), "sector")


SECTOR_SUMMARY_SQL = _summary_sql("sector", _SKUS, _CATEGORIES)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per category: volume, records, products, markets and share."""
    return dimensions.dimension_summary(rollups(spark, data_dir), "category")


CATEGORY_SUMMARY_SQL = _summary_sql("category", _SKUS, _MARKETS)


def factory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per factory: volume, records, products, categories, markets and share."""
    return dimensions.dimension_summary(rollups(spark, data_dir), "factory")


FACTORY_SUMMARY_SQL = _summary_sql("factory", _SKUS, _CATEGORIES, _MARKETS)


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per brand: volume, records, products, market penetration and share."""
    return dimensions.dimension_summary(rollups(spark, data_dir), "brand")


BRAND_SUMMARY_SQL = _summary_sql("brand", _SKUS, _MARKETS)


def factory_volume_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 factories by units sold per product."""
    return dimensions.volume_per_sku(rollups(spark, data_dir))


FACTORY_VOLUME_PER_SKU_SQL = f"""
    SELECT factory, row_number() OVER (ORDER BY total_qty / skus DESC, factory)::INT AS rank, total_qty, skus,
           total_qty / skus AS qty_per_sku
    FROM ({FACTORY_SUMMARY_SQL}) ORDER BY 2 LIMIT 15"""


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total sales over the business line code, sector and category hierarchy."""
    return dimensions.hierarchy_rollup(rollups(spark, data_dir))


HIERARCHY_ROLLUP_SQL = f"""
    WITH leaves AS (
        SELECT business_line_code, sector, category, sum(quantity) AS total_qty FROM {ENRICHED_SQL}
        WHERE business_line_code || sector || category IS NOT NULL GROUP BY ALL HAVING total_qty > 0)
    SELECT 3 AS depth, * FROM leaves
    UNION ALL SELECT 2, business_line_code, sector, NULL, sum(total_qty) FROM leaves GROUP BY 2, 3
    UNION ALL SELECT 1, business_line_code, NULL, NULL, sum(total_qty) FROM leaves GROUP BY 2
    UNION ALL SELECT 0, NULL, NULL, NULL, sum(total_qty) FROM leaves HAVING count(*) > 0"""


def top_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sales for the top members: market by month, category by market and factory by category."""
    return dimensions.top_crosstabs(rollups(spark, data_dir))


def _top_members_sql(dimension: str, k: int) -> str:
    return f"SELECT member FROM {RANKED_MEMBERS_SQL} WHERE dimension = '{dimension}' AND rank <= {k}"


def _crosstab_sql(
    row_dim: str, row_axis_sql: str, col_dim: str, col_axis_sql: str, fill_value: str
) -> str:
    return f"""
        SELECT '{row_dim}_{col_dim}' AS matrix, row_member, col_member, coalesce(qty, {fill_value}) AS total_qty
        FROM (SELECT member AS row_member, unnest(ARRAY({col_axis_sql})) AS col_member FROM ({row_axis_sql}))
        LEFT JOIN (SELECT {row_dim} AS row_member, {col_dim} AS col_member, coalesce(sum(quantity), 0) AS qty
                   FROM (SELECT *, month(date)::VARCHAR AS month FROM {ENRICHED_SQL}) GROUP BY 1, 2)
        USING (row_member, col_member)"""


_MONTH_AXIS_SQL = "SELECT DISTINCT month(date)::VARCHAR FROM sales_history"
TOP_CROSSTABS_SQL = f"""
    {_crosstab_sql("market", _top_members_sql("market", 15), "month", _MONTH_AXIS_SQL, "NULL")}
    UNION ALL {_crosstab_sql("category", _top_members_sql("category", 10), "market", _top_members_sql("market", 10), "0")}
    UNION ALL {_crosstab_sql("factory", _top_members_sql("factory", 10), "category", _top_members_sql("category", 10), "0")}"""


def top_members_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales shares for the top markets, categories, factories and brands, grouping the rest as `Other`."""
    return dimensions.top_members_with_other(rollups(spark, data_dir))


TOP_MEMBERS_WITH_OTHER_SQL = f"""
    WITH sizes(dimension, k) AS (VALUES ('market', 10), ('category', 5), ('factory', 5), ('brand', 5)),
    members AS (SELECT * FROM sizes LEFT JOIN {RANKED_MEMBERS_SQL} USING (dimension))
    SELECT *, 100 * total_qty / nullif(sum(total_qty) OVER (PARTITION BY dimension), 0) AS share_pct
    FROM (SELECT dimension, rank, member, total_qty FROM members WHERE rank <= k
          UNION ALL
          SELECT dimension, k + 1, 'Other', coalesce(sum(total_qty) FILTER (rank > k), 0)
          FROM members GROUP BY dimension, k)"""


def top_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets and the top 10 categories by cleaned demand."""
    return dimensions.top_demand_segments(rollups(spark, data_dir))


TOP_DEMAND_SEGMENTS_SQL = f"""
    SELECT dimension, member,
           row_number() OVER (PARTITION BY dimension ORDER BY total_qty DESC, member)::INT AS rank, total_qty
    FROM (SELECT dimension, member, sum(greatest(quantity, 0)) AS total_qty FROM {MEMBER_ROWS_SQL} GROUP BY 1, 2)
    QUALIFY dimension = 'market' OR dimension = 'category' AND rank <= 10"""


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products sold, overall and per market, category, brand and factory."""
    return dimensions.approx_distinct_skus(rollups(spark, data_dir))
