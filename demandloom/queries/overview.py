"""Queries that summarize or export the full sales analysis."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators.combining import union_with_label
from demandloom.plans import analysis
from demandloom.queries.common import (
    ENRICHED_SQL,
    RANKED_MEMBERS_SQL,
    histogram_sql,
    rollups,
)
from demandloom.queries.demand import ABC_CLASSES_SQL, ABC_SUMMARY_SQL, CLASS_MIX_SQL
from demandloom.queries.dimensions import (
    BRAND_SUMMARY_SQL,
    CATEGORY_SUMMARY_SQL,
    MARKET_SUMMARY_SQL,
    TOP_MEMBERS_WITH_OTHER_SQL,
)
from demandloom.queries.lifecycle import PORTFOLIO_STATUS_SQL, PRODUCT_LIFECYCLE_SQL
from demandloom.queries.temporal import SEASONAL_EXTREMES_SQL
from demandloom.reports import overview
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.tables import table_path
from demandloom.workspace import new_scratch_path


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics of the analysis as a single row."""
    return overview.executive_summary(rollups(spark, data_dir))


EXECUTIVE_SUMMARY_SQL = f"""
    SELECT * FROM (
        SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS records,
               count(DISTINCT market) AS markets, count(DISTINCT product_code) AS skus,
               count(DISTINCT category) AS categories, coalesce(sum(quantity), 0) AS total_qty
        FROM {ENRICHED_SQL})
    POSITIONAL JOIN (
        SELECT market AS top_market, pct_of_total AS top_market_pct FROM ({MARKET_SUMMARY_SQL}) WHERE rank = 1)
    POSITIONAL JOIN (
        SELECT category AS top_category, pct_of_total AS top_category_pct FROM ({CATEGORY_SUMMARY_SQL}) WHERE rank = 1)
    POSITIONAL JOIN (
        SELECT brand AS top_brand, pct_of_total AS top_brand_pct FROM ({BRAND_SUMMARY_SQL}) WHERE rank = 1)
    POSITIONAL JOIN (SELECT * EXCLUDE (scope, member) FROM ({SEASONAL_EXTREMES_SQL}) WHERE scope = 'all')
    POSITIONAL JOIN (
        SELECT active_products, discontinued_products, mean_age_years, under_one_year FROM ({PORTFOLIO_STATUS_SQL}))
    POSITIONAL JOIN (
        SELECT count(*) FILTER (abc_class = 'A') AS a_skus, count(*) FILTER (abc_class = 'B') AS b_skus,
               count(*) FILTER (abc_class = 'C') AS c_skus, 100 * a_skus / nullif(count(*), 0) AS pareto_sku_pct
        FROM ({ABC_CLASSES_SQL}))
    POSITIONAL JOIN (
        SELECT count(*) - count(quantity) AS null_cells, count(*) FILTER (quantity = 0) AS zero_rows,
               100 * zero_rows / nullif(count(*), 0) AS zero_pct
        FROM sales_history)"""


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the 12 sales dashboard panels."""
    return overview.sales_dashboard(rollups(spark, data_dir))


_LOG_BINS_SQL = histogram_sql(
    "SELECT 'log_quantity' AS panel, 50 AS bins, ln(1 + quantity) AS x FROM sales_history WHERE quantity > 0",
    "panel",
    "row_count",
)
SALES_DASHBOARD_SQL = f"""
    SELECT 'monthly' AS panel, strftime(date, '%Y-%m') AS label, false AS is_other,
           coalesce(sum(quantity), 0) AS value
    FROM sales_history GROUP BY 2
    UNION ALL SELECT 'yearly', strftime(date, '%Y'), false, coalesce(sum(quantity), 0) FROM sales_history GROUP BY 2
    UNION ALL SELECT 'seasonality', month(date)::VARCHAR, false, avg(quantity) FROM sales_history GROUP BY 2
    UNION ALL SELECT if(dimension = 'market', 'top_markets', 'top_categories'), member, false, total_qty
              FROM {RANKED_MEMBERS_SQL} WHERE dimension IN ('market', 'category') AND rank <= 10
    UNION ALL SELECT dimension || '_share', member, rank = 6, total_qty
              FROM ({TOP_MEMBERS_WITH_OTHER_SQL}) WHERE dimension <> 'market'
    UNION ALL SELECT scheme, label, false, products FROM ({CLASS_MIX_SQL}) WHERE scheme <> 'activity'
    UNION ALL SELECT 'abc', abc_class, false, skus FROM ({ABC_SUMMARY_SQL})
    UNION ALL SELECT panel, bin::VARCHAR, false, row_count FROM ({_LOG_BINS_SQL})"""


def sales_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory analysis reports and return a manifest with `section`, `report` and `row_count`."""
    input_paths = table_path(data_dir, SALES), table_path(data_dir, PRODUCTS)
    return analysis.run_analysis(
        spark, *input_paths, new_scratch_path(spark, "analysis")
    )


# Key and main metric columns of each export, mapped to their names in the combined output.
_EXPORT_DIGESTS = {
    "market_summary": {
        "market": "member",
        "total_qty": "amount",
        "pct_of_total": "pct",
    },
    "category_summary": {
        "category": "member",
        "total_qty": "amount",
        "pct_of_total": "pct",
    },
    "sku_abc_classification": {
        "product_code": "member",
        "quantity": "amount",
        "cumsum_pct": "pct",
        "abc_class": "label",
    },
    "product_lifecycle": {
        "product_code": "member",
        "product_age_years": "amount",
        "lifecycle_stage": "label",
    },
}


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four summary tables as CSV, read them back and return the main metrics of each row."""
    input_paths = table_path(data_dir, SALES), table_path(data_dir, PRODUCTS)
    exports = analysis.export_summaries(
        spark, *input_paths, new_scratch_path(spark, "summaries")
    )
    summaries = {
        name: exports[name].select(*cols).toDF(*cols.values())
        for name, cols in _EXPORT_DIGESTS.items()
    }
    return union_with_label("export_name", summaries)


EXPORT_SUMMARIES_SQL = f"""
    SELECT 'market_summary' AS export_name, market AS member, total_qty AS amount, pct_of_total AS pct,
           NULL::VARCHAR AS label
    FROM ({MARKET_SUMMARY_SQL})
    UNION ALL SELECT 'category_summary', category, total_qty, pct_of_total, NULL FROM ({CATEGORY_SUMMARY_SQL})
    UNION ALL SELECT 'sku_abc_classification', product_code, quantity, cumsum_pct, abc_class FROM ({ABC_CLASSES_SQL})
    UNION ALL SELECT 'product_lifecycle', product_code, product_age_years, NULL, lifecycle_stage
              FROM ({PRODUCT_LIFECYCLE_SQL})"""
