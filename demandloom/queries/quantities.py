"""Queries on the distribution of sales quantities."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import distributions
from demandloom.operators.preparation import clean_sales
from demandloom.queries.common import (
    MARKET_SCOPES_SQL,
    MONTH_SQL,
    box_stats_sql,
    histogram_sql,
    rollups,
)
from demandloom.reports import quantities
from demandloom.sources.schemas import SALES
from demandloom.sources.tables import load


def quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantity percentiles."""
    return quantities.quantity_percentiles(rollups(spark, data_dir))


QUANTITY_PERCENTILES_SQL = " UNION ALL ".join(
    f"SELECT {percentile} AS percentile, quantile_cont(quantity, {percentile / 100}) AS value FROM sales_history"
    for percentile in quantities.PERCENTILES
)


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantity percentiles, overall and per category, in a single pass."""
    return quantities.approx_quantity_percentiles(rollups(spark, data_dir))


def quantity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts, overall and per market."""
    return quantities.quantity_box_stats(rollups(spark, data_dir))


QUANTITY_BOX_STATS_SQL = box_stats_sql(
    f"SELECT *, quantity AS x FROM {MARKET_SCOPES_SQL}", "scope, member", "value_count"
)


def trim_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter cleaned sales to rows with a quantity between the 1st and 99th percentiles, inclusive."""
    return distributions.trim_by_quantile(
        clean_sales(load(spark, data_dir, SALES)), "quantity"
    )


TRIM_BY_QUANTILE_SQL = f"""
    WITH cleaned AS (
        SELECT market, product_code, {MONTH_SQL} AS date, greatest(quantity, 0) AS quantity
        FROM sales_history WHERE quantity IS NOT NULL)
    SELECT * FROM cleaned
    WHERE quantity >= (SELECT quantile_cont(quantity, 0.01) FROM cleaned)
      AND quantity <= (SELECT quantile_cont(quantity, 0.99) FROM cleaned)"""


def quantity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw, log-transformed and trimmed quantities."""
    return quantities.quantity_histograms(rollups(spark, data_dir))


QUANTITY_HISTOGRAMS_SQL = histogram_sql(
    f"""SELECT 'raw' AS variant, 100 AS bins, quantity AS x FROM sales_history
        UNION ALL SELECT 'log', 100, ln(1 + quantity) FROM sales_history WHERE quantity > 0
        UNION ALL SELECT 'trimmed', 50, quantity FROM ({TRIM_BY_QUANTILE_SQL})""",
    "variant",
    "row_count",
)


def quantity_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of cleaned, trimmed quantities."""
    return quantities.quantity_density_curve(rollups(spark, data_dir))


QUANTITY_DENSITY_CURVE_SQL = f"""
    WITH kept AS (SELECT quantity AS v FROM ({TRIM_BY_QUANTILE_SQL})),
    shape AS (
        SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM kept HAVING lo < hi),
    grid AS (SELECT *, lo + point * ((hi - lo) / 199) AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM shape))
    SELECT point, x, (SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM kept) / (h * sqrt(2 * pi())) AS density
    FROM grid"""
