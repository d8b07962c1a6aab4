"""Queries for batch file ingestion and streaming table reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.plans.ingest import IncrementalDemandTable, load_deliveries
from demandloom.queries.common import ENRICHED_SQL, MONTH_SQL
from demandloom.queries.scoring import ERROR_SQL, PAIRS_SQL, VOLUMES_SQL
from demandloom.sources.deliveries import split_into_lines
from demandloom.sources.schemas import (
    ACTUALS,
    DELIVERED_FILES,
    DELIVERY_KINDS,
    PRODUCTS,
    SALES,
    SUBMISSIONS,
    Table,
)
from demandloom.sources.tables import load, stream_table, table_path
from demandloom.streaming.accuracy import ForecastErrorStream
from demandloom.streaming.sales import (
    CategoryFeatureStream,
    MonthlyDemandStream,
    SalesQualityStream,
)
from demandloom.workspace import new_scratch_path


def _read_delivery_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return split_into_lines(
        load(spark, data_dir, DELIVERED_FILES).filter(col("kind") == kind)
    )


def _load_deliveries(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return load_deliveries(
        _read_delivery_lines(spark, data_dir, kind),
        DELIVERY_KINDS[kind],
        new_scratch_path(spark, kind),
    )


def _read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table), table)


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered sales files into a typed table, quarantining invalid records."""
    return _load_deliveries(spark, data_dir, "sales")


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered product master files into a typed table, quarantining invalid records."""
    return _load_deliveries(spark, data_dir, "products")


def load_template_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered forecast template files into a typed table, quarantining invalid records."""
    return _load_deliveries(spark, data_dir, "template")


def merge_sales_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history's monthly demand, merge the delivered sales files into it and return the table."""
    demand = IncrementalDemandTable(spark, new_scratch_path(spark, "delivered-demand"))
    demand.initialize(load(spark, data_dir, SALES))
    demand.merge(_read_delivery_lines(spark, data_dir, "sales"))
    return demand.table.read()


def stream_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales as a stream into a stored table of monthly demand per market and product."""
    job = MonthlyDemandStream(spark, new_scratch_path(spark, "monthly-demand"))
    return job.catch_up(_read_stream(spark, data_dir, SALES))


STREAM_MONTHLY_DEMAND_SQL = f"""
    SELECT market, product_code, {MONTH_SQL} AS date, sum(greatest(quantity, 0)) AS quantity, count(*) AS row_count
    FROM sales_history GROUP BY 1, 2, 3"""


def stream_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the next forecast per market and category from the sales stream."""
    job = CategoryFeatureStream(
        spark,
        new_scratch_path(spark, "category-features"),
        load(spark, data_dir, PRODUCTS),
    )
    return job.catch_up(_read_stream(spark, data_dir, SALES))


STREAM_CATEGORY_FEATURES_SQL = f"""
    SELECT market, category, count(DISTINCT product_code) AS cat_product_count,
           count(DISTINCT brand) AS cat_brand_diversity,
           {", ".join(f"sum(if(ago = {k}, demand, 0)) AS lag_{k}" for k in (1, 2, 3, 6, 12))},
           {", ".join(f"sum(if(ago BETWEEN 1 AND {n}, demand, 0)) / {n} AS roll_mean_{n}" for n in (3, 6, 12))}
    FROM (SELECT *, date_diff('month', date, DATE '2024-11-01') AS ago, greatest(quantity, 0) AS demand
          FROM {ENRICHED_SQL})
    WHERE category IS NOT NULL GROUP BY 1, 2"""


def stream_sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with data quality issues per market and month in the sales stream."""
    job = SalesQualityStream(
        spark, new_scratch_path(spark, "sales-quality"), load(spark, data_dir, PRODUCTS)
    )
    return job.catch_up(_read_stream(spark, data_dir, SALES))


STREAM_SALES_QUALITY_SQL = f"""
    SELECT market, {MONTH_SQL} AS month_start, count(*) AS row_count, count(*) - count(DISTINCT s) AS duplicate_rows,
           count(*) - count(quantity) AS null_rows, count(*) FILTER (quantity < 0) AS negative_rows,
           count(*) FILTER (quantity = 0) AS zero_rows,
           count(*) FILTER (product_code NOT IN (SELECT product_code FROM product_master)) AS unlisted_rows
    FROM sales_history s GROUP BY 1, 2"""


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled forecast error per submission and market from the actuals stream."""
    job = ForecastErrorStream(
        spark,
        new_scratch_path(spark, "forecast-error"),
        load(spark, data_dir, SUBMISSIONS),
    )
    return job.catch_up(_read_stream(spark, data_dir, ACTUALS))


STREAM_FORECAST_ERROR_SQL = f"""
    SELECT submission_name, split_part(coalesce(unique_code, ''), '-', 1) AS market, {VOLUMES_SQL},
           {ERROR_SQL} AS error
    FROM {PAIRS_SQL} GROUP BY 1, 2"""
