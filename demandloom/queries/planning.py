"""Planning queries: cold-start and intermittent demand forecasts, reconciliation and forecast value added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.operators import cold_start, scoring
from demandloom.operators.combining import semi_join
from demandloom.operators.intermittent import intermittent_forecasts
from demandloom.operators.reconciliation import reconcile
from demandloom.operators.series import demand_series
from demandloom.plans.forecast import backtested
from demandloom.queries.common import PRODUCTS_SQL
from demandloom.queries.demand import sku_demand_classes
from demandloom.queries.forecasting import (
    BASELINE,
    BASELINE_MONTHS_SQL,
    BASELINE_RECURSIVE_FORECAST_SQL,
    ROUTE_TEMPLATE_SQL,
    baseline_recursive_forecast,
    route_template,
)
from demandloom.queries.panels import PRODUCT_MONTH_GRID_SQL
from demandloom.queries.scoring import PAIRS_SQL, SERIES_ERROR_SQL
from demandloom.sources.schemas import ACTUALS, PRODUCTS, SALES, SUBMISSIONS
from demandloom.sources.tables import load


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requested products with no history in their market, using similar products at the same age."""
    demand = demand_series(load(spark, data_dir, SALES))
    master = load(spark, data_dir, PRODUCTS)
    return cold_start.cold_start_forecast(
        route_template(spark, data_dir), demand, master
    )


COLD_START_FORECAST_SQL = f"""
    WITH grid AS (SELECT *, date_diff('month', start_production_date, date) AS age FROM ({PRODUCT_MONTH_GRID_SQL})),
    cells AS (
        SELECT t.*, category, date_diff('month', start_production_date, date) AS age
        FROM ({ROUTE_TEMPLATE_SQL}) t LEFT JOIN {PRODUCTS_SQL} ON item = product_code
        WHERE level = 'product' AND NOT EXISTS (FROM grid WHERE market = t.market AND product_code = t.item)),
    sets AS (
        SELECT id, width, basis, count(*) AS peer_rows, avg(quantity) AS peer_mean
        FROM cells c JOIN grid g USING (age),
             (VALUES (1, 'market_category'), (2, 'category'), (3, 'all')) v(width, basis)
        WHERE day(c.date) = 1 AND c.date BETWEEN DATE '2024-11-01' AND DATE '2025-10-01'
          AND (width > 2 OR c.category = g.category) AND (width > 1 OR c.market = g.market)
        GROUP BY 1, 2, 3 QUALIFY width = min(width) OVER (PARTITION BY id))
    SELECT id, unique_code, date, coalesce(basis, 'none') AS basis, coalesce(sets.peer_rows, 0) AS peer_rows,
           coalesce(sets.peer_mean, 0) AS peer_mean, round_even(coalesce(sets.peer_mean, 0), 0) AS quantity
    FROM cells LEFT JOIN sets USING (id)"""


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent and sporadic products in each market using Croston's method and ADIDA."""
    irregular_skus = sku_demand_classes(spark, data_dir).filter(
        col("demand_class").isin("Intermittent", "Sporadic")
    )
    series = demand_series(load(spark, data_dir, SALES), by_size=True)
    return intermittent_forecasts(
        semi_join(series, irregular_skus.select("product_code"))
    )


def reconcile_forecast_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all rule-based forecasts so that product forecasts sum to the category and market totals."""
    master = load(spark, data_dir, PRODUCTS)
    with backtested(load(spark, data_dir, SALES), master, BASELINE) as forecaster:
        return reconcile(forecaster.forecasts(), master)


RECONCILE_FORECAST_HIERARCHY_SQL = f"""
    WITH bases AS ({BASELINE_MONTHS_SQL}),
    products AS (
        SELECT p.market, p.item, p.date, category, p.quantity AS base, c.quantity AS category_base,
               CASE WHEN category IS NULL THEN base
                    WHEN sum(base) OVER siblings = 0 THEN c.quantity / count(*) OVER siblings
                    ELSE c.quantity * base / sum(base) OVER siblings END AS middle_out
        FROM bases p LEFT JOIN {PRODUCTS_SQL} ON p.item = product_code
        LEFT JOIN bases c ON c.level = 'category' AND c.market = p.market AND c.item = category AND c.date = p.date
        WHERE p.level = 'product' WINDOW siblings AS (PARTITION BY p.market, category, p.date))
    SELECT 'product' AS level, market, item, date, base, base AS bottom_up, middle_out FROM products
    UNION ALL SELECT 'category', market, category, date, category_base, sum(base), sum(middle_out)
              FROM products WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'market', market, market, date, NULL, sum(base), sum(middle_out) FROM products GROUP BY ALL"""


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submission's error with the rule-based baseline's on the same rows, by market and level."""
    actuals = load(spark, data_dir, ACTUALS)
    submissions = load(spark, data_dir, SUBMISSIONS)
    return scoring.value_added(
        actuals, submissions, baseline_recursive_forecast(spark, data_dir)
    )


FORECAST_VALUE_ADDED_SQL = f"""
    WITH cells AS (
        SELECT submission_name, level, market, t.unique_code, y, p AS own, quantity AS rules
        FROM {PAIRS_SQL} JOIN ({ROUTE_TEMPLATE_SQL}) t USING (id) JOIN ({BASELINE_RECURSIVE_FORECAST_SQL}) USING (id)),
    errors AS (
        SELECT submission_name, level, market, unique_code, author, {SERIES_ERROR_SQL} AS error
        FROM cells UNPIVOT (p FOR author IN (own, rules)) GROUP BY ALL),
    compared AS (
        SELECT submission_name, level, market, coalesce(max(error) FILTER (author = 'own'), 0) AS own,
               coalesce(max(error) FILTER (author = 'rules'), 0) AS rules
        FROM errors GROUP BY 1, 2, 3, unique_code HAVING count(error) > 0)
    SELECT submission_name, level, market, count(*) AS series, avg(own) AS submission_error,
           avg(rules) AS baseline_error, avg(rules - own) AS value_added,
           count(*) FILTER (own < rules - 1e-6) AS wins, count(*) FILTER (own > rules + 1e-6) AS losses
    FROM compared GROUP BY ALL"""
