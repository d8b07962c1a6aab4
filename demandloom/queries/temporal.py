"""Queries on trends, growth and seasonality."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.queries.common import (
    ENRICHED_SQL,
    MARKET_SCOPES_SQL,
    MEMBER_ROWS_SQL,
    MONTH_SQL,
    RANKED_MEMBERS_SQL,
    autocorrelation_sql,
    box_stats_sql,
    decomposition_sql,
    rollups,
)
from demandloom.reports import temporal


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total monthly demand and its trailing three-month moving average."""
    return temporal.monthly_sales_trend(rollups(spark, data_dir))


MONTHLY_SALES_TREND_SQL = f"""
    SELECT *, (total_qty + lag(total_qty) OVER w + lag(total_qty, 2) OVER w) / 3 AS moving_avg_3
    FROM (SELECT {MONTH_SQL} AS month_start, sum(greatest(quantity, 0)) AS total_qty FROM sales_history GROUP BY 1)
    WINDOW w AS (ORDER BY month_start)"""


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and monthly totals with period-over-period growth rates."""
    return temporal.period_growth(rollups(spark, data_dir))


PERIOD_GROWTH_SQL = """
    WITH totals AS (
        SELECT grain, date_trunc(grain, date)::DATE AS period_start, coalesce(sum(quantity), 0) AS total_qty
        FROM (SELECT *, unnest(['year', 'month']) AS grain FROM sales_history) GROUP BY 1, 2),
    grown AS (
        SELECT *, 100 * (total_qty / nullif(lag(total_qty) OVER (PARTITION BY grain ORDER BY period_start), 0) - 1)
                  AS growth_pct
        FROM totals)
    SELECT *, if(grain = 'month', (growth_pct + lag(growth_pct) OVER w + lag(growth_pct, 2) OVER w) / 3, NULL)
              AS growth_avg_3
    FROM grown WINDOW w AS (PARTITION BY grain ORDER BY period_start)"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean quantity per record by calendar month and quarter, and by month for the top five markets."""
    return temporal.seasonal_profile(rollups(spark, data_dir))


SEASONAL_PROFILE_SQL = f"""
    SELECT scope, member, 'month' AS part, month(date)::INT AS period, count(quantity) AS records,
           avg(quantity) AS mean_qty
    FROM {MARKET_SCOPES_SQL}
    WHERE scope = 'all' OR member IN (SELECT member FROM {RANKED_MEMBERS_SQL} WHERE dimension = 'market' AND rank <= 5)
    GROUP BY 1, 2, 4
    UNION ALL
    SELECT 'all', 'all', 'quarter', quarter(date)::INT, count(quantity), avg(quantity) FROM sales_history GROUP BY 4"""


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals as a month-by-year matrix in long format."""
    return temporal.year_month_matrix(rollups(spark, data_dir))


YEAR_MONTH_MATRIX_SQL = """
    WITH cells AS (
        SELECT month(date)::INT AS month, year(date)::INT AS year, coalesce(sum(quantity), 0) AS total_qty
        FROM sales_history GROUP BY 1, 2)
    SELECT * FROM (SELECT DISTINCT month, unnest((SELECT list(DISTINCT year) FROM cells)) AS year FROM cells)
    LEFT JOIN cells USING (month, year)"""


def seasonal_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of total demand for each calendar month across years."""
    return temporal.seasonal_spread(rollups(spark, data_dir))


SEASONAL_SPREAD_SQL = box_stats_sql(
    f"SELECT month(month_start)::INT AS month, total_qty AS x FROM ({MONTHLY_SALES_TREND_SQL})",
    "month",
    "years",
)


def seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak month, lowest month and seasonal variation, overall and per market."""
    return temporal.seasonal_extremes(rollups(spark, data_dir))


SEASONAL_EXTREMES_SQL = f"""
    SELECT scope, member, first(m ORDER BY mean DESC, m) AS peak_month, max(mean) AS peak_mean,
           first(m ORDER BY mean, m) AS low_month, min(mean) AS low_mean,
           100 * (peak_mean - low_mean) / nullif(avg(mean), 0) AS variation_pct
    FROM (SELECT scope, member, month(date)::INT AS m, avg(quantity) AS mean
          FROM {MARKET_SCOPES_SQL} WHERE quantity IS NOT NULL GROUP BY ALL)
    GROUP BY 1, 2"""


def seasonality_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories from most to least seasonal."""
    return temporal.seasonality_strength(rollups(spark, data_dir))


SEASONALITY_STRENGTH_SQL = f"""
    SELECT category, count(mean)::INT AS months, if(avg(mean) > 0, stddev_samp(mean) / avg(mean), NULL) AS strength,
           row_number() OVER (ORDER BY strength DESC NULLS LAST, category)::INT AS rank
    FROM (SELECT category, month(date), avg(quantity) AS mean FROM {ENRICHED_SQL} GROUP BY ALL)
    WHERE category IS NOT NULL GROUP BY 1"""


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 markets by year-over-year growth in the latest year."""
    return temporal.market_growth(rollups(spark, data_dir))


MARKET_GROWTH_SQL = """
    WITH totals AS (
        SELECT market, year(date)::INT AS y, coalesce(sum(quantity), 0) AS qty FROM sales_history GROUP BY 1, 2),
    padded AS (
        SELECT market, y, last_value(qty IGNORE NULLS) OVER (PARTITION BY market ORDER BY y) AS qty
        FROM (SELECT DISTINCT market, unnest((SELECT list(DISTINCT y) FROM totals)) AS y FROM totals)
        LEFT JOIN totals USING (market, y)),
    steps AS (
        SELECT market, lag(y) OVER w AS previous_year, y AS latest_year, lag(qty) OVER w AS previous_qty,
               qty AS latest_qty, 100 * (qty / nullif(previous_qty, 0) - 1) AS growth_pct
        FROM padded WINDOW w AS (PARTITION BY market ORDER BY y))
    SELECT market, row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, market)::INT AS rank, * EXCLUDE market
    FROM steps WHERE latest_year = (SELECT max(y) FROM totals) AND previous_year IS NOT NULL QUALIFY rank <= 20"""


def top_member_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for the top five markets and categories by volume."""
    return temporal.top_member_trends(rollups(spark, data_dir))


TOP_MEMBER_TRENDS_SQL = f"""
    SELECT dimension, member, rank, {MONTH_SQL} AS month_start, coalesce(sum(quantity), 0) AS total_qty
    FROM {MEMBER_ROWS_SQL} JOIN {RANKED_MEMBERS_SQL} USING (dimension, member)
    WHERE dimension IN ('market', 'category') AND rank <= 5 GROUP BY ALL"""

_TOTAL_SERIES_SQL = f"""
    WITH totals AS (SELECT {MONTH_SQL} AS date, sum(quantity) AS quantity FROM sales_history GROUP BY 1)
    SELECT 'all' AS scope, date, coalesce(quantity, 0) AS quantity
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM totals)
    LEFT JOIN totals USING (date)"""


def total_sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose total monthly sales into trend, seasonal index and residual."""
    return temporal.total_sales_decomposition(rollups(spark, data_dir))


TOTAL_SALES_DECOMPOSITION_SQL = (
    f"SELECT * EXCLUDE scope FROM ({decomposition_sql(_TOTAL_SERIES_SQL, 'scope')})"
)


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index of total sales for each calendar month."""
    return temporal.seasonal_indices(rollups(spark, data_dir))


SEASONAL_INDICES_SQL = f"""
    SELECT DISTINCT month(date)::INT AS month, seasonal
    FROM ({TOTAL_SALES_DECOMPOSITION_SQL}) WHERE seasonal IS NOT NULL"""


def total_sales_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of total monthly sales up to lag 12."""
    return temporal.total_sales_autocorrelation(rollups(spark, data_dir))


TOTAL_SALES_AUTOCORRELATION_SQL = (
    f"SELECT * EXCLUDE scope FROM ({autocorrelation_sql(_TOTAL_SERIES_SQL, 'scope')})"
)
