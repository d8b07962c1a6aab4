"""Shared inputs and SQL fragments for the queries."""

from pyspark.sql import SparkSession

from demandloom.reports.rollups import SalesRollups
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.tables import load


def rollups(spark: SparkSession, data_dir: str) -> SalesRollups:
    return SalesRollups(load(spark, data_dir, SALES), load(spark, data_dir, PRODUCTS))


PRODUCTS_SQL = "(SELECT DISTINCT * FROM product_master)"

ENRICHED_SQL = (
    f"(SELECT * FROM sales_history LEFT JOIN {PRODUCTS_SQL} USING (product_code))"
)

MEMBER_ROWS_SQL = f"""(
    SELECT dimension, member, product_code, date, quantity
    FROM {ENRICHED_SQL} UNPIVOT (member FOR dimension IN (market, category, brand, factory)))"""

SKU_TOTALS_SQL = "(SELECT product_code, coalesce(sum(quantity), 0) AS total_qty FROM sales_history GROUP BY 1)"

RANKED_MEMBERS_SQL = f"""(
    SELECT dimension, member, coalesce(sum(quantity), 0) AS total_qty,
           row_number() OVER (PARTITION BY dimension ORDER BY total_qty DESC, member)::INT AS rank
    FROM {MEMBER_ROWS_SQL} GROUP BY 1, 2)"""

MARKET_SCOPES_SQL = """(
    SELECT 'all' AS scope, 'all' AS member, date, quantity FROM sales_history
    UNION ALL SELECT 'market', market, date, quantity FROM sales_history)"""

MONTH_SQL = "date_trunc('month', date)::DATE"


def round_2dp_sql(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


def box_stats_sql(source_sql: str, keys: str, count_alias: str) -> str:
    """Build SQL for the box plot statistics of column `x` in `source_sql`, grouped by `keys`."""
    within_fences = "x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
        SELECT {keys}, count(*) AS {count_alias}, q1, median, q3, min(x) FILTER ({within_fences}) AS whisker_low,
               max(x) FILTER ({within_fences}) AS whisker_high, count(*) FILTER (NOT {within_fences}) AS outliers
        FROM (SELECT *, quantile_cont(x, 0.25) OVER w AS q1, quantile_cont(x, 0.5) OVER w AS median,
                     quantile_cont(x, 0.75) OVER w AS q3
              FROM ({source_sql}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY {keys}))
        GROUP BY ALL"""


def histogram_sql(source_sql: str, key: str, count_alias: str) -> str:
    """Build SQL for histograms of `source_sql`, which must have the columns `key`, `bins` and `x`."""
    return f"""
        WITH points AS (SELECT * FROM ({source_sql}) WHERE x IS NOT NULL),
        ranges AS (
            SELECT {key}, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                   max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM points GROUP BY 1, 2),
        filled AS (
            SELECT {key}, least(floor(bins * (x - lo) / (hi - lo)), bins - 1)::INT AS bin, count(*) AS n
            FROM points JOIN ranges USING ({key}, bins) GROUP BY 1, 2)
        SELECT {key}, bin, lo + (hi - lo) / bins * bin AS bin_low,
               lo + (hi - lo) / bins * (bin + 1) AS bin_high, coalesce(n, 0) AS {count_alias}
        FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN filled USING ({key}, bin)"""


def correlation_sql(source_sql: str, measures: str) -> str:
    """Build SQL for pairwise Pearson correlations of `measures`, a comma-separated list of `source_sql` columns."""
    names = [name.strip() for name in measures.split(",")]
    return f"""
        WITH names AS (SELECT unnest({names}) AS name, generate_subscripts({names}, 1) AS place),
        points AS (
            SELECT a.name AS measure_a, b.name AS measure_b, v[a.place] AS x, v[b.place] AS y
            FROM names a JOIN names b ON true LEFT JOIN (SELECT [{measures}]::DOUBLE[] AS v FROM ({source_sql}))
                 ON v[a.place] + v[b.place] IS NOT NULL)
        SELECT measure_a, measure_b, count(x) AS pairs,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
        FROM points GROUP BY 1, 2"""


def decomposition_sql(monthly_sql: str, keys: str) -> str:
    """Build SQL for a multiplicative decomposition of `monthly_sql`, which must have `keys`, `date` and `quantity`."""
    return f"""
        WITH trended AS (
            SELECT *, CASE WHEN count(*) OVER series >= 24 AND min(quantity) OVER series > 0
                      THEN (sum(quantity) OVER (timeline ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                            + (lag(quantity, 6) OVER timeline + lead(quantity, 6) OVER timeline) / 2) / 12
                      END AS trend
            FROM ({monthly_sql})
            WINDOW series AS (PARTITION BY {keys}), timeline AS (PARTITION BY {keys} ORDER BY date)),
        seasons AS (
            SELECT {keys}, month(date) AS season,
                   avg(quantity / trend) / avg(avg(quantity / trend)) OVER (PARTITION BY {keys}) AS seasonal
            FROM trended GROUP BY {keys}, month(date))
        SELECT {keys}, date, quantity, trend, seasonal, quantity / (trend * seasonal) AS residual
        FROM (SELECT *, month(date) AS season FROM trended) JOIN seasons USING ({keys}, season)"""


def autocorrelation_sql(monthly_sql: str, keys: str) -> str:
    """Build SQL for the ACF and PACF up to lag 12 of `monthly_sql`, which must have `keys`, `date` and `quantity`."""
    return f"""
        WITH RECURSIVE centred AS (
            SELECT {keys}, date, quantity - avg(quantity) OVER w AS d, count(*) OVER w AS n,
                   min(quantity) OVER w < max(quantity) OVER w AS varies
            FROM ({monthly_sql}) WINDOW w AS (PARTITION BY {keys})),
        shifted AS (
            SELECT *, lag(d, k) OVER (PARTITION BY {keys}, k ORDER BY date) AS earlier
            FROM (SELECT *, unnest(range(least(n, 13)))::INT AS k FROM centred)),
        acfs AS (
            SELECT {keys}, k, n, CASE WHEN varies THEN sum(d * earlier) / sum(d * d) END AS acf
            FROM shifted GROUP BY {keys}, k, n, varies),
        fits AS (
            SELECT {keys}, list(acf ORDER BY k)[2:] AS r, 0 AS k, []::DOUBLE[] AS phi, 1::DOUBLE AS pacf
            FROM acfs WHERE acf IS NOT NULL GROUP BY {keys}
            UNION ALL
            SELECT {keys}, r, k + 1, [phi[j] - step * phi[k + 1 - j] FOR j IN range(1, k + 1)] || [step], step
            FROM (SELECT *,
                    (r[k + 1] - coalesce(list_sum([phi[j] * r[k + 1 - j] FOR j IN range(1, k + 1)]), 0))
                    / (1 - coalesce(list_sum([phi[j] * r[j] FOR j IN range(1, k + 1)]), 0)) AS step
                  FROM fits WHERE k < len(r)))
        SELECT {keys}, k AS lag, acf,
               CASE WHEN acf IS NULL THEN NULL WHEN k = 0 THEN 0
                    ELSE 1.96 * sqrt((2 * sum(acf * acf) OVER earlier - 1) / n) END AS acf_band,
               pacf, CASE WHEN acf IS NULL THEN NULL WHEN k = 0 THEN 0 ELSE 1.96 / sqrt(n) END AS pacf_band
        FROM acfs LEFT JOIN fits USING ({keys}, k)
        WINDOW earlier AS (PARTITION BY {keys} ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
