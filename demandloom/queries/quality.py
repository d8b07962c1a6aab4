"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.queries.common import ENRICHED_SQL, MEMBER_ROWS_SQL, MONTH_SQL, rollups
from demandloom.reports import quality
from demandloom.sources.schemas import PRODUCTS, SALES


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sales and the product master: duplicates, quantity signs, product code overlap and join integrity."""
    return quality.data_quality_report(rollups(spark, data_dir))


DATA_QUALITY_REPORT_SQL = """
    WITH sold AS (SELECT product_code FROM sales_history), listed AS (SELECT product_code FROM product_master),
    joined AS (SELECT * FROM sales_history LEFT JOIN product_master USING (product_code))
    SELECT count(*) AS sales_rows, (SELECT count(*) FROM listed) AS master_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_history)) AS sales_duplicates,
           (SELECT count(*) - count(DISTINCT m) FROM product_master m) AS master_duplicates,
           count(*) - count(quantity) AS null_rows, count(*) FILTER (quantity < 0) AS negative_rows,
           count(*) FILTER (quantity = 0) AS zero_rows, count(*) FILTER (quantity > 0) AS positive_rows,
           100 * negative_rows / nullif(sales_rows, 0) AS negative_pct,
           100 * zero_rows / nullif(sales_rows, 0) AS zero_pct,
           100 * positive_rows / nullif(sales_rows, 0) AS positive_pct,
           (SELECT count(*) FROM (FROM sold EXCEPT FROM listed)) AS codes_only_in_sales,
           (SELECT count(*) FROM (FROM listed EXCEPT FROM sold)) AS codes_only_in_master,
           (SELECT count(*) FROM (FROM listed INTERSECT FROM sold)) AS codes_in_both,
           (SELECT count(*) FROM joined) AS joined_rows,
           (SELECT count(DISTINCT product_code) FROM joined WHERE category IS NULL) AS codes_without_category
    FROM sales_history"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the sales and product master tables."""
    return quality.profile_columns(rollups(spark, data_dir))


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    mode_sql = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    numeric_stats = f"""avg({column}) AS mean_value, stddev_samp({column}) AS std_value, min({column}) AS min_value,
        quantile_cont({column}, 0.25) AS q1, median({column}) AS median, quantile_cont({column}, 0.75) AS q3,
        max({column}) AS max_value"""
    mode_stats = f"(SELECT {column}::VARCHAR {mode_sql}) AS top_value, (SELECT count(*) {mode_sql}) AS top_count"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
               count(*) AS row_count, count({column}) AS non_null, count(DISTINCT {column}) AS distinct_values,
               {numeric_stats if data_type == "double" else mode_stats}
        FROM {table}"""


_PROFILES_SQL = " UNION ALL BY NAME ".join(
    _column_profile_sql(table.name, column, data_type.simpleString())
    for table in (SALES, PRODUCTS)
    for column, data_type in table.columns.items()
)
PROFILE_COLUMNS_SQL = f"SELECT * EXCLUDE (top_value, top_count), top_value, top_count FROM ({_PROFILES_SQL})"


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales and product master columns that contain nulls, ranked by descending null count."""
    return quality.missing_values(rollups(spark, data_dir))


MISSING_VALUES_SQL = f"""
    SELECT table_name, column_name, row_count - non_null AS missing_count,
           100 * missing_count / row_count AS missing_pct,
           row_number() OVER (PARTITION BY table_name ORDER BY non_null, column_name)::INT AS rank
    FROM ({_PROFILES_SQL}) WHERE non_null < row_count"""


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of null columns."""
    return quality.null_patterns(rollups(spark, data_dir))


NULL_PATTERNS_SQL = " UNION ALL ".join(f"""SELECT '{table.name}' AS table_name,
               concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in table.columns)})
                   AS missing_columns,
               count(*) AS row_count
        FROM {table.name} GROUP BY 2""" for table in (SALES, PRODUCTS))


def product_code_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product code as present in sales, the product master or both, to help fix master data gaps."""
    return quality.product_code_overlap(rollups(spark, data_dir))


PRODUCT_CODE_OVERLAP_SQL = """
    SELECT product_code,
           CASE WHEN bool_and(sold) THEN 'sales_only' WHEN bool_or(sold) THEN 'both' ELSE 'master_only' END
               AS presence,
           count(*) FILTER (sold) AS sales_rows, count(*) FILTER (NOT sold) AS master_rows
    FROM (SELECT product_code, true AS sold FROM sales_history
          UNION ALL SELECT product_code, false FROM product_master)
    GROUP BY 1"""


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales date range and the number of distinct members with sales at each hierarchy level."""
    return quality.coverage_summary(rollups(spark, data_dir))


COVERAGE_SUMMARY_SQL = f"""
    SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT {MONTH_SQL}) AS months,
           count(DISTINCT year(date)) AS years, count(DISTINCT business_line_code) AS business_line_codes,
           count(DISTINCT sector) AS sectors, count(DISTINCT business_line) AS business_lines,
           count(DISTINCT category) AS categories,
           count(DISTINCT category || '_' || structure_code) AS structures, count(DISTINCT product_code) AS skus
    FROM {ENRICHED_SQL}"""


def panel_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sparsity of the market-by-month panel at product, category and brand level."""
    return quality.panel_sparsity(rollups(spark, data_dir))


_OBSERVED_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, count(DISTINCT (market, {column})) AS combinations,
               count(DISTINCT (market, {column}, date)) AS actual_cells,
               (SELECT count(*) FROM days WHERE day(d) = 1) AS periods
        FROM {ENRICHED_SQL} WHERE {column} IS NOT NULL"""
    for level, column in quality.SPARSITY_LEVELS.items()
)
PANEL_SPARSITY_SQL = f"""
    WITH days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM sales_history)
    SELECT level, combinations, periods, combinations * periods AS expected_cells, actual_cells,
           expected_cells - actual_cells AS missing_cells,
           100 * missing_cells / nullif(expected_cells, 0) AS missing_pct,
           missing_cells / nullif(expected_cells, 0) AS sparsity
    FROM ({_OBSERVED_CELLS_SQL})"""


def zero_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets and categories by their share of zero-quantity rows."""
    return quality.zero_rates(rollups(spark, data_dir))


ZERO_RATES_SQL = f"""
    SELECT dimension, member, count(*) AS row_count, count(*) FILTER (quantity = 0) AS zero_rows,
           100 * zero_rows / row_count AS zero_pct,
           row_number() OVER (PARTITION BY dimension ORDER BY zero_pct DESC, member)::INT AS rank
    FROM {MEMBER_ROWS_SQL} WHERE dimension IN ('market', 'category') GROUP BY 1, 2"""
