"""Queries that prepare sales, build the monthly panels and analyze their time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.operators import panels, preparation, timeseries
from demandloom.operators.ordering import sample_rows
from demandloom.operators.series import (
    CATEGORY,
    PRODUCT,
    Level,
    all_series,
    demand_series,
    label_codes,
    series_from_sales,
)
from demandloom.queries.common import (
    ENRICHED_SQL,
    MONTH_SQL,
    PRODUCTS_SQL,
    autocorrelation_sql,
    correlation_sql,
    decomposition_sql,
)
from demandloom.settings import Calendar, FoldSettings
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.tables import load


def load_series(spark: SparkSession, data_dir: str, level: Level) -> DataFrame:
    """Load the demand series for a level over the default calendar."""
    return series_from_sales(
        level, load(spark, data_dir, SALES), load(spark, data_dir, PRODUCTS)
    )


def clean_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare sales for forecasting: clip returns to 0, truncate dates to the month and join product attributes."""
    sales = preparation.clean_sales(load(spark, data_dir, SALES))
    return preparation.enrich_sales(sales, load(spark, data_dir, PRODUCTS))


CLEAN_ENRICHED_SALES_SQL = f"""
    SELECT * REPLACE ({MONTH_SQL} AS date, if(quantity < 0, 0, quantity) AS quantity) FROM {ENRICHED_SQL}"""


def calendar_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw sales for analysis with date parts, the product hierarchy and the structure key."""
    return preparation.enrich_for_analysis(
        load(spark, data_dir, SALES), load(spark, data_dir, PRODUCTS)
    )


CALENDAR_ENRICHED_SALES_SQL = f"""
    SELECT *, category || '_' || structure_code AS structure
    FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
                 {MONTH_SQL} AS year_month, (isodow(date) - 1)::INT AS day_of_week, week(date)::INT AS week_of_year
          FROM sales_history)
    LEFT JOIN {PRODUCTS_SQL} USING (product_code)"""


def _grid_sql(item_col: str) -> str:
    return f"""(
        SELECT market, {item_col}, date, coalesce(quantity, 0) AS quantity
        FROM (SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH))::DATE AS date
              FROM (SELECT DISTINCT market, {item_col} FROM {ENRICHED_SQL} WHERE {item_col} IS NOT NULL))
        LEFT JOIN (SELECT market, {item_col}, date, sum(quantity) AS quantity
                   FROM ({CLEAN_ENRICHED_SALES_SQL}) GROUP BY ALL)
        USING (market, {item_col}, date))"""


def product_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-free monthly demand of every market and product, with attributes and label codes."""
    return panels.month_grid(load_series(spark, data_dir, PRODUCT), PRODUCT)


PRODUCT_MONTH_GRID_SQL = f"""
    SELECT *, (dense_rank() OVER (ORDER BY brand) - 1)::INT AS brand_le,
           (dense_rank() OVER (ORDER BY factory) - 1)::INT AS factory_le,
           market || '-' || product_code AS unique_code
    FROM (SELECT market, product_code, date, quantity, category, coalesce(brand, 'NA') AS brand,
                 coalesce(factory, 'NA') AS factory, start_production_date, end_production_date
          FROM {_grid_sql("product_code")} LEFT JOIN {PRODUCTS_SQL} USING (product_code))"""


def brand_and_factory_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand and factory label encodings used in the product panel."""
    sold_skus = load(spark, data_dir, SALES).select("product_code").distinct()
    products = preparation.deduplicate_products(load(spark, data_dir, PRODUCTS))
    return label_codes(
        sold_skus.join(products, "product_code", "left"), ["brand", "factory"]
    )


BRAND_AND_FACTORY_CODES_SQL = f"""
    WITH grid AS ({PRODUCT_MONTH_GRID_SQL})
    SELECT 'brand' AS attribute, brand AS label, brand_le AS code FROM grid
    UNION SELECT 'factory', factory, factory_le FROM grid"""


def category_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-free monthly demand of every market and category, with its breadth in products and brands."""
    return panels.month_grid(load_series(spark, data_dir, CATEGORY), CATEGORY)


CATEGORY_MONTH_GRID_SQL = f"""
    SELECT *, market || '-' || category AS unique_code
    FROM {_grid_sql("category")}
    JOIN (SELECT market, category, count(DISTINCT product_code) AS cat_product_count,
                 count(DISTINCT brand) AS cat_brand_diversity
          FROM {ENRICHED_SQL} GROUP BY 1, 2)
    USING (market, category)"""

_FEATURES_SQL = f"""
    {", ".join(f"lag(quantity, {k}, 0) OVER w AS lag_{k}" for k in (1, 2, 3, 6, 12))},
    coalesce(avg(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS roll_mean_3,
    coalesce(avg(quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS roll_mean_6,
    coalesce(avg(quantity) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0) AS roll_mean_12,
    (quantity = 0)::INT AS is_zero_sale,
    if(row_number() OVER w > 6, sum((quantity = 0)::INT) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0)::INT
        AS rolling_zero_count_6,
    if(row_number() OVER w > 12, avg((quantity > 0)::INT) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0)
        AS sale_probability_12,
    month(date)::INT AS month, year(date)::INT AS year, quarter(date)::INT AS quarter,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    lag_1 / (lag_3 + 1e-9) AS lag_ratio_1_3, roll_mean_3 / (roll_mean_12 + 1e-9) AS roll_ratio_3_12"""


def product_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-level training table: demand with lag, rolling, seasonal and product age features."""
    return panels.feature_panel(load_series(spark, data_dir, PRODUCT), PRODUCT)


PRODUCT_FEATURE_PANEL_SQL = f"""
    SELECT market, product_code, date, quantity, brand_le, factory_le, {_FEATURES_SQL},
           coalesce(date_diff('month', start_production_date, date), 0)::INT AS start_prod_months
    FROM ({PRODUCT_MONTH_GRID_SQL}) WINDOW w AS (PARTITION BY market, product_code ORDER BY date)"""


def category_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category-level training table: demand with assortment size, lag, rolling and seasonal features."""
    return panels.feature_panel(load_series(spark, data_dir, CATEGORY), CATEGORY)


CATEGORY_FEATURE_PANEL_SQL = f"""
    SELECT market, category, date, quantity, cat_product_count, cat_brand_diversity, {_FEATURES_SQL}
    FROM ({CATEGORY_MONTH_GRID_SQL}) WINDOW w AS (PARTITION BY market, category ORDER BY date)"""


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the product panel into expanding-window folds in which training always precedes validation."""
    monthly_demand = panels.explode_months(
        demand_series(load(spark, data_dir, SALES))
    ).drop("history", "position")
    fold_assignments = panels.assign_folds(
        monthly_demand, FoldSettings().over(Calendar())
    )
    return fold_assignments.select(
        "fold", *PRODUCT.keys, "date", "role", "train_end", "val_end", "quantity"
    )


ASSIGN_CV_FOLDS_SQL = f"""
    SELECT fold, market, product_code, date, if(date = val_end, 'validation', 'train') AS role,
           (val_end - INTERVAL 1 MONTH)::DATE AS train_end, val_end, quantity
    FROM {_grid_sql("product_code")}
    JOIN (VALUES (0, DATE '2024-08-01'), (1, DATE '2024-09-01'), (2, DATE '2024-10-01')) folds(fold, val_end)
    ON date <= val_end"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize product-level model features with a z-score scaler fitted on the latest fold's training months."""
    panel = product_feature_panel(spark, data_dir)
    feature_cols = panels.model_features(panel)
    is_train = col("date") <= FoldSettings().over(Calendar())[-1].train_end
    scaled_panel = panels.ZScoreScaler.fit(panel.filter(is_train), feature_cols).apply(
        panel
    )
    return scaled_panel.select(
        *PRODUCT.keys, "date", is_train.alias("is_train"), "quantity", *feature_cols
    )


_MODEL_FEATURES_SQL = (
    "COLUMNS(* EXCLUDE (market, product_code, date, is_train, quantity, is_zero_sale))"
)
STANDARDIZED_FEATURES_SQL = f"""
    SELECT market, product_code, date, is_train, quantity,
           ({_MODEL_FEATURES_SQL} - avg({_MODEL_FEATURES_SQL}) FILTER (is_train) OVER ())
           / coalesce(nullif(stddev_pop({_MODEL_FEATURES_SQL}) FILTER (is_train) OVER (), 0), 1)
    FROM (SELECT *, date <= DATE '2024-09-01' AS is_train FROM ({PRODUCT_FEATURE_PANEL_SQL}))"""


def sample_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 50,000 product panel rows, with their lag and rolling features."""
    panel = panels.feature_panel(demand_series(load(spark, data_dir, SALES)), PRODUCT)
    keys = [*PRODUCT.keys, "date"]
    return sample_rows(
        panel.select(*keys, "quantity", *panels.history_features(panel)), keys
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly product demand with its lag and rolling features, over the whole panel."""
    return panels.feature_correlations(load(spark, data_dir, SALES))


FEATURE_CORRELATIONS_SQL = correlation_sql(
    PRODUCT_FEATURE_PANEL_SQL,
    """quantity, lag_1, lag_2, lag_3, lag_6, lag_12, roll_mean_3, roll_mean_6, roll_mean_12,
       rolling_zero_count_6, lag_ratio_1_3, roll_ratio_3_12""",
)

SERIES_MONTHS_SQL = f"""
    SELECT 'product' AS level, market, product_code AS item, date, quantity FROM {_grid_sql("product_code")}
    UNION ALL SELECT 'category', * FROM {_grid_sql("category")}"""


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every product and category series into trend, seasonal index and residual."""
    series = all_series(load(spark, data_dir, SALES), load(spark, data_dir, PRODUCTS))
    return timeseries.seasonal_decompose(series, ["level", "market", "item"])


SERIES_DECOMPOSITION_SQL = decomposition_sql(SERIES_MONTHS_SQL, "level, market, item")


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of every product and category series."""
    series = all_series(load(spark, data_dir, SALES), load(spark, data_dir, PRODUCTS))
    return timeseries.autocorrelation(series, ["level", "market", "item"])


SERIES_AUTOCORRELATION_SQL = autocorrelation_sql(
    SERIES_MONTHS_SQL, "level, market, item"
)
