"""Queries that compare submitted forecasts with the actuals."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import scoring
from demandloom.queries.common import rollups
from demandloom.queries.demand import ABC_CLASSES_SQL, SKU_DEMAND_CLASSES_SQL
from demandloom.reports.demand import sku_segments
from demandloom.sources.schemas import ACTUALS, SUBMISSIONS
from demandloom.sources.tables import load

PAIRS_SQL = """(
    SELECT id, submission_name, unique_code, date, coalesce(a.quantity, 0) AS y,
           if(trim(s.quantity, ' ') SIMILAR TO '[0-9eE.+-]*[0-9.]' AND isfinite(try_cast(s.quantity AS DOUBLE)),
              try_cast(s.quantity AS DOUBLE), 0) AS p
    FROM forecast_submissions s JOIN forecast_actuals a USING (id))"""

VOLUMES_SQL = "count(*) AS pairs, sum(y) AS actual_qty, sum(p) AS forecast_qty"

ERROR_SQL = "(sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9)"

SERIES_ERROR_SQL = (
    f"CASE WHEN sum(abs(y)) > 0 THEN {ERROR_SQL} WHEN sum(abs(p)) > 0 THEN 1 END"
)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.pair_with_actuals(
        load(spark, data_dir, ACTUALS), load(spark, data_dir, SUBMISSIONS)
    )


def pooled_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's volume-weighted error by level and month."""
    return scoring.errors_by_level_and_month(
        _pairs(spark, data_dir), ["submission_name"]
    ).drop("abs_error")


POOLED_FORECAST_ERROR_SQL = f"""
    SELECT submission_name, if(unique_code LIKE '%CAT%', 'category', 'product') AS level, date, {VOLUMES_SQL},
           {ERROR_SQL} AS error
    FROM {PAIRS_SQL} GROUP BY 1, 2, 3"""


def series_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error per submission and series, to show which series drive the score."""
    return scoring.series_errors(
        _pairs(spark, data_dir), ["submission_name", "unique_code"]
    )


SERIES_FORECAST_ERROR_SQL = f"""
    SELECT submission_name, unique_code, {VOLUMES_SQL}, {SERIES_ERROR_SQL} AS error
    FROM {PAIRS_SQL} GROUP BY 1, 2"""


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission and score it relative to the baseline error (higher is better)."""
    return scoring.score_submissions(
        load(spark, data_dir, ACTUALS), load(spark, data_dir, SUBMISSIONS)
    )


SCORE_SUBMISSIONS_SQL = f"""
    WITH statuses AS (
        SELECT submission_name, if(max(uses) > 1, 'repeated_id', 'scored') AS status
        FROM (SELECT submission_name, id, count(id) AS uses FROM forecast_submissions GROUP BY 1, 2) GROUP BY 1)
    SELECT * FROM statuses LEFT JOIN (
        SELECT submission_name, coalesce(sum(pairs), 0)::BIGINT AS pairs, count(error) AS scored_groups,
               coalesce(avg(error), 0) AS group_error, 0.8775865632406377 / (group_error + 1e-9) AS score
        FROM statuses LEFT JOIN ({SERIES_FORECAST_ERROR_SQL}) USING (submission_name)
        WHERE status = 'scored' GROUP BY 1)
    USING (submission_name)"""


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each submission's product-level error by ABC class and demand class."""
    segments = sku_segments(rollups(spark, data_dir))
    return scoring.errors_by_segment(
        series_forecast_error(spark, data_dir), segments, ["submission_name"]
    )


FORECAST_ERROR_BY_SEGMENT_SQL = f"""
    SELECT submission_name, coalesce(abc_class, 'No history') AS abc_class,
           coalesce(demand_class, 'No history') AS demand_class, count(*) AS series,
           sum(actual_qty) AS actual_qty, sum(forecast_qty) AS forecast_qty, avg(error) AS mean_error
    FROM (SELECT *, substr(unique_code, strpos(unique_code, '-') + 1) AS product_code
          FROM ({SERIES_FORECAST_ERROR_SQL})
          WHERE error IS NOT NULL AND unique_code LIKE '%-%' AND unique_code NOT LIKE '%CAT%')
    LEFT JOIN ({ABC_CLASSES_SQL}) USING (product_code) LEFT JOIN ({SKU_DEMAND_CLASSES_SQL}) USING (product_code)
    GROUP BY 1, 2, 3"""
