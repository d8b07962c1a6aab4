"""Queries that train demand models and fill the forecast template."""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from demandloom.models.presets import RULE_MEMBERS, TRAINED_MEMBERS, boosted_only
from demandloom.models.store import ModelStore
from demandloom.operators import template
from demandloom.operators.scoring import horizon_accuracy, score_forecast
from demandloom.operators.series import CATEGORY, PRODUCT, SERIES_ATTRIBUTES, Level
from demandloom.plans.forecast import (
    ForecastConfig,
    Forecaster,
    backtested,
    run_forecast,
    predict_holdout,
)
from demandloom.queries.panels import (
    PRODUCT_MONTH_GRID_SQL,
    SERIES_MONTHS_SQL,
    load_series,
)
from demandloom.queries.scoring import ERROR_SQL, SERIES_ERROR_SQL
from demandloom.sources.schemas import ACTUALS, PRODUCTS, SALES, TEMPLATE
from demandloom.sources.tables import load, table_path
from demandloom.workspace import new_scratch_path

# The ensemble queries all report on the same training run, so they share fitted models within a process.
ENSEMBLE = ForecastConfig(members=TRAINED_MEMBERS, store=ModelStore())
BASELINE = ForecastConfig(members=RULE_MEMBERS)


def _backtest_forecaster(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> AbstractContextManager[Forecaster]:
    return backtested(
        load(spark, data_dir, SALES), load(spark, data_dir, PRODUCTS), config
    )


def _run_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> DataFrame:
    input_paths = (table_path(data_dir, table) for table in (SALES, PRODUCTS, TEMPLATE))
    return run_forecast(
        spark, *input_paths, new_scratch_path(spark, "forecast"), config
    )


def _predict_holdout(
    spark: SparkSession, data_dir: str, level: Level, member_name: str
) -> DataFrame:
    sales = load(spark, data_dir, SALES)
    products = load(spark, data_dir, PRODUCTS)
    return predict_holdout(
        sales, products, level, TRAINED_MEMBERS[level.name][member_name]
    )


def route_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each template row to the product or category level and split its code into market and item."""
    return template.route_template(load(spark, data_dir, TEMPLATE))


ROUTE_TEMPLATE_SQL = """
    SELECT *, if(unique_code LIKE '%CAT%', 'category', 'product') AS level, split_part(unique_code, '-', 1) AS market,
           if(unique_code LIKE '%-%', substr(unique_code, strpos(unique_code, '-') + 1), NULL) AS item
    FROM forecast_template"""


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run how many template rows can be forecast and how many will be filled with 0."""
    sales = load(spark, data_dir, SALES)
    products = load(spark, data_dir, PRODUCTS)
    return template.template_coverage(route_template(spark, data_dir), sales, products)


TEMPLATE_COVERAGE_SQL = f"""
    SELECT level, market,
           CASE WHEN known IS NULL THEN 'no_history'
                WHEN day(date) = 1 AND date BETWEEN DATE '2024-11-01' AND DATE '2025-10-01' THEN 'forecast'
                ELSE 'outside_horizon' END AS status,
           count(*) AS cells, count(DISTINCT unique_code) AS codes
    FROM ({ROUTE_TEMPLATE_SQL})
    LEFT JOIN (SELECT DISTINCT level, market, item, true AS known FROM ({SERIES_MONTHS_SQL}))
    USING (level, market, item)
    GROUP BY 1, 2, 3"""


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 12 future months for each requested product series, with its attributes carried forward."""
    series = load_series(spark, data_dir, PRODUCT)
    routed_template = route_template(spark, data_dir)
    future_df = template.future_frame(
        template.requested_series(series, routed_template, PRODUCT)
    )
    return future_df.select(
        *PRODUCT.keys, "date", "quantity", *SERIES_ATTRIBUTES, *PRODUCT.static_features
    )


FUTURE_FRAME_SQL = f"""
    SELECT market, product_code,
           unnest(generate_series(DATE '2024-11-01', DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS date,
           NULL::DOUBLE AS quantity, * EXCLUDE (market, product_code, date, quantity, unique_code)
    FROM (SELECT * FROM ({PRODUCT_MONTH_GRID_SQL}) WHERE date = DATE '2024-10-01')
    SEMI JOIN (SELECT market, item AS product_code FROM ({ROUTE_TEMPLATE_SQL}) WHERE level = 'product')
    USING (market, product_code)"""


def baseline_backtest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and weight three baselines: naive, seasonal naive and 3-month moving average."""
    with _backtest_forecaster(spark, data_dir, BASELINE) as forecaster:
        return forecaster.weights()


BASELINE_BACKTEST_WEIGHTS_SQL = f"""
    WITH guesses AS (
        SELECT level, date, quantity AS y, lag(quantity) OVER w AS last_month, lag(quantity, 12) OVER w AS last_year,
               avg(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3
        FROM ({SERIES_MONTHS_SQL}) WINDOW w AS (PARTITION BY level, market, item ORDER BY date)),
    errors AS (
        SELECT level, member, date, {ERROR_SQL} AS error
        FROM guesses UNPIVOT (p FOR member IN (last_month, last_year, mean_3))
        WHERE date >= DATE '2024-08-01' GROUP BY 1, 2, 3)
    SELECT level, member, max(error) FILTER (month(date) = 8) AS error_0,
           max(error) FILTER (month(date) = 9) AS error_1, max(error) FILTER (month(date) = 10) AS error_2,
           avg(error) AS mean_error,
           1 / (avg(error) + 1e-9) / sum(1 / (avg(error) + 1e-9)) OVER (PARTITION BY level) AS weight
    FROM errors GROUP BY 1, 2"""


def baseline_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the template from the weighted baselines, using each rounded prediction as input for the next month."""
    return _run_forecast(spark, data_dir, BASELINE)


BASELINE_MONTHS_SQL = f"""
    WITH RECURSIVE weights AS (
        SELECT level, list(if(weight > 0.001, weight, 0) ORDER BY member) AS w
        FROM ({BASELINE_BACKTEST_WEIGHTS_SQL}) GROUP BY 1),
    steps AS (
        SELECT level, market, item, max(date) AS date, list(quantity ORDER BY date) AS q
        FROM ({SERIES_MONTHS_SQL}) GROUP BY 1, 2, 3
        UNION ALL
        SELECT level, market, item, (date + INTERVAL 1 MONTH)::DATE,
               q || [round_even(w[1] * q[-1] + w[2] * q[-12] + w[3] * ((q[-1] + q[-2] + q[-3]) / 3), 0)]
        FROM steps JOIN weights USING (level) WHERE date < DATE '2025-10-01')
    SELECT level, market, item, date, q[-1] AS quantity FROM steps WHERE date >= DATE '2024-11-01'"""

BASELINE_RECURSIVE_FORECAST_SQL = f"""
    SELECT id, unique_code, date, coalesce(quantity, 0) AS quantity
    FROM ({ROUTE_TEMPLATE_SQL}) LEFT JOIN ({BASELINE_MONTHS_SQL}) USING (level, market, item, date)"""


def baseline_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baseline forecast with the submission metric, as a benchmark for planners and models."""
    return score_forecast(
        load(spark, data_dir, ACTUALS), baseline_recursive_forecast(spark, data_dir)
    )


BASELINE_FORECAST_SCORE_SQL = f"""
    SELECT coalesce(sum(cells), 0)::BIGINT AS pairs, count(error) AS scored_groups,
           coalesce(avg(error), 0) AS group_error, 0.8775865632406377 / (group_error + 1e-9) AS score
    FROM (SELECT count(*) AS cells, {SERIES_ERROR_SQL} AS error
          FROM (SELECT a.unique_code, coalesce(a.quantity, 0) AS y, f.quantity AS p
                FROM forecast_actuals a JOIN ({BASELINE_RECURSIVE_FORECAST_SQL}) f USING (id))
          GROUP BY unique_code)"""


def tweedie_boost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Tweedie-loss boosted trees on product demand, using the last month for early stopping and prediction."""
    return _predict_holdout(spark, data_dir, PRODUCT, "tweedie_shallow")


def squared_boost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train squared-error boosted trees on category demand, using the last month for early stopping and prediction."""
    return _predict_holdout(spark, data_dir, CATEGORY, "squared_boost")


def random_forest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on product demand and predict the held-out last month."""
    return _predict_holdout(spark, data_dir, PRODUCT, "forest")


def gated_net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gated neural regressor on product demand and predict the held-out last month."""
    return _predict_holdout(spark, data_dir, PRODUCT, "gated_net")


def ensemble_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ensemble member at both levels on three expanding windows and return out-of-fold predictions."""
    with _backtest_forecaster(spark, data_dir, ENSEMBLE) as forecaster:
        return forecaster.out_of_fold_predictions()


def select_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each boosted model's best iteration per fold and derive the number of boosting rounds for the refit."""
    with _backtest_forecaster(
        spark, data_dir, replace(ENSEMBLE, members=boosted_only(ENSEMBLE.members))
    ) as forecaster:
        return forecaster.boosting_rounds()


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each level's members by the inverse of their cross-validated error."""
    with _backtest_forecaster(spark, data_dir, ENSEMBLE) as forecaster:
        return forecaster.weights()


def ensemble_refit_and_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit all members on the full history and blend their predictions for the first forecast month."""
    with _backtest_forecaster(spark, data_dir, ENSEMBLE) as forecaster:
        return forecaster.first_month()


def ensemble_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months at both levels with cross-validated ensembles, and write the filled template."""
    return _run_forecast(spark, data_dir, ENSEMBLE)


def ensemble_horizon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ensemble forecast, then score it against the actuals by level and month."""
    return horizon_accuracy(
        load(spark, data_dir, ACTUALS), ensemble_forecast_run(spark, data_dir)
    )
