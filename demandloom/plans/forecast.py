"""Forecast job: build series and features, backtest, weight, refit, forecast recursively and fill the template.

Product and category demand each have their own ensemble. The levels run concurrently and are not
reconciled, so product forecasts may not sum to their category's forecast.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.models.ensemble import (
    Backtest,
    Blend,
    Ensemble,
    cross_validate,
    fold_trial,
    predict_held_out,
)
from demandloom.models.presets import TRAINED_MEMBERS, MembersByLevel
from demandloom.models.recursion import recursive_forecast
from demandloom.models.store import ModelStore
from demandloom.models.training import Member, TrainingData
from demandloom.operators.combining import union_with_label
from demandloom.operators.panels import (
    feature_correlations,
    feature_panel,
    with_next_month_features,
)
from demandloom.operators.series import (
    LEVELS,
    Level,
    demand_series,
    level_series,
    series_from_sales,
)
from demandloom.operators.template import (
    fill_template,
    requested_series,
    route_template,
)
from demandloom.plans.analysis import write_reports
from demandloom.reports import dimensions, quantities, temporal
from demandloom.reports.rollups import SalesRollups
from demandloom.session import run_concurrently
from demandloom.settings import (
    Calendar,
    FeatureSettings,
    FoldSettings,
    TrainingSettings,
)
from demandloom.sources.schemas import PRODUCTS, SALES, TEMPLATE
from demandloom.sources.sinks import OutputFolder
from demandloom.sources.tables import read_table
from demandloom.workspace import materialize


class LevelDisabledError(ValueError):
    """Raised when the template requests a level that is disabled in the configuration."""


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for a forecast run. Omit a level from `levels` to disable it.

    Runs that share a `store` reuse each other's fitted models.
    """

    calendar: Calendar = Calendar()
    features: FeatureSettings = FeatureSettings()
    folds: FoldSettings = FoldSettings()
    strategy: Blend = Blend.WEIGHTED_AVERAGE
    levels: tuple[Level, ...] = LEVELS
    members: MembersByLevel = field(default_factory=lambda: TRAINED_MEMBERS)
    training: TrainingSettings = TrainingSettings()
    store: ModelStore | None = None


@dataclass(frozen=True)
class _BacktestedLevel:
    level: Level
    series: DataFrame
    backtest: Backtest
    config: ForecastConfig

    @cached_property
    def ensemble(self) -> Ensemble:
        return self.backtest.refit(self.config.calendar.end, self.config.strategy)


class Forecaster:
    """Backtested ensembles for all configured levels, created by `backtested` and refitted lazily on first use."""

    def __init__(
        self,
        spark: SparkSession,
        levels: Mapping[str, _BacktestedLevel],
        config: ForecastConfig,
    ) -> None:
        self._spark = spark
        self._levels = levels
        self._config = config

    def out_of_fold_predictions(self) -> DataFrame:
        """Return each member's predictions for every series in each fold's validation months."""
        return self._for_each_level(
            lambda result: result.backtest.predictions.drop("failed")
        )

    def weights(self) -> DataFrame:
        """Return each member's backtest errors and ensemble weight."""
        return self._for_each_level(lambda result: result.backtest.weights)

    def boosting_rounds(self) -> DataFrame:
        """Return the early-stopping curves and selected round counts of the boosted members."""
        return self._for_each_level(lambda result: result.backtest.boosting_rounds())

    def first_month(self) -> DataFrame:
        """Return each refitted member's prediction, and the blend, for every series in the first forecast month."""

        def predict_first_month(result: _BacktestedLevel) -> DataFrame:
            features = with_next_month_features(
                result.series,
                self._config.calendar.forecast_start,
                self._config.features,
            )
            predictions = result.ensemble.breakdown(
                features, [*result.level.keys, "date"]
            )
            return predictions.select(
                *result.level.keys, "member", "date", "prediction", "weight", "blend"
            )

        return self._for_each_level(predict_first_month)

    def fill(self, template: DataFrame) -> DataFrame:
        """Populate `quantity` for each template row. Only the requested series are forecast."""
        require_levels(template, self._config)
        routed = route_template(template)
        return fill_template(
            routed, materialize(self.forecasts(routed)), self._config.calendar
        )

    def forecasts(self, routed: DataFrame | None = None) -> DataFrame:
        """Return a monthly `forecast` array over the horizon, for all series or only those in a routed template."""

        def forecast_level(result: _BacktestedLevel) -> DataFrame:
            series = (
                result.series
                if routed is None
                else requested_series(result.series, routed, result.level)
            )
            forecast_df = recursive_forecast(
                series, result.ensemble, self._config.calendar, self._config.features
            )
            return forecast_df.select(*result.level.keys, "forecast")

        return self._for_each_level(forecast_level)

    def _for_each_level(
        self, func: Callable[[_BacktestedLevel], DataFrame]
    ) -> DataFrame:
        def run_level(result: _BacktestedLevel) -> DataFrame:
            return func(result).withColumnRenamed(result.level.item, "item")

        tasks = {
            name: partial(run_level, result) for name, result in self._levels.items()
        }
        return union_with_label("level", run_concurrently(self._spark, tasks))


@contextmanager
def backtested(
    sales: DataFrame, master: DataFrame, config: ForecastConfig = ForecastConfig()
) -> Iterator[Forecaster]:
    """Build all levels' feature panels from a single scan of sales, and cross-validate their ensemble members.

    Training data stays cached inside the `with` block. DataFrames from the forecaster remain valid after it exits.
    """
    folds = config.folds.over(config.calendar)
    demand = materialize(demand_series(sales, config.calendar))
    with ExitStack() as stack:

        def backtest_level(level: Level) -> _BacktestedLevel:
            series = _drop_unused_attributes(
                level, level_series(level, demand, master, config.calendar)
            )
            training_data = stack.enter_context(
                _build_training_data(series, level, config)
            )
            backtest = cross_validate(
                training_data, config.members[level.name], folds, config.store
            )
            return _BacktestedLevel(level, series, backtest, config)

        levels = run_concurrently(
            sales.sparkSession,
            {level.name: partial(backtest_level, level) for level in config.levels},
        )
        yield Forecaster(sales.sparkSession, levels, config)


def predict_holdout(
    sales: DataFrame,
    master: DataFrame,
    level: Level,
    member: Member,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Train a single ensemble member on the latest fold and predict that fold's holdout months."""
    fold = config.folds.over(config.calendar)[-1]
    series = _drop_unused_attributes(
        level, series_from_sales(level, sales, master, config.calendar)
    )
    with _build_training_data(series, level, config) as training_data:
        (model,) = member.fit(training_data, [fold_trial(fold)])
        return predict_held_out(training_data, fold, model)


def require_levels(template: DataFrame, config: ForecastConfig) -> None:
    """Raise `LevelDisabledError` if any template row requires a disabled level."""
    disabled_levels = [level.name for level in LEVELS if level not in config.levels]
    if disabled_levels and (
        row := route_template(template)
        .filter(col("level").isin(disabled_levels))
        .first()
    ):
        raise LevelDisabledError(
            f"The template asks for {row.unique_code}, but level {row.level} is switched off"
        )


def run_forecast(
    spark: SparkSession,
    sales_path: str,
    products_path: str,
    template_path: str,
    output_dir: str,
    config: ForecastConfig = ForecastConfig(),
    review_inputs: bool = False,
) -> DataFrame:
    """Forecast from CSV or Parquet inputs and return the filled template as it was written.

    Writes `forecast` and `weights` as CSV and `out_of_fold` as Parquet under `output_dir`, overwriting
    existing output. Set `review_inputs` to also write profiling reports on the demand used for training.
    """
    sales = read_table(spark, sales_path, SALES)
    master = read_table(spark, products_path, PRODUCTS)
    template = read_table(spark, template_path, TEMPLATE)
    require_levels(template, config)
    output = OutputFolder(output_dir)
    if review_inputs:
        _write_input_reports(SalesRollups(sales, master), config, output)
    with backtested(sales, master, config) as forecaster:

        def write_forecast() -> DataFrame:
            output.write_csv("weights", forecaster.weights())
            return output.write_forecast(forecaster.fill(template))

        write_backtest = partial(
            output.write_parquet, "out_of_fold", forecaster.out_of_fold_predictions()
        )
        return run_concurrently(
            spark, {"backtest": write_backtest, "forecast": write_forecast}
        )["forecast"]


def _drop_unused_attributes(level: Level, series: DataFrame) -> DataFrame:
    """Prune attribute columns that no feature uses, so they are not carried through every forecast step."""
    required_cols = {
        *level.keys,
        *level.static_features,
        "history",
        "start_production_date",
    }
    return materialize(
        series.select(*(name for name in series.columns if name in required_cols))
    )


def _build_training_data(
    series: DataFrame, level: Level, config: ForecastConfig
) -> TrainingData:
    panel = feature_panel(series, level, config.calendar, config.features)
    return TrainingData(panel, level.keys, level.categorical_features, config.training)


def _write_input_reports(
    rollups: SalesRollups, config: ForecastConfig, output: OutputFolder
) -> None:
    reports = {
        "monthly_sales_trend": temporal.monthly_sales_trend,
        "top_demand_segments": dimensions.top_demand_segments,
        "seasonal_spread": temporal.seasonal_spread,
        "quantity_histograms": quantities.quantity_histograms,
        "quantity_density_curve": quantities.quantity_density_curve,
        "feature_correlations": lambda inputs: feature_correlations(
            inputs.sales, config.calendar, config.features
        ),
    }
    write_reports(
        rollups.share(["market_months", "market_quantities"]), reports, output.write_csv
    )
