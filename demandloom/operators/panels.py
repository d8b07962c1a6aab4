"""Gap-free monthly panels, features and backtest folds built from demand series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from demandloom.functions import features
from demandloom.functions.codes import unique_code
from demandloom.operators.series import PRODUCT, SERIES_ATTRIBUTES, Level, demand_series
from demandloom.operators.statistics import complete_correlations
from demandloom.settings import Calendar, FeatureSettings, Fold
from demandloom.workspace import materialize

TARGET = "quantity"

# Derived from the same month's quantity: useful for analysis, but would cause target leakage as a model feature.
ZERO_FLAG = "is_zero_sale"

# A standard deviation below this fraction of the mean is rounding error from a constant column's partial aggregates.
_ROUNDING_TOLERANCE = 1e-13


def explode_months(series: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Explode each series into one row per month, adding `position`, `quantity` and `date`."""
    monthly_df = series.select("*", posexplode("history").alias("position", TARGET))
    return monthly_df.withColumn(
        "date", add_months(lit(calendar.start), col("position"))
    )


def month_grid(
    series: DataFrame, level: Level, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return every month of every series with its attributes, including months outside its production period."""
    attributes = [
        name
        for name in SERIES_ATTRIBUTES
        if name in series.columns and name != level.item
    ]
    return explode_months(series, calendar).select(
        *level.keys,
        "date",
        TARGET,
        *attributes,
        *level.static_features,
        unique_code(level.item),
    )


def feature_panel(
    series: DataFrame,
    level: Level,
    calendar: Calendar = Calendar(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build a level's training table: one row per series and month, with the target and features."""
    monthly_df = explode_months(series, calendar)
    features_df = _with_features(monthly_df, settings)
    static = [name for name in level.static_features if name in series.columns]
    return features_df.select(
        *level.keys,
        "date",
        TARGET,
        *static,
        *features_df.columns[len(monthly_df.columns) :],
    )


def with_next_month_features(
    series: DataFrame, month: date, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add `date` and the features for `month`, the first month after each series' history."""
    next_month_df = series.withColumns(
        {"position": size("history"), "date": lit(month)}
    )
    return _with_features(next_month_df, settings).drop("position")


def model_features(panel: DataFrame) -> list[str]:
    """Return the model's feature columns: all numeric columns that do not leak the target."""
    numeric_cols = (
        field.name for field in panel.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in (TARGET, ZERO_FLAG)]


def history_features(panel: DataFrame) -> list[str]:
    """Return the lag and rolling columns of a feature panel."""
    return [name for name in panel.columns if name.startswith(("lag", "roll"))]


def feature_correlations(
    sales: DataFrame,
    calendar: Calendar = Calendar(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute correlations among monthly product demand and its lag and rolling features over the whole panel."""
    panel = feature_panel(
        materialize(demand_series(sales, calendar)), PRODUCT, calendar, settings
    )
    return complete_correlations(panel, [TARGET, *history_features(panel)])


def assign_folds(panel: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Repeat each row for the folds that use it, adding `fold`, `train_end`, `val_end` and its `role`."""
    bounds = (
        struct(
            lit(fold.number).alias("fold"),
            lit(fold.train_end).alias("train_end"),
            lit(fold.val_start).alias("val_start"),
            lit(fold.val_end).alias("val_end"),
        )
        for fold in folds
    )
    date_col = col("date")
    role = when(date_col <= col("train_end"), "train")
    role = role.when(date_col.between(col("val_start"), col("val_end")), "validation")
    assigned = panel.select("*", inline(array(*bounds))).withColumn("role", role)
    return assigned.dropna(subset="role").drop("val_start")


@dataclass(frozen=True)
class ZScoreScaler:
    """Z-score scaling by the training mean and population standard deviation. Constant columns are only centred."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the means and standard deviations in one pass. The columns must not contain nulls."""

        def build_stats_sql(name: str) -> str:
            mean = f"try_divide(sum(double(`{name}`)), count(*))"
            stddev = f"stddev_pop(`{name}`)"
            return f"array(coalesce({mean}, 0D), if({stddev} > {_ROUNDING_TOLERANCE} * abs({mean}), {stddev}, 1D))"

        stats_sql = ", ".join(map(build_stats_sql, columns))
        means, deviations = zip(
            *train_df.agg(expr(f"array({stats_sql})")).first()[0], strict=True
        )
        return cls(tuple(columns), means, deviations)

    def apply(self, df: DataFrame) -> DataFrame:
        stats = zip(self.columns, self.means, self.deviations, strict=True)
        return df.withColumns(
            {name: (col(name) - mean) / stddev for name, mean, stddev in stats}
        )


def feature_definitions(
    columns: Sequence[str], settings: FeatureSettings
) -> list[dict[str, str]]:
    """Return name-to-SQL mappings in dependency order: lookback columns, base features and derived features."""
    base = features.lag_features(settings.lags) | features.rolling_means(
        settings.windows
    )
    if TARGET in columns:
        base[ZERO_FLAG] = f"int({TARGET} = 0)"
    base |= (
        features.zero_count()
        | features.sale_probability()
        | features.seasonal_features()
    )
    derived = features.momentum_ratios(base)
    if "start_production_date" in columns:
        derived |= features.months_since_launch()
    return [features.lookback_columns(settings.lookback), base, derived]


def _with_features(monthly_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    features_df, (lookback, base, derived) = monthly_df, feature_definitions(
        monthly_df.columns, settings
    )
    for expressions in (lookback, base, derived):
        features_df = features_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in expressions.items())
        )
    return features_df.selectExpr(*monthly_df.columns, *base, *derived)
