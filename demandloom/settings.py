"""Calendar, feature, training and backtest settings."""

import logging
import math
from dataclasses import dataclass
from datetime import date

log = logging.getLogger(__name__)

ZERO_COUNT_MONTHS = 6
SALE_PROBABILITY_MONTHS = 12


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Calendar:
    """The history range, `start` to `end` inclusive, and the forecast horizon in months."""

    start: date = date(2022, 1, 1)
    end: date = date(2024, 10, 1)
    horizon: int = 12

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.end.day != 1:
            raise ValueError(
                "The calendar's start and end must be first days of a month"
            )
        if self.end < self.start or self.horizon < 1:
            raise ValueError(
                "The calendar needs at least one month of history and one to forecast"
            )

    @property
    def months(self) -> int:
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    @property
    def forecast_start(self) -> date:
        return shift_month(self.end, 1)


@dataclass(frozen=True)
class FeatureSettings:
    """The lags and rolling-mean windows of the feature panel, in months."""

    lags: tuple[int, ...] = (1, 2, 3, 6, 12)
    windows: tuple[int, ...] = (3, 6, 12)

    def __post_init__(self) -> None:
        if any(months < 1 for months in (*self.lags, *self.windows)):
            raise ValueError(
                "Lags and windows must be at least one month, or they would reveal the target"
            )

    @property
    def lookback(self) -> int:
        """The maximum number of months of history that any feature needs."""
        return max(
            *self.lags, *self.windows, ZERO_COUNT_MONTHS, SALE_PROBABILITY_MONTHS
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Sharding and binning of the training data. Both affect the fitted models, so neither depends on cluster size.

    The neural network trains on each of the `shards` independently and averages the results. Boosted trees discretize
    a numeric feature into at most `numeric_bins` bins; a categorical feature gets one bin per category.
    """

    shards: int | None = None
    numeric_bins: int = 64

    def shards_for(self, row_count: int) -> int:
        """Return the shard count. By default, shard count and size grow together, up to a million rows per shard."""
        return self.shards or max(
            2, math.ceil(math.sqrt(row_count / 6000)), math.ceil(row_count / 1_000_000)
        )


@dataclass(frozen=True)
class Fold:
    """A backtest fold that trains on all months through `train_end` and validates on `val_start` to `val_end`."""

    number: int
    train_end: date
    val_start: date
    val_end: date


@dataclass(frozen=True)
class FoldSettings:
    """Expanding-window backtest with consecutive validation windows ending at the last month of history.

    `gap_months` are skipped between training and validation to simulate late-arriving sales data.
    """

    count: int = 3
    validation_months: int = 1
    gap_months: int = 0

    def __post_init__(self) -> None:
        if self.count < 1 or self.validation_months < 1 or self.gap_months < 0:
            raise ValueError(
                "A backtest needs a fold, a validation month and a gap that is not negative"
            )

    def over(self, calendar: Calendar) -> list[Fold]:
        """Return the folds for `calendar`, oldest first, skipping any with no training months."""
        folds: list[Fold] = []
        for windows_back in range(self.count, 0, -1):
            val_start = shift_month(
                calendar.forecast_start, -windows_back * self.validation_months
            )
            train_end = shift_month(val_start, -1 - self.gap_months)
            if train_end >= calendar.start:
                val_end = shift_month(val_start, self.validation_months - 1)
                folds.append(Fold(len(folds), train_end, val_start, val_end))
        if not folds:
            raise ValueError(
                f"{calendar.months} months of history are too few for {self}"
            )
        if len(folds) < self.count:
            log.warning(
                "The history only has room for %d of %d folds", len(folds), self.count
            )
        return folds
