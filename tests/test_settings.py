from datetime import date

import pytest

from demandloom.settings import Calendar, FeatureSettings, Fold, FoldSettings
from tests.datasets import month


def test_default_folds_validate_the_last_three_months():
    assert FoldSettings().over(Calendar()) == [
        Fold(0, date(2024, 7, 1), date(2024, 8, 1), date(2024, 8, 1)),
        Fold(1, date(2024, 8, 1), date(2024, 9, 1), date(2024, 9, 1)),
        Fold(2, date(2024, 9, 1), date(2024, 10, 1), date(2024, 10, 1)),
    ]


def test_gap_shortens_training_window_without_changing_validation_window():
    assert FoldSettings(count=2, validation_months=3, gap_months=2).over(
        Calendar()
    ) == [
        Fold(0, month(25), month(28), month(30)),
        Fold(1, month(28), month(31), month(33)),
    ]


def test_folds_without_a_training_month_are_skipped(caplog):
    folds = FoldSettings(count=5).over(Calendar(month(0), month(2)))
    assert [(fold.number, fold.train_end) for fold in folds] == [
        (0, month(0)),
        (1, month(1)),
    ]
    assert "2 of 5 folds" in caplog.text


def test_lookback_covers_the_longest_feature_window():
    assert FeatureSettings(lags=(1,), windows=(3,)).lookback == 12
    assert FeatureSettings(lags=(1,), windows=(18,)).lookback == 18


@pytest.mark.parametrize(
    "build",
    [
        lambda: Calendar(start=date(2022, 1, 15)),
        lambda: Calendar(month(5), month(4)),
        lambda: Calendar(horizon=0),
        lambda: FeatureSettings(lags=(0, 1)),
        lambda: FoldSettings(gap_months=-1),
        lambda: FoldSettings().over(Calendar(month(0), month(0))),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
