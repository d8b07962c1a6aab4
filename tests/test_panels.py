from datetime import date

import pytest
from pyspark.sql.functions import col

from demandloom.operators import panels
from demandloom.operators.series import PRODUCT, demand_series, label_encode
from demandloom.queries.panels import (
    PRODUCT_FEATURE_PANEL_SQL,
    category_feature_panel,
    product_feature_panel,
    sample_panel_rows,
)
from demandloom.settings import Calendar, FeatureSettings, FoldSettings
from demandloom.sources.schemas import SALES
from tests.datasets import month
from tests.support import assert_same_rows, run_sql, sorted_rows

HISTORY = [10, 0, 5, 0, 0, 8, 0, 0, 0, 4, 0, 6, 3, 0]


def make_series_df(spark, history, launch_date=date(2022, 3, 31)):
    schema = "market string, product_code string, history array<double>, start_production_date date"
    return spark.createDataFrame(
        [("M", "P", [float(x) for x in history], launch_date)], schema
    )


def test_demand_series_ignores_returns_and_zero_fills_out_of_range_series(spark):
    rows = [
        ("M", "P", date(2022, 1, 5), 10.0),
        ("M", "P", date(2022, 1, 20), -4.0),
        ("M", "P", date(2022, 3, 1), 7.0),
        ("M", "P", date(2022, 3, 1), None),
        ("M", "STRAY", date(2021, 12, 31), 9.0),
    ]
    actual = demand_series(
        spark.createDataFrame(rows, SALES.schema), Calendar(month(0), month(2))
    )
    assert sorted_rows(actual) == [("M", "P", [10, 0, 7]), ("M", "STRAY", [0, 0, 0])]


def test_features_match_hand_computed_values(spark):
    rows = (
        panels.feature_panel(make_series_df(spark, HISTORY), PRODUCT)
        .orderBy("date")
        .collect()
    )
    names = [
        "lag_1",
        "lag_3",
        "lag_12",
        "roll_mean_3",
        "roll_mean_12",
        "rolling_zero_count_6",
        "sale_probability_12",
    ]
    expected = {
        0: [0, 0, 0, 0, 0, 0, 0],
        1: [10, 0, 0, 10, 10, 0, 0],
        5: [0, 5, 0, 5 / 3, 3, 0, 0],
        6: [8, 0, 0, 8 / 3, 23 / 6, 3, 0],
        11: [0, 0, 0, 4 / 3, 27 / 11, 4, 0],
        12: [6, 4, 10, 10 / 3, 2.75, 4, 5 / 12],
        13: [3, 0, 0, 3, 26 / 12, 3, 5 / 12],
    }
    for position, values in expected.items():
        assert [rows[position][name] for name in names] == pytest.approx(values)
    assert rows[1].lag_ratio_1_3 == pytest.approx(1e10)
    assert [row.start_prod_months for row in rows[:4]] == [-2, -1, 0, 1]


@pytest.mark.parametrize(
    "settings", [FeatureSettings(), FeatureSettings(lags=(2, 13), windows=(4,))]
)
@pytest.mark.parametrize("position", [1, 7, 13])
def test_training_features_match_inference_features_from_prior_months(
    spark, settings, position
):
    panel = panels.feature_panel(
        make_series_df(spark, HISTORY), PRODUCT, settings=settings
    )
    features = panels.model_features(panel)
    next_month = panels.with_next_month_features(
        make_series_df(spark, HISTORY[:position]), month(position), settings
    )
    assert (
        next_month.select(features).first()
        == panel.filter(col("date") == month(position)).select(features).first()
    )


def test_model_features_exclude_target_and_zero_sale_flag(spark, empty_dir):
    for query, expected in ((product_feature_panel, 20), (category_feature_panel, 19)):
        features = panels.model_features(query(spark, empty_dir))
        assert len(features) == expected
        assert not {"quantity", "is_zero_sale"} & set(features)


def test_labels_are_encoded_in_code_point_order_with_null_as_na(spark):
    df = spark.createDataFrame(
        [("Z",), ("A",), (None,), ("NA",), ("a",)], "brand string"
    )
    assert sorted_rows(label_encode(df, ["brand"])) == [
        ("A", 0),
        ("NA", 1),
        ("NA", 1),
        ("Z", 2),
        ("a", 3),
    ]


def test_gap_months_are_excluded_from_training_and_validation(spark):
    calendar = Calendar(month(0), month(5))
    folds = FoldSettings(count=1, validation_months=2, gap_months=2).over(calendar)
    assigned = panels.assign_folds(
        panels.explode_months(make_series_df(spark, HISTORY[:6]), calendar), folds
    )
    expected_roles = {
        month(0): "train",
        month(1): "train",
        month(4): "validation",
        month(5): "validation",
    }
    assert dict(assigned.select("date", "role").collect()) == expected_roles


def test_scaler_uses_training_statistics_and_only_centres_constant_columns(spark):
    train_df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "id % 2 * 4 as varied", "0.1D as flat"
    )
    scaler = panels.ZScoreScaler.fit(train_df, ["varied", "flat"])
    assert tuple(
        scaler.apply(spark.sql("select 8 as varied, 2.1D as flat")).first()
    ) == pytest.approx((3, 2))


def test_sampled_rows_have_features_computed_from_full_series(spark, odd_dir):
    sample = sample_panel_rows(spark, odd_dir)
    assert_same_rows(
        sample,
        run_sql(
            f"SELECT {', '.join(sample.columns)} FROM ({PRODUCT_FEATURE_PANEL_SQL})",
            odd_dir,
        ),
    )
