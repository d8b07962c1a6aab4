"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re
from collections import ChainMap

import pytest

from demandloom.operators.panels import feature_panel
from demandloom.operators.series import PRODUCT, demand_series
from demandloom.plans.analysis import SECTIONS
from demandloom.queries import dimensions, lifecycle, overview, planning, temporal
from demandloom.queries.common import rollups
from demandloom.reports.rollups import SalesRollups
from demandloom.session import run_concurrently
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.tables import load
from demandloom.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_rollups(monkeypatch):
    """Capture the rollups shared during a test, preserving their query plans from before checkpointing."""
    captured_dfs = []

    def capture_and_materialize(df):
        captured_dfs.append(df.select("*"))
        return materialize(df)

    monkeypatch.setattr(
        "demandloom.reports.rollups.materialize", capture_and_materialize
    )
    return captured_dfs


def test_feature_panel_uses_one_shuffle_partial_aggregation_and_no_sort(
    spread_spark, sample_dir, plan_of
):
    plan = plan_of(
        feature_panel(demand_series(load(spread_spark, sample_dir, SALES)), PRODUCT)
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert not re.search("Sort|Window", plan)


def test_demand_series_avoids_map_side_aggregation(spread_spark, sample_dir, plan_of):
    after_shuffle, before_shuffle = plan_of(
        demand_series(load(spread_spark, sample_dir, SALES))
    ).split("Exchange")
    assert "HashAggregate" in after_shuffle
    assert "Aggregate" not in before_shuffle


def test_intermittent_rollup_avoids_map_side_aggregation_and_expand(
    spark, sample_dir, plan_of, stored_rollups
):
    planning.intermittent_demand_forecast(spark, sample_dir)
    (plan,) = map(plan_of, stored_rollups)
    assert "Aggregate" not in plan.split("Exchange")[-1]
    assert "Expand" not in plan
    assert plan.count("Exchange") == 2


def test_export_rollups_scan_sales_once_without_map_side_aggregation(
    spark, sample_dir, plan_of, stored_rollups
):
    overview.export_summaries(spark, sample_dir)
    scans = [plan for plan in map(plan_of, stored_rollups) if "FileScan" in plan]
    assert len(scans) == 1
    assert "Aggregate" not in scans[0].split("Exchange")[-1]


def test_market_rollup_counts_products_from_shared_calendars(
    spark, sample_dir, plan_of
):
    plan = plan_of(rollups(spark, sample_dir).share(["calendars"]).markets)
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "product_code" not in scanned_columns


def test_sku_rollup_uses_map_side_aggregation_unless_shared(
    spark, sample_dir, plan_of, stored_rollups
):
    data = rollups(spark, sample_dir)
    _, before_shuffle = plan_of(data.skus.select("product_code", "total_qty")).split(
        "Exchange"
    )
    assert "partial_sum" in before_shuffle
    data.share(["skus"])
    assert "Aggregate" not in plan_of(*stored_rollups).split("Exchange")[-1]


def test_single_report_prunes_unused_columns(spread_spark, sample_dir, plan_of):
    plan = plan_of(dimensions.hierarchy_rollup(spread_spark, sample_dir))
    scanned_columns = {
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    }
    assert scanned_columns == {
        "product_code,quantity",
        "product_code,business_line_code,sector,category",
    }


def test_top_k_queries_apply_limit_per_partition(spread_spark, sample_dir, plan_of):
    for query in (
        lifecycle.top_new_products,
        temporal.market_growth,
        dimensions.factory_volume_per_sku,
    ):
        assert "TakeOrderedAndProject" in plan_of(query(spread_spark, sample_dir))


def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, plan_of):
    data = rollups(spark, sample_dir).share()
    tasks = {
        name: lambda report=report: report(data)
        for section in SECTIONS.values()
        for name, report in section.items()
    }
    for name, df in run_concurrently(spark, tasks).items():
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_of(df)
        ), name


@pytest.mark.parametrize(
    "name",
    [
        "market_summary",
        "coverage_summary",
        "profile_columns",
        "sku_demand_classes",
        "sku_features",
        "class_mix",
        "product_measure_histograms",
        "kruskal_wallis",
    ],
)
def test_report_scans_sales_once_including_checkpoint_jobs(spark, sample_dir, name):
    sales = load(spark, sample_dir, SALES)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    report = ChainMap(*SECTIONS.values())[name]
    report(
        SalesRollups(
            sales.mapInArrow(count_rows, sales.schema),
            load(spark, sample_dir, PRODUCTS),
        )
    ).collect()
    assert rows_read.value == sales.count()
