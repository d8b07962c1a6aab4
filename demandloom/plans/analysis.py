"""Exploratory analysis job: read the sales and product master files and write reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from demandloom.operators.combining import union_by_name
from demandloom.reports import (
    demand,
    dimensions,
    inference,
    lifecycle,
    overview,
    quality,
    quantities,
    temporal,
)
from demandloom.reports.rollups import SalesRollups
from demandloom.session import run_concurrently
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.sinks import OutputFolder
from demandloom.sources.tables import read_table

type Report = Callable[[SalesRollups], DataFrame]

SECTIONS: dict[str, dict[str, Report]] = {
    "overview": {
        "executive_summary": overview.executive_summary,
        "sales_dashboard": overview.sales_dashboard,
    },
    "quality": {
        "data_quality_report": quality.data_quality_report,
        "profile_columns": quality.profile_columns,
        "missing_values": quality.missing_values,
        "null_patterns": quality.null_patterns,
        "product_code_overlap": quality.product_code_overlap,
        "coverage_summary": quality.coverage_summary,
        "panel_sparsity": quality.panel_sparsity,
        "zero_rates": quality.zero_rates,
        "quantity_percentiles": quantities.quantity_percentiles,
        "quantity_box_stats": quantities.quantity_box_stats,
        "quantity_histograms": quantities.quantity_histograms,
        "quantity_density_curve": quantities.quantity_density_curve,
    },
    "time": {
        "monthly_sales_trend": temporal.monthly_sales_trend,
        "period_growth": temporal.period_growth,
        "seasonal_profile": temporal.seasonal_profile,
        "year_month_matrix": temporal.year_month_matrix,
        "seasonal_spread": temporal.seasonal_spread,
        "seasonal_extremes": temporal.seasonal_extremes,
        "total_sales_decomposition": temporal.total_sales_decomposition,
        "seasonal_indices": temporal.seasonal_indices,
        "total_sales_autocorrelation": temporal.total_sales_autocorrelation,
    },
    "market": {
        "market_summary": partial(dimensions.dimension_summary, dimension="market"),
        "market_growth": temporal.market_growth,
        "top_member_trends": temporal.top_member_trends,
        "top_members_with_other": dimensions.top_members_with_other,
        "top_demand_segments": dimensions.top_demand_segments,
        "top_crosstabs": dimensions.top_crosstabs,
    },
    "hierarchy": {
        "business_line_summary": partial(
            dimensions.dimension_summary, dimension="business_line_code"
        ),
        "sector_summary": partial(dimensions.dimension_summary, dimension="sector"),
        "category_summary": partial(dimensions.dimension_summary, dimension="category"),
        "factory_summary": partial(dimensions.dimension_summary, dimension="factory"),
        "brand_summary": partial(dimensions.dimension_summary, dimension="brand"),
        "factory_volume_per_sku": dimensions.volume_per_sku,
        "hierarchy_rollup": dimensions.hierarchy_rollup,
    },
    "lifecycle": {
        "product_lifecycle": lifecycle.product_lifecycle,
        "portfolio_status": lifecycle.portfolio_status,
        "launches_and_exits": lifecycle.launches_and_exits,
        "lifecycle_sales": lifecycle.lifecycle_sales,
        "lifecycle_trends": lifecycle.lifecycle_trends,
        "lifespan_stats": lifecycle.lifespan_stats,
        "top_new_products": lifecycle.top_new_products,
        "new_product_performance": lifecycle.new_product_performance,
        "age_band_sales": lifecycle.age_band_sales,
    },
    "demand": {
        "sku_demand_classes": demand.sku_demand_classes,
        "sku_features": demand.sku_features,
        "demand_variability": demand.demand_variability,
        "abc_classes": demand.abc_classes,
        "pareto_top_skus": demand.pareto_top_skus,
        "abc_summary": demand.abc_summary,
        "class_mix": demand.class_mix,
        "product_measure_histograms": demand.product_measure_histograms,
    },
    "statistics": {
        "sku_correlations": inference.sku_correlations,
        "sales_age_trend": inference.sales_age_trend,
        "kruskal_wallis": inference.kruskal_wallis,
        "seasonality_strength": temporal.seasonality_strength,
    },
}


def _abc_extract(data: SalesRollups) -> DataFrame:
    return demand.abc_classes(data).drop("rank", "cumsum_qty")


def _lifecycle_extract(data: SalesRollups) -> DataFrame:
    return lifecycle.product_lifecycle(data).drop(
        "product_age_days", "product_age_months", "is_discontinued"
    )


# Tables exported for planners to use in downstream tools.
EXPORTS: dict[str, Report] = {
    "market_summary": SECTIONS["market"]["market_summary"],
    "category_summary": SECTIONS["hierarchy"]["category_summary"],
    "sku_abc_classification": _abc_extract,
    "product_lifecycle": _lifecycle_extract,
}


def run_analysis(
    spark: SparkSession,
    sales_path: str,
    products_path: str,
    output_dir: str,
    sections: Sequence[str] = tuple(SECTIONS),
) -> DataFrame:
    """Write every report in the selected sections as Parquet to `<output_dir>/<report>`.

    Returns a manifest with `section`, `report` and `row_count`, which is also written as CSV to `contents`.
    """
    output = OutputFolder(output_dir)
    reports = {
        name: report
        for section in sections
        for name, report in SECTIONS[section].items()
    }
    report_dfs = write_reports(
        _read_rollups(spark, sales_path, products_path).share(),
        reports,
        output.write_parquet,
    )
    manifest = union_by_name(
        report_dfs[name].select(
            lit(section).alias("section"), lit(name).alias("report"), count("*")
        )
        for section in sections
        for name in SECTIONS[section]
    )
    return output.write_csv(
        "contents", manifest.toDF("section", "report", "row_count").coalesce(1)
    )


def export_summaries(
    spark: SparkSession, sales_path: str, products_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the four `EXPORTS` as CSV, overwriting existing output, and return DataFrames that read the files."""
    # Market and product totals are derived from `calendars`, so tasks scanning sales need not hold them in memory.
    data = _read_rollups(spark, sales_path, products_path).share(["calendars", "skus"])
    return write_reports(data, EXPORTS, OutputFolder(output_dir).write_csv)


def write_reports(
    data: SalesRollups,
    reports: Mapping[str, Report],
    write: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Compute and write reports concurrently, since most are too small to saturate a cluster on their own."""

    def write_report(name: str) -> DataFrame:
        return write(name, reports[name](data))

    return run_concurrently(
        data.sales.sparkSession, {name: partial(write_report, name) for name in reports}
    )


def _read_rollups(
    spark: SparkSession, sales_path: str, products_path: str
) -> SalesRollups:
    return SalesRollups(
        read_table(spark, sales_path, SALES), read_table(spark, products_path, PRODUCTS)
    )
