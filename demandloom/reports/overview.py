"""Executive summary and sales dashboard reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    lit,
    min_by,
    struct,
    when,
)

from demandloom.functions.numeric import percent, total, two_places
from demandloom.operators.combining import attach, union_with_label
from demandloom.operators.distributions import histogram
from demandloom.reports.demand import abc_classes, sku_demand_classes
from demandloom.reports.dimensions import top_members_with_other
from demandloom.reports.lifecycle import products_with_lifecycle, portfolio_counts
from demandloom.reports.quantities import log_quantity_counts
from demandloom.reports.rollups import (
    SalesRollups,
    ranking_order,
    mean_quantity,
    reaggregate,
)
from demandloom.reports.temporal import seasonal_extremes
from demandloom.workspace import materialize

_BARS = 10
_PIE_SLICES = 5
_LOG_BINS = 50


def executive_summary(data: SalesRollups) -> DataFrame:
    """Summarize coverage, top performers, seasonality, portfolio, concentration and data quality in one row."""
    data.share(["products", "market_months", "skus"])
    row_count = total("row_count")
    volume = data.market_months.agg(
        row_count.alias("records"),
        total("total_qty").alias("total_qty"),
        (row_count - total("records")).alias("null_cells"),
        total("zero_rows").alias("zero_rows"),
        percent(total("zero_rows"), row_count).alias("zero_pct"),
    )
    top_members = data.by_member(["market", "category", "brand"]).agg(
        count_if(col("dimension") == "market").alias("markets"),
        count_if(col("dimension") == "category").alias("categories"),
        *(
            column
            for dimension in ("market", "category", "brand")
            for column in _top_member_aggs(dimension)
        ),
    )
    seasonality = (
        seasonal_extremes(data).filter(col("scope") == "all").drop("scope", "member")
    )
    portfolio = portfolio_counts(data).drop("products", "discontinued_pct")
    concentration = abc_classes(data).agg(
        count("*").alias("skus"),
        *(
            count_if(col("abc_class") == name).alias(f"{name.lower()}_skus")
            for name in "ABC"
        ),
        percent(count_if(col("abc_class") == "A"), count("*")).alias("pareto_sku_pct"),
    )
    return reduce(
        attach, [data.span, volume, top_members, seasonality, portfolio, concentration]
    ).select(
        *data.span.columns,
        "records",
        "markets",
        "skus",
        "categories",
        "total_qty",
        *top_members.drop("markets", "categories").columns,
        *seasonality.columns,
        *portfolio.columns,
        *concentration.drop("skus").columns,
        "null_cells",
        "zero_rows",
        "zero_pct",
    )


def sales_dashboard(data: SalesRollups) -> DataFrame:
    """Return the data for the twelve dashboard panels as `panel`, `label`, `is_other` and `value`."""
    data.share(["products", "market_months", "market_quantities", "skus"])
    pie_slices = materialize(
        top_members_with_other(
            data, dict.fromkeys(("category", "factory", "brand"), _PIE_SLICES)
        )
    )

    def build_time_panel(date_pattern: str, value: Column | str) -> DataFrame:
        period_totals = reaggregate(
            data.market_months, date_format("month_start", date_pattern).alias("period")
        )
        return _build_panel(period_totals, "period", value)

    def build_bar_panel(dimension: str) -> DataFrame:
        return _build_panel(
            data.by_member([dimension]).orderBy(*ranking_order()).limit(_BARS),
            "member",
            "total_qty",
        )

    def build_pie_panel(dimension: str) -> DataFrame:
        return _build_panel(
            pie_slices.filter(col("dimension") == dimension),
            "member",
            "total_qty",
            col("rank") > _PIE_SLICES,
        )

    def build_count_panel(products: DataFrame, label_col: str) -> DataFrame:
        return _build_panel(products.groupBy(label_col).count(), label_col, "count")

    panels = {
        "monthly": build_time_panel("yyyy-MM", "total_qty"),
        "yearly": build_time_panel("yyyy", "total_qty"),
        "seasonality": build_time_panel("M", mean_quantity()),
        "top_markets": build_bar_panel("market"),
        "top_categories": build_bar_panel("category"),
        "category_share": build_pie_panel("category"),
        "factory_share": build_pie_panel("factory"),
        "brand_share": build_pie_panel("brand"),
        "lifecycle": build_count_panel(
            products_with_lifecycle(data), "lifecycle_stage"
        ),
        "abc": build_count_panel(abc_classes(data), "abc_class"),
        "demand": build_count_panel(sku_demand_classes(data), "demand_class"),
        "log_quantity": _build_panel(
            histogram(log_quantity_counts(data), _LOG_BINS), "bin", "frequency"
        ),
    }
    return union_with_label("panel", panels)


def _top_member_aggs(dimension: str) -> list[Column]:
    """Build aggregates for the top member and its share, using rounded totals to match the dimension's summary."""
    rounded_qty = when(col("dimension") == dimension, two_places(col("total_qty")))
    return [
        min_by(
            "member", when(rounded_qty.isNotNull(), struct(-rounded_qty, "member"))
        ).alias(f"top_{dimension}"),
        two_places(percent(F.max(rounded_qty), F.sum(rounded_qty))).alias(
            f"top_{dimension}_pct"
        ),
    ]


def _build_panel(
    df: DataFrame, label_col: str, value: Column | str, is_other: Column | bool = False
) -> DataFrame:
    panel = df.select(col(label_col).cast("string"), lit(is_other), value).toDF(
        "label", "is_other", "value"
    )
    return panel.withColumn("value", col("value").cast("double"))
