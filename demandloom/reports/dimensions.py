"""Sales by market, product hierarchy, factory and brand."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    month,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from demandloom.functions.numeric import percent, two_places
from demandloom.operators.combining import expand_scopes, union_with_label
from demandloom.operators.matrices import complete_matrix
from demandloom.operators.ordering import running_totals, top_k, with_rank
from demandloom.reports.rollups import (
    SalesRollups,
    ranking_order,
    mean_quantity,
    reaggregate,
)
from demandloom.workspace import materialize

HIERARCHY = ("business_line_code", "sector", "category")

# Distinct counts reported per dimension in addition to the SKU count, as {output column: source column}.
SUMMARY_COUNTS = {
    "market": {},
    "business_line_code": {"markets": "market"},
    "sector": {"categories": "category"},
    "category": {"markets": "market"},
    "factory": {"categories": "category", "markets": "market"},
    "brand": {"markets": "market"},
}

# Number of top members shown in each share chart. The rest are grouped under OTHER.
TOP_N_BY_DIMENSION = {"market": 10, "category": 5, "factory": 5, "brand": 5}
OTHER = "Other"

# Number of shards used to partially merge per-task HLL sketches before the final merge.
SKETCH_SHARDS = 64


def dimension_summary(data: SalesRollups, dimension: str) -> DataFrame:
    """Rank all members of a dimension by volume, with record count, distinct counts and share of sales."""
    members = _summarize(data, dimension)
    ranked = running_totals(
        members, ranking_order(dimension), {"rows": lit(1), "qty": col("total_qty")}
    )
    return ranked.select(
        dimension,
        col("running_rows").cast("int").alias("rank"),
        *members.columns[1:],
        two_places(percent("total_qty", "overall_qty")).alias("pct_of_total"),
    )


def volume_per_sku(
    data: SalesRollups, dimension: str = "factory", k: int = 15
) -> DataFrame:
    """Return the top k members of a dimension by units sold per product."""
    members = _summarize(data, dimension).withColumn(
        "qty_per_sku", col("total_qty") / col("skus")
    )
    ranked = top_k(members, k, ranking_order(dimension, "qty_per_sku"))
    return ranked.select(dimension, "rank", "total_qty", "skus", "qty_per_sku")


def hierarchy_rollup(data: SalesRollups) -> DataFrame:
    """Compute treemap totals for every hierarchy node, including only leaves with a positive total."""
    leaves = reaggregate(
        data.with_attributes(data.skus).dropna(subset=list(HIERARCHY)), *HIERARCHY
    )
    depth = len(HIERARCHY) - bit_count(grouping_id())
    nodes = leaves.filter(col("total_qty") > 0).rollup(*HIERARCHY)
    totals = nodes.agg(depth.alias("depth"), F.sum("total_qty").alias("total_qty"))
    return totals.select("depth", *HIERARCHY, "total_qty")


def top_crosstabs(data: SalesRollups) -> DataFrame:
    """Build heatmap data for the top members: market by calendar month, category by market, factory by category."""
    data.share(["market_months"])
    totals = reaggregate(
        data.with_attributes(data.market_products), "market", "category", "factory"
    )
    totals = materialize(totals.select("market", "category", "factory", "total_qty"))
    monthly_totals = data.market_months.withColumn(
        "month", month("month_start").cast("string")
    )

    def sum_quantity_by(rollup: DataFrame, *keys: str) -> DataFrame:
        return (
            rollup.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(F.sum("total_qty").alias("total_qty"))
        )

    def get_top_k(dimension: str, k: int) -> DataFrame:
        return (
            sum_quantity_by(totals, dimension)
            .orderBy(*ranking_order(dimension))
            .limit(k)
            .select(dimension)
        )

    def build_crosstab(
        rollup: DataFrame, row_members: DataFrame, col_members: DataFrame
    ) -> DataFrame:
        cells = sum_quantity_by(rollup, *row_members.columns, *col_members.columns)
        return complete_matrix(cells, row_members, col_members).toDF(
            "row_member", "col_member", "total_qty"
        )

    matrices = {
        "market_month": build_crosstab(
            monthly_totals,
            get_top_k("market", 15),
            monthly_totals.select("month").distinct(),
        ),
        "category_market": build_crosstab(
            totals, get_top_k("category", 10), get_top_k("market", 10)
        ).fillna(0.0),
        "factory_category": build_crosstab(
            totals, get_top_k("factory", 10), get_top_k("category", 10)
        ).fillna(0.0),
    }
    return union_with_label("matrix", matrices)


def top_members_with_other(
    data: SalesRollups, sizes: Mapping[str, int] = TOP_N_BY_DIMENSION
) -> DataFrame:
    """Compute sales shares for each dimension's top k members, grouping the rest as "Other" at rank k + 1."""
    other_rank_map = map_from_arrays(
        lit(list(sizes)), lit([k + 1 for k in sizes.values()])
    )
    cutoff = other_rank_map[col("dimension")]
    members = data.by_member(list(sizes)).select("dimension", "member", "total_qty")
    ranked = with_rank(members, ranking_order(), by=["dimension"]).withColumns(
        {
            "member": when(col("rank") < cutoff, col("member")).otherwise(OTHER),
            "rank": least("rank", cutoff),
        }
    )
    other_placeholders = members.sparkSession.range(1, numPartitions=1).select(
        explode(other_rank_map).alias("dimension", "rank"),
        lit(OTHER).alias("member"),
        lit(0.0).alias("total_qty"),
    )
    grouped = ranked.unionByName(other_placeholders).groupBy(
        "dimension", "rank", "member"
    )
    overall_qty = F.sum("total_qty").over(Window.partitionBy("dimension"))
    return grouped.agg(F.sum("total_qty").alias("total_qty")).withColumn(
        "share_pct", percent("total_qty", overall_qty)
    )


def top_demand_segments(data: SalesRollups, categories: int = 10) -> DataFrame:
    """Rank all markets and the top categories by the demand quantity used to train the forecast."""
    demand = col("demand_qty").alias("total_qty")
    members = data.by_member(["market", "category"]).select(
        "dimension", "member", demand
    )
    ranked = with_rank(members, ranking_order(), by=["dimension"]).select(
        "dimension", "member", "rank", "total_qty"
    )
    return ranked.filter((col("dimension") == "market") | (col("rank") <= categories))


def approx_distinct_skus(data: SalesRollups, log2_registers: int = 14) -> DataFrame:
    """Count rows and distinct products overall and per market, category, brand and factory.

    Market counts use HyperLogLog sketches (0.8% standard error by default) to avoid shuffling every
    market-product pair. Each product has one category, brand and factory, so those counts are exact.
    """
    sketches = data.sales.groupBy("market", spark_partition_id() % SKETCH_SHARDS).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("product_code"), log2_registers).alias("skus"),
    )
    market_counts = (
        expand_scopes(sketches, "market")
        .groupBy(col("scope").alias("dimension"), "member")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("skus")).alias("approx_skus"),
        )
    )
    skus = data.with_attributes(data.skus).unpivot(
        "row_count", ["category", "brand", "factory"], "dimension", "member"
    )
    attribute_counts = (
        skus.dropna(subset="member")
        .groupBy("dimension", "member")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("approx_skus"))
    )
    return market_counts.unionByName(attribute_counts)


def _summarize(data: SalesRollups, dimension: str) -> DataFrame:
    if dimension == "market":
        return data.markets.select(
            "market",
            two_places(col("total_qty")).alias("total_qty"),
            two_places(mean_quantity()).alias("mean_qty"),
            col("records").alias("transactions"),
            two_places(col("std_qty")).alias("std_qty"),
            "skus",
        )
    distinct_count_columns = {"skus": "product_code", **SUMMARY_COUNTS[dimension]}
    rollup = data.with_attributes(
        data.market_products if "markets" in distinct_count_columns else data.skus
    )
    return (
        rollup.dropna(subset=dimension)
        .groupBy(dimension)
        .agg(
            two_places(F.sum("total_qty")).alias("total_qty"),
            two_places(try_divide(F.sum("total_qty"), F.sum("records"))).alias(
                "mean_qty"
            ),
            F.sum("records").alias("transactions"),
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_count_columns.items()
            ),
        )
    )
