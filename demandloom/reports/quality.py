"""Data quality reports on missing values, duplicates and unmatched keys in sales and the product master."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    year,
)

from demandloom.functions.codes import structure_key
from demandloom.functions.dates import calendar_months_between
from demandloom.functions.numeric import percent, total
from demandloom.operators import profiling
from demandloom.operators.combining import attach, union_with_label
from demandloom.operators.ordering import with_rank
from demandloom.reports.rollups import SalesRollups, ranking_order
from demandloom.sources.schemas import PRODUCTS, SALES

SPARSITY_LEVELS = {"sku": "product_code", "category": "category", "brand": "brand"}


def data_quality_report(data: SalesRollups) -> DataFrame:
    """Summarize duplicates, quantity signs, code overlap and the effect of a left join to the raw master in one row."""
    quantity = col("quantity")
    copies = col("copies")
    sign_conditions = {
        "null": quantity.isNull(),
        "negative": quantity < 0,
        "zero": quantity == 0,
        "positive": quantity > 0,
    }
    sales_counts = (
        profiling.count_duplicates(data.sales)
        .groupBy("product_code")
        .agg(
            F.sum(copies).alias("sales_rows"),
            F.sum(copies - 1).alias("sales_duplicates"),
            *(
                F.sum(when(condition, copies)).alias(f"{sign}_rows")
                for sign, condition in sign_conditions.items()
            ),
        )
    )
    master_counts = (
        profiling.count_duplicates(data.master)
        .groupBy("product_code")
        .agg(
            F.sum(copies).alias("master_rows"),
            F.sum(copies - 1).alias("master_duplicates"),
            bool_or(isnull("category")).alias("lacks_category"),
        )
    )
    in_sales = isnotnull("sales_rows")
    in_master = isnotnull("master_rows")
    count_cols = [
        "sales_rows",
        "master_rows",
        "sales_duplicates",
        "master_duplicates",
        *(f"{s}_rows" for s in sign_conditions),
    ]
    return sales_counts.join(master_counts, "product_code", "full").agg(
        *(total(name).alias(name) for name in count_cols),
        *(
            percent(total(f"{sign}_rows"), total("sales_rows")).alias(f"{sign}_pct")
            for sign in sign_conditions
            if sign != "null"
        ),
        count_if(~in_master).alias("codes_only_in_sales"),
        count_if(~in_sales).alias("codes_only_in_master"),
        count_if(in_sales & in_master).alias("codes_in_both"),
        total(col("sales_rows") * coalesce("master_rows", lit(1))).alias("joined_rows"),
        count_if(in_sales & (~in_master | col("lacks_category"))).alias(
            "codes_without_category"
        ),
    )


def profile_columns(data: SalesRollups) -> DataFrame:
    """Return the type, counts, numeric statistics and mode of every column in both tables."""
    return _audit_input_tables(data, profiling.profile_table)


def missing_values(data: SalesRollups) -> DataFrame:
    """Return the columns of both tables that contain nulls, highest null count first."""
    return _audit_input_tables(data, profiling.missing_values)


def null_patterns(data: SalesRollups) -> DataFrame:
    """Count the rows for each combination of null columns in each table."""
    return _audit_input_tables(data, profiling.null_patterns)


def product_code_overlap(data: SalesRollups) -> DataFrame:
    """Label each product code as in sales only, the master only or both, with its row count in each table."""
    sales_counts = data.skus.select(
        "product_code", col("row_count").alias("sales_rows")
    )
    master_counts = data.master.groupBy("product_code").agg(
        count("*").alias("master_rows")
    )
    presence = when(isnull("master_rows"), "sales_only").when(
        isnull("sales_rows"), "master_only"
    )
    codes = sales_counts.join(master_counts, "product_code", "full").withColumn(
        "presence", presence.otherwise("both")
    )
    return codes.select("product_code", "presence", "sales_rows", "master_rows").fillna(
        0
    )


def coverage_summary(data: SalesRollups) -> DataFrame:
    """Return one row with the sales date range and the number of members with sales at each hierarchy level."""
    data.share(["product_months"])
    periods = data.product_months.select("month_start").distinct()
    periods = periods.agg(
        count("*").alias("months"), count_distinct(year("month_start")).alias("years")
    )
    member_counts = data.with_attributes(
        data.product_months.select("product_code").distinct()
    ).agg(
        count_distinct("business_line_code").alias("business_line_codes"),
        count_distinct("sector").alias("sectors"),
        count_distinct("business_line").alias("business_lines"),
        count_distinct("category").alias("categories"),
        count_distinct(structure_key()).alias("structures"),
        count("*").alias("skus"),
    )
    return attach(attach(data.span, periods), member_counts)


def panel_sparsity(data: SalesRollups) -> DataFrame:
    """Count the market-by-month cells with no sales record at each level, without building the full grid."""
    level_cols = [col(column).alias(level) for level, column in SPARSITY_LEVELS.items()]
    observed = (
        data.with_attributes(data.calendars)
        .unpivot(["market", "day", "era", "months"], level_cols, "level", "member")
        .dropna(subset="member")
        .groupBy("level", "market", "member", "day", "era")
        .agg(bit_count(bit_or("months")).alias("cells"))
        .groupBy("level")
        .agg(
            count_distinct("market", "member").alias("combinations"),
            F.sum("cells").alias("actual_cells"),
        )
    )
    month_start_count = calendar_months_between("first_date", "last_date") + (
        dayofmonth("first_date") == 1
    ).cast("long")
    levels = data.span.select(
        explode(lit(list(SPARSITY_LEVELS))).alias("level"),
        month_start_count.alias("periods"),
    )
    expected = col("combinations") * col("periods")
    missing = expected - col("actual_cells")
    return (
        levels.join(observed, "level", "left")
        .fillna(0)
        .select(
            "level",
            "combinations",
            "periods",
            expected.alias("expected_cells"),
            "actual_cells",
            missing.alias("missing_cells"),
            percent(missing, expected).alias("missing_pct"),
            try_divide(missing, expected).alias("sparsity"),
        )
    )


def zero_rates(data: SalesRollups) -> DataFrame:
    """Rank markets and categories by their percentage of zero-quantity rows."""
    rates = data.by_member(["market", "category"]).select(
        "dimension",
        "member",
        "row_count",
        "zero_rows",
        percent("zero_rows", "row_count").alias("zero_pct"),
    )
    return with_rank(rates, ranking_order(measure="zero_pct"), by=["dimension"])


def _audit_input_tables(
    data: SalesRollups, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_label(
        "table_name", {SALES.name: audit(data.sales), PRODUCTS.name: audit(data.master)}
    )
