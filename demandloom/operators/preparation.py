"""Row-level preparation of sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from demandloom.functions.codes import structure_key
from demandloom.functions.dates import calendar_parts, month_start
from demandloom.functions.numeric import total, clip_negative
from demandloom.operators.combining import lookup_join
from demandloom.sources.schemas import PRODUCT_ATTRIBUTES


def deduplicate_products(
    master: DataFrame, attributes: Sequence[str] = PRODUCT_ATTRIBUTES
) -> DataFrame:
    """Return one row per product, so that duplicate master rows cannot fan out sales in a join."""
    return master.select("product_code", *attributes).dropDuplicates(["product_code"])


def clean_sales(sales: DataFrame) -> DataFrame:
    """Truncate dates to the month start and clip negative quantities to 0, so that returns never offset sales."""
    return sales.withColumns(
        {"date": month_start("date"), "quantity": clip_negative(col("quantity"))}
    )


def enrich_sales(
    sales: DataFrame, master: DataFrame, attributes: Sequence[str] = PRODUCT_ATTRIBUTES
) -> DataFrame:
    """Add product attributes to every row; they are null for products missing from the master."""
    enriched = lookup_join(
        sales, deduplicate_products(master, attributes), ["product_code"]
    )
    return enriched.select(*sales.columns, *attributes)


def enrich_for_analysis(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Add calendar parts, the product hierarchy and the structure key to otherwise unchanged sales rows."""
    return enrich_sales(sales.withColumns(calendar_parts("date")), master).select(
        "*", structure_key()
    )


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Return the total cleaned `quantity` and `row_count` for each market, product and month that has a sales row."""
    keys = ["market", "product_code", "date"]
    # Most keys are unique, so map-side aggregation would hold a task's whole input in memory.
    grouped = clean_sales(sales).repartition(*keys).groupBy(*keys)
    return grouped.agg(
        total("quantity").alias("quantity"), count("*").alias("row_count")
    )
