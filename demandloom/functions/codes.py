"""Composite keys: the `<market>-<item>` series code and the product structure key."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, get, lit, split, when

# A code containing this substring identifies a category rather than a product.
CATEGORY_MARKER = "CAT"


def unique_code(item_column: str) -> Column:
    return concat("market", lit("-"), item_column).alias("unique_code")


def parse_code(
    code_column: str = "unique_code", marker: str = CATEGORY_MARKER
) -> dict[str, Column]:
    """Parse a code into level, market and item. Split on the first hyphen only, since items may contain hyphens."""
    parts = split(code_column, "-", 2)
    return {
        "level": when(col(code_column).contains(marker), "category").otherwise(
            "product"
        ),
        "market": get(parts, 0),
        "item": get(parts, 1),
    }


def structure_key() -> Column:
    """Prefix the structure code with its category, since codes repeat across categories. Null if either is null."""
    return concat("category", lit("_"), "structure_code").alias("structure")
