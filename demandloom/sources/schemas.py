"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DAY = DateType()
NUMBER = DoubleType()
ID = LongType()


@dataclass(frozen=True)
class Table:
    """An input table definition: column types, required columns, and CSV headers that differ from column names."""

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...]
    headings: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def heading(self, column: str) -> str:
        return self.headings.get(column, column)


SALES = Table(
    "sales_history",
    {"market": TEXT, "product_code": TEXT, "date": DAY, "quantity": NUMBER},
    required=("market", "product_code", "date"),
)
PRODUCTS = Table(
    "product_master",
    {
        "product_code": TEXT,
        "business_line_code": TEXT,
        "business_line": TEXT,
        "sector": TEXT,
        "category": TEXT,
        "structure_code": TEXT,
        "brand": TEXT,
        "factory": TEXT,
        "start_production_date": DAY,
        "end_production_date": DAY,
    },
    required=("product_code",),
)
TEMPLATE = Table(
    "forecast_template",
    {"id": ID, "unique_code": TEXT, "date": DAY},
    required=("id", "unique_code", "date"),
    headings={"id": "ID"},
)
FORECAST = Table(
    "forecast",
    {**TEMPLATE.columns, "quantity": NUMBER},
    required=(*TEMPLATE.required, "quantity"),
    headings=TEMPLATE.headings,
)
ACTUALS = Table(
    "forecast_actuals",
    FORECAST.columns,
    required=("id", "date"),
    headings=TEMPLATE.headings,
)
# Planners enter quantities manually, so they are kept as strings until scoring.
SUBMISSION = Table(
    "submission", {"id": ID, "quantity": TEXT}, required=(), headings=TEMPLATE.headings
)
SUBMISSIONS = Table(
    "forecast_submissions",
    {"submission_name": TEXT, **SUBMISSION.columns},
    required=("submission_name",),
    headings=TEMPLATE.headings,
)
DELIVERED_FILES = Table(
    "csv_files",
    {"file_name": TEXT, "kind": TEXT, "content": TEXT},
    required=("file_name", "kind", "content"),
)

PRODUCT_ATTRIBUTES = tuple(name for name in PRODUCTS.columns if name != "product_code")

# Maps each kind of delivered file to its table definition.
DELIVERY_KINDS = {"sales": SALES, "products": PRODUCTS, "template": TEMPLATE}
