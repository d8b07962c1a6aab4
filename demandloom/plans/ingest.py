"""CSV ingestion jobs."""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from demandloom.operators.combining import lookup_join
from demandloom.operators.preparation import monthly_demand
from demandloom.session import run_concurrently
from demandloom.sources.deliveries import parse_deliveries
from demandloom.sources.schemas import DELIVERY_KINDS, SALES, Table
from demandloom.sources.sinks import OutputFolder
from demandloom.sources.stored import UpsertTable, AdditiveTable
from demandloom.sources.tables import read_table
from demandloom.workspace import materialize


def convert_inputs(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str
) -> dict[str, DataFrame]:
    """Convert each CSV input ('sales', 'products', 'template') to a typed Parquet table and return the tables.

    Multiline quoted fields are supported, and empty fields become null. No output is overwritten
    unless all inputs can be read.
    """
    nullable_schemas = {
        kind: replace(DELIVERY_KINDS[kind], required=()) for kind in paths
    }
    readers = {
        kind: partial(read_table, spark, paths[kind], table)
        for kind, table in nullable_schemas.items()
    }
    tables = run_concurrently(spark, readers)
    output = OutputFolder(output_dir)
    return {
        kind: output.write_parquet(f"{DELIVERY_KINDS[kind].name}.parquet", df)
        for kind, df in tables.items()
    }


def load_deliveries(lines: DataFrame, table: Table, output_dir: str) -> DataFrame:
    """Write valid records to the typed table `<table>` and quarantine invalid ones in `<table>_rejected`.

    Both outputs include `file_name`; rejected records also include their raw text and the columns that failed
    validation. Returns all records, read back from the output, with an `is_valid` flag.
    """
    output = OutputFolder(output_dir)
    columns = ["file_name", *table.columns]
    records = parse_deliveries(lines, table).persist()
    try:
        valid = output.write_parquet(
            table.name, records.filter("is_valid").select(*columns)
        )
        rejected = output.write_parquet(
            f"{table.name}_rejected", records.filter("not is_valid")
        )
    finally:
        records.unpersist()
    return valid.withColumn("is_valid", lit(True)).unionByName(
        rejected.select(*columns, "is_valid")
    )


class IncrementalDemandTable:
    """Stored monthly demand that starts from the sales history and takes in each delivered file exactly once.

    A merge writes only the sums of its own files. Its receipt, the names of those files and their rejected records,
    is written first and counts from the moment the table's update is committed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._receipts = f"{path}/receipts"
        measures_ddl = "quantity double, history_rows long, delivered_rows long"
        schema = f"market string, product_code string, date date, {measures_ddl}"
        self.table = AdditiveTable(
            spark, path, schema, keys=["market", "product_code", "date"]
        )
        self._merged = UpsertTable(
            spark,
            f"{path}/merged",
            "file_name string, receipt string",
            keys=["file_name"],
        )

    def initialize(self, sales: DataFrame) -> None:
        """Store the monthly demand of the history, unless the table already exists."""
        if not self.table.progress:
            history = monthly_demand(sales).withColumnRenamed(
                "row_count", "history_rows"
            )
            self.table.update(
                history.withColumn("delivered_rows", lit(0)), {"receipt": None}
            )

    def merge(self, lines: DataFrame) -> None:
        """Add the valid sales records in `lines` to the table, skipping files that were already merged."""
        if not self.table.progress:
            raise RuntimeError(
                "The demand table must be initialized before deliveries are merged into it"
            )
        if self.table.progress["receipt"]:
            already_merged = self.merged_files().join(
                lines.select("file_name").distinct(), "file_name", "left_semi"
            )
            lines = lookup_join(
                lines, materialize(already_merged), ["file_name"]
            ).filter(isnull("receipt"))
        if lines.isEmpty():
            return

        batch_id = uuid.uuid4().hex
        output = OutputFolder(f"{self._receipts}/{batch_id}")
        records = materialize(parse_deliveries(lines, SALES))
        output.write_parquet("files", lines.select("file_name").distinct())
        output.write_parquet("rejected", records.filter("not is_valid"))
        batch_demand = monthly_demand(records.filter("is_valid")).withColumnRenamed(
            "row_count", "delivered_rows"
        )
        self.table.update(
            batch_demand.withColumn("history_rows", lit(0)), {"receipt": batch_id}
        )

    def merged_files(self) -> DataFrame:
        """Return every merged `file_name` with its batch ID (`receipt`).

        The demand table tracks only the latest batch, so its files are first upserted into the file log if missing.
        """
        latest_batch_id = self.table.progress.get("receipt")
        if latest_batch_id != self._merged.progress.get("receipt"):
            file_names = self._spark.read.parquet(
                f"{self._receipts}/{latest_batch_id}/files"
            )
            self._merged.update(
                file_names.withColumn("receipt", lit(latest_batch_id)),
                {"receipt": latest_batch_id},
            )
        return self._merged.read()
