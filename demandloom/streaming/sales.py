"""Streaming jobs that update tables from incoming sales. Each batch writes only the affected keys."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from demandloom.functions.dates import month_start
from demandloom.functions.features import lag_features, rolling_means
from demandloom.functions.numeric import total
from demandloom.operators.combining import lookup_join, union_by_name
from demandloom.operators.panels import with_next_month_features
from demandloom.operators.preparation import deduplicate_products, monthly_demand
from demandloom.operators.profiling import count_duplicates
from demandloom.operators.series import (
    CATEGORY,
    PRODUCT,
    join_categories,
    demand_series,
)
from demandloom.settings import Calendar, FeatureSettings, shift_month
from demandloom.sources.schemas import SALES
from demandloom.sources.stored import BUCKETS, UpsertTable, AdditiveTable
from demandloom.streaming.job import StreamingJob, is_pending
from demandloom.workspace import materialize

_QUALITY_COUNTS = (
    "row_count",
    "duplicate_rows",
    "null_rows",
    "negative_rows",
    "zero_rows",
    "unlisted_rows",
)


class MonthlyDemandStream(StreamingJob):
    """Aggregate demand by market, product and month. Each batch appends partial sums without reading stored totals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "market string, product_code string, date date, quantity double, row_count long"
        super().__init__(
            folder,
            AdditiveTable(spark, f"{folder}/demand", schema, [*PRODUCT.keys, "date"]),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.result, batch_id):
            self.result.update(monthly_demand(batch_df), {"batch": batch_id})


class CategoryFeatureStream(StreamingJob):
    """Maintain product and brand counts, lags and rolling means per market and category for the first forecast month.

    Each batch updates monthly category demand and the products and brands seen in each market. Features are
    computed from these with the same operators that build the training panel, which prevents training-serving
    skew. If the calendar has changed since the last run, all features are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        product_master: DataFrame,
        calendar: Calendar = Calendar(),
        settings: FeatureSettings = FeatureSettings(),
        buckets: int = BUCKETS,
    ) -> None:
        key_ddl = "market string, category string"
        keys = CATEGORY.keys
        static_ddl = [f"{name} long" for name in CATEGORY.static_features]
        lag_ddl = [
            f"{name} double"
            for name in lag_features(settings.lags) | rolling_means(settings.windows)
        ]
        super().__init__(
            folder,
            UpsertTable(
                spark,
                f"{folder}/features",
                ", ".join([key_ddl, *static_ddl, *lag_ddl]),
                keys,
            ),
        )
        products_ddl = "market string, product_code string, count long"
        brands_ddl = f"{key_ddl}, brand string, count long"
        months_ddl = f"{key_ddl}, date date, quantity double"
        self._products = AdditiveTable(
            spark,
            f"{folder}/products",
            products_ddl,
            PRODUCT.keys,
            PRODUCT.keys,
            buckets,
        )
        self._brands = AdditiveTable(
            spark, f"{folder}/brands", brands_ddl, [*keys, "brand"], keys, buckets
        )
        self._months = AdditiveTable(
            spark, f"{folder}/months", months_ddl, [*keys, "date"], keys, buckets
        )
        self._master = product_master
        self._settings = settings
        lookback_start = shift_month(calendar.forecast_start, -settings.lookback)
        self._calendar = replace(calendar, start=max(calendar.start, lookback_start))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        demand = materialize(join_categories(monthly_demand(batch_df), self._master))
        progress = {"batch": batch_id}
        if is_pending(self._products, batch_id):
            products = demand.select(*PRODUCT.keys, "category", "brand").distinct()
            new_products = materialize(
                products.join(
                    self._products.matching(products), PRODUCT.keys, "left_anti"
                )
            )
            # Commit brands first: once the products are committed, a retry would no longer detect them as new.
            if is_pending(self._brands, batch_id):
                self._brands.update(
                    new_products.groupBy(*CATEGORY.keys, "brand").count(), progress
                )
            self._products.update(new_products.withColumn("count", lit(1)), progress)
        if is_pending(self._months, batch_id):
            self._months.update(
                demand.groupBy(*CATEGORY.keys, "date").agg(
                    total("quantity").alias("quantity")
                ),
                progress,
            )
        if is_pending(self.result, batch_id):
            calendar_unchanged = self.result.progress.get("calendar") == repr(
                self._calendar
            )
            features = self._features(demand if calendar_unchanged else None)
            self.result.update(features, progress | {"calendar": repr(self._calendar)})

    def _features(self, updates: DataFrame | None) -> DataFrame:
        brands, months = (
            t.read() if updates is None else t.matching(updates)
            for t in (self._brands, self._months)
        )
        static_features = brands.groupBy(*CATEGORY.keys).agg(
            F.sum("count").alias("cat_product_count"),
            count("brand").alias("cat_brand_diversity"),
        )
        categories = demand_series(months, self._calendar, CATEGORY).join(
            static_features, CATEGORY.keys
        )
        return with_next_month_features(
            categories, self._calendar.forecast_start, self._settings
        )


class SalesQualityStream(StreamingJob):
    """Count duplicate rows, null, negative and zero quantities, and unlisted-product rows per market and month.

    Duplicates can arrive arbitrarily late, so every distinct row is stored with its occurrence count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        product_master: DataFrame,
        buckets: int = BUCKETS,
    ) -> None:
        counts_ddl = ", ".join(f"{name} long" for name in _QUALITY_COUNTS)
        schema = f"market string, month_start date, {counts_ddl}"
        keys = list(SALES.columns)
        super().__init__(
            folder,
            AdditiveTable(
                spark, f"{folder}/quality", schema, ["market", "month_start"]
            ),
        )
        self._rows = AdditiveTable(
            spark,
            f"{folder}/rows",
            f"{SALES.schema.toDDL()}, copies long",
            keys,
            keys,
            buckets,
        )
        self._listed = deduplicate_products(product_master, []).withColumn(
            "is_listed", lit(True)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self._rows, batch_id):
            distinct_df = materialize(count_duplicates(batch_df))
            # Commit the counts first: once the rows are committed, a retry would count them all as duplicates.
            if is_pending(self.result, batch_id):
                self.result.update(self._audit(distinct_df), {"batch": batch_id})
            self._rows.update(distinct_df, {"batch": batch_id})

    def _audit(self, distinct_df: DataFrame) -> DataFrame:
        """Compute a batch's quality count increments. Every occurrence of an already stored row is a duplicate."""
        quantity = col("quantity")
        copies = col("copies")
        counts_df = lookup_join(
            distinct_df, self._listed, ["product_code"]
        ).withColumns(
            {
                "row_count": copies,
                "duplicate_rows": copies - 1,
                "null_rows": when(quantity.isNull(), copies),
                "negative_rows": when(quantity < 0, copies),
                "zero_rows": when(quantity == 0, copies),
                "unlisted_rows": when(isnull("is_listed"), copies),
            }
        )
        duplicates_df = self._rows.matching(distinct_df).withColumn(
            "duplicate_rows", lit(1)
        )
        grouped = union_by_name([counts_df, duplicates_df]).groupBy(
            "market", month_start("date").alias("month_start")
        )
        return grouped.agg(*(total(name).alias(name) for name in _QUALITY_COUNTS))
