"""Streaming forecast error metrics, updated as actuals arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from demandloom.functions.codes import parse_code
from demandloom.functions.errors import ErrorMetric
from demandloom.operators.scoring import scored_quantity
from demandloom.sources.stored import BUCKETS, UpsertTable, AdditiveTable
from demandloom.streaming.job import StreamingJob, is_pending

_KEYS = ["submission_name", "market"]

# SQL expressions for each actual/forecast pair's contribution to the running sums.
_TERMS = {
    "actual_qty": "actual",
    "forecast_qty": "forecast",
    "miss": "abs(actual - forecast)",
    "actual_volume": "abs(actual)",
    "forecast_volume": "abs(forecast)",
}


class ForecastErrorStream(StreamingJob):
    """Maintain the pooled forecast error per submission and market from running sums.

    The first batch stores the submissions bucketed by id, so later batches look up only the ids they contain.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        submissions: DataFrame,
        metric: ErrorMetric = ErrorMetric(),
        buckets: int = BUCKETS,
    ) -> None:
        base_ddl = "submission_name string, market string, pairs long"
        result_ddl = f"{base_ddl}, actual_qty double, forecast_qty double, error double"
        super().__init__(
            folder, UpsertTable(spark, f"{folder}/errors", result_ddl, _KEYS)
        )
        sums_ddl = ", ".join([base_ddl, *(f"{name} double" for name in _TERMS)])
        self._sums = AdditiveTable(spark, f"{folder}/sums", sums_ddl, _KEYS)
        cells_ddl = "submission_name string, id long, forecast double"
        keys = ["submission_name", "id", "forecast"]
        self._cells = AdditiveTable(
            spark, f"{folder}/cells", f"{cells_ddl}, count long", keys, ["id"], buckets
        )
        self._submissions = submissions
        self._metric = metric

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._cells.progress:
            forecast = scored_quantity(self._submissions).alias("forecast")
            forecast_counts = (
                self._submissions.dropna(subset="id")
                .groupBy("submission_name", "id", forecast)
                .count()
            )
            self._cells.update(forecast_counts, {"batch": batch_id})
        if is_pending(self._sums, batch_id):
            market = coalesce(parse_code()["market"], lit("")).alias("market")
            actuals = batch_df.select(
                "id", market, scored_quantity(batch_df).alias("actual")
            )
            grouped_pairs = actuals.join(self._cells.matching(actuals), "id").groupBy(
                *_KEYS
            )
            sums = (
                F.sum(expr(term) * col("count")).alias(name)
                for name, term in _TERMS.items()
            )
            self._sums.update(
                grouped_pairs.agg(F.sum("count").alias("pairs"), *sums),
                {"batch": batch_id},
            )
        if is_pending(self.result, batch_id):
            error = self._metric.of_sums(*map(col, _TERMS))
            self.result.update(
                self._sums.read().withColumn("error", error), {"batch": batch_id}
            )
