import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demandloom.queries import ingest
from demandloom.sources.schemas import ACTUALS, PRODUCTS, SALES, SUBMISSIONS
from demandloom.sources.stored import SegmentedTable, AdditiveTable
from demandloom.sources.tables import load, stream_table
from demandloom.streaming.accuracy import ForecastErrorStream
from demandloom.streaming.sales import (
    CategoryFeatureStream,
    MonthlyDemandStream,
    SalesQualityStream,
)
from tests.datasets import month, edge_case_tables, product, write_rows
from tests.support import assert_same_rows, run_sql, sorted_rows

JOBS = {
    "monthly demand": (
        MonthlyDemandStream,
        SALES,
        [],
        ingest.STREAM_MONTHLY_DEMAND_SQL,
    ),
    "category features": (
        CategoryFeatureStream,
        SALES,
        [PRODUCTS],
        ingest.STREAM_CATEGORY_FEATURES_SQL,
    ),
    "sales quality": (
        SalesQualityStream,
        SALES,
        [PRODUCTS],
        ingest.STREAM_SALES_QUALITY_SQL,
    ),
    "forecast error": (
        ForecastErrorStream,
        ACTUALS,
        [SUBMISSIONS],
        ingest.STREAM_FORECAST_ERROR_SQL,
    ),
}


@pytest.mark.parametrize("updates_before_crash", [1, 2])
@pytest.mark.parametrize(
    ("job_type", "followed", "static", "sql"), JOBS.values(), ids=JOBS
)
def test_stream_matches_reference_sql_after_out_of_order_data_and_crash_recovery(
    spark,
    odd_dir,
    tmp_path,
    monkeypatch,
    job_type,
    followed,
    static,
    sql,
    updates_before_crash,
):
    rows = edge_case_tables()[followed.name]
    random.Random(0).shuffle(rows)
    original_update = SegmentedTable.update
    update_counter = itertools.count(1)

    def update_and_crash(*args):
        original_update(*args)
        if (
            next(update_counter) == updates_before_crash
            or job_type is MonthlyDemandStream
        ):
            raise InterruptedError(
                "stopped after a table was updated but before Spark recorded the batch"
            )

    def write_batch_and_run(batch_index):
        write_rows(
            tmp_path / "arrivals" / f"{batch_index}.parquet",
            followed,
            rows[batch_index::3],
        )
        job = job_type(
            spark,
            str(tmp_path / "job"),
            *(load(spark, odd_dir, table) for table in static),
        )
        return job.catch_up(
            stream_table(spark, str(tmp_path / "arrivals"), followed, files_per_batch=1)
        )

    write_batch_and_run(0)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        patcher.setattr(SegmentedTable, "update", update_and_crash)
        write_batch_and_run(1)
    assert_same_rows(write_batch_and_run(2), run_sql(sql, odd_dir))


def count_written_rows(directory):
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    "job_type", [MonthlyDemandStream, CategoryFeatureStream, SalesQualityStream]
)
def test_late_rows_in_every_month_do_not_rewrite_history(spark, tmp_path, job_type):
    products_df = spark.createDataFrame(
        [product(f"P{n}", category=f"CAT_{n}") for n in range(100)], PRODUCTS.schema
    )
    job = job_type(
        spark,
        str(tmp_path),
        *([] if job_type is MonthlyDemandStream else [products_df]),
    )
    history = [
        ("M", f"P{n}", month(offset), 1.0) for n in range(100) for offset in range(34)
    ]
    job.apply_batch(spark.createDataFrame(history, SALES.schema), 0)
    initial_row_count = count_written_rows(tmp_path)
    job.apply_batch(spark.createDataFrame(history[:34], SALES.schema), 1)
    assert initial_row_count >= 3400
    assert 34 <= count_written_rows(tmp_path) - initial_row_count <= 3 * 34


def test_small_updates_are_compacted_into_few_segments(spark, tmp_path):
    table = AdditiveTable(
        spark,
        str(tmp_path),
        "id long, n long",
        keys=["id"],
        lookup_keys=["id"],
        buckets=3,
    )
    for step in range(12):
        table.update(
            spark.range(step * 9, step * 9 + 10).selectExpr(
                "nullif(id, 9) AS id", "1 AS n"
            ),
            {"step": step},
        )
    assert (
        len(
            {
                file.split("/data/")[1].split("/")[0]
                for file in table.read().inputFiles()
            }
        )
        <= 3
    )
    assert count_written_rows(tmp_path) < 5 * 120
    reopened = AdditiveTable(
        spark,
        str(tmp_path),
        "id long, n long",
        keys=["id"],
        lookup_keys=["id"],
        buckets=50,
    )
    lookup_keys_df = spark.createDataFrame([(None,), (4,), (18,), (500,)], "id long")
    assert sorted_rows(reopened.matching(lookup_keys_df)) == [
        (None, 2),
        (4, 1),
        (18, 2),
    ]


def test_table_rejects_batches_from_different_checkpoint(spark, tmp_path):
    with pytest.raises(RuntimeError, match="do not belong together"):
        MonthlyDemandStream(spark, str(tmp_path)).apply_batch(
            spark.createDataFrame([], SALES.schema), 5
        )
