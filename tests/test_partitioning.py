"""Tests that partition sizes stay bounded as sales data grows. All sales rows are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from demandloom.operators import partitioning
from demandloom.queries.common import rollups
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.tables import load
from tests.datasets import month, write_rows
from tests.support import assert_same_rows


@pytest.fixture
def split_spark(spark):
    """Create a session with one input partition per small file and only two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def write_sales(data_dir, batches):
    write_rows(data_dir / f"{PRODUCTS.name}.parquet", PRODUCTS, [])
    for index, rows in enumerate(batches):
        write_rows(data_dir / f"{SALES.name}.parquet" / f"{index}.parquet", SALES, rows)
    return str(data_dir)


def make_sales_batches(num_batches):
    return [
        [("M", f"P{batch_index}-{n}", month(0), 1.0) for n in range(100)]
        for batch_index in range(num_batches)
    ]


@pytest.mark.parametrize("rollup", ["calendars", "skus"])
def test_partition_size_stays_bounded_as_sales_grow(split_spark, tmp_path, rollup):
    def get_max_partition_size(num_files):
        data = rollups(
            split_spark,
            write_sales(tmp_path / str(num_files), make_sales_batches(num_files)),
        ).share([rollup])
        return (
            getattr(data, rollup)
            .groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_size(24) < 1.5 * get_max_partition_size(3)


def test_partition_count_scales_with_input_size(split_spark, tmp_path, monkeypatch):
    sales = load(split_spark, write_sales(tmp_path, make_sales_batches(1)), SALES)
    assert partitioning.estimate_partition_count(sales) == 1
    stored_bytes = (tmp_path / f"{SALES.name}.parquet" / "0.parquet").stat().st_size
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", stored_bytes / 4)
    assert partitioning.estimate_partition_count(sales) == 4


def test_partition_count_falls_back_to_input_splits_when_size_is_unknown(spark):
    assert (
        partitioning.estimate_partition_count(
            spark.createDataFrame(spark.sparkContext.parallelize([], 2), SALES.schema)
        )
        == 32
    )


def test_repartition_caps_partition_count_to_avoid_map_side_buffering(
    split_spark, capsys
):
    partitioning.repartition_by_keys(
        split_spark.range(1000, numPartitions=500), ["id"]
    ).explain()
    assert ", 200), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_repartitioning_products_handles_nulls_duplicates_and_empty_files(
    split_spark, tmp_path
):
    series = [(market, code) for market in ("M", "", None) for code in ("A", "", None)]
    batches = [
        [(*keys, day, n) for keys in series]
        for day in (month(0), month(70), None)
        for n in (-2.0, 0.0, None)
    ]
    for name, sales in {"odd": [*batches, *batches, []], "empty": [[]] * 3}.items():
        data_dir = write_sales(tmp_path / name, sales)
        expected = rollups(split_spark, data_dir).skus.toArrow()
        assert_same_rows(rollups(split_spark, data_dir).share(["skus"]).skus, expected)
