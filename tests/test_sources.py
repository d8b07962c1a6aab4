"""Tests for reading and writing tables. The malformed CSV records are synthetic."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from demandloom.sources.schemas import SALES, TEMPLATE
from demandloom.sources.tables import MalformedRecordError, read_table
from demandloom.workspace import shared_folder
from tests.support import sorted_rows


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "cells.csv"
    path.write_text(
        '\ufeffdate,note,unique_code,ID\n2025-01-01 00:00:00,x," M-""P"", 1 ",7\n'
    )
    assert sorted_rows(read_table(spark, str(path), TEMPLATE)) == [
        (7, ' M-"P", 1 ', date(2025, 1, 1))
    ]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("M,P,2024-02-30,1", "date: 2024-02-30"),
        ("M,P,2024-01-01,12 pcs", "quantity: 12 pcs"),
        (",P,2024-01-01,", "market: it is empty"),
    ],
)
def test_invalid_field_value_raises(spark, tmp_path, record, complaint):
    path = tmp_path / "sales.csv"
    path.write_text(f"market,product_code,date,quantity\n{record}\n")
    with pytest.raises(
        PySparkException, match=f"Cannot read sales_history.{complaint}"
    ):
        read_table(spark, str(path), SALES).collect()


@pytest.mark.parametrize(
    "record", ["M,P,2024-01-01,1,250", "M,P,2024-01-01", '"M\nN",P,2024-01-01,1,250']
)
def test_wrong_field_count_raises_despite_column_pruning(spark, tmp_path, record):
    path = tmp_path / "sales.csv"
    path.write_text(f"market,product_code,date,quantity\nM,P,2024-01-01,1\n{record}\n")
    with pytest.raises(MalformedRecordError, match="wrong number of fields"):
        read_table(spark, str(path), SALES).select("market").collect()


def test_csv_is_parsed_only_once(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("market,product_code,date,quantity\nM,P,2024-01-01,1\n")
    sales_df = read_table(spark, str(path), SALES)
    path.write_text("")
    assert sorted_rows(sales_df) == [("M", "P", date(2024, 1, 1), 1)]


def mock_session_without_checkpoint_dir(master):
    return_values = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**return_values, **{"sparkContext.master": master})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
