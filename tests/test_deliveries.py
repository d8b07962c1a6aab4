"""Tests for delivery file ingestion. All CSV content, valid or malformed, is synthetic."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.operators.preparation import monthly_demand
from demandloom.plans.ingest import IncrementalDemandTable, load_deliveries
from demandloom.queries import ingest
from demandloom.sources.deliveries import (
    ConflictingDeliveryError,
    split_into_lines,
    parse_deliveries,
    read_delivered_files,
)
from demandloom.sources.filesystem import SharedPath
from demandloom.sources.schemas import DELIVERY_KINDS, PRODUCTS, SALES
from demandloom.sources.tables import load
from tests.datasets import month
from tests.support import run_sql, sorted_rows

HEADER = "market,product_code,date,quantity\n"


def parse_value(text, data_type):
    try:
        if data_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
            return date.fromisoformat(text)
        if (
            data_type == "double"
            and set(text) <= set("0123456789+-.eE")
            and math.isfinite(float(text))
        ):
            return float(text)
        if (
            data_type == "bigint"
            and set(text) <= set("0123456789+-")
            and -(2**63) <= int(text) < 2**63
        ):
            return int(text)
    except ValueError:
        return None
    return text if data_type == "string" and text else None


def read_reference_records(data_dir, kind):
    """Yield the expected records for all files of a delivery kind, parsed with Python's csv module."""
    table = DELIVERY_KINDS[kind]
    for file in run_sql(f"FROM csv_files WHERE kind = '{kind}'", data_dir).to_pylist():
        for record in csv.DictReader(
            io.StringIO(file["content"].removeprefix("\ufeff"))
        ):
            raw_values = {
                name: record.get(table.heading(name)) or "" for name in table.columns
            }
            values = {
                name: parse_value(text, table.columns[name].simpleString())
                for name, text in raw_values.items()
            }
            checked_columns = [
                name
                for name, text in raw_values.items()
                if text or name in table.required
            ]
            yield file["file_name"], *values.values(), all(
                values[name] is not None for name in checked_columns
            )


def files(spark, *extra_files, **records):
    contents = [
        (name, HEADER + text) for name, text in [*extra_files, *records.items()]
    ]
    return split_into_lines(
        spark.createDataFrame(contents, "file_name string, content string")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("sales", ingest.load_sales_files),
        ("products", ingest.load_product_files),
        ("template", ingest.load_template_files),
    ],
)
def test_loading_matches_the_csv_module(request, spark, folder, kind, query):
    data_dir = request.getfixturevalue(folder)
    assert Counter(map(tuple, query(spark, data_dir).collect())) == Counter(
        read_reference_records(data_dir, kind)
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.tuples(*[st.text('ab ,"\\ü#\t', max_size=6)] * 3), min_size=20, max_size=60
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_round_trip_preserves_text(spark, records, quoting):
    columns = ["factory", "product_code", "brand"]
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows([columns, *records])
    files_df = spark.createDataFrame(
        [("f", content.getvalue())], "file_name string, content string"
    )
    parsed_df = (
        parse_deliveries(split_into_lines(files_df), PRODUCTS)
        .select(columns)
        .fillna("")
    )
    assert [tuple(row) for row in parsed_df.collect()] == records


def test_rejected_records_are_saved_with_validation_errors(spark, tmp_path):
    load_deliveries(files(spark, f="M,P,2024-01-01,2\n,P,soon,2"), SALES, str(tmp_path))
    assert sorted_rows(spark.read.parquet(str(tmp_path / "sales_history"))) == [
        ("f", "M", "P", month(24), 2)
    ]
    rejected = spark.read.parquet(str(tmp_path / "sales_history_rejected")).select(
        "file_name", "record", "problems"
    )
    assert sorted_rows(rejected) == [("f", ",P,soon,2", "market,date")]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_merged_table_matches_sum_of_history_and_deliveries(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    history = [
        tuple(row.values())
        for row in run_sql("FROM sales_history", data_dir).to_pylist()
    ]
    delivered = [
        record[1:-1]
        for record in read_reference_records(data_dir, "sales")
        if record[-1]
    ]
    expected = defaultdict(lambda: [0.0, 0, 0])
    for source_index, rows in enumerate([history, delivered], start=1):
        for market, code, day, quantity in rows:
            totals = expected[market, code, day.replace(day=1)]
            totals[0] += max(quantity or 0, 0)
            totals[source_index] += 1
    actual = ingest.merge_sales_deliveries(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: list(row[3:]) for row in actual} == expected


@pytest.fixture
def demand(spark, tmp_path):
    demand_table = IncrementalDemandTable(spark, str(tmp_path))
    demand_table.initialize(
        spark.createDataFrame(
            [("M", "P", month(0), 5.0), ("M", "P", month(1), 7.0)], SALES.schema
        )
    )
    return demand_table


def test_merge_is_idempotent_for_redelivered_files(spark, demand, tmp_path):
    demand.merge(files(spark, a="M,P,2022-01-09,1"))
    reopened = IncrementalDemandTable(spark, str(tmp_path))
    reopened.initialize(
        spark.createDataFrame([("M", "P", month(0), 99.0)], SALES.schema)
    )
    deliveries = {"b": "M,P,2022-03-01,2", "a": "M,P,2022-01-09,1"}
    reopened.merge(files(spark, *deliveries.items(), **deliveries))
    reopened.merge(files(spark, **deliveries))
    assert [row[2:] for row in sorted_rows(reopened.table.read())] == [
        (month(0), 6, 1, 1),
        (month(1), 7, 1, 0),
        (month(2), 2, 0, 1),
    ]
    assert sorted_rows(reopened.merged_files().select("file_name")) == [("a",), ("b",)]


def test_merge_does_not_rewrite_history_files(spark, tmp_path):
    demand_table = IncrementalDemandTable(spark, str(tmp_path))
    demand_table.initialize(
        spark.createDataFrame(
            [("M", "P", month(n), 5.0) for n in range(30)], SALES.schema
        )
    )
    history_files = set(demand_table.table.read().inputFiles())
    demand_table.merge(files(spark, a="M,P,2022-01-09,1"))
    assert history_files < set(demand_table.table.read().inputFiles())


def test_rejects_same_file_name_with_different_contents(spark):
    with pytest.raises(
        ConflictingDeliveryError, match="a was delivered with different contents"
    ):
        files(spark, ("a", "M,P,2022-01-09,1"), a="M,P,2022-01-09,2")


def test_files_with_same_basename_are_identified_by_relative_path(
    spark, demand, tmp_path_factory
):
    inbox = tmp_path_factory.mktemp("the inbox")
    for folder, quantity in {"north": 1, "south + east": 20}.items():
        (inbox / folder).mkdir()
        (inbox / folder / "sales.csv").write_text(
            f"{HEADER}M,P,2022-01-09,{quantity}\n"
        )
    demand.merge(read_delivered_files(spark, f"{inbox}/*/sales.csv"))
    assert sorted_rows(demand.table.read())[0][3:] == (26, 1, 2)
    assert sorted_rows(demand.merged_files().select("file_name")) == [
        ("north/sales.csv",),
        ("south + east/sales.csv",),
    ]
    assert (
        read_delivered_files(spark, f"{inbox}/north/sales.csv").first().file_name
        == "sales.csv"
    )


def test_large_file_header_applies_to_all_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    body = "".join(f"{n},2022-01-01,P,M\r\n" for n in range(1000))
    (tmp_path / "large.csv").write_text(
        f"\r\nquantity,date,product_code,market\r\n{body}", encoding="utf-8-sig"
    )
    lines = read_delivered_files(session, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 5
    records = parse_deliveries(lines, SALES)
    assert sorted_rows(records.select("quantity", "is_valid")) == [
        (n, True) for n in range(1000)
    ]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, demand, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    rows_before = sorted_rows(demand.table.read())
    delivery = files(spark, a="M,P,2022-01-09,1")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SharedPath, "publish_text", fail_commit)
        demand.merge(delivery)
    assert sorted_rows(demand.table.read()) == rows_before
    demand.merge(delivery)
    assert sorted_rows(demand.table.read())[0][3:] == (6, 1, 1)
    unused = demand.table.unused_folders()
    assert unused and not any(
        folder in file for folder in unused for file in demand.table.read().inputFiles()
    )


def test_monthly_demand_and_merge_aggregate_only_after_shuffle(
    spark, sample_dir, capsys
):
    for df in (
        monthly_demand(load(spark, sample_dir, SALES)),
        ingest.merge_sales_deliveries(spark, sample_dir),
    ):
        df.explain()
        after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
        assert "HashAggregate" in after_shuffle
        assert "Aggregate" not in before_shuffle
