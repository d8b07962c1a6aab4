"""End-to-end tests that run jobs through the CLI on CSV and Parquet inputs."""

import csv
import json

import pytest

from demandloom.cli import main
from demandloom.plans.ingest import IncrementalDemandTable
from demandloom.queries import demand, dimensions
from demandloom.queries.planning import FORECAST_VALUE_ADDED_SQL
from demandloom.sources.schemas import PRODUCTS, SALES
from demandloom.sources.tables import load, read_table
from demandloom.streaming.sales import CategoryFeatureStream, MonthlyDemandStream
from tests.datasets import month, product, write_rows


def run(command, *options, **paths):
    main([command, *options, *(f"--{name}={path}" for name, path in paths.items())])


def read_csv_records(output_dir):
    return [
        record
        for part_file in output_dir.glob("part-*")
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]


def header(output_dir):
    return ",".join(read_csv_records(output_dir)[0])


def test_score_accepts_custom_columns_and_metric_parameters(tmp_path, capsys):
    (tmp_path / "sold.csv").write_text(
        'cell,shop,units\n1,"a\nb",10\n2,"a\nb",10\n3,c,4\n'
    )
    (tmp_path / "plan.csv").write_text("cell,units\n1,14\n2,8\n3,4\n")
    options = "--id-column cell --target units --group-columns shop --forecast-weight 0 --bias-weight 1 --epsilon 0"
    run(
        "score",
        *options.split(),
        "--baseline=1",
        actuals=tmp_path / "sold.csv",
        submission=tmp_path / "plan.csv",
    )
    assert json.loads(capsys.readouterr().out) == {
        "pairs": 3,
        "scored_groups": 2,
        "group_error": 0.2,
        "score": 5,
    }


def test_loads_and_merges_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "market,product_code,date,quantity\nM,P,2022-01-05,1\n"
    )
    (tmp_path / "in" / "b.csv").write_text(
        "quantity,date,product_code,market\n2,2022-01-06,P,M\n"
    )
    write_rows(tmp_path / "history.parquet", SALES, [("M", "P", month(0), 4.0)])
    run("load", "--kind=sales", files=tmp_path / "in", output=tmp_path / "loaded")
    run(
        "merge",
        sales=tmp_path / "history.parquet",
        files=tmp_path / "in",
        output=tmp_path / "merged",
    )
    run(
        "stream-monthly-demand",
        source=tmp_path / "loaded" / SALES.name,
        output=tmp_path / "streamed",
    )
    assert (
        IncrementalDemandTable(spark, str(tmp_path / "merged"))
        .table.read()
        .first()
        .quantity
        == 7
    )
    assert (
        MonthlyDemandStream(spark, str(tmp_path / "streamed"))
        .result.read()
        .first()
        .quantity
        == 3
    )


def test_category_lag_features_shift_when_forecast_start_advances(spark, tmp_path):
    paths = {
        "source": tmp_path / "in",
        "products": tmp_path / "master.parquet",
        "output": tmp_path / "features",
    }
    write_rows(paths["products"], PRODUCTS, [product("P", category="CAT_1")])
    for month_index, forecast_start in ((33, "2024-11"), (34, "2024-12")):
        write_rows(
            paths["source"] / f"{month_index}.parquet",
            SALES,
            [("M", "P", month(month_index), float(month_index))],
        )
        run("stream-category-features", f"--forecast-start={forecast_start}", **paths)
    job = CategoryFeatureStream(
        spark, str(paths["output"]), read_table(spark, str(paths["products"]), PRODUCTS)
    )
    assert tuple(job.result.read().select("lag_1", "lag_2", "lag_3").first()) == (
        34,
        33,
        0,
    )
