"""Helpers to check Spark results against DuckDB and NumPy."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandloom.sources.tables import table_path
from tests.datasets import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(table_path(data_dir, table)).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def pooled_error(actual: np.ndarray, forecast: np.ndarray | float) -> float:
    actual, forecast = np.broadcast_arrays(actual, forecast)
    penalized_error = np.abs(actual - forecast).sum() + 0.2 * abs(
        (actual - forecast).sum()
    )
    return penalized_error / (
        np.abs(actual).sum() + 0.8 * np.abs(forecast).sum() + 1e-9
    )


def sorted_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    for field in fields_floats_last:
        actual_col = actual_table[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
