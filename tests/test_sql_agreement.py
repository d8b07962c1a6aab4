"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from demandloom import queries
from tests.support import assert_same_rows, run_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and (
                sql := getattr(module, f"{name.upper()}_SQL", None)
            ):
                yield pytest.param(query, sql, id=name)


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "sample_dir"),
        ("spread_spark", "odd_dir"),
        ("spark", "empty_dir"),
    ],
    ids=["sample", "odd", "empty"],
)
def results(request):
    """Yield the data directory and a future for each selected query. Running them concurrently saves minutes."""
    session, data_dir = map(request.getfixturevalue, request.param)
    selected = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(query):
        return query(session, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield data_dir, {
            query: pool.submit(run_query, query) for query in dict.fromkeys(selected)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(results, query, sql):
    data_dir, futures = results
    assert_same_rows(futures[query].result(), run_sql(sql, data_dir))
