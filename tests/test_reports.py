"""Tests for reports on small datasets with hand-computed expected values."""

from datetime import date

import pytest

from demandloom.reports import dimensions, lifecycle, overview, quality, temporal
from demandloom.reports.rollups import SalesRollups
from demandloom.sources.schemas import PRODUCTS, SALES
from tests.datasets import month, product
from tests.support import assert_same_rows, sorted_rows


@pytest.fixture
def rollups(spark):
    def build(sales, master=()):
        rows = [
            (market, code, day, None if qty is None else float(qty))
            for market, code, day, qty in sales
        ]
        tables = spark.createDataFrame(rows, SALES.schema), spark.createDataFrame(
            list(master), PRODUCTS.schema
        )
        return SalesRollups(
            *(spark.createDataFrame(table.toArrow()) for table in tables)
        )

    return build


def assert_rows(actual, expected):
    assert sorted_rows(actual) == [pytest.approx(row) for row in expected]


def test_market_growth_forward_fills_missing_years(rollups):
    years = {
        "UP": {23: 10, 24: 15},
        "GAP": {22: 8, 24: 4},
        "GONE": {22: 7},
        "NEW": {24: 3},
        "IDLE": {23: None, 24: 9},
    }
    sales = [
        (market, "P", date(2000 + year, 6, 1), n)
        for market, totals in years.items()
        for year, n in totals.items()
    ]
    assert_rows(
        temporal.market_growth(rollups(sales)),
        [
            ("GAP", 3, 2023, 2024, 8, 4, -50),
            ("GONE", 2, 2023, 2024, 7, 7, 0),
            ("IDLE", 4, 2023, 2024, 0, 9, None),
            ("NEW", 5, 2023, 2024, None, 3, None),
            ("UP", 1, 2023, 2024, 10, 15, 50),
        ],
    )
    assert temporal.market_growth(rollups(sales[:1])).isEmpty()


def test_period_growth_skips_missing_months_and_is_null_after_zero(rollups):
    sales = [
        ("M", "P", month(n), qty)
        for n, qty in {0: 10, 1: 20, 5: 10, 6: None, 12: 60}.items()
    ]
    assert_rows(
        temporal.period_growth(rollups(sales)),
        [
            ("month", month(0), 10, None, None),
            ("month", month(1), 20, 100, None),
            ("month", month(5), 10, -50, None),
            ("month", month(6), 0, -100, -50 / 3),
            ("month", month(12), 60, None, None),
            ("year", month(0), 40, None, None),
            ("year", month(12), 60, 50, None),
        ],
    )


def test_hierarchy_rollup_sums_only_complete_paths_with_positive_totals(rollups):
    paths = {
        "A": ("S1", "X", 5),
        "B": ("S2", "X", 2),
        "RETURNED": ("S2", "Y", -4),
        "LOOSE": (None, "X", 9),
    }
    master = [
        product(code, business_line_code="L", sector=path[0], category=path[1])
        for code, path in paths.items()
    ]
    sales = [("M", code, month(0), path[2]) for code, path in paths.items()]
    assert sorted_rows(dimensions.hierarchy_rollup(rollups(sales, master * 2))) == [
        (0, None, None, None, 7),
        (1, "L", None, None, 7),
        (2, "L", "S1", None, 5),
        (2, "L", "S2", None, 2),
        (3, "L", "S1", "X", 5),
        (3, "L", "S2", "X", 2),
    ]


def test_crosstabs_leave_months_without_sales_null_and_zero_fill_other_gaps(rollups):
    master = [product("A", category="X", factory="F"), product("B", category="Y")]
    sales = [
        ("M", "A", month(0), 1),
        ("M", "A", month(12), 2),
        ("N", "B", month(9), 5),
        ("N", "?", month(9), 7),
    ]
    assert sorted_rows(dimensions.top_crosstabs(rollups(sales, master))) == [
        ("category_market", "X", "M", 3),
        ("category_market", "X", "N", 0),
        ("category_market", "Y", "M", 0),
        ("category_market", "Y", "N", 5),
        ("factory_category", "F", "X", 3),
        ("factory_category", "F", "Y", 0),
        ("market_month", "M", "1", 3),
        ("market_month", "M", "10", None),
        ("market_month", "N", "1", None),
        ("market_month", "N", "10", 12),
    ]


def test_other_bucket_is_separate_from_member_named_other(rollups):
    brands = {"Other": 10, "b": 4, "B": 4, "c": 2, None: 80}
    master = [product(f"P{n}", brand=brand) for n, brand in enumerate(brands)]
    sales = [("M", f"P{n}", month(0), qty) for n, qty in enumerate(brands.values())]
    assert_rows(
        dimensions.top_members_with_other(
            rollups(sales, master), {"brand": 2, "factory": 5, "market": 10}
        ),
        [
            ("brand", 1, "Other", 10, 50),
            ("brand", 2, "B", 4, 20),
            ("brand", 3, "Other", 6, 30),
            ("factory", 6, "Other", 0, None),
            ("market", 1, "M", 100, 100),
            ("market", 11, "Other", 0, 0),
        ],
    )


def test_sparsity_counts_days_as_cells_and_month_starts_as_periods(rollups):
    master = [product("A", category="X"), product("B", category="X")]
    days = [
        ("A", date(2022, 1, 15)),
        ("A", date(2022, 1, 20)),
        ("A", month(4)),
        ("A", month(4)),
        ("B", month(4)),
    ]
    assert_rows(
        quality.panel_sparsity(
            rollups([("M", code, day, None) for code, day in days], master)
        ),
        [
            ("brand", 0, 4, 0, 0, 0, None, None),
            ("category", 1, 4, 4, 3, 1, 25, 0.25),
            ("sku", 2, 4, 8, 4, 4, 50, 0.5),
        ],
    )


def test_product_rollups_and_sparsity_share_one_sales_scan(spark, rollups):
    days = list(
        enumerate(
            [month(0), month(0), date(2022, 1, 15), month(1), month(64), None], start=-2
        )
    )
    sales = [
        (market, code, day, n)
        for market in ("M", "N", None)
        for code in ("A", None)
        for n, day in days
    ]
    by_product = {
        "LARGE": (1e9, 1e9 + 1, 1e9 + 2),
        "EVEN": (0.1,) * 3,
        "ONCE": (4, None, None),
        "NEVER": (None,) * 3,
    }
    sales += [
        ("MNO"[i], code, month(2), n)
        for code, quantities in by_product.items()
        for i, n in enumerate(quantities)
    ]
    direct = rollups(sales, [product("A", category="X")])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    shared = SalesRollups(
        direct.sales.mapInArrow(count_rows, direct.sales.schema), direct.master
    )
    shared.share(["skus", "market_products", "calendars"])
    assert_same_rows(shared.skus, direct.skus.toArrow())
    assert_same_rows(shared.market_products, direct.market_products.toArrow())
    assert_same_rows(
        quality.panel_sparsity(shared), quality.panel_sparsity(direct).toArrow()
    )
    assert rows_read.value == len(sales)
    assert_same_rows(shared.markets, direct.markets.toArrow())


def test_market_rollups_from_calendars_handle_nulls_duplicates_and_empty_sales(rollups):
    days = {month(0): -2, date(2022, 1, 31): 0, month(64): None, None: 5}
    sales = [
        (market, code, *sale)
        for market in ("M", "", None)
        for code in ("A", "", None)
        for sale in days.items()
    ]
    for rows in (sales * 2, []):
        shared = rollups(rows).share(["calendars"])
        direct = rollups(rows)
        assert_same_rows(shared.market_products, direct.market_products.toArrow())
        assert_same_rows(shared.markets, direct.markets.toArrow())


def test_shared_sku_rollup_handles_nulls_duplicates_and_extreme_dates(rollups):
    days = [
        month(0),
        month(0),
        date(2022, 1, 31),
        month(64),
        date(1900, 1, 1),
        date(9999, 12, 31),
        None,
    ]
    series = [(market, code) for market in ("M", "", None) for code in ("A", "", None)]
    sales = [(*keys, day, n) for keys in series for n, day in enumerate(days, start=-2)]
    by_product = {
        "EVEN": (0.1,) * 4,
        "ONCE": (4, None),
        "NEVER": (None,),
        "NAN": ("nan", 1),
        "INF": ("inf", 1, 2),
    }
    sales += [
        ("MN"[i % 2], code, month(2), n)
        for code, quantities in by_product.items()
        for i, n in enumerate(quantities)
    ]
    sales += [
        (None, "NOWHERE", None, 1),
        *(("M", "LONG", month(n), n) for n in range(130)),
    ]
    for rows in (sales, sales * 2, []):
        assert_same_rows(
            rollups(rows).share(["skus"]).skus, rollups(rows).skus.toArrow()
        )


@pytest.fixture
def portfolio(rollups):
    master = [
        product(
            "A",
            category="X",
            brand="One",
            structure_code="s",
            start_production_date=date(2022, 1, 1),
        ),
        product(
            "B", category="Y", brand="Two", start_production_date=date(2021, 12, 31)
        ),
        product("C", category="Y", brand="Two", end_production_date=date(2099, 12, 31)),
        product("UNSOLD", category="Z"),
    ]
    sales = [
        ("M", "A", month(0), 50),
        ("M", "A", month(12), 20),
        ("N", "B", month(1), 25),
        ("N", "B", month(1), -5),
        ("N", "B", month(1), 0),
        ("N", "C", month(1), None),
        ("O", "UNLISTED", month(2), 10),
    ]
    return rollups(sales, [*master, master[0]])


def test_lifecycle_sales_exclude_products_missing_from_master(portfolio):
    assert sorted_rows(lifecycle.lifecycle_sales(portfolio)) == [
        ("Discontinued", 0, None, 0, 1, 0, 0),
        ("Growing (1-3 yrs)", 20, 6.67, 3, 1, 22.22, 20),
        ("New (0-1 yr)", 70, 35, 2, 1, 77.78, 70),
    ]


def test_market_stddev_requires_two_quantities(portfolio):
    assert sorted_rows(dimensions.dimension_summary(portfolio, "market")) == [
        ("M", 1, 70, 35, 2, 21.21, 1, 70),
        ("N", 2, 20, 6.67, 3, 16.07, 2, 20),
        ("O", 3, 10, 10, 1, None, 1, 10),
    ]


def test_coverage_counts_only_products_with_sales_records(portfolio):
    assert sorted_rows(quality.coverage_summary(portfolio)) == [
        (month(0), month(12), 4, 2, 0, 0, 0, 2, 1, 4)
    ]


def test_executive_summary_matches_hand_computed_values(portfolio):
    coverage = (month(0), month(12), 7, 3, 4, 2, 100)
    leaders = ("M", 70, "X", 77.78, "One", 77.78)
    season = (1, 35, 2, 20 / 3, 100 * (35 - 20 / 3) / ((35 + 20 / 3 + 10) / 3))
    products = (3, 1, 365.5 / 365.25, 1)
    classes = (1, 1, 2, 25)
    issues = (1, 1, 100 / 7)
    assert_rows(
        overview.executive_summary(portfolio),
        [(*coverage, *leaders, *season, *products, *classes, *issues)],
    )
