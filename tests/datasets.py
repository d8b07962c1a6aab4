"""Small test datasets. All rows, including the malformed CSV content, are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from demandloom.settings import shift_month
from demandloom.sources.schemas import (
    ACTUALS,
    DELIVERED_FILES,
    PRODUCTS,
    SALES,
    SUBMISSIONS,
    TEMPLATE,
    Table,
)

TABLES = (SALES, PRODUCTS, TEMPLATE, ACTUALS, SUBMISSIONS, DELIVERED_FILES)


def month(index: int) -> date:
    """Return the month at `index` in the default calendar. Index 34 is the first forecast month."""
    return shift_month(date(2022, 1, 1), index)


def product(code: str, **attributes: object) -> tuple:
    return tuple(
        {"product_code": code, **attributes}.get(name) for name in PRODUCTS.columns
    )


def write_rows(path: Path, table: Table, rows: list[tuple]) -> None:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_dataset(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, returns, out-of-range dates and unusual strings.

    Sales are skewed: one duplicated row makes up a third of the table.
    """
    rng = random.Random(7)
    template = _edge_case_template()
    actual_quantities = [None, -2.0, 0.0, 4.0, 9.5]
    actuals = [
        (
            row_id,
            None if row_id % 17 == 0 else code,
            day,
            0.0 if "ZERO" in code else rng.choice(actual_quantities),
        )
        for row_id, code, day in template
        if row_id % 11
    ]
    raw_values = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "12,5",
        "1.5e2",
        "1e999",
        "+4",
        "-3",
        ".5",
        "7.",
        " 6 ",
        "1d",
        "0x10",
    ]
    submissions = [
        ("full", row_id, "0" if "ZERO" in code else rng.choice(raw_values))
        for row_id, code, _ in template
    ]
    submissions += [("eager", row_id, "3") for row_id, _, _ in template[::2]] + [
        ("eager", None, "1")
    ] * 2
    submissions += [
        ("twice", 1, "2"),
        ("twice", 1, "2"),
        ("stray", -5, "1"),
        ("lost", -5, "1"),
        ("lost", -5, "2"),
    ]
    return {
        SALES.name: _edge_case_sales(rng),
        PRODUCTS.name: _edge_case_products(rng),
        TEMPLATE.name: template,
        ACTUALS.name: actuals,
        SUBMISSIONS.name: submissions,
        DELIVERED_FILES.name: _edge_case_files(),
    }


def _edge_case_products(rng: random.Random) -> list[tuple]:
    brands = [
        None,
        "NA",
        "",
        " Acme",
        "acme",
        'Big "B", Ltd',
        "Ünï",
        "Other",
        "\U0001f600",
        "Ａ",
        "two\nlines",
    ]
    start_dates = [
        None,
        date(1900, 1, 1),
        *(date(year, 5, 31) for year in (2010, 2019, 2023, 2024, 2026)),
    ]
    products = [
        product(
            f"P{number}",
            business_line_code=rng.choice([None, "L1", "L2", "L2"]),
            business_line=rng.choice([None, "Cold", "Hot"]),
            sector=rng.choice([None, "S1", "S2", "S3"]),
            category=rng.choice(
                [None, *(f"CAT_{n}" for n in range(12)), ' CAT, "quoted" ']
            ),
            structure_code=rng.choice([None, "a", "b", "x" * 5000]),
            brand=brands[number % len(brands)],
            factory=rng.choice([None, "F1", "f1", "F1 ", "F2", "F3", "F4"]),
            start_production_date=start_dates[number % len(start_dates)],
            end_production_date=rng.choice(
                [
                    None,
                    None,
                    None,
                    date(2018, 1, 1),
                    date(2024, 3, 9),
                    date(2099, 12, 31),
                ]
            ),
        )
        for number in range(48)
    ]
    special_cases = [
        product("BARE"),
        product("A-B", category="CAT_0"),
        product("XCATX", category="CAT_1"),
        product("FLAT", category="CAT_FLAT"),
        product("NULLS", category="CAT_NULLS", factory="F9"),
        product(
            "RETURNS", business_line_code="L3", sector="S1", category="CAT_RETURNS"
        ),
    ]
    return products + special_cases + products[:3] + products[:1]


def _edge_case_sales(rng: random.Random) -> list[tuple]:
    markets = [f"M{number}" for number in range(12)] + ["m1", "M1 "]
    quantities = [None, -3.0, 0.0, 0.0, 0.25, 1.0, 2.0, 5.0, 8.0, 13.5, 40.0]
    rows = [
        (
            rng.choice(markets),
            f"P{min(rng.randrange(44), rng.randrange(44))}",
            month(rng.randrange(34)).replace(day=rng.choice([1, 1, 1, 17])),
            rng.choice(quantities),
        )
        for _ in range(600)
    ]
    rows += [("M1", "FLAT", month(n), 0.1) for n in range(34)]
    rows += [("M1", "A-B", month(n), 10.0 + n + 7 * (n % 12)) for n in range(34)]
    for code, quantity in {
        "ZERO": 0.0,
        "NULLS": None,
        "RETURNS": -4.0,
        "TIE1": 6.0,
        "TIE2": 6.0,
        " P1": 1.0,
    }.items():
        rows += [("M2", code, month(n), quantity) for n in (3, 20)]
    rows += [
        ("CLOSED", "P1", month(2), 5.0),
        ("OPENED", "P1", month(30), 5.0),
        ("SILENT", "P2", month(15), None),
        ("M1-A", "B", month(33), 500.0),
        ("M3", "XCATX", month(33), 9.0),
        ("M3", "EARLY", date(2021, 9, 20), 9000.0),
        ("M3", "LATE", date(2024, 11, 5), 3.0),
    ]
    return rows + [("M0", "P0", month(12), 2.0)] * (len(rows) // 2)


def _edge_case_template() -> list[tuple]:
    known_codes = ["M1-A-B", "M1-FLAT", "M0-P0", "M2-ZERO", "M1-CAT_0", "M3-LATE"]
    codes = [*known_codes, "M3-XCATX", "M9-NEW", "m0-p0", "M1", "M1-", ""]
    days = [month(n) for n in range(33, 47)] + [date(2025, 1, 15)]
    rows = [(code, day) for code in codes for day in days]
    return [(row_id, *row) for row_id, row in enumerate(rows + rows[:4], start=1)]


def _edge_case_files() -> list[tuple]:
    header = "market,product_code,date,quantity"
    long_text = '""long"", ' * 3000
    lines_by_file = {
        ("plain.csv", "sales"): [
            header,
            "M0,P0,2023-01-09,4",
            "M0,P0,2023-01-09,4",
            "M7,NEW,2020-02-29,-1",
            "",
        ],
        ("marked.csv", "sales"): [
            '\ufeff"quantity",note,date,product_code,market\r',
            "\r",
            '1e2,"a, ""b""",2024-11-01, P1 ,"M,1"\r',
            ",,2024-11-01,P1,M1,more",
        ],
        ("broken.csv", "sales"): [
            header,
            *(
                f"M1,P1,{day},1"
                for day in ("2023-02-29", "2024-1-1", "20240101", "0000-01-01")
            ),
            *(
                f"M1,P1,2024-01-01,{quantity}"
                for quantity in ("12 pcs", "NaN", " 5", "1e999", "1d")
            ),
            'M1,"",2024-01-01,1',
            "M1,P1",
            " ",
        ],
        ("narrow.csv", "sales"): ["market,product_code,date", "M1,P1,2024-01-01"],
        ("header.csv", "sales"): [header, ""],
        ("empty.csv", "sales"): [],
        ("master.csv", "products"): [
            "brand,product_code,structure_code,start_production_date",
            f'NA,P1,"{long_text}",',
            '"",P2,,01/02/2020',
            '5" Ü,,x,2020-01-02',
        ],
        ("cells.csv", "template"): [
            "date,ID,unique_code",
            *(f"2025-01-01,{row_id},M1-P1" for row_id in ("+7", "7.0", 2**63)),
            "2025-13-01,-8,",
        ],
    }
    return [
        (name, kind, "\n".join(lines)) for (name, kind), lines in lines_by_file.items()
    ]
