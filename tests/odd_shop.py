"""Small synthetic retail dataset with nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import HEADER, create_arrow_table
from tillmart.schema import ARCHIVE_SCHEMA, FEED_SCHEMA, RAW_COLUMNS, TABLES

SCHEMAS = {
    "invoice_lines": FEED_SCHEMA,
    "feed_files": ARCHIVE_SCHEMA,
    **{
        f"{layer}_{name}": table.schema
        for layer in ("mart", "staged")
        for name, table in TABLES.items()
    },
}

CUSTOMERS = [-5, 0, 2**40, *range(1, 25)]
COUNTRIES = [None, "", " ", "Aa", "AA", "Aa ", "NA", "Ωz", "😀" * 100]
CODES = [
    "A1",
    "a1",
    "A1 ",
    " A1",
    "0A1",
    "",
    "é",
    "É",
    "￮",
    "😀" * 50,
    *(f"P{n}" for n in range(14)),
]
DESCRIPTIONS = [
    None,
    "",
    " ",
    "\xa0 mug\t",
    "\x1fcup　",
    'say "hi", \\',
    "two\r\nlines\r",
    "#1",
    "NULL",
    "d" * 255,
]
PRICES = [
    None,
    *map(Decimal, ["0", "-1.50", "0.01", "2.50", "2.50", "5", "5", "999.99"]),
]
QUANTITIES = [None, 0, -2, 1, 1, 2, 2, 4, 1000]
INVOICES = ["", " C7", "c7", "007", "7 ", *map(str, range(70))]

# Latest timestamp in the mart. 2022-03-13 02:30 falls in a DST gap in the test session's time zone.
LATEST_TIMESTAMP = datetime(2022, 12, 20, 17, 42)
TIMESTAMPS = [
    None,
    LATEST_TIMESTAMP,
    datetime(1900, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2021, 12, 31, 23, 59, 59),
]

PRICE_TEXTS = [
    None,
    "",
    "0.004",
    "0.005",
    "0.125",
    "1.015",
    " 3.45 ",
    "\t3",
    "+.5",
    "7.",
    "3.450e+00",
    "-1",
    "1,5",
    "2d",
    "inf",
    "NAN",
    "1e400",
    "99999.99",
    "100000000",
    "٣",
]
DATE_TEXTS = [
    None,
    "soon",
    "29/2/2023 9:00",
    "12/31/2022 9:00",
    "1/1/2023",
    "1/1/2023 9:00:30",
    " 1/1/2023 9:00",
    "1/1/2023 9:00\n",
    "1/1/2023 24:00",
    "1/1/0000 9:00",
    "2023-01-02 09:00:00",
    "2023-99-02",
    "13/03/2022 02:30",
    "01/01/1900 00:00",
    "31/12/9999 23:59",
    "20/12/2022 17:42",
]


def _generate_feed_rows(rng: Random) -> list[tuple]:
    def maybe_edge_case(default, edge_cases: list):
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    days = [
        date(2023, 1, 2) + timedelta(offset)
        for offset in (0, 1, 7, 14, 30, 31, 32, 61, 62, 93)
    ]
    lines = []
    for _ in range(260):
        day, customer, invoice = (
            rng.choice(days),
            rng.choice(CUSTOMERS[-12:]),
            str(rng.randrange(55, 200)),
        )
        sale_date = day - timedelta(rng.choice([1, 1, 1, 40]))
        date_parts = (
            (sale_date.month, sale_date.day)
            if day == days[6]
            else (sale_date.day, sale_date.month)
        )
        invoice_date = "{}/{}/{} 9:0{}".format(
            *date_parts, sale_date.year, rng.randrange(2)
        )
        is_cancellation = rng.random() < 0.2
        for code in rng.choices(
            CODES[:4] * 6 + CODES + ["N1", "N2"], k=rng.randint(1, 7)
        ):
            line = (
                maybe_edge_case(
                    "C" + invoice if is_cancellation else invoice,
                    [None, "9" * 51, *INVOICES[:5]],
                ),
                maybe_edge_case(code, [None, "X" * 51, "A1" + " " * 49]),
                maybe_edge_case(rng.choice(DESCRIPTIONS), ["d" * 256]),
                maybe_edge_case(
                    rng.randint(1, 3) * (-1 if is_cancellation else 1), QUANTITIES
                ),
                maybe_edge_case(invoice_date, DATE_TEXTS),
                maybe_edge_case(
                    rng.choice(["2.5", "2.50", "3", "12.50", "12.51"]), PRICE_TEXTS
                ),
                maybe_edge_case(customer, [None, None, *CUSTOMERS[:4]]),
                maybe_edge_case(rng.choice(COUNTRIES), ["c" * 101]),
            )
            lines.extend(
                (delivered_on, *line)
                for delivered_on in maybe_edge_case(
                    [day], [[day, day], rng.sample(days, 3)]
                )
            )
    lines += [
        (days[0], "BULK", "P1", "bulk", 2**31 - 1, "1/1/2023 9:00", "0.01", 1, "Aa")
    ] * 2
    lines += [
        (days[1], "CBULK", "P1", "bulk", -(2**31), "1/1/2023 9:00", "0.01", 1, "Aa")
    ]
    return [
        (line_id, *line)
        for line_id, line in zip(rng.sample(range(-50, 5000), len(lines)), lines)
    ]


def _generate_feed_files(rng: Random, lines: list[tuple]) -> list[tuple]:
    def generate_csv(header: list[str], **dialect) -> bytes:
        buffer = io.StringIO()
        writer = csv.writer(buffer, **dialect)
        writer.writerow(header)
        for line in rng.sample(lines, 80):
            values = dict(zip(RAW_COLUMNS, line[2:]))
            values["CustomerID"] = (
                f"{values['CustomerID']}{rng.choice(['', '.0', '.0', '.7', ' '])}"
            )
            fields = [values.get(name.strip(), "extra") for name in header]
            writer.writerow(
                rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], []])
            )
        return buffer.getvalue().encode("latin-1", "replace")

    standard_csv = generate_csv(list(RAW_COLUMNS))
    contents = [
        standard_csv,
        generate_csv(
            [f" {name}\t" for name in reversed(RAW_COLUMNS)],
            quoting=csv.QUOTE_ALL,
            lineterminator="\n",
        ),
        b"\r\n\n" + generate_csv(["Note", *RAW_COLUMNS, "Country"]).rstrip(b"\r\n"),
        generate_csv(list(RAW_COLUMNS), delimiter=";"),
        generate_csv(list(RAW_COLUMNS)[1:]),
        HEADER.encode(),
        b"",
        standard_csv,
    ]
    file_names = [
        "a.csv",
        "_hidden.csv",
        "../up [1]*.csv",
        "a.csv",
        "",
        "b.csv.gz",
        "empty.csv",
        "é+%20.csv",
    ]
    return list(zip([9, 10, -1, 3, 4, 5, 6, 100], file_names, contents))


def _generate_mart_rows(rng: Random) -> dict[str, list[tuple]]:
    timestamps = TIMESTAMPS + [
        LATEST_TIMESTAMP - timedelta(days=rng.randrange(500)) for _ in range(25)
    ]
    return {
        "mart_customers": [
            (customer, rng.choice(COUNTRIES)) for customer in CUSTOMERS[:18]
        ],
        "mart_products": [
            (code, rng.choice(DESCRIPTIONS), rng.choice(PRICES)) for code in CODES[:18]
        ],
        "mart_orders": [
            (
                invoice,
                rng.choice([None, 1, 1, 1, *CUSTOMERS[:20]]),
                timestamps[index % len(timestamps)],
            )
            for index, invoice in enumerate(INVOICES[:65])
        ],
        "mart_order_items": [
            (invoice, code, rng.choice(QUANTITIES))
            for invoice in INVOICES[2:68]
            for code in sorted(
                set(rng.choices(CODES[:3] * 8 + CODES, k=rng.randint(1, 12)))
            )
        ],
    }


def _staged(rng: Random) -> dict[str, list[tuple]]:
    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
        return rows + rng.sample(rows, count // 5) + [(None,) * len(column_values)] * 2

    customers = [None, *CUSTOMERS, *range(30, 50)]
    codes = [None, "X" * 51, "A1" + " " * 49, *CODES, *(f"N{n}" for n in range(12))]
    invoices = [None, "9" * 51, *INVOICES[40:], *map(str, range(70, 140))]
    timestamps = TIMESTAMPS + [
        LATEST_TIMESTAMP + timedelta(days=days, microseconds=1)
        for days in (-400, 0, 5, 20, 45, 60, 90)
    ]
    return {
        "staged_customers": generate_rows(40, customers, [*COUNTRIES, "c" * 101]),
        "staged_products": generate_rows(35, codes, [*DESCRIPTIONS, "d" * 256], PRICES),
        "staged_orders": generate_rows(90, invoices, customers, timestamps),
        "staged_order_items": generate_rows(
            260, invoices, codes + CODES[:3] * 12, QUANTITIES
        ),
    }


def generate_dirty_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    lines = _generate_feed_rows(rng)
    return {
        "invoice_lines": lines,
        "feed_files": _generate_feed_files(rng, lines),
        **_generate_mart_rows(rng),
        **_staged(rng),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
