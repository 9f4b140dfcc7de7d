"""Builders for small test tables. All names, locations and corrupted values are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import OPEN_END_DATE, TABLES
from tillhouse.sources.csv_files import ORDER_HEADERS

_DEFAULTS = {
    "batch_date": date(2025, 1, 1),
    "order_id": "O1",
    "sale_id": "O1",
    "order_date": "1/1/2025",
    "customer_id": "C1",
    "customer_name": "Ana",
    "region": "West",
    "product_id": "P1",
    "product_name": "Binder",
    "sales": Decimal(10),
    "quantity": 1,
    "date_key": 20230101,
    "product_key": 1,
    "customer_key": 1,
    "region_key": 1,
    "total_amount": Decimal(10),
    "start_date": date(2020, 1, 1),
    "end_date": OPEN_END_DATE,
    "is_current": True,
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns get a default if required, otherwise null."""
    return pa.Table.from_pylist(
        [_DEFAULTS | row for row in rows], to_arrow_schema(TABLES[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as `NAME.parquet` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_date_key(day: date) -> int:
    """Convert a date to an integer key in YYYYMMDD format."""
    return int(f"{day:%Y%m%d}")


def calendar(
    start_date: date = date(2020, 1, 1), end_date: date = date(2026, 12, 31)
) -> list[dict]:
    """Build date dimension rows for an inclusive date range."""
    return [
        {
            "date_key": to_date_key(day),
            "full_date": day,
            "day": day.day,
            "month": day.month,
            "month_name": f"{day:%B}".ljust(9),
            "quarter": (day.month + 2) // 3,
            "year": day.year,
            "day_of_week": f"{day:%A}".ljust(9),
            "is_weekend": day.weekday() >= 5,
        }
        for day in (
            start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
        )
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with many nulls, blanks, ties, hot keys, boundary values, and sparse or negative keys."""
    rng = random.Random(seed)
    products = _make_products(rng)
    customers = _make_customers(rng)
    regions = {-1: "West", 2: "west", 3: "West", 9: ""}
    return {
        "dim_date": [day for day in calendar() if day["day"] != 13],
        "dim_region": [
            {"region_key": key, "region_name": name} for key, name in regions.items()
        ],
        "dim_product": products,
        "dim_customer": customers,
        "fact_sales": _make_facts(rng, products, customers),
        "order_lines": _make_order_lines(rng, 700),
        "customer_updates": _make_customer_updates(rng),
        "order_files": _make_order_files(rng),
    }


_NAMES = [
    "Ana",
    "ana",
    " Ana ",
    "",
    'Say "hi", \\ ok',
    "two\r\nlines",
    "a\n\nb",
    "é",
    "é",
    "😀",
    "～",
    "NA",
]
_CUSTOMER_IDS = ["HOT"] * 8 + ["", "c1", "C1 "] + [f"C{n}" for n in range(14)]


def _make_sparse_keys(rng: random.Random, count: int) -> list[int]:
    """Generate unique integer keys from widely separated ranges, in random order."""
    keys = [rng.choice([-(2**50), -40, 2**16 - 50, 2**41]) + n for n in range(count)]
    return rng.sample(keys, count)


def _make_customer_attributes(rng: random.Random) -> dict:
    return {
        "customer_name": rng.choice(["Ana"] * 30 + _NAMES),
        "segment": rng.choice(["Retail"] * 6 + [None, ""]),
        "city": rng.choice(["Salem", "Salem", None, "Ohio"]),
        "state": rng.choice(["Ohio", "Ohio", None]),
    }


def _make_product_attributes(rng: random.Random) -> dict:
    return {
        "product_name": rng.choice(_NAMES),
        "category": rng.choice(["Office", "office", "Tech", "", None]),
        "sub_category": rng.choice(
            ["Paper", "paper", "Pens, Inks", "", "😀", "～", "Tape", None]
        ),
    }


def _make_products(rng: random.Random) -> list[dict]:
    ids = [f"P{n}" for n in range(90)] + ["P0", "P1", ""]
    return [
        {"product_key": 3 * n - 10, "product_id": id_, **_make_product_attributes(rng)}
        for n, id_ in enumerate(ids)
    ]


def _make_customers(rng: random.Random) -> list[dict]:
    rows = []
    for key in _make_sparse_keys(rng, 140):
        start = date(2019, 6, 1) + timedelta(40 * rng.randrange(55))
        end = rng.choice(
            [
                OPEN_END_DATE,
                *(start + timedelta(days) for days in (-3, 0, 1, 40, 40, 400)),
            ]
        )
        customer_id = rng.choice([*_CUSTOMER_IDS, f"only{key}"[:20]])
        validity = {
            "start_date": start,
            "end_date": end,
            "is_current": rng.random() < 0.3,
        }
        rows.append(
            {
                "customer_key": key,
                "customer_id": customer_id,
                **_make_customer_attributes(rng),
                **validity,
            }
        )
    return rows


def _make_facts(
    rng: random.Random, products: list[dict], customers: list[dict]
) -> list[dict]:
    product_keys = [row["product_key"] for row in products + products[:6] * 25] + [999]
    customer_keys = [row["customer_key"] for row in customers] + [999_999]
    rows = [
        {
            "sale_id": rng.choice(
                [
                    "HOT",
                    f"O{rng.randrange(400)}",
                    f"O{rng.randrange(400)}"[: rng.randrange(40)],
                ]
            ),
            "date_key": to_date_key(date(2019, 12, 1) + timedelta(rng.randrange(1850))),
            "product_key": rng.choice(product_keys),
            "customer_key": rng.choice(customer_keys),
            "region_key": rng.choice([-1, -1, 2, 3, 9, 9, 77]),
            "quantity": rng.choice([1, 1, 2, 0, -1]),
            "discount": rng.choice([None, Decimal("0.20")]),
            "total_amount": Decimal(
                rng.choice(["10", "10", "-10", "0", "0.01", "25.50"])
            ),
            "profit": rng.choice([None, None, Decimal("1.25"), Decimal(-3)]),
        }
        for _ in range(1700)
    ]
    rows += [
        row | {"region_key": rng.choice([-1, 3])}
        for row in rng.choices(rows[:80], k=200)
    ]
    return [
        row | {"sale_key": key}
        for row, key in zip(rows, _make_sparse_keys(rng, len(rows)), strict=True)
    ]


_DIRTY_VALUES = {
    "order_date": [
        None,
        "",
        "2/30/2024",
        "2024-2-3",
        " 1/2/2024",
        "1/2/2024\n",
        "١/٢/٢٠٢٤",
        "1/2/24",
        "13/1/2024",
    ]
    + [
        "12/31/2019",
        "2027-01-01",
        "0001-01-01",
        "9999-12-31",
        "0000-00-00",
        "01/01/2020",
        "2026-12-31",
        "2/29/2024",
    ],
    "order_id": [None, "", "x" * 30, "x" * 31],
    "customer_id": [None, "é" * 20, "é" * 21],
    "customer_name": [None, "n" * 151],
    "region": [None, "", "r" * 101],
    "product_id": [None],
    "product_name": [None, "😀" * 200, "😀" * 201],
    "sales": [
        None,
        *map(
            Decimal,
            [
                "9999999999.9949",
                "9999999999.995",
                "-9999999999.995",
                "-0.005",
                "1.0049",
            ],
        ),
    ],
    "quantity": [
        None,
        *map(
            Decimal,
            [
                "2147483647.9999",
                "2147483648",
                "-2147483648.9999",
                "-2147483649",
                "-2.9",
            ],
        ),
    ],
    "discount": [*map(Decimal, ["999.9949", "999.995", "0.125"])],
    "profit": [*map(Decimal, ["-1.005", "99999999999999.9999"])],
}


def _make_order_lines(rng: random.Random, count: int) -> list[dict]:
    rows: list[dict] = []
    for _ in range(count):
        day = date(2024, 11, 1) + timedelta(7 * rng.randrange(16))
        line = {
            "order_id": rng.choice(
                ["HOT", f"O{rng.randrange(150)}", f"O{rng.randrange(150)}"]
            ),
            "order_date": rng.choice(
                [day.isoformat(), f"{day.month}/{day.day}/{day.year}"]
            ),
            "ship_mode": rng.choice([None, "Ground"]),
            "customer_id": rng.choice([*_CUSTOMER_IDS, "new1", "new2", "new3"]),
            **_make_customer_attributes(rng),
            "region": rng.choice(["West", "West ", "North"]),
            "product_id": f"P{rng.choice([0, 1, rng.randrange(110)])}",
            **_make_product_attributes(rng),
            "sales": Decimal(rng.choice(["10.005", "10.0051", "-4", "0"])),
            "quantity": Decimal(rng.choice(["1", "2.9"])),
            "discount": rng.choice([None, Decimal(0)]),
            "profit": rng.choice([None, Decimal(0)]),
        }
        if rows and rng.random() < 0.4:
            line = dict(rng.choice([rows[0], rng.choice(rows)]))
            # Create near-duplicates: change the date or its format, or swap values between nullable columns.
            swaps = [
                {a: line[b], b: line[a]}
                for a, b in [("city", "state"), ("discount", "profit")]
            ]
            line |= rng.choice(
                [
                    {},
                    {},
                    {"order_date": "11/01/2024"},
                    {"order_date": "2024-11-01"},
                    *swaps,
                ]
            )
        elif rows and rng.random() < 0.45:
            column = rng.choice(
                [name for name, values in _DIRTY_VALUES.items() for _ in values]
            )
            line[column] = rng.choice(_DIRTY_VALUES[column])
        rows.append(line)
    return [
        row
        | {
            "line_no": line_no,
            "batch_date": date(2025, 1, 1) + timedelta(rng.randrange(20)),
        }
        for row, line_no in zip(rows, _make_sparse_keys(rng, count), strict=True)
    ]


def _make_customer_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_no": update_no,
            "batch_date": date(2025, 1, 1) + timedelta(rng.randrange(20)),
            "customer_id": rng.choice(
                [*_CUSTOMER_IDS[:-4], "new1", "new4", None, "x" * 21]
            ),
            **_make_customer_attributes(rng),
        }
        | rng.choice([{}] * 12 + [{"customer_name": None}, {"city": "c" * 101}])
        for update_no in _make_sparse_keys(rng, 260)
    ]
    return rows + rng.choices(rows, k=40)


def _make_order_files(rng: random.Random) -> list[dict]:
    contents = [b"", b"\n\r\n", ",".join(ORDER_HEADERS).encode()]
    for num_rows in (1, 30, 30, 200):
        headers = rng.sample([*ORDER_HEADERS, "Row ID"], len(ORDER_HEADERS) + 1)
        headers.remove(rng.choice(["Profit", "Row ID"]))
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        buffer.write(rng.choice(["", line_ending]))
        writer.writerow(headers)
        for line in _make_order_lines(rng, num_rows):
            line |= rng.choice(
                [{}] * 20
                + [{"sales": "$12.00"}, {"quantity": "1e3"}, {"profit": "1.00001"}]
            )
            fields = [line.get(ORDER_HEADERS.get(header), 7) for header in headers]
            writer.writerow(
                rng.choice([fields] * 20 + [fields[:-1], [*fields, ""], [" "], []])
            )
        contents.append(
            buffer.getvalue()
            .removesuffix(rng.choice(["", line_ending]))
            .encode("latin-1", "replace")
        )
    contents.append(contents[-2])
    ids = rng.sample([-3, 0, 2, 10, 11, 100, 2**40, 2**62], len(contents))
    return [
        {"file_id": n, "file_name": "orders.csv", "content": data}
        for n, data in zip(ids, contents, strict=True)
    ]
