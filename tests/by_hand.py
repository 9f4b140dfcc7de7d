"""Simple, slow row-by-row reference implementations of the load rules, used to verify the set-based jobs."""

import csv
import io
import re
from datetime import date, datetime
from decimal import Decimal

from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    MEASURE_TYPES,
    OPEN_END_DATE,
    MAX_TEXT_LENGTHS,
)
from tillhouse.sources.csv_files import ORDER_HEADERS


def parse_order_date(text: str | None) -> date | None:
    """Parse an M/D/YYYY or YYYY-MM-DD order date, returning None if it is missing or invalid."""
    for pattern, date_format in (
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def read_csv(content: bytes) -> list[dict | None]:
    """Parse the CSV rows after the header into records, with None for each malformed row."""
    reader = csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    return [
        (
            _parse_record(dict(zip(header, row, strict=True)))
            if len(row) == len(header)
            else None
        )
        for row in records
    ]


def _parse_record(fields: dict[str, str]) -> dict:
    record = {
        name: fields.get(header) or None for header, name in ORDER_HEADERS.items()
    }
    for name in MEASURE_TYPES:
        is_valid_decimal = re.fullmatch(
            r"-?\d{1,14}(\.\d{1,4})?", record[name] or "", re.ASCII
        )
        record[name] = Decimal(record[name]) if is_valid_decimal else None
    return record


def is_usable(record: dict) -> bool:
    """Return whether a customer record has the required fields and meets the dimension's length limits."""
    lengths_ok = all(
        len(record[name] or "") <= MAX_TEXT_LENGTHS[name]
        for name in ("customer_id", *CUSTOMER_ATTRIBUTES)
    )
    return (
        lengths_ok
        and record["customer_id"] is not None
        and record["customer_name"] is not None
    )


class CustomerDimension:
    """In-memory SCD Type 2 customer dimension, updated one record at a time."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda row: row["customer_key"])

    def current(self, customer_id: str) -> list[dict]:
        """Return the customer's current rows in surrogate key order. The last one takes precedence."""
        return [
            row
            for row in self.rows
            if row["customer_id"] == customer_id and row["is_current"]
        ]

    def apply(self, record: dict, effective_date: date) -> None:
        """Expire the customer's current rows and insert a new version, unless the attributes are unchanged."""
        current_rows = self.current(record["customer_id"])
        if current_rows and all(
            current_rows[-1][name] == record[name] for name in CUSTOMER_ATTRIBUTES
        ):
            return
        for row in current_rows:
            row.update(end_date=effective_date, is_current=False)
        values = {name: record[name] for name in ("customer_id", *CUSTOMER_ATTRIBUTES)}
        next_key = self.rows[-1]["customer_key"] + 1 if self.rows else 1
        self.rows.append(
            {
                "customer_key": next_key,
                **values,
                "start_date": effective_date,
                "end_date": OPEN_END_DATE,
                "is_current": True,
            }
        )

    def as_tuples(self) -> list[tuple]:
        """Return all rows as tuples in the dimension's column order."""
        return [tuple(row.values()) for row in self.rows]
