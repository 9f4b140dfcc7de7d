"""Declared schemas of the feeds and the warehouse, and the limits that stored values must respect."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
KEY = LongType()
INT = IntegerType()
DAY = DateType()
FLAG = BooleanType()
RAW_NUMBER = DecimalType(18, 4)
RAW_TOTAL = DecimalType(28, 4)
RATE = DecimalType(5, 2)
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

OPEN_END_DATE = date(9999, 12, 31)

CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "city", "state")
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")

# Maximum string length, in code points, by column name.
MAX_TEXT_LENGTHS = {
    "order_id": 30,
    "sale_id": 30,
    "customer_id": 20,
    "customer_name": 150,
    "segment": 50,
    "city": 100,
    "state": 100,
    "region": 100,
    "region_name": 100,
    "country": 100,
    "product_id": 30,
    "product_name": 200,
    "category": 100,
    "sub_category": 100,
    "month_name": 20,
    "day_of_week": 15,
}

# Warehouse data type of each order line measure.
MEASURE_TYPES = {"sales": AMOUNT, "quantity": INT, "discount": RATE, "profit": AMOUNT}


def _required(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def _optional(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


ORDER_FIELDS = StructType(
    _optional(TEXT, "order_id", "order_date", "ship_mode")
    + _optional(TEXT, "customer_id", *CUSTOMER_ATTRIBUTES, "region")
    + _optional(TEXT, "product_id", *PRODUCT_ATTRIBUTES)
    + _optional(RAW_NUMBER, *MEASURE_TYPES)
)
ORDER_LINES = StructType(
    _required(KEY, "line_no") + _required(DAY, "batch_date") + ORDER_FIELDS.fields
)
ORDER_FILES = StructType(
    _required(KEY, "file_id")
    + _required(DAY, "batch_date")
    + _required(TEXT, "file_name")
    + _required(BinaryType(), "content")
)
CUSTOMER_UPDATES = StructType(
    _required(KEY, "update_no")
    + _required(DAY, "batch_date")
    + _optional(TEXT, "customer_id", *CUSTOMER_ATTRIBUTES)
)

DIM_DATE = StructType(
    _required(KEY, "date_key")
    + _required(DAY, "full_date")
    + _required(INT, "day", "month")
    + _required(TEXT, "month_name")
    + _required(INT, "quarter", "year")
    + _required(TEXT, "day_of_week")
    + _required(FLAG, "is_weekend")
)
DIM_PRODUCT = StructType(
    _required(KEY, "product_key")
    + _required(TEXT, "product_id", "product_name")
    + _optional(TEXT, "category", "sub_category")
)
DIM_REGION = StructType(
    _required(KEY, "region_key")
    + _required(TEXT, "region_name")
    + _optional(TEXT, "country")
)
DIM_CUSTOMER = StructType(
    _required(KEY, "customer_key")
    + _required(TEXT, "customer_id", "customer_name")
    + _optional(TEXT, "segment", "city", "state")
    + _required(DAY, "start_date", "end_date")
    + _required(FLAG, "is_current")
)
FACT_SALES = StructType(
    _required(KEY, "sale_key")
    + _required(TEXT, "sale_id")
    + _required(KEY, "date_key", "product_key", "customer_key", "region_key")
    + _required(INT, "quantity")
    + _optional(RATE, "discount")
    + _required(AMOUNT, "total_amount")
    + _optional(AMOUNT, "profit")
)

# Loads add lineage columns that identify each fact's source line. Both are null for bulk-inserted facts.
FACT_SALES_WITH_LINEAGE = StructType(
    FACT_SALES.fields + _optional(KEY, "line_no") + _optional(DAY, "batch_date")
)

# The first column of every warehouse table is its primary key.
DIMENSIONS = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "dim_customer": DIM_CUSTOMER,
}
WAREHOUSE = {**DIMENSIONS, "fact_sales": FACT_SALES}
FEEDS = {
    "order_lines": ORDER_LINES,
    "order_files": ORDER_FILES,
    "customer_updates": CUSTOMER_UPDATES,
}
TABLES = {**WAREHOUSE, **FEEDS}


@dataclass(frozen=True)
class TableLayout:
    """Physical table layout: one partition directory `column=N` per integer result of the SQL expression `value`.

    Within files, readers skip data using Parquet min/max statistics on `sort_by` columns and Bloom filters on others.
    """

    column: str
    value: str
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()


# Partitioning, sorting and Bloom filters take the place of database indexes.
LAYOUTS = {
    "fact_sales": TableLayout(
        "year_month",
        "date_key div 100",
        ("region_key", "product_key"),
        ("customer_key",),
    ),
    "dim_customer": TableLayout("key_range", "customer_key div 1000000"),
}


def primary_key(table: str) -> str:
    """Return the name of a warehouse table's primary key column."""
    return WAREHOUSE[table].names[0]
