"""Cleaning, validation and profiling of order extracts, before or alongside a warehouse load.

A line is valid if it has its ids, names, region, amount and quantity, a parseable order date within the calendar
and no value over the warehouse's column limits. Lines that differ only in line number, batch date and date
format are duplicates, and the first is kept. String comparisons are always exact.
"""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR, DateRange, parse_date
from tillhouse.functions.numbers import sum_money_or_zero
from tillhouse.functions.rules import any_null, over_limit
from tillhouse.operators import dimensions, screening
from tillhouse.runtime import stage
from tillhouse.schemas import (
    AMOUNT,
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    MEASURE_TYPES,
    ORDER_FIELDS,
    PRODUCT_ATTRIBUTES,
    RAW_TOTAL,
    MAX_TEXT_LENGTHS,
)
from tillhouse.sources import csv_files
from tillhouse.sources.archive import restore_files
from tillhouse.sources.store import Store, empty_table, read_table

log = logging.getLogger(__name__)

REFUSED_LINES = "refused_lines"
MALFORMED_RECORDS = "malformed_records"

# Common prefix of the markers that track completed warehouse loads, so that a reset can clear them.
LOADED = "loaded"


def compute_extract_fingerprint(lines: DataFrame) -> str:
    """Return the idempotency marker that identifies an extract, independent of its batch date."""
    return f"{LOADED} extract {screening.fingerprint(lines.select('line_no', *ORDER_FIELDS.names))}"


def read_validated_extract(
    spark: SparkSession, data_dir: str, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Read `order_lines`, adding the parsed `order_day` and the rejection `reason` (null for valid lines)."""
    return screening.validate_lines(
        read_table(spark, data_dir, "order_lines"), calendar
    )


def resolve_csv_dir(spark: SparkSession, data_dir: str, csv_dir: str | None) -> str:
    """Return `csv_dir` if given, otherwise a directory restored from the store's `order_files` archive."""
    return csv_dir or restore_files(read_table(spark, data_dir, "order_files"))


def read_order_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    encoding: str = csv_files.LATIN_1,
    store_dir: str | None = None,
) -> DataFrame:
    """Read order CSV files with differing headers into one typed table that preserves file order.

    Reads from `csv_dir` if given, otherwise from the archive. Malformed records are stored with file and position.
    """
    records = csv_files.read_order_records(
        spark, resolve_csv_dir(spark, data_dir, csv_dir), encoding
    )
    Store(spark, store_dir).overwrite(MALFORMED_RECORDS, csv_files.malformed(records))
    typed_records = csv_files.filter_well_formed(records).withColumn(
        "order_date", parse_date("order_date")
    )
    return typed_records.selectExpr("file_id", "record_no", *ORDER_FIELDS.names)


def clean_order_lines(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return the valid, deduplicated lines cast to warehouse types.

    Quantities become integers, amounts are rounded to two decimals, and missing numbers default to 0.
    """
    deduped = screening.deduplicate_valid_lines(
        read_validated_extract(spark, data_dir, calendar), *screening.CONTENT
    )
    lines = screening.cast_to_warehouse_types(deduped)
    detail_columns = (
        name
        for name in ORDER_FIELDS.names
        if name not in ("order_id", "order_date", "ship_mode")
    )
    return lines.selectExpr(
        "line_no", "order_id", "order_day AS order_date", "date_key", *detail_columns
    )


def quarantine_order_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Quarantine every line that a load would reject, with all its columns, and return the rejection reasons."""
    rejected = screening.refused_lines(
        screening.stage_and_mark_duplicates(
            read_validated_extract(spark, data_dir, calendar)
        )
    )
    return (
        Store(spark, store_dir)
        .overwrite(REFUSED_LINES, rejected)
        .select("line_no", "reason", "duplicate_of")
    )


def check_load_constraints(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return the violation count and first violating line of each column constraint, computed in one pass."""
    required_columns = (
        *screening.ESSENTIAL_COLUMNS,
        "order_date",
        *screening.NAME_COLUMNS,
    )
    rules = [
        *((name, "not_null", any_null([name])) for name in required_columns),
        *(
            (name, "length", over_limit(name))
            for name in ORDER_FIELDS.names
            if name in MAX_TEXT_LENGTHS
        ),
        *((name, "range", over_limit(name)) for name in MEASURE_TYPES),
        ("order_date", "format", "order_date IS NOT NULL AND order_day IS NULL"),
        ("order_date", "calendar", screening.outside_calendar(calendar)),
    ]
    violation_exprs = (
        f"struct('{name}' AS column_name, '{rule}' AS rule, count_if({is_violated}) AS violations,"
        f" min(IF({is_violated}, line_no, NULL)) AS first_line_no)"
        for name, rule, is_violated in rules
    )
    lines = screening.with_order_day(read_table(spark, data_dir, "order_lines"))
    return lines.selectExpr(f"array({', '.join(violation_exprs)}) AS findings").select(
        F.inline("findings")
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Reconcile received lines against loaded, duplicate and invalid lines per batch date, including amounts."""
    validated = read_validated_extract(spark, data_dir, calendar)
    received_totals = validated.groupBy("batch_date").agg(
        F.count("*").alias("lines_received"),
        F.count("reason").alias("lines_invalid"),
        sum_money_or_zero("sales", RAW_TOTAL).alias("amount_received"),
    )
    loaded_totals = (
        screening.deduplicate_valid_lines(validated, "sales")
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("lines"),
            sum_money_or_zero(F.col("sales").cast(AMOUNT)).alias("amount"),
        )
    )
    return received_totals.join(loaded_totals, "batch_date", "left").selectExpr(
        "batch_date",
        "lines_received",
        "coalesce(lines, 0) AS lines_loaded",
        "lines_received - lines_invalid - coalesce(lines, 0) AS lines_repeated",
        "lines_invalid",
        "amount_received",
        "coalesce(amount, 0) AS amount_loaded",
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting product and customer attributes in the raw lines, which keeping the first line would hide."""
    lines = read_table(spark, data_dir, "order_lines")
    entities = {"product": PRODUCT_ATTRIBUTES, "customer": CUSTOMER_ATTRIBUTES}
    attribute_values = reduce(
        DataFrame.union,
        (_unpivot_attributes(lines, *entity) for entity in entities.items()),
    )
    group_keys = ("entity", "natural_id", "attribute")
    return (
        attribute_values.groupBy(*group_keys, "value")
        .agg(F.min("line_no").alias("line_no"), F.sum("lines").alias("lines"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", "line_no").alias("first_value"),
            (F.sum("lines") - F.min_by("lines", "line_no")).alias("differing_lines"),
        )
        .filter("distinct_values > 1")
    )


def _unpivot_attributes(
    lines: DataFrame, entity: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Pre-aggregate lines to their distinct attribute combinations, then unpivot to one row per attribute."""
    return (
        lines.selectExpr(
            f"'{entity}' AS entity",
            f"{entity}_id AS natural_id",
            *attributes,
            "line_no",
        )
        .filter("natural_id IS NOT NULL")
        .groupBy("entity", "natural_id", *attributes)
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("lines"))
        .unpivot(
            ["entity", "natural_id", "line_no", "lines"],
            list(attributes),
            "attribute",
            "value",
        )
    )


def _read_dimension_source_lines(
    spark: SparkSession, data_dir: str, calendar: DateRange
) -> DataFrame:
    """Read valid lines without deduplicating: dimensions use each key's first line, which is never a duplicate."""
    return screening.valid_lines(read_validated_extract(spark, data_dir, calendar))


def build_dim_product(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Build the product dimension from each product's first line, assigning surrogate keys in line order."""
    return dimensions.new_products(
        _read_dimension_source_lines(spark, data_dir, calendar),
        empty_table(spark, DIM_PRODUCT),
    )


def build_dim_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Build each customer's initial version, effective from `load_date` (default today) and keyed in line order."""
    lines = _read_dimension_source_lines(spark, data_dir, calendar)
    return dimensions.new_customers(
        lines, empty_table(spark, DIM_CUSTOMER), load_date or date.today()
    )


def build_dim_region(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = dimensions.DEFAULT_COUNTRY,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Build the region dimension for a single country, assigning surrogate keys in order of first occurrence."""
    return dimensions.new_regions(
        _read_dimension_source_lines(spark, data_dir, calendar),
        empty_table(spark, DIM_REGION),
        country,
    )


def resolve_fact_keys(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Look up the surrogate keys of the valid, deduplicated lines.

    Unmatched lines are kept, and their count per dimension is logged.
    """
    source = Store(spark, data_dir)
    validated = read_validated_extract(spark, data_dir, calendar)
    lines = screening.deduplicate_valid_lines(
        validated, "order_day", "product_id", "customer_id", "region"
    )
    key_tables = [
        dimensions.product_keys(source.read("dim_product")),
        dimensions.customer_keys(source.read("dim_customer")),
        dimensions.region_keys(source.read("dim_region")),
    ]
    keyed_lines = dimensions.resolve_keys(
        screening.cast_to_warehouse_types(lines), key_tables, source.read("order_lines")
    )
    keys = [table.columns[-1] for table in key_tables]
    resolved = stage(
        keyed_lines.selectExpr(
            "line_no", "date_key", *keys, f"NOT {any_null(keys)} AS resolved"
        )
    )
    unmatched_counts = resolved.selectExpr(
        *(f"count_if({key} IS NULL) AS {key}" for key in keys)
    ).first()
    log.info("Lines without a match: %s", unmatched_counts.asDict())
    return resolved
