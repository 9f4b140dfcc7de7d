"""Build dimension and fact rows from denormalised order lines, and look up surrogate keys.

Each `new_*` function returns the rows to insert into a table, which is a full load if the table is empty. A member
takes its attributes from its line with the lowest `line_no`, and new surrogate keys follow the order of those lines.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange, date_key
from tillhouse.operators.joins import (
    filter_bloom_matches,
    hint_shuffle_hash_if_fits,
    lookup,
)
from tillhouse.operators.ordering import first_per_key, number_rows
from tillhouse.operators.screening import cast_to_warehouse_types
from tillhouse.runtime import run_in_parallel, is_small, stage
from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    OPEN_END_DATE,
    PRODUCT_ATTRIBUTES,
    FACT_SALES_WITH_LINEAGE,
)

DEFAULT_COUNTRY = "United States"

# Month and day names are right-padded with spaces to the length of the longest name.
_NAME_WIDTH = 9


def calendar_days(
    spark: SparkSession, days: DateRange, pad_names: bool = True
) -> DataFrame:
    """Build one date dimension row for each day in the range."""
    full_date = F.col("full_date")
    month_name = F.date_format(full_date, "MMMM")
    day_name = F.date_format(full_date, "EEEE")
    if pad_names:
        month_name = F.rpad(month_name, _NAME_WIDTH, " ")
        day_name = F.rpad(day_name, _NAME_WIDTH, " ")
    offsets = spark.range(0, (days.last - days.first).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(days.first), F.col("id").cast("int")).alias("full_date")
    ).select(
        date_key(full_date).alias("date_key"),
        full_date,
        F.dayofmonth(full_date).alias("day"),
        F.month(full_date).alias("month"),
        month_name.alias("month_name"),
        F.quarter(full_date).alias("quarter"),
        F.year(full_date).alias("year"),
        day_name.alias("day_of_week"),
        (F.weekday(full_date) >= 5).alias("is_weekend"),
    )


def highest_key(table: DataFrame) -> int:
    """Return the maximum value of the table's first column, or 0 if the table is empty."""
    return table.agg(F.coalesce(F.max(table.columns[0]), F.lit(0))).collect()[0][0]


def product_keys(products: DataFrame) -> DataFrame:
    """Map each product ID to its surrogate key, using the highest key for duplicate IDs."""
    return products.groupBy("product_id").agg(F.max("product_key").alias("product_key"))


def customer_keys(customers: DataFrame) -> DataFrame:
    """Map each customer ID to its current version's surrogate key, using the highest if several are current."""
    return (
        customers.filter("is_current")
        .groupBy("customer_id")
        .agg(F.max("customer_key").alias("customer_key"))
    )


def region_keys(regions: DataFrame) -> DataFrame:
    """Map each `region` name to its surrogate key, using the highest key for duplicate names."""
    return regions.groupBy(F.col("region_name").alias("region")).agg(
        F.max("region_key").alias("region_key")
    )


def resolve_keys(
    lines: DataFrame, key_tables: Iterable[DataFrame], representative_lines: DataFrame
) -> DataFrame:
    """Add the surrogate key from each key table, joining on its other columns. Unmatched lines get a null key.

    `representative_lines` is used to detect hot keys and should be cheap to scan.
    """
    lookup_tables = {
        tuple(table.columns[:-1]): hint_shuffle_hash_if_fits(table)
        for table in key_tables
    }
    return lookup(
        lines,
        lookup_tables,
        "left",
        spread_by="line_no",
        typical_rows=representative_lines,
    )


def new_facts(
    lines: DataFrame, key_tables: Iterable[DataFrame], last_key: int
) -> DataFrame:
    """Build one fact row per accepted line, keyed in `line_no` order after `last_key`. `lines` should be staged.

    Each key table must match at most one row per line. Rows are numbered last, once compact surrogate keys have
    replaced IDs and names.
    """
    lines_with_keys = resolve_keys(cast_to_warehouse_types(lines), key_tables, lines)
    facts = number_rows(
        lines_with_keys, ["line_no"], "sale_key", after=last_key, ordered_like=lines
    )
    return facts.withColumnsRenamed(
        {"order_id": "sale_id", "sales": "total_amount"}
    ).selectExpr(*FACT_SALES_WITH_LINEAGE.names)


def new_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build dimension rows for products in `lines` that are missing from `products`."""
    return _new_members(lines, products, product_keys(products), PRODUCT_ATTRIBUTES)


def new_customers(lines: DataFrame, customers: DataFrame, load_date: date) -> DataFrame:
    """Build open SCD Type 2 rows, effective from `load_date`, for customers in `lines` with no current version."""
    members = _new_members(
        lines, customers, customer_keys(customers), CUSTOMER_ATTRIBUTES
    )
    return members.withColumns(
        {
            "start_date": F.lit(load_date),
            "end_date": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True),
        }
    )


def new_regions(
    lines: DataFrame, regions: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Build dimension rows for regions in `lines` that are missing from `regions`, all assigned to `country`."""
    members = _new_members(lines, regions, region_keys(regions), ())
    return members.withColumnRenamed("region", "region_name").withColumn(
        "country", F.lit(country)
    )


def _new_members(
    lines: DataFrame,
    dimension: DataFrame,
    existing_keys: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    natural_key, surrogate_key = existing_keys.columns
    lines = lines.select(natural_key, "line_no", *attributes)
    first_lines = lines.groupBy(natural_key).agg(F.min("line_no").alias("line_no"))
    if attributes and not is_small(lines):
        # Deduplicating whole rows requires a sort, so pre-filter lines that cannot be the first for their key.
        lines = filter_bloom_matches(lines, first_lines.select("line_no"))
    deduplicated = (
        first_per_key(lines, [natural_key], ["line_no"]) if attributes else first_lines
    )
    new_members, last_key = run_in_parallel(
        lines.sparkSession,
        lambda: stage(deduplicated.join(existing_keys, natural_key, "left_anti")),
        lambda: highest_key(dimension),
    )
    members_with_keys = number_rows(
        new_members, ["line_no"], surrogate_key, after=last_key
    )
    return members_with_keys.select(surrogate_key, natural_key, *attributes)
