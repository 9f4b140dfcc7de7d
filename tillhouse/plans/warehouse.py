"""Creating, emptying, laying out, exporting and querying the warehouse as a whole."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR, DateRange
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.dimensions import calendar_days
from tillhouse.operators.star import Star
from tillhouse.plans.extracts import LOADED
from tillhouse.plans.summary import register_summary_view
from tillhouse.runtime import run_in_parallel
from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    DIM_DATE,
    DIMENSIONS,
    PRODUCT_ATTRIBUTES,
    FACT_SALES_WITH_LINEAGE,
    WAREHOUSE,
)
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

FLAT_SALES = "flat_sales"

REVENUE_BY_PERIOD = """
    SELECT year, month, sum(total_amount) AS revenue, format_string('%d-%02d', year, month) AS period
    FROM fact_sales JOIN dim_date USING (date_key)
    GROUP BY year, month
    ORDER BY year, month
"""


def create_tables(store: Store) -> None:
    """Create the five warehouse tables if they do not exist."""
    with store.transaction():
        for name, schema in WAREHOUSE.items():
            store.create(name, schema)


def open_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: str
) -> Store:
    """Open the store at `store_dir`, initialising any missing `tables` (all five by default) from `data_dir`."""
    store = Store(spark, store_dir)
    store.adopt(Store(spark, data_dir), tables or WAREHOUSE)
    return store


def read_star_with_lineage(store: Store) -> Star:
    """Read the star schema, including the fact table's lineage columns `line_no` and `batch_date`."""
    return Star(store.read).with_facts(
        store.read("fact_sales", FACT_SALES_WITH_LINEAGE)
    )


def fill_calendar(
    store: Store, days: DateRange = CALENDAR, pad_names: bool = True
) -> DataFrame:
    """Append the dates in `days` that are missing from `dim_date`, and return the added rows."""
    with store.transaction():
        store.create("dim_date", DIM_DATE)
        missing = calendar_days(store.spark, days, pad_names).join(
            store.read("dim_date"), "date_key", "left_anti"
        )
        return missing if missing.isEmpty() else store.append("dim_date", missing)


def register_views(star: Star) -> None:
    """Register the five warehouse tables and `monthly_sales_summary` as temporary views."""
    for name in WAREHOUSE:
        star.table(name).createOrReplaceTempView(name)
    register_summary_view(star)


def read_saved_result(store: Store, name: str) -> DataFrame | None:
    """Read a saved result with its original schema. Log a warning and return None if it does not exist."""
    if store.has(name):
        return store.read(name)
    log.warning("%s holds no %s yet; run the job that saves it.", store.root, name)
    return None


def create_warehouse(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Create the five tables, insert the rows of `data_dir` unchanged, and return a profile of every stored column.

    The tables are registered as temporary views. Idempotent: reruns neither recreate tables nor insert duplicates.
    """
    source = Store(spark, data_dir)
    store = Store(spark, store_dir)
    load_marker = f"{LOADED} tables of {source.root}"

    def copy_table(name: str) -> None:
        store.append(name, source.read(name))

    with store.transaction():
        create_tables(store)
        if source.root != store.root and not store.mark(load_marker):
            run_in_parallel(spark, *(partial(copy_table, name) for name in DIMENSIONS))
            copy_table("fact_sales")
            store.set_mark(load_marker, True)
    register_views(Star(store.read))
    return reduce(
        DataFrame.union,
        (_describe_table(spark.table(name), name) for name in WAREHOUSE),
    )


def _describe_table(table: DataFrame, name: str) -> DataFrame:
    column_stats = (
        f"struct('{name}' AS table_name, '{column}' AS column_name, {position} AS position, '{data_type}' AS data_type,"
        f" count(*) AS row_count, count_if({column} IS NULL) AS null_count)"
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    )
    return table.selectExpr(f"array({', '.join(column_stats)}) AS columns").select(
        F.inline("columns")
    )


def populate_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2010, 1, 1),
    last_day: date = CALENDAR.last,
    store_dir: str | None = None,
) -> DataFrame:
    """Extend the stored date dimension to every day from `first_day` to `last_day`, and return the added rows."""
    return fill_calendar(
        open_warehouse(spark, data_dir, store_dir, "dim_date"),
        DateRange(first_day, last_day),
    )


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, *, sql: str = REVENUE_BY_PERIOD
) -> DataFrame:
    """Answer Spark SQL that names the warehouse tables or `monthly_sales_summary`; by default, revenue by period."""
    register_views(Star.open(spark, data_dir))
    return spark.sql(sql)


def write_fact_layout(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table in the layout that loads use instead of indexes, and return monthly control totals.

    Facts are partitioned by month for partition pruning. Each partition is sorted by region and product to enable
    data skipping with Parquet min/max statistics. Bloom filters provide the same for customers.
    """
    store = open_warehouse(spark, data_dir, store_dir, "fact_sales")
    facts = store.overwrite("fact_sales", read_star_with_lineage(store).facts)
    return facts.groupBy(F.expr("date_key div 100 AS year_month")).agg(
        F.count("*").alias("facts"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
        F.count_distinct("product_key").alias("products"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("region_key").alias("regions"),
        sum_money("total_amount").alias("revenue"),
    )


def find_facts(
    store: Store, days: DateRange | None = None, **key_filters: int
) -> DataFrame:
    """Filter facts by date range and by keys such as `customer_key=7`, using partition pruning and data skipping."""
    if days:
        start_key, end_key = (int(f"{day:%Y%m%d}") for day in days)
        months = [
            month
            for month in range(start_key // 100, end_key // 100 + 1)
            if 1 <= month % 100 <= 12
        ]
        facts = store.read("fact_sales", partitions=months).filter(
            F.col("date_key").between(start_key, end_key)
        )
    else:
        facts = store.read("fact_sales")
    for name, value in key_filters.items():
        facts = facts.filter(F.col(name) == value)
    return facts


def export_flat_sales_csv(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export denormalised sales as UTF-8 CSV and read them back. Lossless, except that empty strings become null."""
    attributes = (
        "full_date",
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "region_name",
        "product_id",
        *PRODUCT_ATTRIBUTES,
    )
    sales = Star.open(spark, data_dir).sales(*attributes)
    flat_sales = sales.selectExpr(
        "sale_key",
        "sale_id",
        *attributes,
        "quantity",
        "discount",
        "total_amount",
        "profit",
    )
    store = Store(spark, store_dir)
    store.export(FLAT_SALES, flat_sales)
    log.info("Exported the flat sales to %s", *store.folders(FLAT_SALES))
    return read_saved_result(store, FLAT_SALES)
