"""Load order lines into the stored star schema.

A load validates its input first and quarantines rejected lines, with their reasons, in the `refused_lines` table.
It then writes missing dimension rows followed by the facts, and commits everything atomically. Surrogate keys are
assigned without gaps in `line_no` order. A failed load commits nothing, and reloading the same extract is a no-op.
New customers are valid from `load_date`, which defaults to today.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR, DateRange
from tillhouse.functions.numbers import sum_money_or_zero
from tillhouse.operators import dimensions, screening, versions
from tillhouse.operators.joins import lookup
from tillhouse.operators.star import Star
from tillhouse.plans import audits, dashboard, forecasts, history, segments, summary
from tillhouse.plans.extracts import (
    LOADED,
    MALFORMED_RECORDS,
    REFUSED_LINES,
    read_validated_extract,
    resolve_csv_dir,
    compute_extract_fingerprint,
)
from tillhouse.plans.warehouse import (
    create_tables,
    fill_calendar,
    open_warehouse,
    read_star_with_lineage,
)
from tillhouse.runtime import run_in_parallel, stage, stage_unless_small
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, FACT_SALES, WAREHOUSE, primary_key
from tillhouse.sources import csv_files
from tillhouse.sources.store import Store, read_table

log = logging.getLogger(__name__)

# Tracks daily load progress in the order feed: the position and digest of every processed line.
SEEN_LINES = "seen_lines"
_LINE_PLACE = ["line_no", "batch_date"]

_LAST_FACTS = f"{LOADED} facts"

# Customer snapshot from before the first daily load, used as the baseline for as-of lookups of late-arriving lines.
_OPENING = "opening_"
_OPENING_CUSTOMERS = f"{_OPENING}dim_customer"

_QUARANTINES = (
    REFUSED_LINES,
    history.REFUSED_RECORDS,
    MALFORMED_RECORDS,
    audits.QUARANTINED_FACTS,
)
_DERIVED = (
    _OPENING_CUSTOMERS,
    SEEN_LINES,
    history.SEEN_RECORDS,
    audits.REMOVED_FACTS,
    audits.REPOINTED_FACTS,
    summary.SUMMARY,
    summary.SUMMARIZED_LINES,
    forecasts.REGIONAL_FORECAST,
    forecasts.DEMAND_FORECAST,
    segments.SEGMENT_MOVES,
    *dashboard.SAVED_RESULTS,
    *dashboard.TABLES,
)


def load_lines(store: Store, lines: DataFrame, load_date: date) -> DataFrame:
    """Load staged, valid lines against each customer's current version and return the new facts.

    A customer without a current version gets one that starts on `load_date`.
    """

    def resolve_customer_keys() -> DataFrame:
        new_customers = dimensions.new_customers(
            lines, store.read("dim_customer"), load_date
        )
        return dimensions.customer_keys(
            _append_to_dimension(store, "dim_customer", new_customers)
        )

    return _load_facts(store, lines, resolve_customer_keys)


def load_with_history(
    store: Store, lines: DataFrame, updates: DataFrame, initial_customers: DataFrame
) -> DataFrame:
    """Apply deduplicated, valid customer updates and load staged, valid lines, interleaved by `batch_date`.

    Each fact references the version that is current after its day's updates are applied, starting from the
    `initial_customers` snapshot. Any number of days is processed in one pass, with the same result as running them
    sequentially. Returns the new facts.
    """

    def resolve_customer_keys() -> DataFrame:
        customers = store.read("dim_customer")
        staged_updates = stage(updates)
        inferred_customers = stage(
            versions.infer_missing_customers(lines, customers, staged_updates)
        )
        if max_batch_date := inferred_customers.agg(F.max("batch_date")).first()[0]:
            # Inferred versions also supersede earlier updates, but their line numbers are not from the update feed.
            inferred_updates = inferred_customers.withColumns(
                {"update_no": F.lit(None).cast("bigint"), "usable": F.lit(True)}
            )
            history.mark_records_processed(store, inferred_updates, max_batch_date)
        history.upsert_customer_versions(
            store,
            versions.compute_sequential_changes(
                customers, staged_updates.unionByName(inferred_customers)
            ),
        )
        new_versions = store.read("dim_customer").filter(
            F.col("customer_key") > dimensions.highest_key(initial_customers)
        )
        return stage_unless_small(
            versions.keys_as_of_batch_date(lines, initial_customers, new_versions)
        )

    return _load_facts(store, lines, resolve_customer_keys)


def _load_facts(
    store: Store, lines: DataFrame, resolve_customer_keys: Callable[[], DataFrame]
) -> DataFrame:
    """Update the three dimensions and resolve their surrogate keys in parallel, then append the facts."""

    def resolve_product_keys() -> DataFrame:
        new_products = dimensions.new_products(lines, store.read("dim_product"))
        return dimensions.product_keys(
            _append_to_dimension(store, "dim_product", new_products)
        )

    def resolve_region_keys() -> DataFrame:
        new_regions = dimensions.new_regions(lines, store.read("dim_region"))
        return dimensions.region_keys(
            _append_to_dimension(store, "dim_region", new_regions)
        )

    with store.transaction():
        *dimension_keys, max_sale_key, line_count = run_in_parallel(
            store.spark,
            resolve_customer_keys,
            resolve_product_keys,
            resolve_region_keys,
            lambda: _get_max_sale_key(store),
            lines.count,
        )
        facts = store.append(
            "fact_sales", dimensions.new_facts(lines, dimension_keys, max_sale_key)
        )
        store.set_mark(
            _LAST_FACTS,
            {
                "folders": _fact_folders_checksum(store),
                "sale_key": max_sale_key + line_count,
            },
        )
    return facts


def _append_to_dimension(store: Store, dimension: str, added: DataFrame) -> DataFrame:
    store.append(dimension, added)
    return store.read(dimension)


def _fact_folders_checksum(store: Store) -> int:
    return crc32("\n".join(store.folders("fact_sales")).encode())


def _get_max_sale_key(store: Store) -> int:
    """Return the highest `sale_key`, skipping the table scan if the facts are unchanged since the last load."""
    last_load = store.mark(_LAST_FACTS)
    if last_load and last_load["folders"] == _fact_folders_checksum(store):
        return last_load["sale_key"]
    return dimensions.highest_key(store.read("fact_sales"))


def load_extract(
    store: Store,
    extract: DataFrame,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame | None:
    """Validate and load raw order lines. Return their facts, or None if the same extract was already loaded."""
    validated_lines = screening.stage_and_mark_duplicates(
        screening.validate_lines(extract, calendar)
    )
    fingerprint = compute_extract_fingerprint(validated_lines)
    with store.transaction():
        if store.mark(fingerprint):
            log.info("%s has already %s", store.root, fingerprint)
            return None
        create_tables(store)
        facts, *_ = run_in_parallel(
            store.spark,
            lambda: load_lines(
                store, screening.valid_lines(validated_lines), load_date or date.today()
            ),
            lambda: store.append(
                REFUSED_LINES, screening.refused_lines(validated_lines)
            ),
            lambda: fill_calendar(store, calendar),
        )
        counts = count_warehouse_rows(store.added).first().asDict()
        store.set_mark(fingerprint, counts)
    log.info("%s has %s, which added %s", store.root, fingerprint, counts)
    return facts


def load_csv_folder(
    store: Store,
    csv_dir: str,
    load_date: date | None = None,
    encoding: str = csv_files.LATIN_1,
    calendar: DateRange = CALENDAR,
) -> None:
    """Load all order files in a folder as one extract. Malformed records go to the `malformed_records` table."""
    records = csv_files.read_order_records(store.spark, csv_dir, encoding)
    load_date = load_date or date.today()
    with store.transaction():
        if (
            load_extract(
                store, csv_files.to_order_lines(records, load_date), load_date, calendar
            )
            is not None
        ):
            store.append(MALFORMED_RECORDS, csv_files.malformed(records))


def reset_warehouse(store: Store) -> None:
    """Truncate the five warehouse tables and the quarantine tables, keeping their schemas, and drop derived tables.

    Surrogate keys restart, and load and refresh history is cleared.
    """
    with store.transaction():
        for name in (*WAREHOUSE, *_QUARANTINES):
            if store.has(name):
                store.truncate(name)
        for name in _DERIVED:
            store.drop(name)
        store.clear_marks(LOADED)


def count_warehouse_rows(table_reader: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row of `products`, `customers`, `regions` and `sales` counts for the tables from `table_reader`."""
    tables = {
        "products": "dim_product",
        "customers": "dim_customer",
        "regions": "dim_region",
        "sales": "fact_sales",
    }
    tagged_dfs = (
        table_reader(table).selectExpr(f"'{name}' AS kind")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs).selectExpr(
        *(f"count_if(kind = '{name}') AS {name}" for name in tables)
    )


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load `order_lines` into a new warehouse, and return the stored facts with product name and city."""
    store = Store(spark, store_dir)
    load_extract(store, read_table(spark, data_dir, "order_lines"), load_date, calendar)
    return (
        Star(store.read)
        .sales("product_name", "city")
        .selectExpr(*FACT_SALES.names, "product_name", "city")
    )


def load_warehouse_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    encoding: str = csv_files.LATIN_1,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the order files in `csv_dir`, or else the archived ones, and return the warehouse's counts and totals.

    The folder as a whole is one extract, so each delivery needs a folder of its own.
    """
    store = Store(spark, store_dir)
    load_csv_folder(
        store, resolve_csv_dir(spark, data_dir, csv_dir), load_date, encoding, calendar
    )
    facts = store.read("fact_sales")
    measure_cols = {"total_revenue": "total_amount", "total_profit": "profit"}
    totals = {
        name: facts.agg(sum_money_or_zero(column)).scalar()
        for name, column in measure_cols.items()
    }
    return count_warehouse_rows(store.read).withColumns(totals)


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Append `order_lines` to a populated warehouse without rewriting existing rows, and return the new facts."""
    store = open_warehouse(spark, data_dir, store_dir)
    facts = load_extract(
        store, read_table(spark, data_dir, "order_lines"), load_date, calendar
    )
    return (
        store.read("fact_sales").limit(0)
        if facts is None
        else facts.selectExpr(*FACT_SALES.names)
    )


def merge_new_products(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Insert new products from `order_lines` and return the full product dimension with an `is_new` flag."""
    store = open_warehouse(spark, data_dir, store_dir, "dim_product")
    existing_products = store.read("dim_product")
    lines = screening.valid_lines(read_validated_extract(spark, data_dir, calendar))
    new_products = store.append(
        "dim_product", dimensions.new_products(lines, existing_products)
    )
    return existing_products.withColumn("is_new", F.lit(False)).union(
        new_products.withColumn("is_new", F.lit(True))
    )


def empty_warehouse(spark: SparkSession, data_dir: str, *, store_dir: str) -> DataFrame:
    """Empty all five tables of the warehouse at `store_dir`, calendar included, and return their sizes."""
    store = open_warehouse(spark, data_dir, store_dir)
    reset_warehouse(store)
    return _count_rows_per_table(store)


def reset_and_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Truncate the warehouse and reload `order_lines`; return each table's row count per step and final key range.

    The reset and reload commit atomically, so readers never see an empty warehouse.
    """
    store = open_warehouse(spark, data_dir, store_dir)
    with store.transaction():
        counts_before = _count_rows_per_table(store).selectExpr(
            "table_name", "rows AS rows_before"
        )
        reset_warehouse(store)
        counts_after_reset = _count_rows_per_table(store).selectExpr(
            "table_name", "rows AS rows_after_reset"
        )
        load_extract(
            store, read_table(spark, data_dir, "order_lines"), load_date, calendar
        )
    counts_after_load = _count_rows_per_table(store).withColumnRenamed(
        "rows", "rows_after_load"
    )
    return counts_before.join(counts_after_reset, "table_name").join(
        counts_after_load, "table_name"
    )


def _count_rows_per_table(store: Store) -> DataFrame:
    def compute_table_stats(name: str) -> DataFrame:
        key_bounds = (
            f"{bound}({primary_key(name)}) AS {bound}_key" for bound in ("min", "max")
        )
        return store.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS rows", *key_bounds
        )

    return reduce(DataFrame.union, map(compute_table_stats, WAREHOUSE))


def daily_loads_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    through: date | None = None,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load unprocessed rows from both feeds up to `through`, applying each day's customer updates before its lines.

    Each feed resumes independently, so one may run ahead. A late-arriving line is loaded against the customer
    version as of its batch date. A new `store_dir` is seeded with only the customers from `data_dir`.
    Returns every loaded line with the attributes of the customer version that its fact references.
    """
    source = Store(spark, data_dir)
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer")
    with store.transaction():
        create_tables(store)
        store.adopt(store, ["dim_customer"], prefix=_OPENING)
        validated_lines, pending_updates = run_in_parallel(
            spark,
            lambda: _validate_new_lines(
                store, source.read("order_lines"), through, calendar
            ),
            lambda: history.filter_pending_records(
                store,
                source.read("customer_updates").filter(history.is_due(through)),
                daily=True,
            ),
        )
        run_in_parallel(
            spark,
            lambda: load_with_history(
                store,
                screening.valid_lines(validated_lines),
                pending_updates,
                store.read(_OPENING_CUSTOMERS),
            ),
            lambda: fill_calendar(store, calendar),
            lambda: store.append(
                REFUSED_LINES, screening.refused_lines(validated_lines)
            ),
        )
    attributes = ("customer_id", *CUSTOMER_ATTRIBUTES)
    loaded_lines = (
        read_star_with_lineage(store).sales(*attributes).filter("line_no IS NOT NULL")
    )
    return loaded_lines.select("line_no", "batch_date", *attributes)


def _validate_new_lines(
    store: Store, lines: DataFrame, through: date | None, calendar: DateRange
) -> DataFrame:
    """Validate unprocessed lines up to `through` and mark them as processed."""
    validated_lines = screening.validate_lines(lines, calendar)
    key_cols = [*_LINE_PLACE, *screening.DIGEST]
    due_keys = validated_lines.filter(history.is_due(through)).select(key_cols)
    if not through and not store.has(SEEN_LINES):
        return run_in_parallel(
            store.spark,
            lambda: screening.stage_and_mark_duplicates(validated_lines),
            lambda: store.append(SEEN_LINES, due_keys),
        )[0]

    store.create(SEEN_LINES, due_keys.schema)
    processed_keys = store.read(SEEN_LINES)
    new_keys = store.append(
        SEEN_LINES, due_keys.join(processed_keys, key_cols, "left_anti")
    )
    # A new line may duplicate any line in this or an earlier batch, but only lines with the same digest need checking.
    new_digests = {
        screening.DIGEST: stage(new_keys.select(*screening.DIGEST).distinct())
    }
    candidate_lines, processed_matches = (
        lookup(df, new_digests, "left_semi", spread_by="line_no")
        for df in (validated_lines, processed_keys)
    )
    if store.has(REFUSED_LINES):
        processed_matches = processed_matches.join(
            store.read(REFUSED_LINES), _LINE_PLACE, "left_anti"
        )
    first_occurrences = stage(
        processed_matches.groupBy(*screening.DIGEST).agg(
            F.min("line_no").alias("seen_as")
        )
    )
    new_keys = lookup(
        new_keys, {screening.DIGEST: first_occurrences}, "left", spread_by="line_no"
    ).drop(*screening.DIGEST)

    is_duplicate = F.isnull("reason") & F.isnotnull("seen_as")
    rejection_cols = {
        "reason": F.when(is_duplicate, "duplicate").otherwise(F.col("reason")),
        "duplicate_of": F.when(is_duplicate, F.col("seen_as")).otherwise(
            F.col("duplicate_of")
        ),
    }
    return stage(
        screening.stage_and_mark_duplicates(candidate_lines)
        .join(new_keys, _LINE_PLACE)
        .withColumns(rejection_cols)
        .drop("seen_as")
    )
