"""Maintain and query the SCD Type 2 history of the customer dimension.

A record is compared with its customer's current version on name, segment, city and state, using null-safe equality.
If it differs, or there is no current version, all current versions are closed on the effective date and a new version
is inserted with a new surrogate key. Rows are never deleted and keys never change. Records without an id or a name, or
over the column limits, are quarantined in `refused_records`. Closed and new versions are committed atomically.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money_or_zero
from tillhouse.operators import versions
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import last_per_key
from tillhouse.operators.screening import fingerprint
from tillhouse.operators.star import Star
from tillhouse.plans.extracts import LOADED, MALFORMED_RECORDS, resolve_csv_dir
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.runtime import run_in_parallel, stage
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_UPDATES
from tillhouse.sources import csv_files
from tillhouse.sources.store import Store, read_table

REFUSED_RECORDS = "refused_records"

# Unchanged records create no version, so this table tracks which records have already been processed.
SEEN_RECORDS = "seen_records"

_RECORD_IDENTITY = ("customer_id", *versions.FEED_ORDER, "digest")
_LAST_DAY = f"{LOADED} customer days through"


def upsert_customer_versions(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert closed and new versions into the dimension, and return them."""
    return store.upsert("dim_customer", changes, ["customer_key"])


def merge_batch(store: Store, updates: DataFrame, effective: date) -> bool:
    """Merge updates as one batch, using each customer's first valid record. Return False if already applied."""
    batch_marker = f"{LOADED} customer batch {fingerprint(updates)} on {effective}"
    with store.transaction():
        if store.mark(batch_marker):
            return False
        customers = store.read("dim_customer")
        records = versions.valid_records(updates)
        run_in_parallel(
            store.spark,
            lambda: upsert_customer_versions(
                store, versions.compute_batch_changes(customers, records, effective)
            ),
            lambda: store.append(REFUSED_RECORDS, versions.invalid_records(updates)),
        )
        store.set_mark(batch_marker, True)
    return True


def filter_pending_records(
    store: Store, updates: DataFrame, *, daily: bool = False, all_new: bool = False
) -> DataFrame:
    """Return the distinct valid records still to be applied, and quarantine new records that are invalid or stale.

    Already processed records are skipped unless `all_new` is set, as for a streaming micro-batch. A late-arriving
    record is accepted if its customer has no later record, and is otherwise rejected as 'overtaken'. With `daily`,
    only each customer's first record per day is kept. The caller must apply the result in the same transaction.
    """
    min_batch_date, max_batch_date = updates.agg(
        F.min("batch_date"), F.max("batch_date")
    ).first()
    high_watermark = store.mark(_LAST_DAY) or ""
    is_stale = F.lit(False)
    if min_batch_date and min_batch_date.isoformat() <= high_watermark:
        seen = store.read(SEEN_RECORDS).filter(F.col("batch_date") >= min_batch_date)
        if not all_new:
            join_key = F.struct(*_RECORD_IDENTITY).alias("identity")
            updates = (
                _with_attribute_hash(updates)
                .select("*", join_key)
                .join(seen.select(join_key), "identity", "left_anti")
            )
            updates = updates.select(*CUSTOMER_UPDATES.names)
        sequence_key = (
            F.struct("batch_date") if daily else F.struct(*versions.FEED_ORDER)
        )
        latest_seen = (
            seen.filter("usable")
            .groupBy("customer_id")
            .agg(F.max(sequence_key).alias("latest"))
        )
        updates = stage(
            lookup(updates, {"customer_id": latest_seen}, "left", spread_by="update_no")
        )
        is_stale = F.coalesce(sequence_key <= F.col("latest"), F.lit(False))

    valid = versions.valid_records(updates)
    invalid = versions.invalid_records(updates)
    if max_batch_date:
        rejected = invalid.union(
            valid.filter(is_stale).withColumn("reason", F.lit("overtaken"))
        )
        received = valid.unionByName(invalid, allowMissingColumns=True).withColumn(
            "usable", F.isnull("reason")
        )
        run_in_parallel(
            store.spark,
            lambda: store.append(
                REFUSED_RECORDS, rejected.select(*CUSTOMER_UPDATES.names, "reason")
            ),
            lambda: mark_records_processed(store, received, max_batch_date),
        )
    pending = valid.filter(~is_stale).select(*CUSTOMER_UPDATES.names)
    return versions.first_record_per_day(pending) if daily else pending.distinct()


def mark_records_processed(store: Store, records: DataFrame, last_day: date) -> None:
    """Mark records as processed, with their `usable` flag, and advance the high watermark to `last_day` if later.

    `filter_pending_records` uses this state to detect redelivered and late-arriving records.
    """
    store.append(
        SEEN_RECORDS, _with_attribute_hash(records).select(*_RECORD_IDENTITY, "usable")
    )
    store.set_mark(_LAST_DAY, max(store.mark(_LAST_DAY) or "", last_day.isoformat()))


def _with_attribute_hash(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "digest", F.xxhash64(F.to_json(F.struct(*CUSTOMER_ATTRIBUTES)))
    )


def apply_records(
    store: Store, updates: DataFrame, *, daily: bool = False, all_new: bool = False
) -> None:
    """Apply the records returned by `filter_pending_records` sequentially, each effective on its `batch_date`."""
    with store.transaction():
        records = filter_pending_records(store, updates, daily=daily, all_new=all_new)
        upsert_customer_versions(
            store,
            versions.compute_sequential_changes(store.read("dim_customer"), records),
        )


def is_due(through: date | None) -> Column:
    """Return a predicate for `batch_date` on or before `through`. Always true if `through` is None."""
    return F.col("batch_date") <= through if through else F.lit(True)


def apply_customer_record(
    store: Store,
    customer_id: str,
    customer_name: str,
    segment: str | None,
    city: str | None,
    state: str | None,
    effective: date | None = None,
) -> None:
    """Apply a single customer record as of `effective` (default today). Raise ValueError if it is invalid."""
    effective = effective or date.today()
    values = (0, effective, customer_id, customer_name, segment, city, state)
    record = (
        store.spark.range(1)
        .select(*map(F.lit, values))
        .toDF(*CUSTOMER_UPDATES.names)
        .to(CUSTOMER_UPDATES)
    )
    if rejected := versions.invalid_records(record).first():
        raise ValueError(
            f"The record of customer {customer_id!r} is unusable: {rejected.reason}"
        )
    with store.transaction():
        upsert_customer_versions(
            store,
            versions.compute_batch_changes(
                store.read("dim_customer"), record, effective
            ),
        )


def scd2_batch_update(
    spark: SparkSession,
    data_dir: str,
    *,
    effective: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge `customer_updates` as one batch as of `effective` (default today), and return the full dimension."""
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer")
    merge_batch(
        store,
        read_table(spark, data_dir, "customer_updates"),
        effective or date.today(),
    )
    return store.read("dim_customer")


def scd2_update_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    encoding: str = csv_files.LATIN_1,
    effective: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the customer columns of CSV files into the dimension as one batch, and return the full dimension.

    Reads from `csv_dir` if given, otherwise from the archived order files. Each customer's first valid record in file
    order is used. The batch is applied as of `effective` (default today).
    """
    effective = effective or date.today()
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer")
    records = csv_files.read_order_records(
        spark, resolve_csv_dir(spark, data_dir, csv_dir), encoding
    )
    updates = csv_files.to_order_lines(records, effective).withColumnRenamed(
        "line_no", "update_no"
    )
    with store.transaction():
        if merge_batch(store, updates.select(*CUSTOMER_UPDATES.names), effective):
            store.append(MALFORMED_RECORDS, csv_files.malformed(records))
    return store.read("dim_customer")


def scd2_apply_each_record(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply `customer_updates` sequentially, so each change creates a version, even within the same day.

    Returns the full dimension with `version_no`. To apply a single record, see `scd2_apply_one_record`.
    """
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer")
    apply_records(store, read_table(spark, data_dir, "customer_updates"))
    return versions.with_version_numbers(store.read("dim_customer"))


def scd2_apply_one_record(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: str,
    customer_name: str,
    segment: str | None = None,
    city: str | None = None,
    state: str | None = None,
    effective: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Apply one complete customer record as of `effective` (default today), and return that customer's versions."""
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer")
    apply_customer_record(
        store, customer_id, customer_name, segment, city, state, effective
    )
    return (
        store.read("dim_customer")
        .filter(F.col("customer_id") == customer_id)
        .orderBy("customer_key")
    )


def scd2_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    through: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill all pending daily batches in one run, producing the same history as running them day by day."""
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer")
    apply_records(
        store,
        read_table(spark, data_dir, "customer_updates").filter(is_due(through)),
        daily=True,
    )
    return versions.with_version_numbers(store.read("dim_customer"))


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a batch: classify each incoming customer as new, changed or unchanged, and list the changed columns."""
    source = Store(spark, data_dir)
    classified = versions.classify_changes(
        source.read("dim_customer"),
        versions.valid_records(source.read("customer_updates")),
    )
    return classified.select(
        "customer_id", "update_no", "current_key", "status", "changed_columns"
    )


def current_customers(
    spark: SparkSession, data_dir: str, *, customer_id: str | None = None
) -> DataFrame:
    """Return the current version and `versions` count of each customer, optionally filtered to `customer_id`.

    Uses only the `is_current` flag and ignores the validity dates.
    """
    customers = read_table(spark, data_dir, "dim_customer")
    if customer_id is not None:
        customers = customers.filter(F.col("customer_id") == customer_id)
    version = F.struct("customer_key", *CUSTOMER_ATTRIBUTES, "start_date")
    return (
        customers.groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("is_current"), version)).alias("current"),
            F.count("*").alias("versions"),
        )
        .filter("current IS NOT NULL")
        .select("customer_id", "current.*", "versions")
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, *, day: date = date(2023, 6, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of the customers as of `day`.

    Uses only the validity dates and ignores `is_current`. If versions overlap, the latest `start_date` is selected.
    """
    active = read_table(spark, data_dir, "dim_customer").filter(
        (F.col("start_date") <= day) & (F.col("end_date") > day)
    )
    active = active.select(
        "customer_id", "customer_key", *CUSTOMER_ATTRIBUTES, "start_date", "end_date"
    )
    return last_per_key(active, ["customer_id"], ["start_date", "customer_key"])


def revenue_as_was_vs_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by the customer's state at load time (as-was) with revenue by their current state (as-is).

    Sales of a customer without a current version fall back to the state at load time.
    """
    star = Star.open(spark, data_dir)
    current = versions.current_versions(star.table("dim_customer")).selectExpr(
        "customer_id", "struct(state) AS now"
    )
    attribution_expr = """inline(array(
        struct(state, revenue AS as_was, NULL AS as_is),
        struct(IF(now IS NULL, state, now.state) AS state, NULL AS as_was, revenue AS as_is)
    ))"""
    return (
        star.totals("customer_id", "state")
        .join(current, "customer_id", "left")
        .selectExpr(attribution_expr)
        .groupBy("state")
        .agg(
            sum_money_or_zero("as_was").alias("revenue_as_was"),
            sum_money_or_zero("as_is").alias("revenue_as_is"),
        )
    )
