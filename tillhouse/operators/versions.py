"""Slowly changing dimension (SCD) Type 2 logic: close and open customer versions from update records.

A version is valid from its start date (inclusive) to its end date (exclusive). Functions that apply records return
only changed or new rows, ready to be upserted by `customer_key`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.rules import (
    any_null,
    any_over_limit,
    first_matching_name,
    matching_names,
)
from tillhouse.operators.dimensions import customer_keys, highest_key
from tillhouse.operators.joins import filter_bloom_matches, lookup
from tillhouse.operators.ordering import (
    first_per_key,
    lead,
    group_max,
    last_per_key,
    number_rows,
    lag,
    running_sum,
    apply_range_partitioned_window,
)
from tillhouse.runtime import is_small, stage
from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_UPDATES,
    DIM_CUSTOMER,
    OPEN_END_DATE,
)

FEED_ORDER = ("batch_date", "update_no")


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    rules = {
        "incomplete": any_null(["customer_id", "customer_name"]),
        "over_limit": any_over_limit(CUSTOMER_UPDATES.names),
    }
    return records.withColumn("reason", first_matching_name(rules))


def valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have a customer ID and name and are within the dimension's column limits."""
    return _with_rejection_reason(records).filter("reason IS NULL").drop("reason")


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, each with its rejection `reason`."""
    return _with_rejection_reason(records).filter("reason IS NOT NULL")


def first_record_per_day(records: DataFrame) -> DataFrame:
    """Deduplicate records for daily batches, keeping the first per customer and `batch_date`."""
    return first_per_key(records, ["customer_id", "batch_date"], ["update_no"])


def current_versions(customers: DataFrame) -> DataFrame:
    """Return each customer's `is_current` row, breaking ties by highest surrogate key."""
    return last_per_key(
        customers.filter("is_current"), ["customer_id"], ["customer_key"]
    )


def with_version_numbers(customers: DataFrame) -> DataFrame:
    """Add `version_no`, a 1-based row number per customer ordered by surrogate key."""
    numbered = apply_range_partitioned_window(
        customers, ["customer_id"], ["customer_key"], version_no=running_sum(F.lit(1))
    )
    return numbered.withColumn("version_no", F.col("version_no").cast("int"))


def classify_changes(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each customer's first record with `current_key`, `status` (new/changed/unchanged) and `changed_columns`."""
    current = current_versions(customers).select(
        "customer_id",
        F.col("customer_key").alias("current_key"),
        F.struct(*CUSTOMER_ATTRIBUTES).alias("_current"),
    )
    changed_cols = matching_names(
        {
            name: f"{name} IS DISTINCT FROM _current.{name}"
            for name in CUSTOMER_ATTRIBUTES
        }
    )
    is_changed = F.col("_current") != F.struct(*CUSTOMER_ATTRIBUTES)
    status_cols = {
        "status": F.when(F.isnull("current_key"), "new")
        .when(is_changed, "changed")
        .otherwise("unchanged"),
        "changed_columns": F.when(is_changed, F.array_join(changed_cols, ",")),
    }
    first_records = first_per_key(records, ["customer_id"], ["update_no"])
    return (
        first_records.join(current, "customer_id", "left")
        .withColumns(status_cols)
        .drop("_current")
    )


def compute_batch_changes(
    customers: DataFrame, records: DataFrame, effective: date
) -> DataFrame:
    """Apply valid records as one batch, using the first per customer. New keys are assigned in `update_no` order."""
    changes = stage(
        classify_changes(customers, records).filter("status <> 'unchanged'")
    )
    new_versions = changes.withColumns(
        {"start_date": F.lit(effective), "next_start": F.lit(None).cast("date")}
    )
    return _close_and_open_versions(customers, new_versions, ["update_no"])


def compute_sequential_changes(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Apply distinct, valid records in sequence, each effective on its `batch_date`.

    After a record is applied, the customer has its values whether or not it opened a version. A record is therefore
    a change if and only if it differs from the previous one, so no loop over records or dates is needed.
    """
    # The current version has a null batch_date, so it sorts before all of the customer's records.
    initial_state = (
        current_versions(customers)
        .join(records.select("customer_id").distinct(), "customer_id", "left_semi")
        .select("customer_id", *CUSTOMER_ATTRIBUTES)
    )
    timeline = records.select(*CUSTOMER_UPDATES.names).unionByName(
        initial_state, allowMissingColumns=True
    )

    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    lagged_df = apply_range_partitioned_window(
        timeline, ["customer_id"], FEED_ORDER, before=lag(attributes)
    )
    changes = lagged_df.filter(
        F.isnotnull("batch_date") & ~F.equal_null(attributes, "before")
    ).drop("before")
    new_versions = stage(
        apply_range_partitioned_window(
            changes, ["customer_id"], FEED_ORDER, next_start=lead(F.col("batch_date"))
        )
    )
    return _close_and_open_versions(
        customers,
        new_versions.withColumn("start_date", F.col("batch_date")),
        list(FEED_ORDER),
    )


def _close_and_open_versions(
    customers: DataFrame, new_versions: DataFrame, key_order: list[str]
) -> DataFrame:
    """Build the rows to upsert. `new_versions` has one row per version, with `start_date` and nullable `next_start`."""
    first_changes = new_versions.groupBy("customer_id").agg(
        F.min("start_date").alias("next_start")
    )
    updates = lookup(
        customers.filter("is_current"),
        {"customer_id": first_changes},
        spread_by="customer_key",
    )
    inserts = number_rows(
        new_versions, key_order, "customer_key", after=highest_key(customers)
    )
    validity_cols = {
        "end_date": F.coalesce("next_start", F.lit(OPEN_END_DATE)),
        "is_current": F.isnull("next_start"),
    }
    return (
        updates.unionByName(inserts, allowMissingColumns=True)
        .withColumns(validity_cols)
        .select(*DIM_CUSTOMER.names)
    )


def infer_missing_customers(
    lines: DataFrame, customers: DataFrame, records: DataFrame
) -> DataFrame:
    """Infer a record from the earliest order line of each customer with no current version when that line arrives."""
    line_records = lines.selectExpr("line_no AS update_no", *CUSTOMER_UPDATES.names[1:])
    first_seen = records.groupBy("customer_id").agg(
        F.min("batch_date").alias("known_from")
    )

    def filter_missing_customers(df: DataFrame) -> DataFrame:
        return (
            df.join(customer_keys(customers), "customer_id", "left_anti")
            .join(first_seen, "customer_id", "left")
            .filter("known_from IS NULL OR batch_date < known_from")
        )

    if not is_small(line_records):
        # Find missing customers from IDs and dates first, so only their names and addresses are sorted and shuffled.
        first_date_expr = F.expr(
            "IF(bool_or(batch_date IS NULL), NULL, min(batch_date)) AS batch_date"
        )
        first_dates = line_records.groupBy("customer_id").agg(first_date_expr)
        missing_df = stage(
            filter_missing_customers(first_dates).select(*first_dates.columns)
        )
        join_key = F.struct(*first_dates.columns)
        first_records = first_per_key(
            filter_bloom_matches(line_records, missing_df), ["customer_id"], FEED_ORDER
        ).withColumn("_key", join_key)
        return first_records.join(
            missing_df.select(join_key.alias("_key")), "_key", "left_semi"
        ).select(*CUSTOMER_UPDATES.names)
    return filter_missing_customers(
        first_per_key(line_records, ["customer_id"], FEED_ORDER)
    ).select(*CUSTOMER_UPDATES.names)


def keys_as_of_batch_date(
    lines: DataFrame, customers: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the `customer_key` current at end of day for each `customer_id` and `batch_date` in `lines`.

    `customers` is the dimension before `new_versions` is applied. Dates before a customer's first version use the
    end-of-day key for that version's start date. The as-of join runs on one row per customer and date, so each window
    partition is bounded by the number of dates, regardless of how many lines and versions a customer has.
    """
    existing_keys = customer_keys(customers).selectExpr(
        "customer_id", "date(NULL) AS batch_date", "customer_key"
    )
    new_keys = new_versions.selectExpr(
        "customer_id", "start_date AS batch_date", "customer_key"
    )
    line_dates = lines.selectExpr("customer_id", "batch_date", "true AS has_lines")
    # A customer's surrogate keys increase with each version, so the running maximum is the current key.
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("batch_date")
    )
    first_key = F.min("customer_key").over(
        customer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        existing_keys.union(new_keys)
        .unionByName(line_dates, allowMissingColumns=True)
        .groupBy("customer_id", "batch_date")
        .agg(
            F.max("customer_key").alias("customer_key"),
            F.bool_or("has_lines").alias("has_lines"),
        )
        .withColumn(
            "customer_key",
            F.coalesce(F.max("customer_key").over(customer_window), first_key),
        )
        .filter("has_lines")
        .drop("has_lines")
    )


def merge_consecutive_versions(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge consecutive identical versions. Return the repaired history and each original row's `merged_key`.

    A merged version takes the key and start date of its run's first row, counts its `source_rows`, and ends where the
    next starts. The last stays open if any of the customer's rows was current; otherwise it ends with its last row.
    """
    group_by = ["customer_id"]
    order_by = ["start_date", "customer_key"]
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    lagged_df = apply_range_partitioned_window(
        customers,
        group_by,
        order_by,
        before=lag(attributes),
        active=group_max(F.col("is_current")),
    )
    is_run_start = (~F.equal_null(attributes, "before")).cast("int")
    versions = stage(
        apply_range_partitioned_window(
            lagged_df, group_by, order_by, run=running_sum(is_run_start)
        )
    )
    runs = versions.groupBy("customer_id", "run", "active", *CUSTOMER_ATTRIBUTES).agg(
        F.min(F.struct(*order_by)).alias("first"),
        F.max_by(F.greatest("start_date", "end_date"), F.struct(*order_by)).alias(
            "last_day"
        ),
        F.count("*").alias("source_rows"),
    )
    runs = runs.select("*", "first.*")
    runs = stage(
        apply_range_partitioned_window(
            runs, group_by, ["run"], next_start=lead(F.col("start_date"))
        )
    )

    end_date = F.coalesce(
        "next_start", F.when(F.col("active"), F.lit(OPEN_END_DATE)), "last_day"
    )
    merged = runs.withColumns(
        {
            "end_date": end_date,
            "is_current": F.isnull("next_start") & (end_date == OPEN_END_DATE),
        }
    )
    merged_keys = runs.selectExpr("customer_id", "run", "customer_key AS merged_key")
    key_mapping = lookup(
        versions, {("customer_id", "run"): merged_keys}, spread_by="customer_key"
    )
    return merged.select(*DIM_CUSTOMER.names, "source_rows"), key_mapping.select(
        "customer_key", "merged_key"
    )
