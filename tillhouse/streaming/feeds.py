"""Streaming ingestion of the raw feeds: CSV files, order lines and customer records.

Order lines must arrive in `line_no` order and customer records in order of date and update number; ordering within a
micro-batch does not matter. By default a micro-batch includes all available files, which is safe for any file layout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import CALENDAR, DateRange, parse_date
from tillhouse.functions.numbers import sum_money_or_zero
from tillhouse.functions.rules import any_null
from tillhouse.operators import screening, versions
from tillhouse.plans import history, loading, warehouse
from tillhouse.plans.extracts import MALFORMED_RECORDS, REFUSED_LINES
from tillhouse.runtime import run_in_parallel, stage
from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_UPDATES,
    ORDER_LINES,
    RAW_TOTAL,
    TableLayout,
)
from tillhouse.sources import csv_files
from tillhouse.sources.archive import restore_files
from tillhouse.sources.store import Store, read_table
from tillhouse.streaming.increments import (
    add_to_totals,
    create_file_stream_reader,
    run_micro_batches,
    stream_table,
)

INGEST_LOG = "ingest_log"
ORDER_RECORDS = "order_records"
DAILY_REVENUE = "daily_revenue"
LATE_LINES = "late_lines"

_INGEST_LOG_COLUMNS = "file_id bigint, file_name string, records bigint, malformed bigint, incomplete bigint, sales_total decimal(28,4)"
_DAILY_REVENUE_COLUMNS = "order_date date, region string, lines bigint, revenue decimal(22,2), late_lines bigint, late_revenue decimal(22,2)"


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    encoding: str = csv_files.LATIN_1,
    store_dir: str | None = None,
    files_per_increment: int | None = 10_000,
    every: str | None = None,
) -> DataFrame:
    """Ingest each order file arriving in `csv_dir` exactly once and return the per-file ingest log.

    Typed records are written to `order_records` and malformed ones to `malformed_records`. If `csv_dir` is omitted,
    archived files that are not yet in the log are ingested.
    """
    store = Store(spark, store_dir)
    store.create(INGEST_LOG, StructType.fromDDL(_INGEST_LOG_COLUMNS))
    if csv_dir is None:
        archive_df = read_table(spark, data_dir, "order_files")
        csv_dir = restore_files(
            archive_df.join(store.read(INGEST_LOG), "file_id", "left_anti"),
            f"{store.root}/_landing",
        )

    def process_batch(lines: DataFrame) -> None:
        records_df = stage(
            csv_files.order_records(lines).drop("file_no"), read_in=spark
        )
        typed_df = csv_files.filter_well_formed(records_df).withColumn(
            "order_date", parse_date("order_date")
        )
        # A zero-byte file triggers a micro-batch but produces no rows, so it must be detected separately.
        empty_files_df = csv_files.find_empty_files(spark, csv_dir).join(
            store.read(INGEST_LOG), "file_name", "left_anti"
        )
        files_df = stage(lines.select("file_name").distinct(), read_in=spark).union(
            empty_files_df
        )
        run_in_parallel(
            spark,
            lambda: store.append(ORDER_RECORDS, typed_df),
            lambda: store.append(MALFORMED_RECORDS, csv_files.malformed(records_df)),
            lambda: store.append(INGEST_LOG, _build_ingest_log(records_df, files_df)),
        )

    run_micro_batches(
        csv_files.read_text_lines(
            create_file_stream_reader(spark, files_per_increment), csv_dir, encoding
        ),
        store,
        "csv",
        process_batch,
        every,
    )
    return store.read(INGEST_LOG).drop("file_name")


def _build_ingest_log(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build one log row per file. `files_df` lists all files in the micro-batch, including those with no records."""
    is_well_formed = "record_no IS NOT NULL AND malformed IS NULL"
    return (
        records_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy(csv_files.file_id("file_name"), "file_name")
        .agg(
            F.expr(f"count_if({is_well_formed}) AS records"),
            F.expr(
                f"coalesce(max(record_no), 0) - count_if({is_well_formed}) AS malformed"
            ),
            F.expr(
                f"count_if({is_well_formed} AND {any_null(screening.ESSENTIAL_COLUMNS)}) AS incomplete"
            ),
            sum_money_or_zero(
                F.expr(f"IF({is_well_formed}, sales, NULL)"), RAW_TOTAL
            ).alias("sales_total"),
        )
    )


def _validate_and_track_duplicates(lines: DataFrame, calendar: DateRange) -> DataFrame:
    """Return the stream's validated lines, plus a row with the `first_line_no` of each duplicated digest.

    The state stores a digest rather than the full line and never expires, so arbitrarily late duplicates are detected.
    """
    validated_df = screening.validate_lines(lines, calendar)
    return validated_df.unionByName(
        screening.find_duplicate_digests(validated_df), allowMissingColumns=True
    )


def _classify_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Mark duplicate lines in a staged batch from `_validate_and_track_duplicates`. The result is cheap to re-read."""
    validated_columns = (*ORDER_LINES.names, "order_day", "reason", *screening.DIGEST)
    lines = batch_df.filter("line_no IS NOT NULL").selectExpr(*validated_columns)
    duplicates_df = stage(
        batch_df.filter("copies IS NOT NULL").select(
            *screening.DIGEST, "first_line_no", "copies"
        )
    )
    return screening.mark_duplicates(lines, duplicates_df)


def _quarantine_rejected_lines(store: Store, classified_df: DataFrame) -> None:
    store.append(REFUSED_LINES, screening.refused_lines(classified_df))


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
    files_per_increment: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming order lines, load them into a star schema and return the facts joined to their dimensions.

    New dimension rows come from the first valid line; a new customer is effective from the batch's latest `batch_date`.
    """
    store = Store(spark, store_dir)
    warehouse.create_tables(store)
    warehouse.fill_calendar(store, calendar)

    def process_batch(batch_df: DataFrame) -> None:
        classified_df = _classify_micro_batch(stage(batch_df, read_in=spark))
        if max_batch_date := classified_df.agg(F.max("batch_date")).first()[0]:
            run_in_parallel(
                spark,
                lambda: loading.load_lines(
                    store, screening.valid_lines(classified_df), max_batch_date
                ),
                lambda: _quarantine_rejected_lines(store, classified_df),
            )

    lines = stream_table(spark, data_dir, "order_lines", files_per_increment)
    run_micro_batches(
        _validate_and_track_duplicates(lines, calendar),
        store,
        "fact_load",
        process_batch,
        every,
    )
    attributes = ("customer_id", "city", "product_id", "product_name", "region_name")
    measures = ("quantity", "discount", "total_amount", "profit")
    sales_df = warehouse.read_star_with_lineage(store).sales(*attributes)
    return sales_df.select("line_no", "sale_id", "date_key", *attributes, *measures)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    open_days: int = 30,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
    files_per_increment: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate revenue by order date and region from the raw lines.

    Lines arriving more than `open_days` after their order date are totalled separately and written to `late_lines`.
    Lateness is based on `batch_date` because a watermark would drop late lines and depend on micro-batch boundaries.
    """
    store = Store(spark, store_dir)
    schema = StructType.fromDDL(_DAILY_REVENUE_COLUMNS)
    store.create(DAILY_REVENUE, schema, TableLayout("order_year", "year(order_date)"))
    is_late = f"datediff(batch_date, order_day) > {open_days:d}"

    def process_batch(batch_df: DataFrame) -> None:
        classified_df = _classify_micro_batch(stage(batch_df, read_in=spark))
        valid_df = screening.valid_lines(classified_df)
        amounts_df = screening.cast_to_warehouse_types(valid_df).selectExpr(
            "order_day AS order_date",
            "region",
            f"IF({is_late}, 0, 1) AS lines",
            f"IF({is_late}, 0, sales) AS revenue",
            f"IF({is_late}, 1, 0) AS late_lines",
            f"IF({is_late}, sales, 0) AS late_revenue",
        )
        run_in_parallel(
            spark,
            lambda: add_to_totals(
                store, DAILY_REVENUE, amounts_df.to(schema), ["order_date", "region"]
            ),
            lambda: store.append(
                LATE_LINES, valid_df.filter(is_late).selectExpr(*ORDER_LINES.names)
            ),
            lambda: _quarantine_rejected_lines(store, classified_df),
        )

    lines = stream_table(spark, data_dir, "order_lines", files_per_increment)
    run_micro_batches(
        _validate_and_track_duplicates(lines, calendar),
        store,
        DAILY_REVENUE,
        process_batch,
        every,
    )
    return store.read(DAILY_REVENUE)


def stream_scd2(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_increment: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply each incoming record exactly once to the SCD Type 2 customer dimension and return the full dimension."""
    store = warehouse.open_warehouse(spark, data_dir, store_dir, "dim_customer")

    def process_batch(batch_df: DataFrame) -> None:
        history.apply_records(store, stage(batch_df, read_in=spark), all_new=True)

    run_micro_batches(
        stream_table(spark, data_dir, "customer_updates", files_per_increment),
        store,
        "customers",
        process_batch,
        every,
    )
    return versions.with_version_numbers(store.read("dim_customer"))


def stream_load_with_live_history(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
    files_per_increment: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the order and customer streams together, linking each fact to the customer version current at load time.

    Both feeds share one query, so the dimension has a single writer and is committed with the facts. Within a
    micro-batch they are interleaved by `batch_date`, with each day's customer records first. Later updates never
    change a fact's customer key. Returns one row per fact with the key and attributes of its customer version.
    """
    store = warehouse.open_warehouse(spark, data_dir, store_dir, "dim_customer")
    warehouse.create_tables(store)
    warehouse.fill_calendar(store, calendar)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = stage(batch_df, read_in=spark)
        updates_df = batch_df.filter("update_no IS NOT NULL").select(
            *CUSTOMER_UPDATES.names
        )
        classified_df, pending_df = run_in_parallel(
            spark,
            lambda: _classify_micro_batch(batch_df),
            lambda: history.filter_pending_records(store, updates_df, all_new=True),
        )
        valid_df = screening.valid_lines(classified_df)
        customers_df = store.read("dim_customer")
        run_in_parallel(
            spark,
            lambda: loading.load_with_history(
                store, valid_df, pending_df, customers_df
            ),
            lambda: _quarantine_rejected_lines(store, classified_df),
        )

    lines = _validate_and_track_duplicates(
        stream_table(spark, data_dir, "order_lines", files_per_increment), calendar
    )
    update_stream = stream_table(
        spark, data_dir, "customer_updates", files_per_increment
    )
    run_micro_batches(
        lines.unionByName(update_stream, allowMissingColumns=True),
        store,
        "live_history",
        process_batch,
        every,
    )
    attributes = ("customer_id", *CUSTOMER_ATTRIBUTES)
    sales_df = (
        warehouse.read_star_with_lineage(store)
        .sales(*attributes)
        .filter("line_no IS NOT NULL")
    )
    return sales_df.select(
        "line_no",
        "batch_date",
        "sale_id",
        "date_key",
        "total_amount",
        "customer_key",
        *attributes,
    )
