"""The monthly sales summary: revenue, profit and distinct orders by month, region and category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR, DateRange
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import first_per_key, last_per_key
from tillhouse.operators.screening import (
    deduplicate_valid_lines,
    cast_to_warehouse_types,
)
from tillhouse.operators.star import Star
from tillhouse.plans.extracts import (
    LOADED,
    read_validated_extract,
    compute_extract_fingerprint,
)
from tillhouse.runtime import run_in_parallel, stage_unless_small
from tillhouse.schemas import TableLayout
from tillhouse.sources.store import Store

SUMMARY = "monthly_sales_summary"
GRAIN = ("year", "month", "region_name", "category")
MONTH = ["year", "month"]
BY_MONTH = TableLayout("year_month", "year * 100 + month")

# Valid extract lines that were added to the summary before being loaded into the fact table.
SUMMARIZED_LINES = "summarized_lines"

_VIEW_GRAIN = ("year", "month", "month_name", "region_name", "category")
_EXTRACTS = f"{LOADED} into the summary"


def summarize(sales: DataFrame, grain: tuple[str, ...] = GRAIN) -> DataFrame:
    """Aggregate sales by the `grain` columns. An order is counted once in each group that contains any of its lines."""
    return sales.groupBy(*grain).agg(
        sum_money("total_amount").alias("total_revenue"),
        sum_money("profit").alias("total_profit"),
        F.count_distinct("sale_id").alias("num_orders"),
    )


def register_summary_view(star: Star) -> None:
    """Create or replace the view `monthly_sales_summary`."""
    summarize(star.sales(*_VIEW_GRAIN), _VIEW_GRAIN).createOrReplaceTempView(SUMMARY)


def save_summary(store: Store, star: Star) -> DataFrame:
    """Aggregate all facts in `star` and overwrite the stored summary."""
    totals = summarize(star.sales(*GRAIN))
    with store.transaction():
        store.create(SUMMARY, totals.schema, BY_MONTH)
        return store.overwrite(SUMMARY, totals)


def monthly_sales_summary(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Create or replace the view `monthly_sales_summary` and return its rows, optionally filtered by `year`."""
    star = Star.open(spark, data_dir)
    register_summary_view(star)
    return (
        spark.table(SUMMARY)
        if year is None
        else summarize(star.in_year(year).sales(*_VIEW_GRAIN), _VIEW_GRAIN)
    )


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh and return the stored summary, using an extract not yet loaded into the fact table.

    If no summary exists, it is first built from the warehouse. Distinct order counts are not additive, so every
    affected month, however old, is recomputed from its facts plus the lines of all extracts that the warehouse has
    not loaded yet. Other months are not rewritten. The refresh is idempotent: each extract is applied only once.
    """
    source = Store(spark, data_dir)
    store = Store(spark, store_dir)
    star = Star(source.read)
    fingerprint = compute_extract_fingerprint(source.read("order_lines"))
    with store.transaction():
        extracts = store.mark(_EXTRACTS) or []
        if fingerprint not in extracts:
            valid_lines = _read_summary_lines(spark, data_dir, calendar).withColumn(
                "extract_no", F.lit(len(extracts))
            )
            store.create(SUMMARIZED_LINES, valid_lines.schema, BY_MONTH)
            store.set_mark(_EXTRACTS, extracts := [*extracts, fingerprint])
            lines, _ = run_in_parallel(
                spark,
                lambda: store.append(SUMMARIZED_LINES, valid_lines),
                lambda: store.has(SUMMARY) or save_summary(store, star),
            )
            is_pending = F.col("extract_no").isin(
                [i for i, extract in enumerate(extracts) if not source.mark(extract)]
            )
            months = [
                month
                for (month,) in lines.selectExpr(BY_MONTH.value).distinct().collect()
            ]
            store.upsert(
                SUMMARY, _recompute_months(store, star, months, is_pending), MONTH
            )
    return store.read(SUMMARY)


def _read_summary_lines(
    spark: SparkSession, data_dir: str, calendar: DateRange
) -> DataFrame:
    columns = (
        "order_day",
        "region",
        "product_id",
        "category",
        "order_id",
        "sales",
        "profit",
    )
    return cast_to_warehouse_types(
        deduplicate_valid_lines(
            read_validated_extract(spark, data_dir, calendar), *columns
        )
    ).selectExpr(
        "line_no",
        "year(order_day) AS year",
        "month(order_day) AS month",
        "region AS region_name",
        "product_id",
        "category",
        "order_id AS sale_id",
        "sales AS total_amount",
        "profit",
    )


def _recompute_months(
    store: Store, star: Star, months: list[int], is_pending: Column
) -> DataFrame:
    categories = _resolve_product_categories(
        store.read(SUMMARIZED_LINES).filter(is_pending), star.table("dim_product")
    )
    lines = (
        store.read(SUMMARIZED_LINES, partitions=months)
        .filter(is_pending)
        .drop("category")
    )
    new_sales = lookup(
        lines, {"product_id": stage_unless_small(categories)}, spread_by="line_no"
    )
    dates = star.table("dim_date").filter(F.expr(BY_MONTH.value).isin(months))
    return summarize(
        star.during(dates)
        .sales(*GRAIN)
        .unionByName(new_sales, allowMissingColumns=True)
    )


def _resolve_product_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve each product's category as a load would: from its latest dimension row, or else its first order line."""
    existing = last_per_key(products, ["product_id"], ["product_key"]).select(
        "product_id", "category"
    )
    order_by = ["extract_no", "line_no"]
    first_lines = first_per_key(
        lines.select("product_id", "category", *order_by), ["product_id"], order_by
    )
    return existing.union(
        first_lines.join(existing, "product_id", "left_anti").drop(*order_by)
    )
