"""Streaming aggregates over facts from files or loads, which may arrive out of order and arbitrarily late.

Running totals and previously seen orders are kept in Spark's state store, so the cost of a micro-batch depends on its
size rather than on the history. No watermark is set: results are exact, and an order's state never expires.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.ordering import top_n
from tillhouse.operators.rfm import FEATURES, with_recency
from tillhouse.operators.star import Star, fact_aggregates
from tillhouse.plans import reports, summary
from tillhouse.plans.baskets import ITEM
from tillhouse.runtime import stage
from tillhouse.schemas import TableLayout
from tillhouse.sources.store import Store
from tillhouse.streaming.increments import (
    add_to_totals,
    deduplicate_stream,
    run_micro_batches,
)
from tillhouse.streaming.published import run_fact_stream

FILES_PER_INCREMENT = 1_000

_BY_CUSTOMER = TableLayout("bucket", "pmod(xxhash64(customer_id), 16)")
_BY_PRODUCT = TableLayout("key_range", "product_key div 1000000")


def _aggregate_with_order_count(
    sales: DataFrame, keys: Sequence[str], count_col: str, *aggs: Column
) -> DataFrame:
    """Compute running aggregates per key, with the distinct order count in `count_col`.

    Streaming does not support distinct aggregations, so orders are deduplicated before they are counted.
    """
    new_orders = deduplicate_stream(sales.select(*keys, "sale_id")).withColumn(
        "_new_order", F.lit(True)
    )
    events = sales.unionByName(new_orders, allowMissingColumns=True)
    return events.groupBy(*keys).agg(*aggs, F.count("_new_order").alias(count_col))


def _upsert_stream(
    totals: DataFrame,
    keys: Sequence[str],
    store: Store,
    table: str,
    layout: TableLayout,
    every: str | None,
) -> None:
    store.create(table, totals.schema, layout)
    run_micro_batches(
        totals,
        store,
        table,
        lambda batch_df: store.upsert(table, batch_df, keys),
        every,
    )


def stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_increment: int | None = FILES_PER_INCREMENT,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain revenue, profit and distinct order counts by month, region and category."""
    store = Store(spark, store_dir)

    def run_query(star: Star) -> None:
        aggs = sum_money("total_amount").alias("total_revenue"), sum_money(
            "profit"
        ).alias("total_profit")
        totals = _aggregate_with_order_count(
            star.sales(*summary.GRAIN), summary.GRAIN, "num_orders", *aggs
        )
        _upsert_stream(
            totals, summary.GRAIN, store, summary.SUMMARY, summary.BY_MONTH, every
        )

    run_fact_stream(data_dir, store, files_per_increment, run_query)
    return store.read(summary.SUMMARY)


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_increment: int | None = FILES_PER_INCREMENT,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain each customer's recency, frequency and monetary value (RFM).

    Recency changes daily for every customer, so it is derived at read time from the stored last purchase date.
    """
    store = Store(spark, store_dir)

    def run_query(star: Star) -> None:
        aggs = F.max("full_date").alias("last_purchase"), sum_money(
            "total_amount"
        ).alias("monetary")
        totals = _aggregate_with_order_count(
            star.sales("customer_id", "full_date"), ["customer_id"], "frequency", *aggs
        )
        _upsert_stream(
            totals, ["customer_id"], store, "customer_activity", _BY_CUSTOMER, every
        )

    run_fact_stream(data_dir, store, files_per_increment, run_query)
    return with_recency(store.read("customer_activity")).select(
        "customer_id", "last_purchase", *FEATURES
    )


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    store_dir: str | None = None,
    files_per_increment: int | None = FILES_PER_INCREMENT,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain the top `n` products by revenue. Returns can lower a rank, so all totals are stored."""
    store = Store(spark, store_dir)

    def run_query(star: Star) -> None:
        totals = star.facts.groupBy("product_key").agg(*fact_aggregates())
        store.create("product_totals", totals.schema, _BY_PRODUCT)

        def get_top_products() -> DataFrame:
            products = reports.aggregate_product_sales(
                star.with_facts(store.read("product_totals"))
            )
            return top_n(products, n, reports.revenue_sort_order(*reports.PRODUCT))

        def process_batch(batch_df: DataFrame) -> None:
            store.upsert("product_totals", batch_df, ["product_key"])
            store.overwrite("top_products", get_top_products())

        store.create("top_products", get_top_products().schema)
        run_micro_batches(totals, store, "top_products", process_batch, every)

    run_fact_stream(data_dir, store, files_per_increment, run_query)
    return store.read("top_products")


def stream_basket_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_increment: int | None = FILES_PER_INCREMENT,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain the count, support and lift of sub-category pairs. Orders may span micro-batches."""
    store = Store(spark, store_dir)

    def process_batch(batch_df: DataFrame) -> None:
        add_to_totals(
            store, "basket_counts", _compute_count_deltas(batch_df, spark), ["items"]
        )

    def run_query(star: Star) -> None:
        order_items = (
            star.sales(ITEM)
            .selectExpr("sale_id", f"{ITEM} AS item")
            .filter("item IS NOT NULL")
        )
        # For each affected order, a micro-batch emits the cumulative basket and its newly added items.
        baskets = order_items.groupBy("sale_id").agg(
            F.sort_array(F.collect_set("item")).alias("basket")
        )
        events = baskets.unionByName(
            deduplicate_stream(order_items), allowMissingColumns=True
        )
        run_micro_batches(events, store, "basket_counts", process_batch, every)

    store.create(
        "basket_counts", spark.sql("SELECT array('') AS items, 0L AS freq").schema
    )
    run_fact_stream(data_dir, store, files_per_increment, run_query)
    return _compute_pair_metrics(store.read("basket_counts"))


def _compute_count_deltas(events: DataFrame, spark: SparkSession) -> DataFrame:
    """Compute a micro-batch's count deltas for pairs, single items and the empty itemset (the total basket count).

    Orders with identical changes are pre-aggregated, and only pairs containing a new item are emitted.
    """
    changes = (
        events.groupBy("sale_id")
        .agg(
            F.flatten(F.collect_list("basket")).alias("basket"),
            F.sort_array(F.collect_list("item")).alias("added"),
        )
        .filter("size(added) > 0 AND size(basket) > 1")
        # A basket is not counted until it has two items, at which point all of its items are treated as new.
        .selectExpr(
            "basket", "IF(size(basket) - size(added) < 2, basket, added) AS added"
        )
        .groupBy("basket", "added")
        .agg(F.count("*").alias("freq"))
    )
    changes = stage(changes, read_in=spark)
    new_items = changes.selectExpr("*", "explode(added) AS item")
    new_pairs = new_items.selectExpr("*", "explode(basket) AS other").filter(
        "item < other OR NOT array_contains(added, other)"
    )
    return (
        new_pairs.selectExpr("sort_array(array(item, other)) AS items", "freq")
        .union(new_items.selectExpr("array(item)", "freq"))
        .union(
            changes.filter("added = basket").selectExpr("slice(basket, 1, 0)", "freq")
        )
    )


def _compute_pair_metrics(counts: DataFrame) -> DataFrame:
    pairs = counts.filter("size(items) = 2").selectExpr(
        "items[0] AS item_a", "items[1] AS item_b", "freq"
    )
    for side in ("a", "b"):
        item_counts = counts.filter("size(items) = 1").selectExpr(
            f"items[0] AS item_{side}", f"freq AS freq_{side}"
        )
        pairs = pairs.join(item_counts, f"item_{side}")
    return pairs.withColumn(
        "baskets", counts.filter("size(items) = 0").agg(F.sum("freq")).scalar()
    ).selectExpr(
        "item_a",
        "item_b",
        "freq",
        "freq / baskets AS support",
        "double(freq) * baskets / freq_a / freq_b AS lift",
    )
