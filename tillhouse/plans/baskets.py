"""Market basket analysis: frequent itemsets, association rules and cross-sell recommendations.

A basket is the distinct sub-categories of one order. Individual products are too sparse for most rules, so only
`product_pair_rules` uses them. Single-item orders cannot show a co-purchase, so support is computed over multi-item
orders. Thresholds and ties are evaluated using exact fractions.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import share_sort_key
from tillhouse.operators.itemsets import (
    Itemsets,
    count_baskets,
    derive_rules,
    format_rules,
    build_baskets,
    filter_multi_item_baskets,
    rule_metrics,
    strongest_rules,
    with_itemset_counts,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import top_n
from tillhouse.operators.pairs import pair_rules
from tillhouse.operators.star import Star
from tillhouse.plans.segments import fit_segments
from tillhouse.runtime import run_in_parallel, stage
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

TOP_RULES = "market_basket_rules"

ITEM = "sub_category"
SEPARATOR = " | "
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.1
RULE_COUNT = 15


def _build_baskets(star: Star) -> DataFrame:
    return build_baskets(star.sales(ITEM), ITEM)


def _mine_itemsets(
    baskets: DataFrame, min_support: float, max_size: int | None = None
) -> Itemsets:
    return Itemsets.mine(count_baskets(baskets), min_support, max_size)


def save_top_rules(
    store: Store,
    star: Star,
    n: int = RULE_COUNT,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Export the top `n` rules by lift as CSV, log the order and itemset counts, and return the rules."""
    basket_counts = count_baskets(_build_baskets(star))
    itemsets = Itemsets.mine(basket_counts, min_support).table
    top_rules = strongest_rules(derive_rules(itemsets, min_confidence), n, ", ").drop(
        "scope"
    )
    orders = basket_counts.selectExpr(
        "sum(IF(size(basket) > 1, orders, 0))", "sum(orders)"
    ).fillna(0)
    rules, totals, num_itemsets = run_in_parallel(
        store.spark, lambda: stage(top_rules), orders.first, itemsets.count
    )
    log.info(
        "%d of %d orders have several items; %d itemsets are frequent",
        *totals,
        num_itemsets,
    )
    store.export(TOP_RULES, rules)
    return rules


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted basket of every multi-item order."""
    baskets = filter_multi_item_baskets(_build_baskets(Star.open(spark, data_dir)))
    return baskets.selectExpr(
        "sale_id", "basket AS items", "size(basket) AS item_count"
    )


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-item orders and total orders."""
    baskets = _build_baskets(Star.open(spark, data_dir))
    return baskets.selectExpr(
        "count_if(size(basket) > 1) AS multi_item_orders", "count(*) AS total_orders"
    )


def basket_matrix(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """One-hot encode the multi-item orders. `flags` follows the sorted item list, stored as `basket_items`."""
    baskets = stage(
        filter_multi_item_baskets(_build_baskets(Star.open(spark, data_dir)))
    )
    store = Store(spark, store_dir)
    items = baskets.select(F.explode("basket").alias("item")).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    with store.transaction():
        with_items = baskets.withColumn(
            "items", store.overwrite("basket_items", items).scalar()
        )
        matrix = with_items.selectExpr(
            "sale_id", "transform(items, item -> array_contains(basket, item)) AS flags"
        )
        return store.overwrite("basket_matrix", matrix)


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    max_size: int | None = None,
) -> DataFrame:
    """Return all itemsets with a support of at least `min_support` among multi-item orders."""
    return _mine_itemsets(
        _build_baskets(Star.open(spark, data_dir)), min_support, max_size
    ).table.selectExpr(
        f"array_join(items, '{SEPARATOR}') AS items",
        "size(items) AS item_count",
        "freq",
        "freq / baskets AS support",
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    store_dir: str | None = None,
) -> DataFrame:
    """Store and return all association rules, including those with multi-item antecedents or consequents."""
    itemsets = _mine_itemsets(
        _build_baskets(Star.open(spark, data_dir)), min_support
    ).table
    rules = format_rules(derive_rules(itemsets, min_confidence), SEPARATOR)
    rules = rules.select(
        "antecedents", "consequents", "freq", "support", "confidence", "lift"
    )
    return Store(spark, store_dir).overwrite("association_rules", rules)


def market_basket_top_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = RULE_COUNT,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    store_dir: str | None = None,
) -> DataFrame:
    """Export the top `n` association rules by lift as CSV and return them."""
    return save_top_rules(
        Store(spark, store_dir),
        Star.open(spark, data_dir),
        n,
        min_support,
        min_confidence,
    )


def rules_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = RULE_COUNT,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_size: int | None = 3,
) -> DataFrame:
    """Return the top `n` rules by lift per region. Regions are mined independently in the same passes over the data."""
    baskets = build_baskets(
        Star.open(spark, data_dir).sales("region_name", ITEM), ITEM, scope="region_name"
    )
    rules = derive_rules(
        _mine_itemsets(baskets, min_support, max_size).table, min_confidence
    )
    return strongest_rules(rules, n, SEPARATOR).withColumnRenamed(
        "scope", "region_name"
    )


def rules_by_learned_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = RULE_COUNT,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_orders: int = 2,
    max_size: int | None = None,
) -> DataFrame:
    """Cluster the customers as in `segment_customers` and return the top `n` rules by lift per segment.

    Rules may have any number of items. In a small segment a single order can satisfy `min_support`, which would
    make every subset of every basket frequent, so a rule must also occur in at least `min_orders` orders.
    """
    star = Star.open(spark, data_dir)
    segments = fit_segments(star).select("customer_id", "segment_label")
    versions = lookup(
        star.table("dim_customer"), {"customer_id": segments}, spread_by="customer_key"
    )
    labels = stage(versions.select("customer_key", "segment_label"))
    sales = lookup(
        star.sales(ITEM),
        {"customer_key": labels},
        spread_by="sale_key",
        typical_rows=star.facts,
    )
    basket_counts = count_baskets(build_baskets(sales, ITEM, scope="segment_label"))
    rules = derive_rules(
        Itemsets.mine(basket_counts, min_support, max_size, min_orders).table,
        min_confidence,
    )
    return strongest_rules(rules, n, SEPARATOR).withColumnRenamed(
        "scope", "segment_label"
    )


def product_pair_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return rules for product pairs that co-occur in at least `min_baskets` orders, regardless of order size."""
    rules = pair_rules(
        Star.open(spark, data_dir).sales("product_id"),
        "product_id",
        min_baskets,
        min_confidence,
    )
    metrics = rule_metrics()
    return rules.withColumns(metrics).select(
        "antecedent", "consequent", "freq", *metrics
    )


def rule_holdout_check(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = date(2024, 1, 1),
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules on orders that start before `test_from` and evaluate confidence and lift on the remaining orders."""
    is_test = (F.min("full_date") >= test_from).alias("is_later")
    baskets = filter_multi_item_baskets(
        build_baskets(
            Star.open(spark, data_dir).sales("full_date", ITEM), ITEM, is_test
        )
    )
    basket_counts = count_baskets(baskets, "is_later")
    itemsets = Itemsets.mine(basket_counts.filter("NOT is_later"), min_support)
    holdout = basket_counts.filter("is_later")
    test_counts = stage(
        itemsets.found_in(holdout)
        .groupBy("scope", "items")
        .agg(F.sum("orders").alias("freq"))
    )
    rules = with_itemset_counts(
        derive_rules(itemsets.table, min_confidence),
        test_counts,
        items="test_freq",
        antecedents="test_antecedents_freq",
        consequents="test_consequents_freq",
    )
    return (
        format_rules(rules, SEPARATOR)
        .withColumn("test_baskets", holdout.agg(F.sum("orders")).scalar())
        .withColumns(rule_metrics("test_"))
        .selectExpr(
            "antecedents",
            "consequents",
            "confidence AS train_confidence",
            "lift AS train_lift",
            "test_freq",
            "test_confidence",
            "test_lift",
        )
    )


def cross_sell_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 3,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend up to `n` items not already in each order, ranked by each item's highest rule confidence.

    Rules are matched once per distinct basket, not per order, and only on the itemsets that the basket contains.
    """
    orders = stage(_build_baskets(Star.open(spark, data_dir)))
    basket_counts = count_baskets(orders)
    itemsets = Itemsets.mine(basket_counts, min_support)
    rules = derive_rules(itemsets.table, min_confidence).filter("size(consequents) = 1")
    rules = stage(
        rules.selectExpr(
            "antecedents AS items",
            "consequents[0] AS suggestion",
            "freq",
            "antecedents_freq",
        )
    )
    rules = rules.select(
        "items",
        "suggestion",
        share_sort_key("freq", "antecedents_freq").alias("strength"),
    )
    candidates = (
        lookup(itemsets.found_in(basket_counts), {"items": rules}, spread_by="basket")
        .filter("NOT array_contains(basket, suggestion)")
        .groupBy("basket", "suggestion")
        .agg(F.max("strength").alias("strength"))
    )
    suggestions = top_n(candidates, n, [F.desc("strength"), "suggestion"], ["basket"])
    suggestions = stage(
        suggestions.selectExpr(
            "basket", "position", "suggestion", "double(strength) AS confidence"
        )
    )
    return lookup(
        orders.drop("scope"), {"basket": suggestions}, spread_by="sale_id"
    ).drop("basket")
