"""Approximate queries with documented error bounds, using bounded-size sketches and uniform sampling."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.itemsets import build_baskets, filter_multi_item_baskets
from tillhouse.operators.star import Star
from tillhouse.plans.baskets import ITEM, MIN_SUPPORT, SEPARATOR
from tillhouse.runtime import stage
from tillhouse.sources.store import Store

# 2^15 registers give a 32 KB sketch with a standard error of 0.6%.
_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return exact revenue and approximate distinct order and customer counts per month, per year and overall.

    One HyperLogLog sketch per month and measure is stored in `monthly_sketches`; higher levels merge those sketches.
    """
    monthly_sketches = (
        Star.open(spark, data_dir)
        .sales("year", "month", "customer_id")
        .groupBy("year", "month")
        .agg(
            sum_money("total_amount").alias("revenue"),
            # Hash the ids first, because HLL sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("sale_id"), _SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias(
                "customers"
            ),
        )
    )
    return roll_up_sketches(
        Store(spark, store_dir).overwrite("monthly_sketches", monthly_sketches)
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up stored monthly sketches into rows with `level` 'month', 'year' and 'all'."""
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            F.expr(
                "elt(grouping(year) + grouping(month) + 1, 'month', 'year', 'all') AS level"
            ),
            sum_money("revenue").alias("revenue"),
            _estimate_distinct_count("orders").alias("approx_orders"),
            _estimate_distinct_count("customers").alias("approx_customers"),
        )
        .select(
            "level", "year", "month", "revenue", "approx_orders", "approx_customers"
        )
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate the distinct count. The self-union removes an unmerged sketch's dependence on input order."""
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and approximate median, 90th and 99th percentile order value per region and year."""
    group_cols = ("region_name", "year")
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        Star.open(spark, data_dir)
        .sales(*group_cols)
        .groupBy(*group_cols, "sale_id")
        .agg(sum_money("total_amount").alias("value"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("orders"), quantiles.alias("quantiles"))
        .selectExpr(
            *group_cols,
            "orders",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    sample_size: int = 400_000,
) -> DataFrame:
    """Estimate the frequent itemsets from a uniform sample of whole orders, for tuning support thresholds.

    Orders are sampled by id hash at scan time, so only the sample is joined and shuffled, and runs are deterministic.
    The sample has at least `sample_size` multi-item orders, or all of them if there are fewer. At the default size,
    a support error tolerance of 0.002 absolute or 5% relative covers more than six standard errors.
    """
    star = Star.open(spark, data_dir)
    # Start by assuming eight facts per multi-item order; increase the fraction if the sample is too small.
    fraction = 8 * sample_size / max(star.facts.count(), 1)
    while True:
        sample = (
            star.facts
            if fraction >= 1
            else star.facts.filter(
                F.xxhash64("sale_id") < int((2 * fraction - 1) * 2**63)
            )
        )
        baskets = stage(
            filter_multi_item_baskets(
                build_baskets(star.with_facts(sample).sales(ITEM), ITEM)
            ).select("basket")
        )
        num_baskets = baskets.count()
        if num_baskets >= sample_size or fraction >= 1:
            break
        fraction *= 2 * sample_size / max(num_baskets, 1)
    itemsets = (
        FPGrowth(itemsCol="basket", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.selectExpr(
        f"array_join(sort_array(items), '{SEPARATOR}') AS items",
        "size(items) AS item_count",
        f"freq / {max(num_baskets, 1)} AS approx_support",
    )
