"""Exact pairwise association rules for catalogues and baskets too large to enumerate every item pair.

A rule requires the consequent to appear in a minimum number of the antecedent's baskets. If fewer baskets than that
are deferred, every qualifying consequent still appears in the rest. This is the prefix filter of set-similarity joins
(Chaudhuri, Ganti and Kaushik, 2006). For each item, the largest baskets are deferred, candidates are generated from
the others, and only those candidates are looked up in the deferred baskets. The cost of a basket containing the whole
catalogue is therefore roughly linear rather than quadratic in its size, and no basket, item or pair is dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import min_count_for_share
from tillhouse.operators.joins import lookup
from tillhouse.runtime import stage

# Smaller baskets are not worth deferring. For candidate generation, larger ones are split into blocks about this size.
_BLOCK = 64


def pair_rules(
    sales: DataFrame, item: str, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Mine `antecedent` -> `consequent` rules from multi-item baskets, with the counts required by `rule_metrics`."""
    basket_items = stage(sales.selectExpr("sale_id", f"{item} AS item").distinct())
    basket_sizes = stage(
        basket_items.groupBy("sale_id")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    basket_items = lookup(
        basket_items,
        {"sale_id": basket_sizes},
        spread_by="item",
        typical_rows=basket_sizes,
        counted_in="size",
    ).selectExpr(
        "sale_id",
        "item",
        f"int(ceil(size / {_BLOCK})) AS blocks",
        f"int(ceil(log2(size / {_BLOCK}))) AS size_class",
    )
    item_stats = stage(_plan_prefix_filter(basket_items, min_baskets, min_confidence))
    basket_items = lookup(
        basket_items,
        {"item": item_stats},
        spread_by="sale_id",
        typical_rows=item_stats,
        counted_in="item_freq",
    )
    is_deferred = "(size_class >= first_class_aside) IS TRUE AS is_aside"
    basket_items = stage(
        basket_items.selectExpr(
            "sale_id", "item", "blocks", "item_freq", "needed", is_deferred
        )
    )
    candidates = stage(
        lookup(
            _count_candidate_pairs(basket_items),
            {"item": item_stats},
            spread_by="partner",
            typical_rows=basket_items,
        )
        .filter("shared + baskets_aside >= needed")
        .select("item", "partner", "item_freq", "partner_freq", "needed", "shared")
    )
    return (
        candidates.join(
            _count_deferred_pairs(candidates, basket_items), ["item", "partner"], "left"
        )
        .selectExpr("*", "shared + coalesce(shared_aside, 0) AS freq")
        .filter("freq >= needed")
        .selectExpr(
            "item AS antecedent",
            "partner AS consequent",
            "freq",
            "item_freq AS antecedents_freq",
            "partner_freq AS consequents_freq",
        )
        .withColumn("baskets", basket_sizes.agg(F.count("*")).scalar())
    )


def _plan_prefix_filter(
    basket_items: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Compute each eligible item's minimum co-occurrence count (`needed`) and which of its baskets to defer.

    Size classes are powers of two, so each item has at most a few dozen rows here. Deferring more than half of
    `needed` prunes almost no candidates, so it is only worthwhile for baskets larger than all the rest combined.
    """
    item_window = Window.partitionBy("item")
    size_window = item_window.orderBy("size_class")
    preceding_size = F.expr("sum(pow(2, size_class) * count)").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    window_cols = {
        "item_freq": F.sum("count").over(item_window),
        "this_large": F.sum("count").over(
            size_window.rowsBetween(0, Window.unboundedFollowing)
        ),
        "outweighs_rest": F.expr("pow(2, size_class)") >= preceding_size,
    }
    can_defer = "size_class > 0 AND this_large < needed AND (2 * this_large <= needed OR outweighs_rest)"
    return (
        basket_items.groupBy("item", "size_class")
        .count()
        .withColumns(window_cols)
        .withColumn(
            "needed",
            F.greatest(
                min_count_for_share("item_freq", min_confidence),
                F.lit(max(min_baskets, 1)),
            ),
        )
        .filter("item_freq >= needed")
        .groupBy("item", "item_freq", "needed")
        .agg(
            F.expr(f"min(IF({can_defer}, size_class, NULL)) AS first_class_aside"),
            F.expr(f"max(IF({can_defer}, this_large, 0)) AS baskets_aside"),
        )
    )


def _count_candidate_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences with sufficiently frequent consequents in each antecedent's non-deferred baskets."""
    antecedents = basket_items.filter("NOT is_aside").selectExpr(
        "sale_id", "item", "needed", "explode(sequence(0, blocks - 1)) AS block"
    )
    consequents = basket_items.selectExpr(
        "sale_id",
        "item AS partner",
        "item_freq AS partner_freq",
        "pmod(hash(item), blocks) AS block",
    )
    return (
        antecedents.join(consequents, ["sale_id", "block"])
        .filter("item <> partner AND partner_freq >= needed")
        .groupBy("item", "partner", "partner_freq")
        .agg(F.count("*").alias("shared"))
    )


def _count_deferred_pairs(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count each candidate pair's co-occurrences in its antecedent's deferred baskets."""
    deferred = basket_items.filter("is_aside").select("item", "sale_id")
    deferred_candidates = lookup(
        deferred, {"item": candidates.select("item", "partner")}, spread_by="sale_id"
    )
    large_basket_items = basket_items.filter("blocks > 1").selectExpr(
        "sale_id", "item AS partner"
    )
    matched_pairs = deferred_candidates.join(
        large_basket_items, ["sale_id", "partner"], "left_semi"
    )
    return matched_pairs.groupBy("item", "partner").agg(
        F.count("*").alias("shared_aside")
    )
