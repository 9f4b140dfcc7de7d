"""Frequent itemset and association rule mining for low-cardinality items, such as sub-categories.

Orders are first aggregated to distinct baskets with counts, which greatly reduces the row count. Mining is then
level-wise, as in Apriori (Agrawal and Srikant, 1994): within a basket, only frequent itemsets are extended, and only
with frequent items. MLlib's FP-growth does not support weighted baskets, mining several scopes at once, a maximum
itemset size or multi-item consequents.

A `scope` is a group of orders that is mined independently, such as a region. Itemsets are sorted arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import fraction_sort_key, min_count_for_share
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import top_n
from tillhouse.runtime import stage

_ITEMSET_KEY = ("scope", "items")


def build_baskets(
    sales: DataFrame, item_col: str, *extra_aggs: Column, scope: str | None = None
) -> DataFrame:
    """Return one row per `scope` and `sale_id`, with a sorted `basket` of distinct non-null items and `extra_aggs`."""
    basket = F.sort_array(F.collect_set(item_col)).alias("basket")
    if scope:
        return sales.groupBy(F.col(scope).alias("scope"), "sale_id").agg(
            basket, *extra_aggs
        )
    return (
        sales.groupBy("sale_id").agg(basket, *extra_aggs).withColumn("scope", F.lit(""))
    )


def filter_multi_item_baskets(baskets: DataFrame) -> DataFrame:
    """Keep baskets with at least two items. Only these can show a co-purchase, so support is relative to them."""
    return baskets.filter("size(basket) > 1")


def count_baskets(baskets: DataFrame, *group_cols: str) -> DataFrame:
    """Count `orders` per scope, distinct basket and any `group_cols`, and stage the result."""
    return stage(
        baskets.groupBy("scope", "basket", *group_cols).agg(
            F.count("*").alias("orders")
        )
    )


@dataclass(frozen=True)
class Itemsets:
    """Mined frequent itemsets. `levels` has one DataFrame per itemset size, with `scope`, `items`, `freq` and `baskets`.

    `scopes` has each scope's number of `baskets` and its `frequent_items`. The support threshold limits the number
    of frequent items to (mean basket size / minimum support).
    """

    scopes: DataFrame
    levels: Sequence[DataFrame]

    @classmethod
    def mine(
        cls,
        basket_counts: DataFrame,
        min_support: float,
        max_size: int | None = None,
        min_orders: int = 1,
    ) -> "Itemsets":
        """Mine the output of `count_baskets` for itemsets in at least `min_support` of a scope's multi-item baskets.

        An itemset must also appear in at least `min_orders` orders, regardless of the scope's size.
        """
        if not 0 < min_support <= 1:
            raise ValueError("min_support must be above 0 and at most 1")
        basket_counts = filter_multi_item_baskets(basket_counts)
        is_frequent = F.col("freq") >= F.greatest(
            min_count_for_share("baskets", min_support), F.lit(min_orders)
        )
        scopes = stage(_frequent_items_by_scope(basket_counts, is_frequent))
        frequent_items = scopes.select("scope", "baskets", F.inline("frequent_items"))
        levels = [
            frequent_items.selectExpr(
                "scope", "array(item) AS items", "baskets", "freq"
            )
        ]

        occurrences = _extend_itemsets(_seed_itemsets(basket_counts, scopes))
        while len(levels) != max_size:
            candidates = _extend_itemsets(occurrences)
            level = candidates.groupBy(*_ITEMSET_KEY, "baskets").agg(
                F.sum("orders").alias("freq")
            )
            levels.append(stage(level.filter(is_frequent)))
            # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n, so stop if there are fewer.
            if len(levels[-1].head(len(levels) + 1)) <= len(levels):
                break
            occurrences = stage(
                _filter_frequent(candidates.filter("size(rest) > 0"), levels[-1])
            )
        return cls(scopes, levels)

    @property
    def table(self) -> DataFrame:
        """The union of the frequent itemsets of all sizes."""
        return reduce(DataFrame.union, self.levels)

    def found_in(self, baskets: DataFrame) -> DataFrame:
        """Explode each row of `baskets` into one row per mined itemset (`items`) contained in its `basket`."""
        occurrences = [_extend_itemsets(_seed_itemsets(baskets, self.scopes))]
        for level in self.levels[1:]:
            occurrences.append(
                _filter_frequent(_extend_itemsets(occurrences[-1]), level)
            )
        return reduce(
            DataFrame.union,
            (df.select(*baskets.columns, "items") for df in occurrences),
        )


def _frequent_items_by_scope(
    basket_counts: DataFrame, is_frequent: Column
) -> DataFrame:
    scope_totals = basket_counts.groupBy("scope").agg(F.sum("orders").alias("baskets"))
    basket_items = basket_counts.selectExpr(
        "scope", "orders", "explode(basket) AS item"
    )
    item_counts = basket_items.groupBy("scope", "item").agg(
        F.sum("orders").alias("freq")
    )
    return (
        lookup(
            item_counts,
            {"scope": scope_totals},
            spread_by="item",
            typical_rows=basket_counts,
        )
        .filter(is_frequent)
        .groupBy("scope", "baskets")
        .agg(F.collect_list(F.struct("item", "freq")).alias("frequent_items"))
    )


def _seed_itemsets(baskets: DataFrame, scopes: DataFrame) -> DataFrame:
    """Initialise each basket with an empty itemset. `rest` holds the basket's frequent items that can extend it."""
    return lookup(baskets, {"scope": scopes}, spread_by="basket").selectExpr(
        *baskets.columns,
        "baskets",
        "slice(basket, 1, 0) AS items",
        "array_intersect(basket, frequent_items.item) AS rest",
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset with each item in `rest`. Only later items stay in `rest`, to avoid duplicate itemsets."""
    passthrough_cols = [
        name for name in occurrences.columns if name not in ("items", "rest")
    ]
    return occurrences.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        *passthrough_cols,
        "array_append(items, item) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
    )


def _filter_frequent(candidates: DataFrame, level: DataFrame) -> DataFrame:
    return lookup(
        candidates,
        {_ITEMSET_KEY: level.select(*_ITEMSET_KEY)},
        "left_semi",
        spread_by="basket",
    )


def derive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate a rule for every split of an itemset into `antecedents` and `consequents` that meets `min_confidence`.

    Both sides may contain several items. The output includes the counts `freq`, `antecedents_freq`, `consequents_freq`
    and `baskets`. Every subset of a frequent itemset is frequent, so each side's count can be looked up in `itemsets`.
    """
    candidate_rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(items)) - 2)) AS mask"
        )
        .selectExpr(
            *itemsets.columns,
            "filter(items, (item, place) -> bit_get(mask, place) = 1) AS antecedents",
            "filter(items, (item, place) -> bit_get(mask, place) = 0) AS consequents",
        )
    )
    rules_with_counts = with_itemset_counts(
        candidate_rules,
        itemsets,
        antecedents="antecedents_freq",
        consequents="consequents_freq",
    )
    return rules_with_counts.filter(
        F.col("freq") >= min_count_for_share("antecedents_freq", min_confidence)
    )


def with_itemset_counts(
    rules: DataFrame, itemsets: DataFrame, **output_cols: str
) -> DataFrame:
    """Look up the `freq` of each given itemset column in `itemsets` and add it under the given name, defaulting to 0."""
    lookup_tables = {
        ("scope", itemset_col): itemsets.selectExpr(
            "scope", f"items AS {itemset_col}", f"freq AS {output_col}"
        )
        for itemset_col, output_col in output_cols.items()
    }
    return lookup(rules, lookup_tables, "left", spread_by="items").fillna(
        0, list(output_cols.values())
    )


def rule_metrics(prefix: str = "") -> dict[str, Column]:
    """Build `support`, `confidence` and `lift`, null on division by zero. `prefix` applies to inputs and outputs."""
    freq = f"double({prefix}freq)"
    baskets = f"{prefix}baskets"
    antecedents = f"double({prefix}antecedents_freq)"
    consequents = f"{prefix}consequents_freq"
    return {
        f"{prefix}support": F.expr(f"try_divide({freq}, {baskets})"),
        f"{prefix}confidence": F.expr(f"try_divide({freq}, {antecedents})"),
        f"{prefix}lift": F.expr(
            f"try_divide({freq} * {baskets}, {antecedents} * {consequents})"
        ),
    }


def format_rules(rules: DataFrame, separator: str) -> DataFrame:
    """Format antecedents and consequents as delimited strings and add the rule metrics."""
    formatted_cols = {
        side: F.array_join(side, separator) for side in ("antecedents", "consequents")
    }
    return rules.withColumns(formatted_cols | rule_metrics())


def strongest_rules(rules: DataFrame, n: int, separator: str) -> DataFrame:
    """Return the top `n` formatted rules by lift per scope, with their `position`. Break exact ties by rule text."""
    order_by = [
        fraction_sort_key("freq", "antecedents_freq", "consequents_freq").desc(),
        "antecedents",
        "consequents",
    ]
    return top_n(format_rules(rules, separator), n, order_by, ["scope"]).select(
        "scope",
        "position",
        "antecedents",
        "consequents",
        "support",
        "confidence",
        "lift",
    )
