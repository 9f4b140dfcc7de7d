"""DuckDB SQL reference queries for `baskets`."""

_SALES = "fact_sales JOIN dim_product USING (product_key)"
_BASKET = "coalesce(list(DISTINCT sub_category ORDER BY sub_category) FILTER (sub_category IS NOT NULL), [])"


def mining_ctes(
    sales: str = _SALES, scope: str = "''", group_by: str = "sale_id"
) -> str:
    """Build CTEs that count every subset of every basket and derive the frequent `itemsets` and `rules`."""
    return f"""orders AS (
    SELECT {scope} AS scope, sale_id, {_BASKET} AS basket FROM {sales} GROUP BY {group_by}
), kinds AS (
    SELECT scope, basket, count(*) AS n, sum(count(*)) OVER (PARTITION BY scope) AS baskets
    FROM orders
    WHERE len(basket) > 1
    GROUP BY scope, basket
), subsets AS (
    SELECT scope, list_filter(basket, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS items, baskets,
           sum(n)::BIGINT AS freq
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM kinds)
    GROUP BY ALL
), itemsets AS (
    FROM subsets WHERE 200 * freq >= baskets
), rules AS (
    SELECT w.scope, w.items, a.items AS antecedents, c.items AS consequents, w.freq, w.freq / w.baskets AS support,
           w.freq / a.freq AS confidence, (w.freq * w.baskets) / (a.freq * c.freq) AS lift
    FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM itemsets) w
    JOIN itemsets a ON a.scope = w.scope AND a.items = list_filter(w.items, lambda item, i: (mask >> (i - 1)) & 1 = 1)
    JOIN itemsets c ON c.scope = w.scope AND c.items = list_filter(w.items, lambda item, i: (mask >> (i - 1)) & 1 = 0)
    WHERE 10 * w.freq >= a.freq
)"""


def _format_rule_sides(separator: str) -> str:
    sides = (
        f"array_to_string({side}, '{separator}') AS {side}"
        for side in ("antecedents", "consequents")
    )
    return ", ".join(sides)


ORDER_BASKETS = f"""
SELECT sale_id, {_BASKET} AS items, count(DISTINCT sub_category)::INT AS item_count
FROM {_SALES}
GROUP BY sale_id
HAVING item_count > 1
"""

BASKET_STATS = f"""
SELECT (SELECT count(*) FROM ({ORDER_BASKETS})) AS multi_item_orders, count(DISTINCT sale_id) AS total_orders
FROM {_SALES}
"""

BASKET_MATRIX = f"""
WITH baskets AS ({ORDER_BASKETS}), listed AS (
    SELECT *, (SELECT list_sort(list_distinct(flatten(list(items)))) FROM baskets) AS all_items FROM baskets
)
SELECT sale_id, list_transform(all_items, lambda item: list_contains(items, item)) AS flags FROM listed
"""

FREQUENT_ITEMSETS = f"""
WITH {mining_ctes()}
SELECT array_to_string(items, ' | ') AS items, len(items)::INT AS item_count, freq, freq / baskets AS support
FROM itemsets
"""

ASSOCIATION_RULES = f"WITH {mining_ctes()} SELECT {_format_rule_sides(' | ')}, freq, support, confidence, lift FROM rules"

MARKET_BASKET_TOP_RULES = f"""
WITH {mining_ctes()}
SELECT (row_number() OVER (ORDER BY lift DESC, antecedents, consequents))::INT AS position, *
FROM (SELECT {_format_rule_sides(", ")}, support, confidence, lift FROM rules)
QUALIFY position <= 15
"""

RULES_BY_REGION = f"""
WITH {mining_ctes(f"{_SALES} JOIN dim_region USING (region_key)", "region_name", "region_name, sale_id")}
SELECT scope AS region_name,
       (row_number() OVER (PARTITION BY scope ORDER BY lift DESC, antecedents, consequents))::INT AS position,
       antecedents, consequents, support, confidence, lift
FROM (SELECT scope, {_format_rule_sides(" | ")}, support, confidence, lift FROM rules WHERE len(items) <= 3)
QUALIFY position <= 15
"""

RULE_HOLDOUT_CHECK = f"""
WITH {mining_ctes(f"{_SALES} JOIN dim_date USING (date_key)", "if(min(full_date) < DATE '2024-01-01', 'train', 'test')")},
test AS (FROM subsets WHERE scope = 'test')
SELECT {_format_rule_sides(" | ")}, confidence AS train_confidence, lift AS train_lift, coalesce(w.freq, 0) AS test_freq,
       test_freq / a.freq AS test_confidence, test_confidence / (c.freq / c.baskets) AS test_lift
FROM rules r
LEFT JOIN test w ON w.items = r.items
LEFT JOIN test a ON a.items = r.antecedents
LEFT JOIN test c ON c.items = r.consequents
WHERE r.scope = 'train'
"""

CROSS_SELL_SUGGESTIONS = f"""
WITH {mining_ctes()}, options AS (
    SELECT basket, consequents[1] AS suggestion, max(confidence) AS confidence
    FROM (SELECT DISTINCT basket FROM orders)
    JOIN rules ON list_has_all(basket, antecedents) AND NOT list_contains(basket, consequents[1])
    WHERE len(consequents) = 1
    GROUP BY ALL
)
SELECT sale_id, (row_number() OVER (PARTITION BY sale_id ORDER BY confidence DESC, suggestion))::INT AS position,
       suggestion, confidence
FROM orders JOIN options USING (basket)
QUALIFY position <= 3
"""


def pair_counts_sql(item_col: str) -> str:
    """Build a subquery that counts every ordered pair of a product column's values in multi-item orders."""
    return f"""(
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY item) AS item_freq, count(DISTINCT sale_id) OVER () AS baskets
        FROM (
            FROM (SELECT DISTINCT sale_id, {item_col} AS item FROM {_SALES} WHERE {item_col} IS NOT NULL)
            QUALIFY count(*) OVER (PARTITION BY sale_id) > 1
        )
    )
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS freq, freq / a.baskets AS support,
           a.item_freq AS freq_a, freq * a.baskets / (a.item_freq * b.item_freq) AS lift
    FROM members a JOIN members b ON a.sale_id = b.sale_id AND a.item <> b.item
    GROUP BY a.item, b.item, a.item_freq, b.item_freq, a.baskets
)"""


PRODUCT_PAIR_RULES = f"""
SELECT item_a AS antecedent, item_b AS consequent, freq, support, freq / freq_a AS confidence, lift
FROM {pair_counts_sql("product_id")}
WHERE freq >= 5 AND 10 * freq >= freq_a
"""
