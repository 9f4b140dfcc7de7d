import random
from collections import Counter
from itertools import permutations

import pytest

from tests.compare import assert_same_rows, query, collect_rows
from tests.tables import calendar, write_tables
from tillhouse.operators import pairs
from tillhouse.plans import baskets, segments
from tillhouse.plans.baskets_sql import mining_ctes


def write_basket_tables(data_dir, orders: list) -> str:
    """Write product and sales tables for the orders, using each item as both product ID and sub-category."""
    product_keys = {
        item: key
        for key, item in enumerate({item for order in orders for item in order})
    }
    lines = [
        (f"O{order_no}", product_keys[item])
        for order_no, order in enumerate(orders)
        for item in order
    ]
    return write_tables(
        data_dir,
        dim_product=[
            {"product_key": key, "product_id": item, "sub_category": item}
            for item, key in product_keys.items()
        ],
        fact_sales=[
            {"sale_key": n, "sale_id": sale_id, "product_key": key}
            for n, (sale_id, key) in enumerate(lines)
        ],
    )


def test_rules_allow_multiple_consequents_and_ignore_single_item_orders(
    spark, tmp_path, store_dir
):
    data_dir = write_basket_tables(tmp_path, ["abc", "abcc", "ad", "bd", "a"])
    rules = {
        row[:2]: row[2:] for row in baskets.association_rules(spark, data_dir).collect()
    }
    assert rules["a", "b | c"] == pytest.approx((2, 1 / 2, 2 / 3, 4 / 3))
    assert rules["b | c", "a"][-1] == rules["a", "b | c"][-1]
    assert baskets.market_basket_top_rules(
        spark, data_dir, min_support=0.9, store_dir=store_dir
    ).isEmpty()


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    itemsets_df = baskets.frequent_itemsets(
        spark,
        write_basket_tables(tmp_path, ["ab"] * 87 + ["cd"] * 7 + ["ef"] * 6),
        min_support=0.07,
    )
    assert {row["items"] for row in itemsets_df.collect()} == {
        "a",
        "b",
        "a | b",
        "c",
        "d",
        "c | d",
    }


def test_prunes_infrequent_items_from_large_baskets(spark, tmp_path):
    data_dir = write_basket_tables(
        tmp_path, ["ab"] * 400 + [["a", "b", *(f"rare {n}" for n in range(5_000))]]
    )
    itemsets_df = baskets.frequent_itemsets(spark, data_dir)
    assert dict(collect_rows(itemsets_df.select("items", "freq"))) == {
        "a": 401,
        "b": 401,
        "a | b": 401,
    }


def test_pair_rules_are_exact_across_baskets_of_all_sizes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pairs, "_BLOCK", 4)
    rng = random.Random(5)
    items = [f"P{n}" for n in range(70)]
    sizes = [1, 2, 3] * 60 + [6, 9] * 8 + [20, 20, 35, 35, 70, 70]
    orders = [
        {*rng.sample(items, size), *rng.sample(items[:3], rng.randrange(2))}
        for size in sizes
    ]
    multi_item_orders = [order for order in orders if len(order) > 1]
    counts = Counter(item for order in multi_item_orders for item in order)
    expected = [
        (
            a,
            b,
            freq,
            freq / len(multi_item_orders),
            freq / counts[a],
            freq * len(multi_item_orders) / counts[a] / counts[b],
        )
        for (a, b), freq in Counter(
            pair for order in multi_item_orders for pair in permutations(order, 2)
        ).items()
        if freq >= 5 and 10 * freq >= counts[a]
    ]
    assert_same_rows(
        collect_rows(
            baskets.product_pair_rules(spark, write_basket_tables(tmp_path, orders))
        ),
        expected,
    )


def test_counts_full_catalogue_baskets_without_enumerating_all_pairs(spark, tmp_path):
    # Enumerating all pairs would produce 3.6 billion rows. Every product is frequent and in exactly one frequent pair.
    catalogue = [f"P{n}" for n in range(30_000)]
    pair_orders = list(zip(catalogue[::2], catalogue[1::2], strict=True))
    rules = baskets.product_pair_rules(
        spark, write_basket_tables(tmp_path, [catalogue] * 4 + pair_orders)
    )
    assert {row[:3] for row in rules.collect()} == {
        (*pair, 5) for order in pair_orders for pair in permutations(order)
    }


def test_top_rules_per_learned_segment_match_sql(spark, sample_dir, tmp_path):
    labels = segments.segment_customers(spark, sample_dir).select(
        "customer_id", "segment_label"
    )
    labels.write.parquet(f"{tmp_path}/labels")
    sales = f"fact_sales NATURAL JOIN dim_product NATURAL JOIN dim_customer NATURAL JOIN '{tmp_path}/labels/*.parquet'"
    expected_sql = f"""
        WITH {mining_ctes(sales, "segment_label", "segment_label, sale_id")}, described AS (
            SELECT scope, array_to_string(antecedents, ' | ') AS a, array_to_string(consequents, ' | ') AS c,
                   support, confidence, lift
            FROM rules
            WHERE freq > 1
        )
        SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY lift DESC, a, c) AS position, * EXCLUDE (scope)
        FROM described
        QUALIFY position <= 15
    """
    assert_same_rows(
        collect_rows(baskets.rules_by_learned_segment(spark, sample_dir)),
        query(sample_dir, expected_sql),
    )


def test_four_item_rule_can_rank_first_in_segment(spark, tmp_path):
    # Each item is common, and so is each pair except ab and cd, which only occur together.
    data_dir = write_basket_tables(
        tmp_path, ["abcd"] * 2 + ["ac", "ad", "bc", "bd"] * 5
    )
    write_tables(tmp_path, dim_customer=[{}], dim_date=calendar())
    top_rule = (
        baskets.rules_by_learned_segment(spark, data_dir).filter("position = 1").first()
    )
    assert (top_rule.antecedents, top_rule.consequents, top_rule.lift) == (
        "a | b",
        "c | d",
        11,
    )
