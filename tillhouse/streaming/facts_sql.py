"""DuckDB SQL batch equivalents of the streaming jobs in `facts`, computed over the full dataset."""

from tillhouse.plans import baskets_sql, reports_sql, segments_sql, summary_sql

STREAM_MONTHLY_SUMMARY = f"""
SELECT year, month, region_name, category, {summary_sql.MEASURES} FROM {summary_sql.SALES} GROUP BY ALL
"""

STREAM_CUSTOMER_RFM = segments_sql.CUSTOMER_ACTIVITY

STREAM_TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, product_name, category NULLS LAST))::INT AS position, *
FROM ({reports_sql.TOP_PRODUCTS})
"""

STREAM_BASKET_PAIRS = f"""
SELECT item_a, item_b, freq, support, lift FROM {baskets_sql.pair_counts_sql("sub_category")} WHERE item_a < item_b
"""
