"""DuckDB SQL equivalents of the `summary` jobs."""

from tillhouse.plans.extracts_sql import VALIDATION_CTES, first_lines_sql
from tillhouse.plans.reports_sql import PROFIT, REVENUE

MEASURES = f"{REVENUE} AS total_revenue, {PROFIT} AS total_profit, count(DISTINCT sale_id) AS num_orders"

SALES = """fact_sales
JOIN dim_date USING (date_key) JOIN dim_region USING (region_key) JOIN dim_product USING (product_key)"""

MONTHLY_SALES_SUMMARY = f"SELECT year, month, month_name, region_name, category, {MEASURES} FROM {SALES} GROUP BY ALL"

SUMMARY_INCREMENTAL_REFRESH = f"""
WITH {VALIDATION_CTES}, known AS (
    FROM dim_product QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id)
), pooled AS (
    SELECT year, month, region_name, category, sale_id, total_amount, profit FROM {SALES}
    UNION ALL
    SELECT year(a.order_date)::INT, month(a.order_date)::INT, a.region,
           if(k.product_key IS NULL, f.category, k.category), a.order_id, a.sales, a.profit
    FROM accepted a JOIN {first_lines_sql("product_id")} f USING (product_id) LEFT JOIN known k USING (product_id)
)
SELECT year, month, region_name, category, {MEASURES} FROM pooled GROUP BY ALL
"""
