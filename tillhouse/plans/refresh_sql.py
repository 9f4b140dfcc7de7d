"""DuckDB SQL equivalent of the `refresh` plan."""

from tillhouse.plans.baskets_sql import mining_ctes
from tillhouse.plans.extracts_sql import VALIDATION_CTES, first_lines_sql

FULL_REFRESH_WITH_RESTART = f"""
WITH {VALIDATION_CTES}, sales AS (
    SELECT a.order_id AS sale_id, date_trunc('month', a.order_date) AS month, a.region, f.category, f.sub_category
    FROM accepted a JOIN {first_lines_sql("product_id")} f USING (product_id)
), {mining_ctes("sales")}
SELECT 'dim_date' AS output, DATE '2027-01-01' - DATE '2020-01-01' AS row_count
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM accepted
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM accepted
UNION ALL SELECT 'dim_region', count(DISTINCT region) FROM accepted
UNION ALL SELECT 'fact_sales', count(*) FROM accepted
UNION ALL SELECT 'monthly_sales_summary', count(*) FROM (SELECT DISTINCT month, region, category FROM sales)
UNION ALL SELECT 'forecast', if(count(DISTINCT month) > 1, 6, 0) FROM sales
UNION ALL SELECT 'customer_segments', count(DISTINCT customer_id) FROM accepted
UNION ALL SELECT 'market_basket_rules', least(count(*), 15) FROM rules
"""
