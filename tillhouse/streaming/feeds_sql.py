"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs in `feeds`."""

from tillhouse.plans.extracts_sql import VALIDATION_CTES, first_lines_sql
from tillhouse.plans.history_sql import SCD2_APPLY_EACH_RECORD

STREAM_FACT_LOAD = f"""
WITH {VALIDATION_CTES}
SELECT a.line_no, a.order_id AS sale_id, a.date_key, a.customer_id, c.city, a.product_id, p.product_name,
       a.region AS region_name, a.quantity, a.discount, a.sales AS total_amount, a.profit
FROM accepted a
JOIN {first_lines_sql("customer_id")} c ON c.customer_id = a.customer_id
JOIN {first_lines_sql("product_id")} p ON p.product_id = a.product_id
"""

STREAM_DAILY_REVENUE = f"""
WITH {VALIDATION_CTES}
SELECT order_date, region,
       count(*) FILTER (NOT late) AS lines, coalesce(sum(sales) FILTER (NOT late), 0)::DECIMAL(22, 2) AS revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum(sales) FILTER (late), 0)::DECIMAL(22, 2) AS late_revenue
FROM (SELECT *, batch_date - order_date > 30 AS late FROM accepted)
GROUP BY ALL
"""

STREAM_SCD2 = SCD2_APPLY_EACH_RECORD
