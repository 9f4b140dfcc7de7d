"""DuckDB SQL equivalents of the `segments` jobs that do not require clustering."""

_SALES = """sales AS (
    SELECT customer_id, sale_id, full_date, total_amount
    FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
)"""

CUSTOMER_ACTIVITY = f"""
WITH {_SALES}
SELECT customer_id, max(full_date) AS last_purchase,
       ((SELECT max(full_date) FROM sales) - max(full_date) + 1)::INT AS recency,
       count(DISTINCT sale_id) AS frequency, sum(total_amount)::DECIMAL(22, 2) AS monetary
FROM sales
GROUP BY customer_id
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)::DOUBLE AS {name}_z"
    for name in ("recency", "frequency", "monetary")
)

CUSTOMER_RFM = (
    f"SELECT * EXCLUDE (last_purchase), {_Z_SCORES} FROM ({CUSTOMER_ACTIVITY})"
)

RFM_QUARTERLY_SNAPSHOTS = f"""
WITH {_SALES}, quarters AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(full_date)), max(full_date), INTERVAL 3 MONTH)) AS first_day
    FROM sales
), ends AS (
    SELECT (first_day + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS quarter_end FROM quarters
)
SELECT customer_id, quarter_end, (quarter_end - max(full_date) + 1)::INT AS recency,
       count(DISTINCT sale_id) AS frequency, sum(total_amount)::DECIMAL(22, 2) AS monetary
FROM sales JOIN ends ON full_date <= quarter_end
GROUP BY customer_id, quarter_end
"""
