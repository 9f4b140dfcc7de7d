"""DuckDB SQL equivalents of the `forecasts` jobs that need no fitted model."""

MONTHLY_REVENUE_SERIES = """
WITH observed AS (
    SELECT product_id, date_trunc('month', full_date)::DATE AS month_start, sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT *, false AS is_future FROM observed
UNION ALL
SELECT product_id, (max(month_start) + to_months(unnest([1, 2, 3, 4, 5, 6])))::DATE, NULL, true
FROM observed
GROUP BY product_id
"""
