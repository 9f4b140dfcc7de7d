"""DuckDB SQL equivalents of the `reports` plans."""


def _growth_pct_sql(value: str, base: str) -> str:
    """Build SQL for percent growth, rounded half away from zero. Uses integers as DuckDB divides decimals as doubles."""
    change_cents = f"(({value} - {base}) * 100)::HUGEINT"
    base_cents = f"nullif(({base} * 100)::HUGEINT, 0)"
    basis_points = f"(abs({change_cents}) * 20000 + abs({base_cents})) // (2 * abs({base_cents})) * sign({change_cents}) * sign({base_cents})"
    return f"(({basis_points})::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)"


REVENUE = "sum(total_amount)::DECIMAL(22, 2)"
PROFIT = "sum(profit)::DECIMAL(22, 2)"

HEADLINE_KPIS = f"""
SELECT {REVENUE} AS total_revenue, {PROFIT} AS total_profit,
       count(DISTINCT sale_id) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM fact_sales
"""

REVENUE_BY_REGION = f"""
SELECT region_name, {REVENUE} AS total_revenue, {PROFIT} AS total_profit
FROM fact_sales JOIN dim_region USING (region_key)
GROUP BY ALL
ORDER BY total_revenue DESC, region_name
"""

MONTHLY_TREND = f"""
SELECT year, month, month_name, {REVENUE} AS monthly_revenue
FROM fact_sales JOIN dim_date USING (date_key)
WHERE year = 2023
GROUP BY ALL
ORDER BY month
"""

REVENUE_BY_PERIOD = f"""
SELECT year, month, {REVENUE} AS revenue, printf('%d-%02d', year, month) AS period
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY year, month
ORDER BY year, month
"""

RUNNING_REVENUE = f"""
WITH months AS ({REVENUE_BY_PERIOD})
SELECT year, month, revenue AS monthly_revenue,
       (SELECT sum(revenue) FROM months e WHERE e.year = m.year AND e.month <= m.month)::DECIMAL(22, 2) AS running_total
FROM months m
ORDER BY year, month
"""

WEEKEND_VS_WEEKDAY = f"""
SELECT is_weekend, count(*) AS num_orders, {REVENUE} AS total_revenue, avg(total_amount)::DOUBLE AS avg_order_value
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY ALL
"""

DAY_TYPE_SHARE = f"""
SELECT if(is_weekend, 'Weekend', 'Weekday') AS day_type, num_orders, total_revenue AS revenue,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM ({WEEKEND_VS_WEEKDAY})
"""

TOP_PRODUCTS = f"""
SELECT product_name, category, {REVENUE} AS revenue, sum(quantity)::BIGINT AS units_sold
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY revenue DESC, product_name, category NULLS LAST
LIMIT 10
"""

TOP_PRODUCTS_BY_REGION_MONTH = f"""
WITH products AS (
    SELECT year, month, region_name, product_name, category, {REVENUE} AS revenue, sum(quantity)::BIGINT AS units_sold
    FROM fact_sales
    JOIN dim_date USING (date_key) JOIN dim_region USING (region_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT year, month, region_name, (row_number() OVER best)::INT AS position, product_name, category, revenue, units_sold
FROM products
WINDOW best AS (PARTITION BY year, month, region_name ORDER BY revenue DESC, product_name, category NULLS LAST)
QUALIFY position <= 10
"""

PRODUCT_RANK = f"""
WITH products AS (
    SELECT category, product_name, {REVENUE} AS revenue
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT *, (
    SELECT 1 + count(*) FROM products o WHERE o.category IS NOT DISTINCT FROM p.category AND o.revenue > p.revenue
)::INT AS rank_in_category
FROM products p
ORDER BY category NULLS LAST, rank_in_category, product_name
"""

CATEGORY_PERFORMANCE = f"""
SELECT category, {REVENUE} AS revenue, {PROFIT} AS profit,
       sum(total_amount)::DOUBLE / nullif(sum(sum(total_amount)) OVER (), 0) AS revenue_share
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY category
ORDER BY revenue DESC, category NULLS LAST
"""

CATEGORY_QUARTER_ROLLUP = f"""
WITH sales AS (FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key))
SELECT category, quarter, revenue
FROM (
    SELECT category, quarter, {REVENUE} AS revenue, 0 AS level FROM sales GROUP BY category, quarter
    UNION ALL SELECT category, NULL, {REVENUE}, 1 FROM sales GROUP BY category
    UNION ALL SELECT NULL, NULL, {REVENUE}, 2 FROM sales HAVING count(*) > 0
)
ORDER BY category NULLS LAST, quarter NULLS LAST, level
"""

YOY_GROWTH = f"""
WITH years AS (
    SELECT category, year, {REVENUE} AS revenue
    FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT arg_max(revenue, year) FROM years e WHERE e.category IS NOT DISTINCT FROM y.category AND e.year < y.year
    ) AS prev_year_revenue
    FROM years y
)
SELECT *, {_growth_pct_sql("revenue", "prev_year_revenue")} AS yoy_growth_pct
FROM compared
ORDER BY category NULLS LAST, year
"""

SEGMENT_PERFORMANCE = f"""
SELECT segment, count(DISTINCT customer_id) AS num_customers, {REVENUE} AS total_revenue,
       avg(total_amount)::DOUBLE AS avg_order_value
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY total_revenue DESC, segment NULLS LAST
"""

TOP_CITIES = f"""
SELECT city, state, {REVENUE} AS revenue
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY revenue DESC, city NULLS LAST, state NULLS LAST
LIMIT 10
"""

CUSTOMER_SPEND_TREND = f"""
WITH months AS (
    SELECT customer_id, year, month, {REVENUE} AS revenue
    FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.revenue) OVER (PARTITION BY m.customer_id, m.year ORDER BY m.month))::DECIMAL(22, 2) AS running_total,
       e.revenue AS prev_year_revenue, {_growth_pct_sql("m.revenue", "e.revenue")} AS yoy_growth_pct
FROM months m
LEFT JOIN months e ON e.customer_id = m.customer_id AND e.year = m.year - 1 AND e.month = m.month
"""

CUSTOMER_COHORT_RETENTION = """
WITH sales AS (
    SELECT customer_id, total_amount, date_trunc('month', full_date)::DATE AS sold,
           date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
), months AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(sold) FROM sales))))::INT AS since
    FROM sales
    GROUP BY cohort_month
), totals AS (
    SELECT m.cohort_month, since AS months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM months m
    LEFT JOIN sales s ON s.cohort_month = m.cohort_month AND date_diff('month', s.cohort_month, sold) = since
    GROUP BY m.cohort_month, since, cohort_size
)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(22, 2) AS cumulative_revenue
FROM totals
"""
