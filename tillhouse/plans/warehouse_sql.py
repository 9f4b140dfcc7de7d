"""DuckDB SQL equivalents of the `warehouse` jobs."""

from tillhouse.plans.reports_sql import REVENUE_BY_PERIOD
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES, WAREHOUSE

WAREHOUSE_SQL_QUERY = REVENUE_BY_PERIOD

CREATE_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS position,"
    f" '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,"
    f" count(*) - count({column.name}) AS null_count FROM {table}"
    for table, schema in WAREHOUSE.items()
    for position, column in enumerate(schema, start=1)
)

POPULATE_CALENDAR = """
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date, day(d)::INT AS day, month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year,
       rpad(dayname(d), 9, ' ') AS day_of_week, isodow(d) > 5 AS is_weekend
FROM range(DATE '2010-01-01', DATE '2027-01-01', INTERVAL 1 DAY) days (d)
WHERE strftime(d, '%Y%m%d')::BIGINT NOT IN (SELECT date_key FROM dim_date)
"""

WRITE_FACT_LAYOUT = """
SELECT date_key // 100 AS year_month, count(*) AS facts, min(date_key) AS min_date_key, max(date_key) AS max_date_key,
       count(DISTINCT product_key) AS products, count(DISTINCT customer_key) AS customers,
       count(DISTINCT region_key) AS regions, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM fact_sales
GROUP BY ALL
"""

_EXPORTED_TEXTS = (
    "customer_id",
    *CUSTOMER_ATTRIBUTES,
    "region_name",
    "product_id",
    *PRODUCT_ATTRIBUTES,
)

EXPORT_FLAT_SALES_CSV = f"""
SELECT sale_key, nullif(sale_id, '') AS sale_id, full_date,
       {", ".join(f"nullif({name}, '') AS {name}" for name in _EXPORTED_TEXTS)},
       quantity, discount, total_amount, profit
FROM fact_sales
JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key) JOIN dim_region USING (region_key)
"""
