"""DuckDB SQL equivalents of the `loading` plans."""

from tillhouse.plans.extracts_sql import VALIDATION_CTES, first_lines_sql
from tillhouse.plans.history_sql import FIRST_UPDATE_PER_DAY, CUSTOMER_UPDATE_CTES


def _initial_keys_sql(natural_key: str) -> str:
    return f"(SELECT *, row_number() OVER (ORDER BY line_no) AS key FROM {first_lines_sql(natural_key)})"


def _next_key_sql(table: str, surrogate_key: str) -> str:
    return f"(SELECT coalesce(max({surrogate_key}), 0) FROM {table}) + row_number() OVER (ORDER BY line_no)"


def _existing_and_new_keys_sql(
    table: str,
    surrogate_key: str,
    natural_key: str,
    dim_natural_key: str,
    predicate: str = "true",
) -> str:
    return f"""(
        SELECT {dim_natural_key} AS {natural_key}, max({surrogate_key}) AS {surrogate_key} FROM {table} WHERE {predicate} GROUP BY ALL
        UNION ALL
        SELECT {natural_key}, {_next_key_sql(table, surrogate_key)}
        FROM {first_lines_sql(natural_key)}
        WHERE {natural_key} NOT IN (SELECT {dim_natural_key} FROM {table} WHERE {predicate})
    )"""


LOAD_STAR_SCHEMA = f"""
WITH {VALIDATION_CTES}
SELECT row_number() OVER (ORDER BY a.line_no) AS sale_key, a.order_id AS sale_id, a.date_key,
       p.key AS product_key, c.key AS customer_key, r.key AS region_key,
       a.quantity, a.discount, a.sales AS total_amount, a.profit, p.product_name, c.city
FROM accepted a
JOIN {_initial_keys_sql("product_id")} p ON p.product_id = a.product_id
JOIN {_initial_keys_sql("customer_id")} c ON c.customer_id = a.customer_id
JOIN {_initial_keys_sql("region")} r ON r.region = a.region
"""

INCREMENTAL_LOAD = f"""
WITH {VALIDATION_CTES}
SELECT {_next_key_sql("fact_sales", "sale_key")} AS sale_key, order_id AS sale_id, date_key,
       product_key, customer_key, region_key, quantity, discount, sales AS total_amount, profit
FROM accepted
JOIN {_existing_and_new_keys_sql("dim_product", "product_key", "product_id", "product_id")} USING (product_id)
JOIN {_existing_and_new_keys_sql("dim_customer", "customer_key", "customer_id", "customer_id", "is_current")}
    USING (customer_id)
JOIN {_existing_and_new_keys_sql("dim_region", "region_key", "region", "region_name")} USING (region)
"""

MERGE_NEW_PRODUCTS = f"""
WITH {VALIDATION_CTES}
SELECT *, false AS is_new FROM dim_product
UNION ALL
SELECT {_next_key_sql("dim_product", "product_key")}, product_id, product_name, category, sub_category, true
FROM {first_lines_sql("product_id")}
WHERE product_id NOT IN (SELECT product_id FROM dim_product)
"""

RESET_AND_RELOAD = f"""
WITH {VALIDATION_CTES}, counts (table_name, rows_before, loaded) AS (
    SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(DISTINCT product_id) FROM accepted
    UNION ALL SELECT 'dim_region', (SELECT count(*) FROM dim_region), count(DISTINCT region) FROM accepted
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(DISTINCT customer_id) FROM accepted
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), count(*) FROM accepted
)
SELECT table_name, rows_before, 0::BIGINT AS rows_after_reset, loaded AS rows_after_load,
       if(loaded > 0, 1, NULL)::BIGINT AS min_key, nullif(loaded, 0) AS max_key
FROM counts
UNION ALL
SELECT 'dim_date', count(*), 0, DATE '2027-01-01' - DATE '2020-01-01', 20200101, 20261231 FROM dim_date
"""

DAILY_LOADS_WITH_HISTORY = f"""
WITH {VALIDATION_CTES}, {CUSTOMER_UPDATE_CTES}, bound AS (
    SELECT a.line_no, a.batch_date, a.customer_id, coalesce(
        u.attributes,
        c.attributes,
        first_value([a.customer_name, a.segment, a.city, a.state])
            OVER (PARTITION BY a.customer_id ORDER BY a.batch_date, a.line_no)
    ) AS version
    FROM accepted a
    ASOF LEFT JOIN ({FIRST_UPDATE_PER_DAY}) u ON u.customer_id = a.customer_id AND u.batch_date <= a.batch_date
    LEFT JOIN current_version c ON c.customer_id = a.customer_id
)
SELECT line_no, batch_date, customer_id,
       version[1] AS customer_name, version[2] AS segment, version[3] AS city, version[4] AS state
FROM bound
"""
