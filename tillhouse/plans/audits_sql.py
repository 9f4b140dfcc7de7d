"""DuckDB SQL reference queries for `audits`."""

from tillhouse.schemas import DIMENSIONS, MAX_TEXT_LENGTHS, WAREHOUSE, primary_key

ORPHAN_FACTS = " UNION ALL ".join(
    f"SELECT sale_key, '{table}' AS dimension, {primary_key(table)} AS missing_key"
    f" FROM fact_sales ANTI JOIN {table} USING ({primary_key(table)})"
    for table in DIMENSIONS
)


def _column_constraints_sql(table: str) -> str:
    has_null = " OR ".join(
        f"{column.name} IS NULL" for column in WAREHOUSE[table] if not column.nullable
    )
    text_cols = (name for name in WAREHOUSE[table].names if name in MAX_TEXT_LENGTHS)
    too_long = " OR ".join(
        f"length({name}) > {MAX_TEXT_LENGTHS[name]}" for name in text_cols
    )
    return f"""
UNION ALL SELECT '{table}', 'not_null', count(*) FROM {table} WHERE {has_null}
UNION ALL SELECT '{table}', 'primary_key', count(*) - count(DISTINCT {primary_key(table)}) FROM {table}
UNION ALL SELECT '{table}', 'length', count(*) FROM {table} WHERE {too_long}"""


CHECK_WAREHOUSE_CONSTRAINTS = f"""
SELECT 'fact_sales' AS table_name, 'foreign_key' AS rule, count(DISTINCT sale_key) AS violations FROM ({ORPHAN_FACTS})
UNION ALL SELECT 'dim_product', 'natural_key', count(*) - count(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'dim_region', 'natural_key', count(*) - count(DISTINCT region_name) FROM dim_region
UNION ALL SELECT 'dim_customer', 'natural_key', count(*) - count(DISTINCT customer_id)
    FROM dim_customer WHERE is_current
{"".join(map(_column_constraints_sql, WAREHOUSE))}
"""

CUSTOMER_HISTORY_AUDIT = """
WITH in_sequence AS (
    SELECT *, lag(end_date) OVER in_turn AS previous_end, lead(customer_key) OVER in_turn IS NULL AS is_last,
           [customer_name, segment, city, state]
               IS NOT DISTINCT FROM lag([customer_name, segment, city, state]) OVER in_turn AS is_same,
           max(customer_key) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_key
    FROM dim_customer
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY start_date, customer_key)
), findings AS (
    SELECT customer_key, unnest([
        if(end_date < start_date, 'backwards', NULL),
        if(is_current <> (end_date = DATE '9999-12-31'), 'flag_mismatch', NULL),
        if(start_date > previous_end, 'gap', NULL),
        if(start_date < previous_end, 'overlap', NULL),
        if(is_same, 'no_change', NULL),
        if(is_current AND customer_key < current_key, 'extra_current', NULL),
        if(is_last AND current_key IS NULL, 'no_current', NULL)
    ]) AS issue, customer_id
    FROM in_sequence
)
FROM findings WHERE issue IS NOT NULL
"""

REPAIR_DOUBLE_LOAD = """
SELECT sale_key, min(sale_key) OVER copies AS kept_sale_key, sale_id, total_amount
FROM fact_sales
JOIN dim_product USING (product_key) JOIN dim_customer USING (customer_key) JOIN dim_region USING (region_key)
WINDOW copies AS (
    PARTITION BY sale_id, date_key, quantity, discount, total_amount, profit, product_id, customer_id, region_name
)
QUALIFY sale_key > kept_sale_key
"""

REBIND_FACTS_TO_SALE_DATE = """
SELECT sale_key, loaded.customer_id, full_date, loaded.customer_key AS old_customer_key,
       valid.customer_key AS new_customer_key, valid.city, valid.state
FROM fact_sales
JOIN dim_date USING (date_key) JOIN dim_customer loaded USING (customer_key)
JOIN dim_customer valid
    ON valid.customer_id = loaded.customer_id AND valid.start_date <= full_date AND full_date < valid.end_date
QUALIFY row_number() OVER (PARTITION BY sale_key ORDER BY valid.start_date DESC, valid.customer_key DESC) = 1
    AND old_customer_key <> new_customer_key
"""

REPAIR_CUSTOMER_HISTORY = """
WITH compared AS (
    SELECT *, [customer_name, segment, city, state] AS attributes,
           lag([customer_name, segment, city, state]) OVER history AS before,
           bool_or(is_current) OVER (PARTITION BY customer_id) AS active, row_number() OVER history AS place
    FROM dim_customer
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, customer_key)
), numbered AS (
    SELECT *, count_if(attributes IS DISTINCT FROM before) OVER (PARTITION BY customer_id ORDER BY place) AS run
    FROM compared
    NATURAL LEFT JOIN (SELECT customer_key, count(*) AS n, sum(total_amount) AS amount FROM fact_sales GROUP BY ALL)
), runs AS (
    SELECT customer_id, run, customer_name, segment, city, state, active, arg_min(customer_key, place) AS first_key,
           min(start_date) AS first_day, arg_max(greatest(start_date, end_date), place) AS last_day,
           count(*) AS source_rows, coalesce(sum(n), 0)::BIGINT AS facts,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM numbered
    GROUP BY ALL
)
SELECT first_key AS customer_key, customer_id, customer_name, segment, city, state, first_day AS start_date,
       coalesce(next_day, IF(active, DATE '9999-12-31', last_day)) AS end_date,
       next_day IS NULL AND end_date = DATE '9999-12-31' AS is_current, source_rows, facts, revenue
FROM (SELECT *, lead(first_day) OVER (PARTITION BY customer_id ORDER BY run) AS next_day FROM runs)
"""

RESTORE_REFERENTIAL_INTEGRITY = """
WITH products AS (
    SELECT product_key, max(product_key) OVER id AS new_product, arg_max(product_name, product_key) OVER id AS name
    FROM dim_product
    WINDOW id AS (PARTITION BY product_id)
), regions AS (
    SELECT region_key, region_name, max(region_key) OVER (PARTITION BY region_name) AS new_region FROM dim_region
), matched AS (
    SELECT sale_key, IF(new_product = product_key AND new_region = region_key, 'kept', 'repointed') AS status,
           new_product AS product_key, new_region AS region_key, name AS product_name, region_name, total_amount
    FROM fact_sales JOIN products USING (product_key) JOIN regions USING (region_key)
    JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
)
FROM matched
UNION ALL
SELECT sale_key, 'quarantined', product_key, region_key, NULL, NULL, total_amount
FROM fact_sales ANTI JOIN matched USING (sale_key)
"""
