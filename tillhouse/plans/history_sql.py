"""DuckDB SQL equivalents of the `history` jobs."""

# CTEs: `usable` holds the distinct valid records; `current_version` holds each customer's current version.
CUSTOMER_UPDATE_CTES = """usable AS (
    SELECT DISTINCT *, [customer_name, segment, city, state] AS attributes
    FROM customer_updates
    WHERE length(customer_id) <= 20 AND length(customer_name) <= 150 AND length(coalesce(segment, '')) <= 50
      AND length(coalesce(city, '')) <= 100 AND length(coalesce(state, '')) <= 100
), current_version AS (
    SELECT *, [customer_name, segment, city, state] AS attributes
    FROM dim_customer
    WHERE is_current
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
)"""

FIRST_UPDATE_PER_DAY = "FROM usable QUALIFY update_no = min(update_no) OVER (PARTITION BY customer_id, batch_date)"

_FIRST_UPDATE_PER_BATCH = """
    SELECT * REPLACE (DATE '2027-01-01' AS batch_date)
    FROM usable
    QUALIFY update_no = min(update_no) OVER (PARTITION BY customer_id)
"""


def _scd2_merge_sql(records_sql: str) -> str:
    return f"""
WITH {CUSTOMER_UPDATE_CTES}, records AS ({records_sql}), changes AS (
    SELECT r.*
    FROM records r LEFT JOIN current_version c USING (customer_id)
    QUALIFY r.attributes IS DISTINCT FROM
        coalesce(lag(r.attributes) OVER (PARTITION BY customer_id ORDER BY batch_date, update_no), c.attributes)
), closings AS (
    SELECT customer_id, min(batch_date) AS closed_on FROM changes GROUP BY ALL
)
SELECT d.* REPLACE (coalesce(closed_on, end_date) AS end_date, is_current AND closed_on IS NULL AS is_current)
FROM dim_customer d LEFT JOIN closings c ON c.customer_id = d.customer_id AND is_current
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY batch_date, update_no),
       customer_id, customer_name, segment, city, state, batch_date,
       coalesce(lead(batch_date) OVER in_turn, DATE '9999-12-31'), lead(batch_date) OVER in_turn IS NULL
FROM changes
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY batch_date, update_no)
"""


_VERSION_NO = "(row_number() OVER (PARTITION BY customer_id ORDER BY customer_key))::INT AS version_no"

SCD2_BATCH_UPDATE = _scd2_merge_sql(_FIRST_UPDATE_PER_BATCH)

SCD2_APPLY_EACH_RECORD = (
    f"SELECT *, {_VERSION_NO} FROM ({_scd2_merge_sql('FROM usable')})"
)

SCD2_DAILY_BACKFILL = (
    f"SELECT *, {_VERSION_NO} FROM ({_scd2_merge_sql(FIRST_UPDATE_PER_DAY)})"
)

SCD2_CLASSIFY = f"""
WITH {CUSTOMER_UPDATE_CTES}, compared AS (
    SELECT customer_id, update_no, customer_key AS current_key, concat_ws(
        ',',
        if(r.customer_name IS DISTINCT FROM c.customer_name, 'customer_name', NULL),
        if(r.segment IS DISTINCT FROM c.segment, 'segment', NULL),
        if(r.city IS DISTINCT FROM c.city, 'city', NULL),
        if(r.state IS DISTINCT FROM c.state, 'state', NULL)
    ) AS differing
    FROM ({_FIRST_UPDATE_PER_BATCH}) r LEFT JOIN current_version c USING (customer_id)
)
SELECT customer_id, update_no, current_key,
       CASE WHEN current_key IS NULL THEN 'new' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS status,
       if(current_key IS NULL, NULL, nullif(differing, '')) AS changed_columns
FROM compared
"""

CURRENT_CUSTOMERS = f"""
WITH {CUSTOMER_UPDATE_CTES}
SELECT customer_id, customer_key, customer_name, segment, city, state, start_date,
       (SELECT count(*) FROM dim_customer d WHERE d.customer_id = c.customer_id) AS versions
FROM current_version c
"""

CUSTOMERS_AS_OF = """
SELECT customer_id, customer_key, customer_name, segment, city, state, start_date, end_date
FROM dim_customer
WHERE start_date <= DATE '2023-06-30' AND DATE '2023-06-30' < end_date
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_key DESC) = 1
"""

REVENUE_AS_WAS_VS_AS_IS = f"""
WITH {CUSTOMER_UPDATE_CTES}, sales AS (
    SELECT total_amount, d.state AS loaded, if(c.customer_key IS NULL, d.state, c.state) AS present
    FROM fact_sales JOIN dim_customer d USING (customer_key) LEFT JOIN current_version c USING (customer_id)
)
SELECT state, sum(as_was)::DECIMAL(22, 2) AS revenue_as_was, sum(as_is)::DECIMAL(22, 2) AS revenue_as_is
FROM (
    SELECT loaded AS state, total_amount AS as_was, 0 AS as_is FROM sales
    UNION ALL SELECT present, 0, total_amount FROM sales
)
GROUP BY state
"""
