"""DuckDB SQL equivalents of the `extracts` jobs."""

from tillhouse.schemas import ORDER_FIELDS, MAX_TEXT_LENGTHS

_TOO_LONG = {
    name: f"length({name}) > {MAX_TEXT_LENGTHS[name]}"
    for name in ORDER_FIELDS.names
    if name in MAX_TEXT_LENGTHS
}
_OUT_OF_RANGE = {
    "sales": "abs(round(sales, 2)) >= 10000000000",
    "quantity": "trunc(quantity) NOT BETWEEN -2147483648 AND 2147483647",
    "discount": "abs(round(discount, 2)) >= 1000",
    "profit": "abs(round(profit, 2)) >= 10000000000",
}

_PARSED_DATES_CTE = """dated AS (
    SELECT *, CASE
        WHEN order_date LIKE '%/0000' OR order_date LIKE '0000-%' THEN NULL
        WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
    END::DATE AS day
    FROM order_lines
)"""

# CTEs: `screened` holds every line with its rejection reason, if any; `accepted` holds the valid, deduplicated
# lines cast to warehouse types.
VALIDATION_CTES = f"""{_PARSED_DATES_CTE}, checked AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR sales IS NULL OR quantity IS NULL
            THEN 'incomplete'
        WHEN day IS NULL THEN 'bad_date'
        WHEN year(day) NOT BETWEEN 2020 AND 2026 THEN 'outside_calendar'
        WHEN customer_name IS NULL OR product_name IS NULL OR region IS NULL THEN 'missing_name'
        WHEN {" OR ".join([*_TOO_LONG.values(), *_OUT_OF_RANGE.values()])} THEN 'over_limit'
    END AS fault,
    min(line_no) OVER (
        PARTITION BY order_id, day, ship_mode, customer_id, customer_name, segment, city, state, region,
                     product_id, product_name, category, sub_category, sales, quantity, discount, profit
    ) AS first_copy
    FROM dated
), screened AS (
    SELECT *, coalesce(fault, if(first_copy < line_no, 'duplicate', NULL)) AS reason FROM checked
), accepted AS (
    SELECT line_no, batch_date, order_id, day AS order_date, strftime(day, '%Y%m%d')::BIGINT AS date_key,
           customer_id, customer_name, segment, city, state, region, product_id, product_name, category, sub_category,
           round(sales, 2)::DECIMAL(12, 2) AS sales, trunc(quantity)::INT AS quantity,
           round(coalesce(discount, 0), 2)::DECIMAL(5, 2) AS discount,
           round(coalesce(profit, 0), 2)::DECIMAL(12, 2) AS profit
    FROM screened
    WHERE reason IS NULL
)"""


def first_lines_sql(natural_key: str) -> str:
    """Return a subquery that selects the first accepted line per natural key."""
    return f"(FROM accepted QUALIFY line_no = min(line_no) OVER (PARTITION BY {natural_key}))"


CLEAN_ORDER_LINES = (
    f"WITH {VALIDATION_CTES} SELECT * EXCLUDE (batch_date) FROM accepted"
)

QUARANTINE_ORDER_LINES = f"""
WITH {VALIDATION_CTES}
SELECT line_no, reason, if(reason = 'duplicate', first_copy, NULL) AS duplicate_of
FROM screened
WHERE reason IS NOT NULL
"""

_REQUIRED = "order_id order_date customer_id customer_name product_id product_name region sales quantity".split()
_RULES = [
    *((name, "not_null", f"{name} IS NULL") for name in _REQUIRED),
    *((name, "length", is_violated) for name, is_violated in _TOO_LONG.items()),
    *((name, "range", is_violated) for name, is_violated in _OUT_OF_RANGE.items()),
    ("order_date", "format", "order_date IS NOT NULL AND day IS NULL"),
    ("order_date", "calendar", "year(day) NOT BETWEEN 2020 AND 2026"),
]

CHECK_LOAD_CONSTRAINTS = f"WITH {_PARSED_DATES_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{rule}' AS rule, count(*) AS violations, min(line_no) AS first_line_no"
    f" FROM dated WHERE {is_violated}"
    for name, rule, is_violated in _RULES
)

LOAD_RECONCILIATION = f"""
WITH {VALIDATION_CTES}
SELECT batch_date, count(*) AS lines_received, count(*) FILTER (reason IS NULL) AS lines_loaded,
       count(*) FILTER (reason = 'duplicate') AS lines_repeated, count(fault) AS lines_invalid,
       coalesce(sum(sales), 0)::DECIMAL(28, 4) AS amount_received,
       coalesce(sum(round(sales, 2)) FILTER (reason IS NULL), 0)::DECIMAL(22, 2) AS amount_loaded
FROM screened
GROUP BY batch_date
"""

DIMENSION_CONFLICTS = """
WITH sightings (entity, natural_id, attribute, value, line_no) AS (
    SELECT 'product', product_id, unnest(['product_name', 'category', 'sub_category']),
           unnest([product_name, category, sub_category]), line_no
    FROM order_lines
    UNION ALL
    SELECT 'customer', customer_id, unnest(['customer_name', 'segment', 'city', 'state']),
           unnest([customer_name, segment, city, state]), line_no
    FROM order_lines
), compared AS (
    SELECT *, first_value(value) OVER (PARTITION BY entity, natural_id, attribute ORDER BY line_no) AS earliest
    FROM sightings
    WHERE natural_id IS NOT NULL
)
SELECT entity, natural_id, attribute, count(DISTINCT [value]) AS distinct_values, earliest AS first_value,
       count(*) FILTER (value IS DISTINCT FROM earliest) AS differing_lines
FROM compared
GROUP BY ALL
HAVING distinct_values > 1
"""

BUILD_DIM_PRODUCT = f"""
WITH {VALIDATION_CTES}
SELECT row_number() OVER (ORDER BY line_no) AS product_key, product_id, product_name, category, sub_category
FROM {first_lines_sql("product_id")}
"""

BUILD_DIM_CUSTOMER = f"""
WITH {VALIDATION_CTES}
SELECT row_number() OVER (ORDER BY line_no) AS customer_key, customer_id, customer_name, segment, city, state,
       DATE '2027-01-01' AS start_date, DATE '9999-12-31' AS end_date, true AS is_current
FROM {first_lines_sql("customer_id")}
"""

BUILD_DIM_REGION = f"""
WITH {VALIDATION_CTES}
SELECT row_number() OVER (ORDER BY line_no) AS region_key, region AS region_name, 'United States' AS country
FROM {first_lines_sql("region")}
"""

RESOLVE_FACT_KEYS = f"""
WITH {VALIDATION_CTES}, matched AS (
    SELECT line_no, date_key,
           (SELECT max(product_key) FROM dim_product p WHERE p.product_id = a.product_id) AS product_key,
           (SELECT max(customer_key) FROM dim_customer c WHERE c.customer_id = a.customer_id AND is_current)
               AS customer_key,
           (SELECT max(region_key) FROM dim_region WHERE region_name = region) AS region_key
    FROM accepted a
)
SELECT *, product_key IS NOT NULL AND customer_key IS NOT NULL AND region_key IS NOT NULL AS resolved FROM matched
"""
