"""Independent DuckDB SQL reference implementations of the sales queries, used by the tests."""

from ledgerloom.functions.expected_sql import month_start, rounded_mean

_FEEDS = ("customers", "transactions", "products")
_LOADED_AT = "TIMESTAMP '2024-03-05' AS loaded_at"
_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d)(([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?)?"


def _parsed_lines_sql(feed: str) -> str:
    return rf"""
WITH valid AS (
    SELECT DISTINCT raw_data FROM raw_{feed} WHERE json_valid(raw_data)
), repeating AS (
    SELECT raw_data FROM valid, json_tree(raw_data) AS node
    GROUP BY raw_data, node.parent, node.key HAVING count(*) > 1
)
SELECT *, trim(raw_data, E' \t') = '' AS is_blank,
       CASE WHEN json_valid(raw_data) AND raw_data NOT IN (FROM repeating) THEN raw_data END AS doc
FROM raw_{feed}"""


def _typed_lines_sql(feed: str, **column_types: str) -> str:
    columns, checks = [], []
    for key, sql_type in column_types.items():
        value = text = f"json_extract_string(doc, '$.{key}')"
        if sql_type in ("DATE", "TIMESTAMP"):
            local_timestamp = rf"regexp_replace({text}, '{_TIMESTAMP_PATTERN}', '\1\3')"
            value = f"IF(regexp_full_match({text}, '{_TIMESTAMP_PATTERN}'), {local_timestamp}, NULL)"
        elif sql_type != "VARCHAR":
            is_numeric = rf"""json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match({text}, '[+-]?\d+(\.\d+)?')"""
            value = f"IF({is_numeric}, TRY_CAST({text} AS DECIMAL(38, 18)), NULL)"
        columns.append(f"TRY_CAST({value} AS {sql_type}) AS {key}")
        checks.append(f"WHEN {key} IS NULL AND {text} IS NOT NULL THEN '{key}'")
    return f"""
SELECT *, CASE {" ".join(checks)} END AS bad_key, doc IS NOT NULL AND bad_key IS NULL AS is_staged
FROM (SELECT *, {", ".join(columns)} FROM ({_parsed_lines_sql(feed)}))"""


def _segment_sql(value: str) -> str:
    return f"""CASE WHEN {value} >= 10000 THEN 'VIP' WHEN {value} >= 5000 THEN 'Gold'
        WHEN {value} >= 1000 THEN 'Silver' ELSE 'Bronze' END"""


PARSED_LINES = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, * FROM ({_parsed_lines_sql(f)})" for f in _FEEDS
)

TYPED_LINES = {
    "customers": _typed_lines_sql(
        "customers",
        customer_id="BIGINT",
        name="VARCHAR",
        email="VARCHAR",
        country="VARCHAR",
        created_at="TIMESTAMP",
    ),
    "transactions": _typed_lines_sql(
        "transactions",
        transaction_id="BIGINT",
        customer_id="BIGINT",
        product_id="BIGINT",
        quantity="BIGINT",
        unit_price="DECIMAL(10, 2)",
        transaction_date="DATE",
    ),
    "products": _typed_lines_sql(
        "products",
        product_id="BIGINT",
        product_name="VARCHAR",
        category="VARCHAR",
        unit_price="DECIMAL(10, 2)",
        supplier_id="BIGINT",
    ),
}

_CUSTOMERS_CTE = (
    f"customers AS MATERIALIZED (FROM ({TYPED_LINES['customers']}) WHERE is_staged)"
)
_PRODUCTS_CTE = (
    f"products AS MATERIALIZED (FROM ({TYPED_LINES['products']}) WHERE is_staged)"
)
_SALES_CTE = f"""sales AS MATERIALIZED (
    SELECT *, CAST(quantity AS DECIMAL(28, 0)) * unit_price AS transaction_total
    FROM ({TYPED_LINES["transactions"]}) WHERE is_staged
)"""
WITH_STAGED = f"WITH {_CUSTOMERS_CTE}, {_PRODUCTS_CTE}, {_SALES_CTE}"

PREVIEW = " UNION ALL ".join(
    f"(SELECT '{f}' AS feed, * FROM raw_{f} ORDER BY landed_at, file_name, line_no LIMIT 5)"
    for f in _FEEDS
)

STAGE_CUSTOMERS = f"""
WITH {_CUSTOMERS_CTE} SELECT customer_id, name, email, country, created_at, {_LOADED_AT} FROM customers
"""

STAGE_TRANSACTIONS = f"""
WITH {_SALES_CTE}
SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_total,
       transaction_date, {_LOADED_AT}
FROM sales
"""

STAGE_PRODUCTS = f"""
WITH {_PRODUCTS_CTE}
SELECT product_id, product_name, category, unit_price, supplier_id, {_LOADED_AT} FROM products
"""

SALES_REJECTED_LINES = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, file_name, line_no, count(*) AS copies,
       IF(doc IS NULL, 'MALFORMED', 'BAD_VALUE') AS reason, bad_key, raw_data
FROM ({lines_sql}) WHERE NOT is_staged AND NOT is_blank GROUP BY ALL"""
    for feed, lines_sql in TYPED_LINES.items()
)

STAGING_CHECKS = f"""
{WITH_STAGED}
SELECT 'row_count' AS check_name, 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'row_count', 'transactions', count(*) FROM sales
UNION ALL SELECT 'row_count', 'products', count(*) FROM products
UNION ALL SELECT 'null_customer_id', 'transactions', count(*) - count(customer_id) FROM sales
"""

JSON_KEY_PROFILE = f"""
SELECT feed, entry.key AS json_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS line_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (FROM ({PARSED_LINES}) WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS entry
GROUP BY ALL
"""

FACT_SALES = f"""
{WITH_STAGED}
SELECT transaction_date AS sales_date, customer_id, product_id, category, country,
       CAST(sum(quantity) AS BIGINT) AS quantity_sold, sum(transaction_total) AS total_sales,
       count(DISTINCT transaction_id) AS transaction_count
FROM sales JOIN customers USING (customer_id) JOIN products USING (product_id)
GROUP BY ALL
"""

DIM_CUSTOMERS = f"""
WITH {_CUSTOMERS_CTE}, {_SALES_CTE}
SELECT customer_id, name, email, country, created_at,
       count(DISTINCT transaction_id) AS lifetime_transactions,
       sum(transaction_total) AS lifetime_value, max(transaction_date) AS last_purchase_date
FROM customers LEFT JOIN sales USING (customer_id)
GROUP BY ALL
"""

DAILY_SALES = f"""
SELECT *, {rounded_mean("daily_total", "unique_customers")} AS avg_order_value
FROM (
    SELECT sales_date, sum(total_sales) AS daily_total,
           count(DISTINCT customer_id) AS unique_customers,
           CAST(sum(quantity_sold) AS BIGINT) AS units_sold
    FROM ({FACT_SALES}) GROUP BY ALL
)
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, product_id, category) AS row_no, *
FROM (
    SELECT product_id, category, CAST(sum(quantity_sold) AS BIGINT) AS total_quantity,
           sum(total_sales) AS total_sales
    FROM ({FACT_SALES}) GROUP BY ALL
)
"""

CUSTOMER_SEGMENTS = f"""
SELECT {_segment_sql("lifetime_value")} AS segment, count(*) AS customer_count,
       sum(lifetime_value) AS segment_total_value,
       {rounded_mean("sum(lifetime_value)", "count(lifetime_value)")} AS avg_customer_value,
       max(last_purchase_date) AS most_recent_purchase
FROM ({DIM_CUSTOMERS}) WHERE lifetime_transactions > 0 GROUP BY 1
"""

CUSTOMER_UPSERT = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_id, name, email, country, created_at,
       min(landed_at) OVER (PARTITION BY customer_id) AS first_landed_at,
       landed_at AS last_landed_at
FROM customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
"""

SALES_RECONCILIATION = f"""
{WITH_STAGED}
SELECT transaction_date AS sales_date,
       sum(total) AS staged_total,
       sum(IF(c = 0, total, 0)) AS no_customer_total,
       sum(IF(c > 0 AND p = 0, total, 0)) AS no_product_total,
       sum(total * greatest(c * p - 1, 0)) AS repeat_excess,
       sum(total * c * p) AS fact_total
FROM (
    SELECT transaction_date, coalesce(transaction_total, 0) AS total,
           (SELECT count(*) FROM customers WHERE customer_id = sales.customer_id) AS c,
           (SELECT count(*) FROM products WHERE product_id = sales.product_id) AS p
    FROM sales
) GROUP BY ALL
"""

SALES_ROLLUP = f"""
SELECT CAST(grouping(sales_month, category, country) AS INTEGER) AS total_level,
       sales_month, category, country, CAST(sum(quantity_sold) AS BIGINT) AS units_sold,
       sum(total_sales) AS total_sales, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, {month_start("sales_date")} AS sales_month FROM ({FACT_SALES}))
GROUP BY CUBE (sales_month, category, country) HAVING count(*) > 0
"""

CATALOGUE_PRICE_VARIANCE = f"""
WITH {_PRODUCTS_CTE}, {_SALES_CTE}, matched AS (
    SELECT s.*, p.supplier_id, p.unit_price AS listed
    FROM (SELECT *, row_number() OVER () AS sale_no FROM sales) AS s
    JOIN products AS p
      ON p.product_id = s.product_id AND CAST(p.landed_at AS DATE) <= s.transaction_date
    QUALIFY row_number() OVER (
        PARTITION BY sale_no ORDER BY p.landed_at DESC, p.file_name DESC, p.line_no DESC) = 1
)
SELECT product_id, supplier_id, count(*) AS line_count,
       count(*) FILTER (unit_price < listed) AS lines_below, sum(transaction_total) AS paid_total,
       sum(quantity * listed) AS catalogue_total, paid_total - catalogue_total AS price_variance
FROM matched WHERE listed IS NOT NULL AND transaction_total IS NOT NULL GROUP BY 1, 2
"""

SEGMENT_MIGRATION = f"""
WITH {_SALES_CTE}, months AS (
    SELECT customer_id, {month_start("transaction_date")} AS sales_month,
           sum(transaction_total) AS spent
    FROM sales
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_total IS NOT NULL
    GROUP BY ALL
), standing AS (
    SELECT *, sum(spent) OVER history AS worth, row_number() OVER history AS month_no
    FROM months WINDOW history AS (PARTITION BY customer_id ORDER BY sales_month)
)
SELECT sales_month, IF(month_no = 1, 'New', {_segment_sql("worth - spent")}) AS from_segment,
       {_segment_sql("worth")} AS to_segment, count(*) AS customer_count, sum(spent) AS month_sales
FROM standing GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_SALES_CTE}, contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT transaction_id, product_id FROM sales WHERE quantity > 0)
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b
  ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {_CUSTOMERS_CTE}, {_SALES_CTE}, addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM customers WHERE customer_id IS NOT NULL
), linked(customer_id, other) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT linked.customer_id, theirs.customer_id
    FROM linked JOIN addresses AS ours ON ours.customer_id = linked.other
    JOIN addresses AS theirs USING (address)
    WHERE address NOT IN ('', 'none@mail.invalid')
), spending AS (
    SELECT customer_id AS other, sum(transaction_total) AS spent FROM sales GROUP BY ALL
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size, sum(spent) AS group_value
FROM linked LEFT JOIN spending USING (other) GROUP BY ALL
"""

TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage_name, '{table}' AS table_name, count(*) AS row_count,
               true AS success_indicator
        FROM ({table_sql})"""
    for stage, table, table_sql in [
        ("staging", "customers", STAGE_CUSTOMERS),
        ("staging", "transactions", STAGE_TRANSACTIONS),
        ("staging", "products", STAGE_PRODUCTS),
        ("production", "fact_sales", FACT_SALES),
        ("production", "dim_customers", DIM_CUSTOMERS),
    ]
)

LOAD_AUDIT = f"SELECT TIMESTAMP '2024-03-05' AS load_timestamp, * FROM ({TABLE_SIZES})"

NULL_KEY_COUNT = f"WITH {_SALES_CTE} SELECT count(*) AS row_count FROM sales WHERE customer_id IS NULL"

CUSTOMER_COHORTS = f"""
WITH {_SALES_CTE}, dated AS (
    SELECT *, {month_start("transaction_date")} AS sales_month,
           min(sales_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, sales_month, count(DISTINCT customer_id) AS active_customers,
       sum(transaction_total) AS month_sales, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, sales_month, cohort_size
"""
