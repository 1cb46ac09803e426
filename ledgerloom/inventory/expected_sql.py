"""Independent DuckDB SQL reference implementations of the stock queries, used by the tests."""

from ledgerloom.functions.expected_sql import (
    code_list,
    build_report_lines_sql,
    format_grouped_digits,
    month_start,
)

# Reduce each product's moves, in `seq` order, to a list of running balances.
_LEDGER_CTE = """ledger AS MATERIALIZED (
    WITH moves AS (
        SELECT *, CASE movement_type WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END
                      AS delta
        FROM stock_moves
    ), folded AS (
        SELECT list(seq ORDER BY seq) AS seqs,
               list_reduce(
                   list_prepend([p.quantity], list([delta] ORDER BY seq)),
                   lambda past, step: list_append(
                       past, IF(past[-1] + step[1] < 0, past[-1], past[-1] + step[1]))
               ) AS balances
        FROM moves JOIN stock_products AS p USING (product_id) GROUP BY product_id, p.quantity
    ), balances AS (
        SELECT unnest(seqs) AS seq, unnest(balances[:-2]) AS old_quantity,
               unnest(balances[2:]) AS new_quantity, true AS known
        FROM folded
    )
    SELECT *, CASE WHEN known IS NULL THEN 'NOT_FOUND'
                   WHEN movement_type IS NULL OR movement_type NOT IN ('IN', 'OUT') THEN '-20001'
                   WHEN old_quantity + delta < 0 THEN '-20002' END AS error_code
    FROM moves LEFT JOIN balances USING (seq)
), posted AS (FROM ledger WHERE error_code IS NULL)"""

STOCK_STATUS = """
SELECT product_id, quantity, IF(quantity <= 20, 'Low Stock', 'In Stock') AS stock_status
FROM stock_products
"""

STOCK_LEDGER_QUARANTINE = f"""
WITH {_LEDGER_CTE}
SELECT seq, ts, product_id, movement_type, quantity, old_quantity, new_quantity, error_code
FROM ledger
"""

STOCK_LEDGER_STRICT = f"""
WITH {_LEDGER_CTE}
SELECT seq, product_id, movement_type, quantity, old_quantity, new_quantity
FROM ledger QUALIFY count(error_code) OVER (PARTITION BY product_id) = 0
"""

STOCK_POSTING = f"""
WITH {_LEDGER_CTE}
SELECT product_id, p.quantity AS opening_quantity,
       IF(count(seq) = 0, p.quantity, last(new_quantity ORDER BY seq)) AS closing_quantity,
       IF(closing_quantity <= 20, 'Low Stock', 'In Stock') AS stock_status,
       count(seq) - count(error_code) AS accepted_moves, count(error_code) AS refused_moves,
       count(*) FILTER (error_code IS NULL AND new_quantity < 20) AS alerts
FROM stock_products AS p LEFT JOIN ledger USING (product_id) GROUP BY 1, 2
"""

CLOSING_STOCK = f"""
SELECT product_id, product_name, category_id, entry_date, closing_quantity AS quantity, unit_price,
       accepted_moves AS change_count
FROM stock_products JOIN ({STOCK_POSTING}) USING (product_id)
"""

STOCK_MOVEMENTS = f"""
WITH {_LEDGER_CTE}
SELECT row_number() OVER (ORDER BY seq) AS movement_id, product_id, ts AS movement_date,
       movement_type, quantity AS quantity_changed
FROM posted
"""

STOCK_AUDIT = f"""
WITH {_LEDGER_CTE}
SELECT row_number() OVER (ORDER BY seq) AS audit_id, product_id, old_quantity, new_quantity,
       ts AS change_date, actor AS changed_by
FROM posted
"""

LOW_STOCK_ALERTS = f"""
WITH {_LEDGER_CTE} SELECT seq, ts, product_id, new_quantity FROM posted WHERE new_quantity < 20
"""

CATEGORY_STOCK_REPORT = f"""
SELECT category_id, category_name,
       row_number() OVER (PARTITION BY category_id ORDER BY product_name, product_id) AS row_no,
       product_id, product_name, quantity, unit_price
FROM ({CLOSING_STOCK}) JOIN ({code_list("category")}) USING (category_id)
"""

_CATEGORY_REPORT_DETAILS = f"""
SELECT category_id, row_no,
       IF(cents > 999999999, repeat('#', 13),
          IF(unit_price < 0, '-', '') || ltrim({format_grouped_digits("cents // 100")}, '0')
              || printf('.%02d', cents % 100)) AS price,
       concat(rpad(nullif(product_name, ''), 25, ' '), ' | ',
              lpad(CAST(quantity AS VARCHAR), 15, ' '), ' | ', lpad(price, 13, ' ')) AS line_text
FROM (SELECT *, CAST(abs(unit_price) * 100 AS BIGINT) AS cents FROM ({CATEGORY_STOCK_REPORT}))
"""

CATEGORY_REPORT_LINES = build_report_lines_sql(
    code_list("category"),
    _CATEGORY_REPORT_DETAILS,
    "category_id",
    54,
    [
        "'CATEGORY STOCK REPORT : ' || category_name",
        "PRODUCT                   |        QUANTITY | UNIT PRICE",
        "--------------------------+-----------------+----------------",
    ],
)

STOCK_VALUE_BY_MONTH = f"""
WITH {_LEDGER_CTE}, flows AS (
    SELECT product_id, {month_start("ts")} AS flow_month, sum(delta) AS net,
           sum(quantity) FILTER (movement_type = 'IN') AS received,
           sum(quantity) FILTER (movement_type = 'OUT') AS issued
    FROM posted GROUP BY ALL
), month_ends AS (
    SELECT product_id, category_id, unit_price, stock_month,
           coalesce(sum(received) FILTER (flow_month = stock_month), 0) AS received,
           coalesce(sum(issued) FILTER (flow_month = stock_month), 0) AS issued,
           quantity + coalesce(sum(net) FILTER (flow_month <= stock_month), 0) AS units
    FROM stock_products LEFT JOIN flows USING (product_id),
         (SELECT DISTINCT {month_start("ts")} AS stock_month FROM stock_moves)
    WHERE unit_price IS NOT NULL AND quantity IS NOT NULL
      AND product_id NOT IN (SELECT product_id FROM posted WHERE new_quantity IS NULL)
    GROUP BY 1, 2, 3, 4, quantity
)
SELECT category_id, stock_month, CAST(sum(received) AS BIGINT) AS units_in,
       CAST(sum(issued) AS BIGINT) AS units_out, CAST(sum(units) AS BIGINT) AS closing_units,
       sum(CAST(units AS DECIMAL(28, 0)) * unit_price) AS closing_value
FROM month_ends GROUP BY ALL
"""

LOW_STOCK_SPELLS = f"""
WITH {_LEDGER_CTE}, runs AS (
    SELECT *, count(*) FILTER ((new_quantity <= 20) IS NOT TRUE) OVER history AS run_no,
           lead(seq) OVER history AS next_seq, lead(ts) OVER history AS next_ts
    FROM posted WINDOW history AS (PARTITION BY product_id ORDER BY seq)
), spells AS (
    SELECT product_id, min(seq) AS start_seq, first(ts ORDER BY seq) AS started_at,
           last(next_seq ORDER BY seq) AS end_seq, last(next_ts ORDER BY seq) AS ended_at,
           count(*) AS move_count, min(new_quantity) AS lowest_quantity
    FROM runs WHERE new_quantity <= 20 GROUP BY product_id, run_no
)
SELECT *, (
    SELECT count(*) FROM ledger
    WHERE product_id = spells.product_id AND error_code = '-20002'
      AND seq > start_seq AND (end_seq IS NULL OR seq < end_seq)
) AS refused_moves
FROM spells
"""

REORDER_LIST = f"""
WITH {_LEDGER_CTE}, recent AS (
    SELECT product_id, CAST(sum(IF(error_code IS NULL, quantity, 0)) AS BIGINT) AS units_issued,
           CAST(sum(IF(error_code = '-20002' AND quantity > 0, quantity, 0)) AS BIGINT)
               AS units_refused
    FROM ledger WHERE known AND movement_type = 'OUT' AND ts >= '2023-12-06' AND ts < '2024-03-05'
    GROUP BY ALL HAVING max(quantity) > 0
), closing AS (
    SELECT product_id, last(new_quantity ORDER BY seq) AS quantity FROM ledger GROUP BY ALL
)
SELECT *, 21 - quantity + (greatest(units_issued, 0) + units_refused + 2) // 3 AS order_units
FROM closing JOIN recent USING (product_id) WHERE order_units > 0
"""

STOCK_LEVEL_LOOKUP = f"""
SELECT product_id, closing_quantity AS quantity, stock_status,
       IF(stock_status IS NULL, 'NOT_FOUND', NULL) AS error_code
FROM (SELECT DISTINCT product_id FROM stock_moves) LEFT JOIN ({STOCK_POSTING}) USING (product_id)
"""

STOCK_AGEING = f"""
WITH {_LEDGER_CTE}, flows(product_id, receipt_seq, received_at, units_received) AS (
    SELECT product_id, seq, ts, delta FROM posted
    UNION ALL SELECT product_id, NULL, entry_date, quantity FROM stock_products
), lots AS (
    SELECT *, least(units_received,
        sum(greatest(units_received, 0)) OVER (product ORDER BY receipt_seq NULLS FIRST)
        + sum(least(units_received, 0)) OVER product) AS units_left
    FROM flows WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(units_received) OVER product = count(*) OVER product
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY receipt_seq NULLS FIRST) AS lot_no,
       receipt_seq, received_at, units_received, CAST(units_left AS BIGINT) AS units_left,
       DATE '2024-03-05' - CAST(received_at AS DATE) AS age_days,
       CAST(units_left AS DECIMAL(28, 0)) * unit_price AS value_left
FROM lots JOIN stock_products USING (product_id) WHERE units_left > 0
"""
