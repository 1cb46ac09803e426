"""Independent DuckDB reference queries used to test each load and integrity check."""

from ledgerloom.functions.expected_sql import (
    code_list,
    format_report_date,
    format_trimmed_decimal,
)
from ledgerloom.sales.expected_sql import STAGE_CUSTOMERS, STAGE_PRODUCTS
from ledgerloom.sources.tables import SCHEMAS

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in SCHEMAS
)

ASSIGN_KEYS = "SELECT *, row_number() OVER (ORDER BY seq) AS call_no FROM stock_moves"

COLUMN_CONFORMANCE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name,
       length({column}) AS actual_length, CAST({max_length} AS BIGINT) AS max_length
FROM {table} WHERE length({column}) > {max_length}"""
    for table, row_id, column, max_length in [
        ("code_lists", "code_id", "code_name", 50),
        ("employees", "employee_id", "first_name", 50),
        ("employees", "employee_id", "last_name", 50),
        ("stock_products", "product_id", "product_name", 50),
        ("students", "student_id", "first_name", 50),
        ("students", "student_id", "last_name", 50),
        ("stock_moves", "seq", "movement_type", 3),
        ("roster_requests", "seq", "stu_name", 50),
        ("roster_requests", "seq", "stu_dept", 30),
    ]
)

ORPHAN_ROWS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id} AS row_id,
       {column} AS missing_id
FROM {table} ANTI JOIN ({parent_query}) USING ({column}) WHERE {column} IS NOT NULL"""
    for table, row_id, column, parent_query in [
        ("employees", "employee_id", "department_id", code_list("department")),
        ("stock_products", "product_id", "category_id", code_list("category")),
        ("exam_requests", "seq", "subject_id", code_list("subject")),
        ("payroll_requests", "seq", "employee_id", "FROM employees"),
        ("stock_moves", "seq", "product_id", "FROM stock_products"),
        ("exam_requests", "seq", "student_id", "FROM students"),
    ]
)

MASTER_DATA_LOAD = f"""
WITH offered AS (
    SELECT 'employees' AS table_name, employee_id AS row_id FROM employees
    UNION ALL SELECT 'stock_products', product_id FROM stock_products
    UNION ALL SELECT 'students', student_id FROM students
), findings AS (
    SELECT table_name, row_id, 1 AS precedence, 'TOO_LONG' AS code FROM ({COLUMN_CONFORMANCE})
    UNION ALL SELECT table_name, row_id, 2, 'FK' FROM ({ORPHAN_ROWS})
)
SELECT table_name, row_id, arg_min(code, precedence) AS error_code
FROM offered LEFT JOIN findings USING (table_name, row_id) GROUP BY ALL
"""

ADD_STUDENTS = """
SELECT seq, stu_id, stu_name, stu_dept, marks, ts AS created_on,
       CASE WHEN too_long THEN 'TOO_LONG' WHEN stu_id IS NULL THEN 'NULL_KEY'
            WHEN seq > min(seq) OVER (PARTITION BY stu_id, too_long) THEN 'DUPLICATE_KEY'
       END AS error_code
FROM (
    SELECT *, coalesce(length(stu_name) > 50 OR length(stu_dept) > 30, false) AS too_long
    FROM roster_requests
)
"""

ROSTER = (
    f"SELECT * EXCLUDE (seq, error_code) FROM ({ADD_STUDENTS}) WHERE error_code IS NULL"
)

LIST_STUDENTS = f"""
SELECT stu_id, row_number() OVER (ORDER BY stu_id) AS line_no,
       concat(stu_id, ' | ', stu_name, ' | ', stu_dept, ' | ', {format_trimmed_decimal("marks")}, ' | ',
              {format_report_date("created_on")}) AS line_text
FROM ({ROSTER})
"""

TEXT_DOCUMENT_LOAD = """
SELECT doc_id, source AS doc_name, length(text) AS content_length, sha256(text) AS content_sha256,
       false AS has_file, TIMESTAMP '2024-03-05' AS created_date
FROM documents WHERE coalesce(length(source), 0) <= 100
"""

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {key} AS key_value,
       IF({key} IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS violation, count(*) AS row_count,
       count(DISTINCT checked) AS version_count
FROM ({source_query}) AS checked GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key, source_query in [
        (
            "roster",
            "stu_id",
            "SELECT stu_id, stu_name, stu_dept, marks FROM roster_requests",
        ),
        ("customers", "customer_id", STAGE_CUSTOMERS),
        ("products", "product_id", STAGE_PRODUCTS),
    ]
)

CODE_LIST_LOAD = """
WITH offers AS (
    SELECT 'code_lists' AS table_name, code_id AS row_id, list_name, code_name FROM code_lists
    WHERE list_name IN ('DEPARTMENT', 'CATEGORY', 'SUBJECT')
    UNION ALL SELECT 'roster_requests', seq, 'DEPARTMENT', stu_dept FROM roster_requests
), judged AS (
    SELECT *, CASE WHEN length(code_name) > 50 THEN 'TOO_LONG'
        WHEN code_name IS NULL THEN 'NULL_KEY'
        WHEN row_number() OVER (PARTITION BY list_name, code_name ORDER BY table_name, row_id) > 1
        THEN 'DUPLICATE_KEY' END AS error_code
    FROM offers
)
SELECT table_name, row_id, list_name, code_name, stored_id, error_code
FROM judged LEFT JOIN (
    SELECT list_name, code_name,
           row_number() OVER (PARTITION BY list_name ORDER BY table_name, row_id) AS stored_id
    FROM judged WHERE error_code IS NULL
) USING (list_name, code_name)
"""
