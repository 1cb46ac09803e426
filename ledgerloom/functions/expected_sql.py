"""DuckDB expression builders shared by the reference SQL for expected query results."""

from __future__ import annotations

from collections.abc import Sequence

FULL_NAME = "concat(first_name, ' ', last_name)"


def month_start(date_expr: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of the month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def format_report_date(date_expr: str) -> str:
    """Return SQL that formats a date for reports, e.g. `05-MAR-2024`."""
    return f"upper(strftime({date_expr}, '%d-%b-%Y'))"


def rounded_mean(total: str, count: str) -> str:
    """Return SQL for the mean rounded to two decimal places.

    Computed in integer cents because DuckDB divides decimals as doubles.
    """
    cents = f"CAST({total} * 100 AS HUGEINT)"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"CAST(CAST({rounded} AS DECIMAL(35, 0)) * 0.01 AS DECIMAL(38, 2))"


def format_trimmed_decimal(number: str) -> str:
    """Return SQL that formats a decimal without leading or trailing zeros."""
    digits = f"rtrim(trim(CAST(abs({number}) AS VARCHAR), '0'), '.')"
    return f"CASE sign({number}) WHEN 0 THEN '0' WHEN 1 THEN {digits} ELSE '-' || {digits} END"


def format_grouped_digits(number: str) -> str:
    """Return SQL that formats an integer from 0 to 9999999 with Indian (2-2-3) digit grouping."""
    n = f"CAST({number} AS BIGINT)"
    return f"""CASE
        WHEN {n} >= 100000 THEN printf('%d,%02d,%03d', {n} // 100000, {n} // 1000 % 100, {n} % 1000)
        WHEN {n} >= 1000 THEN printf('%d,%03d', {n} // 1000, {n} % 1000)
        ELSE CAST({n} AS VARCHAR) END"""


def build_report_lines_sql(
    parents_sql: str,
    details_sql: str,
    key: str,
    border_width: int,
    headings: Sequence[str],
) -> str:
    """Build SQL that returns numbered report lines for each parent row.

    `details_sql` must return the `key` column, `row_no` and `line_text`. `headings` holds the title
    expression, the column header and the separator line.
    """
    border = f"repeat('=', {border_width})"
    title, header, separator = headings
    return f"""
SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY part, place) AS line_no, line_text
FROM (
    SELECT {key}, 1 AS part, unnest(range(6)) AS place,
           unnest(['', {border}, {title}, {border}, '{header}', '{separator}']) AS line_text
    FROM ({parents_sql})
    UNION ALL SELECT {key}, 2, row_no, line_text FROM ({details_sql})
    UNION ALL SELECT {key}, 3, 0, {border} FROM ({parents_sql})
)"""


def code_list(entity: str) -> str:
    """Return SQL that selects the departments, categories or subjects from `code_lists`."""
    return f"""SELECT code_id AS {entity}_id, code_name AS {entity}_name, max_marks
        FROM code_lists WHERE list_name = '{entity.upper()}'"""
