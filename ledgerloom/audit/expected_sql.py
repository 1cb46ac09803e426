"""Independent DuckDB SQL reference implementations for testing the audit queries."""

from ledgerloom.exams.expected_sql import GRADE_AUDIT, VALIDATE_SUBMISSIONS
from ledgerloom.functions.expected_sql import month_start
from ledgerloom.inventory.expected_sql import STOCK_AUDIT, STOCK_LEDGER_QUARANTINE
from ledgerloom.payroll.expected_sql import RUN_PAYROLL, SALARY_AUDIT

STRICT_BATCH_GATE = " UNION ALL ".join(
    f"""
SELECT '{log_name}' AS log_name, (SELECT count(*) FROM {log_name}) AS request_count,
       failed_seq IS NULL AS is_committed, failed_seq, error_code,
       (SELECT count(*) FROM {log_name} WHERE seq < failed_seq) AS undone_requests
FROM (
    SELECT min(seq) AS failed_seq, arg_min(error_code, seq) AS error_code
    FROM ({validation_sql}) WHERE error_code IS NOT NULL
)"""
    for log_name, validation_sql in [
        ("payroll_requests", RUN_PAYROLL),
        ("stock_moves", STOCK_LEDGER_QUARANTINE),
        ("exam_requests", VALIDATE_SUBMISSIONS),
    ]
)

AUDIT_ACTIVITY = f"""
WITH changes(trail, record_id, step, change_date, changed_by) AS (
    SELECT 'salary', employee_id, new_basic_salary - old_basic_salary, change_date, changed_by
    FROM ({SALARY_AUDIT})
    UNION ALL
    SELECT 'stock', product_id, new_quantity - old_quantity, change_date, changed_by
    FROM ({STOCK_AUDIT})
    UNION ALL
    SELECT 'marks', result_id, new_marks - old_marks, change_date, changed_by FROM ({GRADE_AUDIT})
)
SELECT trail, changed_by, {month_start("change_date")} AS change_month, count(*) AS change_count,
       count(DISTINCT record_id) AS records_touched, count(*) FILTER (step > 0) AS raised,
       count(*) FILTER (step < 0) AS lowered, count(*) FILTER (step = 0) AS unchanged,
       count(*) FILTER (step IS NULL) AS with_null
FROM changes GROUP BY ALL
"""

REPEATED_CALLS = " UNION ALL ".join(
    f"""(
WITH calls AS (SELECT *, dense_rank() OVER (ORDER BY {payload_cols}, actor) AS same FROM {log_name})
SELECT '{log_name}' AS log_name, b.seq, b.ts, b.actor, max(a.seq) AS earlier_seq,
       arg_max(date_sub('second', a.ts, b.ts), a.seq) AS seconds_apart
FROM calls AS a JOIN calls AS b USING (same)
WHERE a.seq < b.seq AND abs(date_sub('second', a.ts, b.ts)) <= 600 GROUP BY ALL
)"""
    for log_name, payload_cols in [
        ("payroll_requests", "kind, employee_id, hra_pct, bonus, new_salary"),
        ("stock_moves", "product_id, movement_type, quantity"),
        ("exam_requests", "kind, student_id, subject_id, marks, target_seq"),
    ]
)


def _build_receipts_sql(
    log_name: str, validation_sql: str, applied_seqs_sql: str
) -> str:
    """Build receipts SQL for a log ingested in two batches. Neither subquery sees late requests."""
    return f"""(
WITH offered AS MATERIALIZED (
    SELECT *, IF(ts < '2023-11-15', 1, 2) AS run_no,
           run_no = 2 AND seq < (SELECT max(seq) FROM main.{log_name} WHERE ts < '2023-11-15') AS is_late
    FROM main.{log_name}
), {log_name} AS (SELECT * EXCLUDE (run_no, is_late) FROM offered WHERE is_late IS NOT TRUE)
SELECT '{log_name}' AS log_name, seq, run_no,
       CASE WHEN is_late OR code IS NOT NULL THEN 'REFUSED'
            WHEN seq IN ({applied_seqs_sql}) THEN 'APPLIED' ELSE 'IGNORED' END AS outcome,
       IF(is_late, 'LATE', code) AS error_code
FROM offered LEFT JOIN (SELECT seq, error_code AS code FROM ({validation_sql})) USING (seq)
)"""


_APPLIED_PAYROLL_SEQS = """SELECT seq FROM payroll_requests JOIN employees USING (employee_id)
    WHERE kind IN ('PAY', 'SET_SALARY')"""
_ACCEPTED_SUBMISSION_SEQS = (
    f"SELECT seq FROM ({VALIDATE_SUBMISSIONS}) WHERE error_code IS NULL"
)
_APPLIED_CORRECTION_SEQS = f"""SELECT seq FROM exam_requests
    WHERE kind = 'CORRECT' AND target_seq < seq AND target_seq IN ({_ACCEPTED_SUBMISSION_SEQS})"""

REQUEST_RECEIPTS = " UNION ALL ".join(
    [
        _build_receipts_sql("payroll_requests", RUN_PAYROLL, _APPLIED_PAYROLL_SEQS),
        _build_receipts_sql(
            "stock_moves", STOCK_LEDGER_QUARANTINE, "SELECT seq FROM stock_moves"
        ),
        _build_receipts_sql(
            "exam_requests",
            VALIDATE_SUBMISSIONS,
            f"{_ACCEPTED_SUBMISSION_SEQS} UNION ALL {_APPLIED_CORRECTION_SEQS}",
        ),
    ]
)
