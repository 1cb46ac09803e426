"""Independent DuckDB SQL reference implementations of the payroll queries, used by the tests."""

from ledgerloom.functions.expected_sql import (
    FULL_NAME,
    code_list,
    build_report_lines_sql,
    format_grouped_digits,
    month_start,
    format_report_date,
)

_TAX_EXPR = "CAST(basic_salary * IF(basic_salary <= 50000, 0.1, 0.2) AS DECIMAL(24, 8))"
_SALARY_CHANGES = "FROM payroll_requests WHERE kind = 'SET_SALARY'"

SALARY_TAX = f"SELECT employee_id, basic_salary, {_TAX_EXPR} AS tax FROM employees"

RUN_PAYROLL = f"""
WITH calls AS (
    SELECT pay.*, e.employee_id IS NOT NULL AS known,
           IF(known AND change.seq IS NOT NULL, change.new_salary, e.basic_salary) AS basic_salary
    FROM (FROM payroll_requests WHERE kind = 'PAY') AS pay
    ASOF LEFT JOIN ({_SALARY_CHANGES}) AS change
      ON change.employee_id = pay.employee_id AND change.seq < pay.seq
    LEFT JOIN employees AS e ON e.employee_id = pay.employee_id
)
SELECT seq, IF(known, row_number() OVER (PARTITION BY known ORDER BY seq), NULL) AS payslip_id,
       employee_id, ts AS pay_date, basic_salary,
       CAST(CAST(basic_salary AS DECIMAL(20, 2)) * hra_pct * 0.01 AS DECIMAL(24, 8)) AS hra,
       CAST(bonus AS DECIMAL(24, 8)) AS bonus, {_TAX_EXPR} AS tax,
       CAST(basic_salary + hra + bonus - tax AS DECIMAL(24, 8)) AS net_salary,
       IF(known, NULL, 'NOT_FOUND') AS error_code
FROM calls
"""

_ISSUED_PAYSLIPS = f"""
SELECT slip.*, change.seq AS reset_seq, change.ts AS reset_date
FROM (FROM ({RUN_PAYROLL}) WHERE error_code IS NULL) AS slip
ASOF LEFT JOIN ({_SALARY_CHANGES}) AS change
  ON change.employee_id = slip.employee_id AND change.seq > slip.seq
"""

PAYROLL_REPLAY = f"""
SELECT payslip_id, employee_id, pay_date, hra, bonus, tax, net_salary
FROM ({_ISSUED_PAYSLIPS}) WHERE reset_seq IS NULL
"""

RESET_PAYSLIPS = f"""
SELECT payslip_id, employee_id, pay_date, net_salary, reset_seq, reset_date
FROM ({_ISSUED_PAYSLIPS}) WHERE reset_seq IS NOT NULL
"""

APPLY_SALARY_CHANGES = f"""
SELECT employee_id, first_name, last_name, department_id, hire_date,
       IF(count(seq) = 0, basic_salary, last(new_salary ORDER BY seq)) AS basic_salary,
       count(seq) AS change_count
FROM employees LEFT JOIN ({_SALARY_CHANGES}) USING (employee_id)
GROUP BY 1, 2, 3, 4, 5, employees.basic_salary
"""

PAYSLIP_RECALCULATION = f"""
SELECT (SELECT count(*) FROM ({_ISSUED_PAYSLIPS})) + row_number() OVER (ORDER BY old_payslip_id)
           AS payslip_id,
       old_payslip_id, employee_id, TIMESTAMP '2024-03-05' AS pay_date, basic_salary,
       CAST(CAST(basic_salary AS DECIMAL(20, 2)) * hra_pct * 0.01 AS DECIMAL(24, 8)) AS hra, bonus,
       {_TAX_EXPR} AS tax, CAST(basic_salary + hra + bonus - tax AS DECIMAL(24, 8)) AS net_salary,
       old_net_salary, CAST(net_salary - old_net_salary AS DECIMAL(24, 8)) AS net_difference
FROM (
    SELECT seq, payslip_id AS old_payslip_id, employee_id, bonus, net_salary AS old_net_salary
    FROM ({_ISSUED_PAYSLIPS}) WHERE reset_seq IS NOT NULL
) JOIN (SELECT seq, hra_pct FROM payroll_requests) USING (seq)
JOIN (SELECT employee_id, basic_salary FROM ({APPLY_SALARY_CHANGES})) USING (employee_id)
"""

_SALARY_TRANSITIONS = f"""
SELECT *, lag(new_salary, 1, basic_salary) OVER (PARTITION BY employee_id ORDER BY seq)
              AS old_salary
FROM ({_SALARY_CHANGES}) JOIN employees USING (employee_id)
"""

SALARY_AUDIT = f"""
SELECT row_number() OVER (ORDER BY seq) AS audit_id, employee_id, old_salary AS old_basic_salary,
       new_salary AS new_basic_salary, ts AS change_date, actor AS changed_by
FROM ({_SALARY_TRANSITIONS})
"""

SALARY_HISTORY = f"""
SELECT employee_id, row_number() OVER career AS period_no, basic_salary, seq AS from_seq,
       lead(seq) OVER career AS to_seq, ts AS valid_from, lead(ts) OVER career AS valid_to
FROM (
    SELECT employee_id, new_salary AS basic_salary, seq, ts
    FROM ({_SALARY_TRANSITIONS}) WHERE old_salary IS DISTINCT FROM new_salary
    UNION ALL SELECT employee_id, basic_salary, NULL, hire_date FROM employees
) WINDOW career AS (PARTITION BY employee_id ORDER BY seq NULLS FIRST)
"""

DEPARTMENT_REPORT = f"""
SELECT department_id, department_name,
       row_number() OVER (PARTITION BY department_id ORDER BY pay_date, payslip_id) AS row_no,
       payslip_id, {FULL_NAME} AS employee_name, net_salary, pay_date
FROM ({PAYROLL_REPLAY}) JOIN employees USING (employee_id)
JOIN ({code_list("department")}) USING (department_id)
"""

_STATEMENT_DETAILS = f"""
SELECT department_id, row_no,
       IF(abs(whole) > 9999999, repeat('#', 10),
          IF(whole < 0, '-', '') || {format_grouped_digits("abs(whole)")}) AS amount,
       concat(rpad(employee_name, 25, ' '), ' | ', lpad(amount, 15, ' '), ' | ',
              {format_report_date("pay_date")}) AS line_text
FROM (SELECT *, round(net_salary) AS whole FROM ({DEPARTMENT_REPORT}))
"""

DEPARTMENT_REPORT_LINES = build_report_lines_sql(
    code_list("department"),
    _STATEMENT_DETAILS,
    "department_id",
    46,
    [
        "'DEPARTMENT SALARY REPORT : ' || department_name",
        "EMPLOYEE                  |      NET SALARY | DATE",
        "--------------------------+-----------------+-----------",
    ],
)

PAYROLL_COST_BY_MONTH = f"""
SELECT department_id, pay_month, count(*) AS payslips,
       count(DISTINCT employee_id) AS employees_paid,
       count(DISTINCT employee_id) FILTER (slips > 1) AS paid_repeatedly,
       count(*) - count(net_salary) AS null_net_payslips, sum(hra) AS hra_total,
       sum(bonus) AS bonus_total, sum(tax) AS tax_total, sum(net_salary) AS net_total
FROM (
    SELECT *, {month_start("pay_date")} AS pay_month,
           count(*) OVER (PARTITION BY employee_id, pay_month) AS slips
    FROM ({RUN_PAYROLL}) WHERE error_code IS NULL
) JOIN employees USING (employee_id) GROUP BY ALL
"""
