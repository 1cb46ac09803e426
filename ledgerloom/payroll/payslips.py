"""Pay runs and salary changes, applied in `seq` order.

A `PAY` request issues a payslip using the salary in effect at that point. A `SET_SALARY` request
updates the salary and cancels all of the employee's earlier payslips. Amounts are neither
validated nor rounded, and a null operand produces a payslip with a null amount.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from ledgerloom.functions.dates import wall_clock
from ledgerloom.operators.joins import (
    hint_shuffle_hash_join,
    lookup_join,
    null_safe_anti_join,
)
from ledgerloom.operators.ordering import (
    Ordering,
    assign_keys,
    next_non_null,
    previous_non_null,
)
from ledgerloom.operators.refusals import NOT_FOUND, OnError, enforce_error_policy

PAY = "PAY"
SET_SALARY = "SET_SALARY"

# A scale of 8 holds the exact product of a scale-2 salary and a scale-4 percentage.
AMOUNT_TYPE = "decimal(24,8)"
AMOUNT_COLUMNS = ("hra", "bonus", "tax", "net_salary")
PAYSLIP_COLUMNS = ("payslip_id", "employee_id", "pay_date", *AMOUNT_COLUMNS)


class TaxRule(NamedTuple):
    """A two-rate tax rule. Above the threshold, the higher rate applies to the entire salary."""

    threshold: Decimal = Decimal(50000)
    lower_rate: Decimal = Decimal("0.10")
    higher_rate: Decimal = Decimal("0.20")

    def on(self, salary_col: str) -> str:
        """Return a SQL expression for the tax on `salary_col`."""
        rate = f"IF({salary_col} <= {self.threshold:f}, {self.lower_rate:f}, {self.higher_rate:f})"
        return f"CAST({salary_col} * {rate} AS {AMOUNT_TYPE})"


STANDARD_TAX = TaxRule()


def salary_tax(employees: DataFrame, tax: TaxRule = STANDARD_TAX) -> DataFrame:
    """Compute the tax on each employee's basic salary."""
    return employees.selectExpr(
        "employee_id", "basic_salary", f"{tax.on('basic_salary')} AS tax"
    )


def get_rejected_requests(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the pay requests for a null or unknown employee, with their `error_code`."""
    unmatched_df = _filter_pay_requests(requests).join(
        hint_shuffle_hash_join(employees), "employee_id", "left_anti"
    )
    return unmatched_df.selectExpr(*requests.columns, f"'{NOT_FOUND}' AS error_code")


def get_request_outcomes(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every request with an `applied` flag and, if rejected, an `error_code`."""
    known_employees = employees.selectExpr("employee_id", "true AS is_known")
    return lookup_join(
        requests, hint_shuffle_hash_join(known_employees), "employee_id", "left"
    ).selectExpr(
        *requests.columns,
        f"is_known AND kind IN ('{PAY}', '{SET_SALARY}') AS applied",
        f"IF(kind = '{PAY}' AND is_known IS NULL, '{NOT_FOUND}', NULL) AS error_code",
    )


def compute_payslip_amounts(
    employees: DataFrame, requests: DataFrame, tax: TaxRule = STANDARD_TAX
) -> DataFrame:
    """Compute the amounts of all issued payslips, including cancelled ones, without assigning ids."""
    return _with_pay_amounts(
        _with_effective_salary(employees, requests).filter("error_code IS NULL"), tax
    )


def run_payroll(
    employees: DataFrame,
    requests: DataFrame,
    on_error: OnError = "raise",
    *,
    first_id: int = 1,
    tax: TaxRule = STANDARD_TAX,
) -> DataFrame:
    """Return one row per pay request: its payslip, or an `error_code` if the employee is unknown.

    `reset_seq` and `reset_date` identify the salary change that later cancels the payslip, if any.
    Ids are assigned before cancellation, so cancelled payslips leave gaps.
    """
    enforce_error_policy(get_rejected_requests(employees, requests), on_error)
    pay_requests = _with_effective_salary(employees, requests)
    numbered_df = assign_keys(
        pay_requests,
        "payslip_id",
        ["seq"],
        first_id,
        where=isnull("error_code"),
        like=requests,
    )
    return _with_pay_amounts(numbered_df, tax).select(
        "seq",
        "payslip_id",
        "employee_id",
        "pay_date",
        "basic_salary",
        *AMOUNT_COLUMNS,
        "error_code",
        "reset_seq",
        "reset_date",
    )


def payroll_replay(
    employees: DataFrame,
    requests: DataFrame,
    on_error: OnError = "raise",
    *,
    first_id: int = 1,
    tax: TaxRule = STANDARD_TAX,
) -> DataFrame:
    """Replay the full log and return the active payslips, each with the `seq` of its request.

    Only payslips issued after an employee's last salary change remain active, and they all use the
    final salary. Unlike `run_payroll`, this therefore needs no point-in-time salary lookup.
    """
    enforce_error_policy(get_rejected_requests(employees, requests), on_error)
    latest_changes = (
        requests.filter(f"kind = '{SET_SALARY}'")
        .groupBy("employee_id")
        .agg(
            expr("max(seq) AS changed_seq"),
            expr("max_by(new_salary, seq) AS changed_to"),
        )
    )
    final_salaries = employees.join(
        hint_shuffle_hash_join(latest_changes), "employee_id", "left"
    ).selectExpr(
        "employee_id",
        "changed_seq",
        "IF(changed_seq IS NULL, basic_salary, changed_to) AS basic_salary",
    )
    issued_df = lookup_join(
        _filter_pay_requests(requests),
        hint_shuffle_hash_join(final_salaries),
        "employee_id",
    )
    numbered_df = assign_keys(issued_df, "payslip_id", ["seq"], first_id, like=requests)
    active_df = numbered_df.filter("changed_seq IS NULL OR changed_seq < seq")
    return _with_pay_amounts(active_df, tax).select(*PAYSLIP_COLUMNS, "seq")


def reset_payslips(payslips: DataFrame, salary_changes: DataFrame) -> DataFrame:
    """Drop the existing payslips of employees who appear in `salary_changes`."""
    return null_safe_anti_join(
        payslips, salary_changes.select("employee_id").dropna().distinct()
    )


def reissue_payslips(
    employees: DataFrame,
    cancelled_df: DataFrame,
    first_id: int,
    now: datetime | None = None,
    tax: TaxRule = STANDARD_TAX,
) -> DataFrame:
    """Reissue each cancelled payslip at the current salary, assigning ids in the original order.

    `cancelled_df` must have `old_payslip_id, old_net_salary` and the original request's `seq,
    employee_id, hra_pct, bonus`.
    """
    with_salary_df = lookup_join(
        cancelled_df, employees.select("employee_id", "basic_salary"), "employee_id"
    )
    numbered_df = assign_keys(
        with_salary_df, "payslip_id", ["old_payslip_id"], first_id, like=cancelled_df
    )
    return _with_pay_amounts(
        numbered_df.withColumn("ts", wall_clock(now)), tax
    ).selectExpr(
        *("payslip_id", "old_payslip_id", "employee_id", "pay_date", "basic_salary"),
        *AMOUNT_COLUMNS,
        "old_net_salary",
        f"CAST(net_salary - old_net_salary AS {AMOUNT_TYPE}) AS net_difference",
        "seq",
    )


def _filter_pay_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(f"kind = '{PAY}'")


def _with_effective_salary(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Return pay requests with their `basic_salary` or `error_code`, and the next salary change."""
    initial_salaries = employees.selectExpr(
        "employee_id", "struct(basic_salary AS salary) AS opening"
    )
    payroll_requests = requests.filter(f"kind IN ('{PAY}', '{SET_SALARY}')")
    is_change = expr(f"kind = '{SET_SALARY}' AND opening IS NOT NULL")
    timeline_df = Ordering.fit(requests, ["seq"], "employee_id").scan(
        payroll_requests.join(initial_salaries, "employee_id", "left"),
        changed=previous_non_null(
            when(is_change, expr("struct(new_salary AS salary)"))
        ),
        reset=next_non_null(when(is_change, struct("seq", "ts"))),
    )
    return _filter_pay_requests(timeline_df).selectExpr(
        *requests.columns,
        "coalesce(changed, opening).salary AS basic_salary",
        f"IF(opening IS NULL, '{NOT_FOUND}', NULL) AS error_code",
        "reset.seq AS reset_seq",
        "reset.ts AS reset_date",
    )


def _with_pay_amounts(pay_requests: DataFrame, tax: TaxRule) -> DataFrame:
    """Add the pay date and amount columns to pay requests that already have a `basic_salary`."""
    pay_cols = {
        "pay_date": col("ts"),
        "hra": expr(f"CAST(basic_salary * hra_pct * 0.01 AS {AMOUNT_TYPE})"),
        "bonus": expr(f"CAST(bonus AS {AMOUNT_TYPE})"),
        "tax": expr(tax.on("basic_salary")),
    }
    net_salary = (
        f"CAST(basic_salary + hra + bonus - tax AS {AMOUNT_TYPE}) AS net_salary"
    )
    return pay_requests.withColumns(pay_cols).selectExpr("*", net_salary)
