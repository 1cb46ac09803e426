"""Tests for payroll processing. All employees and salaries are synthetic."""

from decimal import Decimal

import pytest

from ledgerloom.operators.refusals import Refused
from ledgerloom.payroll import payslips
from tests.support import (
    NOW,
    column,
    make_df,
    rows,
)


def pay(employee_id, percent=10, bonus=0):
    return "PAY", employee_id, percent, bonus, None


def set_salary(employee_id, salary):
    return "SET_SALARY", employee_id, None, None, salary


def log(*requests):
    numbered = enumerate(requests, 1)
    return make_df(
        "payroll_requests",
        *((seq, NOW, *request, "tester") for seq, request in numbered)
    )


MONTH_END_REQUESTS = [
    pay(1, 10, 5000),
    pay(2, 10, 2000),
    pay(3, 12, 3000),
    pay(4, 15, 10000),
    pay(5, 20, 15000),
    set_salary(1, 65000),
    pay(1, 10, 5000),
]


@pytest.fixture
def departments(spark):
    names = enumerate(["IT", "HR", "SALES", "FINANCE"], 1)
    return make_df("department_id bigint, department_name string", *names)


@pytest.fixture
def employees(spark):
    return make_df(
        "employees",
        (1, "Ada", "Marsh", 1, NOW, 60000),
        (2, "Ben", "Okoro", 1, NOW, 45000),
        (3, "Cleo", None, 2, NOW, 50000),
        (4, "Dev", "Rao", 3, NOW, 70000),
        (5, "Eli", "Stone", 4, NOW, 80000),
    )


def test_higher_tax_rate_applies_to_entire_salary(spark):
    employees_df = make_df(
        "employee_id int, basic_salary decimal(10,2)", (1, 50000), (2, "50000.01"), (3,)
    )
    taxes = column(payslips.salary_tax(employees_df), "tax", "employee_id")
    assert taxes == [5000, Decimal("10000.002"), None]


def test_payroll_accepts_null_amounts_and_rejects_unknown_employees(employees):
    requests_df = log(pay(9), pay(1, bonus=None), set_salary(1, None), pay(1))
    pay_run_df = payslips.run_payroll(employees, requests_df, "quarantine")
    assert rows(pay_run_df, "seq", "payslip_id", "tax", "net_salary", "error_code") == [
        (1, None, None, None, "NOT_FOUND"),
        (2, 1, 12000, None, None),
        (4, 2, None, None, None),
    ]
    with pytest.raises(Refused, match="NOT_FOUND"):
        payslips.run_payroll(employees, requests_df)
