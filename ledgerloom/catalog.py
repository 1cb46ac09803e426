"""Make published tables and the business rules available to Spark SQL in the current session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.exams.results import grade_sql
from ledgerloom.inventory.ledger import stock_status_sql
from ledgerloom.payroll.payslips import AMOUNT_TYPE, STANDARD_TAX
from ledgerloom.plans import sales_refresh
from ledgerloom.sources.warehouse import Warehouse

_DECIMAL_TYPE = "decimal(25,6)"


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register a temp view for each published table and sales report, and return the view names.

    `payroll.payslips` becomes `payroll_payslips`. Views are pinned to the table version at
    registration time, so call this again to pick up later runs.
    """
    table_names = warehouse.table_names()
    view_names = [name.replace(".", "_") for name in table_names]
    for name, view_name in zip(table_names, view_names):
        warehouse.read(name).createOrReplaceTempView(view_name)
    if {sales_refresh.FACT_SALES, sales_refresh.DIM_CUSTOMERS} <= set(table_names):
        view_names += sales_refresh.define_views(warehouse)
    return view_names


def register_functions(spark: SparkSession) -> None:
    """Register `salary_tax(salary)`, `exam_grade(marks, max_marks)` and `stock_status(quantity)`.

    Spark inlines these SQL UDFs, so they add no overhead over the underlying expressions.
    """
    functions = {
        f"salary_tax(salary {_DECIMAL_TYPE}) RETURNS {AMOUNT_TYPE}": STANDARD_TAX.on(
            "salary"
        ),
        f"exam_grade(marks {_DECIMAL_TYPE}, most {_DECIMAL_TYPE}) RETURNS string": grade_sql(
            "marks", "most"
        ),
        f"stock_status(quantity {_DECIMAL_TYPE}) RETURNS string": stock_status_sql(
            "quantity"
        ),
    }
    for signature, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
