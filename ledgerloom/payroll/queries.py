"""Predefined payroll queries over a directory of input tables.

Queries that write tables use a temporary warehouse and return the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import REPORTING_TIME
from ledgerloom.operators.ordering import split_into_ranges
from ledgerloom.payroll import payslips
from ledgerloom.plans.payslip_recalculation import recalculate_payslips
from ledgerloom.plans.steps import materialise_outcomes
from ledgerloom.sources import tables
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse, round_trip_table


def _read_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "employees"), read_table(
        spark, input_dir, "payroll_requests"
    )


def _read_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    return tables.departments(read_table(spark, input_dir, "code_lists"))


def salary_tax(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the tax on each employee's initial salary."""
    return payslips.salary_tax(read_table(spark, input_dir, "employees"))


def payroll_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the full log and return the active payslips, without writing any tables."""
    return payslips.payroll_replay(*_read_inputs(spark, input_dir), "quarantine").drop(
        "seq"
    )
