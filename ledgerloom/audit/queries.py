"""Predefined queries across the payroll, stock and exam logs in a folder of input tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.audit import anomalies, repeats, trails
from ledgerloom.concurrency import run_concurrently
from ledgerloom.exams import results
from ledgerloom.exams.queries import read_exam_inputs
from ledgerloom.functions.dates import wall_clock
from ledgerloom.inventory import ledger
from ledgerloom.operators.summaries import union_with_label
from ledgerloom.plans.batch_gate import run_batch_atomically
from ledgerloom.sources.tables import InputFolder, read_table
from ledgerloom.sources.warehouse import Warehouse


def repeated_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate requests in the payroll, stock and exam logs."""
    logs = ("payroll_requests", "stock_moves", "exam_requests")
    duplicates = {
        log: repeats.find_repeated_calls(read_table(spark, folder, log)) for log in logs
    }
    return union_with_label(duplicates, "log_name")
