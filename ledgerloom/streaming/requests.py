"""Streaming jobs for payroll and exam requests.

Each micro-batch is an incremental run of the batch job, so both modes share the same tables and IDs
and either can resume from the other. Rows within a batch may be in any order. A request that
arrives after a later one has been applied is quarantined as `LATE`, unless it already has a receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans import exam_processing, payroll_cycle
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Run, Warehouse
from ledgerloom.streaming.batches import start_foreach_batch


def start_payroll_stream(
    warehouse: Warehouse,
    employees: DataFrame,
    requests: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update salaries, payslips and the salary audit as requests arrive."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        payroll_cycle.post_payroll(run, employees, materialize(batch), "quarantine")

    return start_foreach_batch(requests, warehouse, "payroll", process_batch, every)


def start_exam_results_stream(
    warehouse: Warehouse,
    subjects: DataFrame,
    students: DataFrame,
    requests: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Record exam results as they arrive and merge corrections into existing results."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        exam_processing.post_exams(
            run, subjects, students, materialize(batch), "quarantine"
        )

    return start_foreach_batch(
        requests, warehouse, "exam_results", process_batch, every
    )
