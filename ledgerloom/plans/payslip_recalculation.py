"""Reissue payslips cancelled by salary changes, using current salaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from ledgerloom.payroll import payslips
from ledgerloom.plans.payroll_cycle import EMPLOYEES, LOG, PAYSLIPS
from ledgerloom.plans.receipts import APPLIED, receipts_of
from ledgerloom.plans.steps import next_id, reserve_ids
from ledgerloom.sources.scratch import materialize_and_count
from ledgerloom.sources.warehouse import Run, Warehouse

REISSUES = "payroll.reissued_payslips"


def recalculate_payslips(
    warehouse: Warehouse,
    employees: DataFrame,
    requests: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Reissue a payslip for each accepted pay request that has none stored, and return the new ones.

    `employees` and `requests` are the initial salaries and the request log passed to the payroll
    job. They are used to recompute the cancelled payslips and derive the difference in net pay.
    Rerunning issues no payslips until another salary changes.
    """
    with warehouse.run() as run:
        applied = run.read(receipts_of(LOG)).filter(col("outcome") == APPLIED)
        issued = payslips.run_payroll(
            employees, requests.join(applied, "seq", "left_semi")
        )
        cancelled, cancelled_count = materialize_and_count(
            _get_latest_payslips(run, issued)
            .join(run.read(PAYSLIPS), "seq", "left_anti")
            .join(requests.select("seq", "employee_id", "hra_pct", "bonus"), "seq")
        )
        reissued = payslips.reissue_payslips(
            run.read(EMPLOYEES), cancelled, next_id(run, PAYSLIPS), now
        )
        after_seq = lit(run.counters.get(f"{LOG}.last_seq")).cast("bigint")
        run.append(REISSUES, reissued.withColumn("after_seq", after_seq))

        appended = run.read_appended(REISSUES)
        run.append(
            PAYSLIPS,
            appended.select(*payslips.PAYSLIP_COLUMNS, "seq"),
            layout="employee_id",
        )
        reserve_ids(run, PAYSLIPS, cancelled_count)
        return appended.drop("seq", "after_seq")


def _get_latest_payslips(run: Run, issued: DataFrame) -> DataFrame:
    """Return `seq, old_payslip_id, old_net_salary` for the latest payslip issued per request."""
    latest = issued.select("seq", "payslip_id", "net_salary")
    if run.has(REISSUES):
        prior_reissues = run.read(REISSUES)
        # Each prior recalculation reserved an id range, which offsets the ids of later requests.
        reissue_counts = prior_reissues.groupBy("after_seq").count().collect()
        id_offset = sum(
            when(col("seq") > seq, count).otherwise(0) for seq, count in reissue_counts
        )
        latest = (
            latest.withColumn("payslip_id", col("payslip_id") + id_offset)
            .union(prior_reissues.select(*latest.columns))
            .groupBy("seq")
            .agg(F.max("payslip_id"), max_by("net_salary", "payslip_id"))
        )
    return latest.toDF("seq", "old_payslip_id", "old_net_salary")
