"""Run a request log as a single atomic batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ledgerloom.operators.refusals import Refused
from ledgerloom.sources.warehouse import Warehouse


def run_batch_atomically(
    warehouse: Warehouse,
    post_batch: Callable[..., None],
    master_tables: list[DataFrame],
    requests: DataFrame,
) -> DataFrame:
    """Commit a batch only if no request is rejected, and return a one-row status summary.

    `post_batch` is `post_payroll`, `post_stock` or `post_exams`, and `master_tables` are its input
    tables. Each of these functions validates the whole batch before its first write.
    """
    failed_seq = error_code = None
    try:
        with warehouse.run() as run:
            post_batch(run, *master_tables, requests, "raise")
    except Refused as error:
        failed_seq, error_code = error.position, error.error_code
    failed_seq_col = lit(failed_seq).cast("bigint")
    return requests.agg(
        count("*").alias("request_count"),
        lit(error_code is None).alias("is_committed"),
        failed_seq_col.alias("failed_seq"),
        lit(error_code).cast("string").alias("error_code"),
        count_if(col("seq") < failed_seq_col).alias("undone_requests"),
    )
