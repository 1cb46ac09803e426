"""Shuffle partition sizing based on row count.

Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed
size, so the data each task sorts or hashes would grow with the input. An explicit count passed to
`repartition` is preserved.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.ledgerloom.rowsPerTask"
MAX_TASKS = 8_192

_TASK_ROWS = 1_000_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows a task sorts or hashes, assuming about 100 bytes per row."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks for `row_count` rows, or None if Spark's defaults suffice."""
    required_tasks = math.ceil(row_count / rows_per_task(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(shuffle_partitions, min(required_tasks, MAX_TASKS))


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition `df` by `keys`, using the count from `estimate_task_count` if there is one."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
