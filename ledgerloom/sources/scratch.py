"""Intermediate tables, kept in the shared folder named by `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer
its true size, so later joins pick their strategy from facts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.concurrency import run_concurrently
from ledgerloom.sources.filesystem import ManagedFolder

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "ledgerloom")
    folder.remove_at_exit()
    return folder.path


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark, get_checkpoint_folder(spark)
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Required for long-running jobs."""
    folder = ManagedFolder(spark, _get_current_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame that reads them back.

    To keep the result after a scope exits, pass a `new_scratch_path` obtained before entering it.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, where: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `where` during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"count_if({where}) AS rows"))
    )
    return materialized_df, observation.get["rows"]


def materialize_and_cache_count(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and cache the count, so `get_row_count` on the result triggers no job."""
    materialized_df, row_count = materialize_and_count(rows)
    _row_counts[materialized_df] = row_count
    return materialized_df


def get_row_count(rows: DataFrame) -> int:
    """Return the row count, computed once per DataFrame and then cached."""
    if rows not in _row_counts:
        _row_counts[rows] = rows.count()
    return _row_counts[rows]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
