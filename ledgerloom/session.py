"""SparkSession builder and the default configuration the jobs expect."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    # Streaming state may outgrow the heap. Changelog checkpointing uploads only each batch's changes.
    f"{_STATE_STORE}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Numeric overflow must fail the job instead of wrapping around or producing null.
    "spark.sql.ansi.enabled": "true",
    # AQE plans joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Write accepted and rejected rows concurrently to avoid sorting by output partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Every micro-batch reruns the same stages, more of them than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured."""
    return _use_default_conf(spark, f"{_STATE_STORE}.providerClass", _ROCKSDB_PROVIDER)


def use_eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query in this context as soon as it finishes.

    By default they remain until the next garbage collection, which only helps if the query is rerun.
    A query that has written a table is never rerun.
    """
    return _use_default_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """List files with one task per core, not per folder, for readers created in this context."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return _use_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


@contextmanager
def _use_default_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    if spark.conf.get(setting, None):
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
