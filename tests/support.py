"""Helpers for building small DataFrames and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.ordering import MIN_SLICE_ROWS_SETTING
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.tables import SCHEMAS

NOW = datetime(2024, 3, 5)


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples, padding short tuples with nulls.

    `schema` is a DDL string or the name of an input table.
    """
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def coerce(field, value):
        is_decimal = pa.types.is_decimal(field.type) and value is not None
        return Decimal(str(value)) if is_decimal else value

    typed_rows = [
        {f.name: coerce(f, value) for f, value in zip(fields, record)}
        for record in records
    ]
    return pa.Table.from_pylist(typed_rows, fields)


def make_df(schema: str, *records) -> DataFrame:
    ddl = SCHEMAS.get(schema, schema)
    # The active session may be the clone that a streaming query used for its micro-batches.
    return SparkSession.builder.getOrCreate().createDataFrame(
        make_arrow_table(schema, records), ddl
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    return [row[-1] for row in rows(df, order_by or name, name)]


def read_text_table(warehouse, name: str) -> list[str]:
    """Return the lines of a text table, reading its part files in filename order."""
    (table_dir,) = warehouse.locations(name)
    part_files = sorted(Path(table_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def database(parquet_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in parquet_dir.glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_checks_concurrently(request, check) -> dict:
    """Run `check(name)` concurrently for each selected test that uses the requesting fixture.

    Small queries spend most of their time waiting on each other's stages. Returns futures keyed
    by name; each test calls `result()` to get its outcome.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    names = [
        t.callspec.params["name"]
        for t in tests
        if request.fixturename in t.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


@contextmanager
def setting(spark: SparkSession, name: str, value: str | None):
    """Temporarily override a Spark config, or unset it if `value` is None."""

    def set_conf(new_value: str | None) -> None:
        spark.conf.unset(name) if new_value is None else spark.conf.set(name, new_value)

    original_value = spark.conf.get(name, None)
    set_conf(value)
    try:
        yield
    finally:
        set_conf(original_value)


def force_small_slices(spark: SparkSession):
    """Force tiny groups to be split into slices, as large groups are in production."""
    return setting(spark, MIN_SLICE_ROWS_SETTING, "2")


def force_many_files(spark: SparkSession):
    """Disable AQE partition coalescing so tiny tables produce as many files as large ones."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield plans


@contextmanager
def stopped_before_publishing():
    """Inject a failure between the data writes and the manifest commit, and expect it to raise."""

    def fail(*_):
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(FileSystem, "create_text", fail)
        yield
