"""Pipeline steps shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from ledgerloom.operators.joins import hint_shuffle_join
from ledgerloom.sources.warehouse import Route, Run, Warehouse


def read_with_new_rows(
    run: Run, table: str, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the existing rows of `table` plus `incoming` rows with new keys, flagged by `is_new`."""
    if not run.has(table):
        return incoming.withColumn("is_new", lit(True))
    existing = run.read(table)
    new_rows = incoming.join(hint_shuffle_join(existing), key, "left_anti").withColumn(
        "is_new", lit(True)
    )
    return existing.withColumn("is_new", lit(False)).unionByName(new_rows)


def upsert_changed_rows(run: Run, table: str, updated: DataFrame, key: str) -> None:
    """Upsert the rows from `read_with_new_rows` that are new or have a positive `change_count`."""
    changed = updated.filter("is_new OR change_count > 0")
    run.upsert(table, changed.drop("is_new", "change_count"), [key])


def next_id(run: Run, table: str) -> int:
    """Return the next available id for `table`. Ids of deleted rows are never reused."""
    return run.counters.get(f"{table}.next_id", 1)


def reserve_ids(run: Run, table: str, count: int) -> None:
    """Reserve the next `count` ids for `table` by advancing its id counter."""
    run.counters[f"{table}.next_id"] = next_id(run, table) + count


def advance_log_offset(run: Run, log_name: str, requests: DataFrame) -> None:
    """Record the maximum `seq` in `requests`, if any, as the log's last processed offset."""
    if (last_seq := requests.selectExpr("max(seq)").first()[0]) is not None:
        run.counters[f"{log_name}.last_seq"] = last_seq


def append_or_quarantine(
    run: Run, validated: DataFrame, table: str, quarantine_table: str
) -> None:
    """Append accepted rows to `table` and rejected rows, with their error code, to `quarantine_table`."""
    routes = {
        table: Route(isnull("error_code"), validated.drop("error_code").columns),
        quarantine_table: Route(isnotnull("error_code"), validated.columns),
    }
    run.route(validated, routes, append=True)


def materialise_outcomes(
    validated: DataFrame, table: str, quarantine_table: str
) -> DataFrame:
    """Write accepted and rejected rows to separate temporary warehouse tables and return their union."""
    warehouse = Warehouse.temporary(validated.sparkSession)
    with warehouse.run() as run:
        append_or_quarantine(run, validated, table, quarantine_table)
    return warehouse.read(quarantine_table).unionByName(
        warehouse.read(table), allowMissingColumns=True
    )


def write_report(run: Run, name: str, lines: DataFrame, *order_cols: str) -> None:
    """Write report lines to the table `name` and, sorted by `order_cols`, as text to `<name>_text`."""
    run.replace(name, lines)
    run.replace_text(
        f"{name}_text", run.read(name).orderBy(*order_cols).select("line_text")
    )
