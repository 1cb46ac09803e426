"""Load jobs for master data, the roster and documents.

Accepted rows go to `records.<table>` and rejected rows to `quarantine.<table>`. Existing keys are
rejected, so reloading the same rows inserts no new records.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from ledgerloom.concurrency import run_concurrently
from ledgerloom.operators.constraints import DUPLICATE_KEY, TableSpec, validate_inserts
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import assign_keys
from ledgerloom.operators.refusals import (
    OnError,
    get_accepted_rows,
    enforce_error_policy,
    get_rejected_rows,
)
from ledgerloom.operators.summaries import union_with_label
from ledgerloom.plans.steps import next_id, write_report, reserve_ids
from ledgerloom.records import documents, roster, specs
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import (
    materialize,
    materialize_and_count,
    new_scratch_path,
)
from ledgerloom.sources.warehouse import Route, Run, Warehouse

CODE_LIST_SPECS = {
    "DEPARTMENT": specs.DEPARTMENTS,
    "CATEGORY": specs.CATEGORIES,
    "SUBJECT": specs.SUBJECTS,
}
MASTER_SPECS = (specs.EMPLOYEES, specs.STOCK_PRODUCTS, specs.STUDENTS)
ROSTER_LISTING = "records.roster_listing"


def table_name(spec: TableSpec) -> str:
    """Return the name of the table for accepted rows."""
    return f"records.{spec.name}"


def quarantine_name(spec: TableSpec) -> str:
    """Return the name of the table for rejected rows and their error codes."""
    return f"quarantine.{spec.name}"


def load_master_data(
    warehouse: Warehouse,
    code_lists: DataFrame,
    incoming: Mapping[str, DataFrame],
    on_error: OnError = "raise",
) -> DataFrame:
    """Overwrite the code lists, then insert the `incoming` employees, products and students.

    Returns `table_name, row_id, error_code` for every incoming row.
    """
    parents = {
        specs.DEPARTMENTS.name: tables.departments(code_lists),
        specs.CATEGORIES.name: tables.categories(code_lists),
        specs.SUBJECTS.name: tables.subjects(code_lists),
    }
    master_specs = [spec for spec in MASTER_SPECS if spec.name in incoming]
    with warehouse.run() as run:
        for name, df in parents.items():
            run.replace(f"records.{name}", df)
        parents = {name: run.read(f"records.{name}") for name in parents}

        def validate_table(spec: TableSpec) -> DataFrame:
            validated = validate_inserts(
                incoming[spec.name], spec, _read_if_exists(run, spec), parents
            )
            return enforce_error_policy(validated, on_error, spec.key)

        tasks = (partial(validate_table, spec) for spec in master_specs)
        for spec, validated in zip(master_specs, run_concurrently(run.spark, *tasks)):
            _insert(run, spec, validated)
        return union_with_label(
            {spec.name: _get_load_outcomes(run, spec) for spec in master_specs},
            "table_name",
        )


def load_code_lists(
    warehouse: Warehouse,
    incoming: DataFrame,
    order_col: str,
    on_error: OnError = "raise",
) -> DataFrame:
    """Insert `list_name, code_name, max_marks` rows as departments, categories and subjects.

    A name must be non-null, within the column's length limit and unique in its list. Accepted names
    get the list's next ids, ordered by `order_col`. Returns the incoming rows for these three lists
    with `stored_id` and `error_code`; a duplicate gets the existing id for its name.
    """
    outcomes_path = new_scratch_path(warehouse.spark, "outcomes")
    with warehouse.run() as run:

        def load_list(list_name: str) -> DataFrame:
            list_rows = incoming.filter(col("list_name") == list_name)
            return _load_code_list(
                run, CODE_LIST_SPECS[list_name], list_rows, order_col, on_error
            )

        outcomes = run_concurrently(
            run.spark, *(partial(load_list, name) for name in CODE_LIST_SPECS)
        )
        return materialize(reduce(DataFrame.unionByName, outcomes), outcomes_path)


def _load_code_list(
    run: Run, spec: TableSpec, incoming: DataFrame, order_col: str, on_error: OnError
) -> DataFrame:
    (name_col,), table, existing = (
        spec.unique,
        table_name(spec),
        _read_if_exists(run, spec),
    )
    # Surrogate keys are assigned only to accepted rows, so validate on the natural key (the name).
    name_spec = TableSpec(spec.name, spec.fields[1:])
    validated = validate_inserts(
        incoming.withColumn(name_col, col("code_name")),
        name_spec,
        existing,
        order=order_col,
    )
    validated, accepted_count = materialize_and_count(
        validated, where="error_code IS NULL"
    )
    enforce_error_policy(validated, on_error, order_col)

    max_id = 0 if existing is None else existing.agg(F.max(spec.key)).first()[0] or 0
    reserve_ids(run, table, max(0, max_id + 1 - next_id(run, table)))
    new_rows = assign_keys(
        get_accepted_rows(validated), spec.key, [order_col], next_id(run, table)
    )
    reserve_ids(run, table, accepted_count)
    run.append(table, new_rows.select(*spec.columns))
    run.append(
        quarantine_name(spec),
        get_rejected_rows(validated).select(*incoming.columns, "error_code"),
    )
    return lookup_join(
        validated, run.read(table).select(name_col, spec.key), name_col, "left"
    ).selectExpr(
        *incoming.columns,
        f"IF(error_code != '{DUPLICATE_KEY}', NULL, {spec.key}) AS stored_id",
        "error_code",
    )


def load_roster(
    warehouse: Warehouse, requests: DataFrame, on_error: OnError = "raise"
) -> None:
    """Add students to the roster and write the roster listing report."""
    with warehouse.run() as run:
        validated = roster.add_students(_read_if_exists(run, specs.ROSTER), requests)
        _insert(run, specs.ROSTER, enforce_error_policy(validated, on_error))
        listing = roster.list_students(run.read(table_name(specs.ROSTER)))
        write_report(run, ROSTER_LISTING, listing, "line_no")


def load_text_documents(
    warehouse: Warehouse,
    texts: DataFrame,
    on_error: OnError = "raise",
    now: datetime | None = None,
) -> None:
    """Insert `doc_id, doc_name, doc_content` rows without truncating their content."""
    with warehouse.run() as run:
        validated = documents.add_text_documents(
            _read_if_exists(run, specs.DOCUMENTS), texts, now
        )
        _insert(
            run, specs.DOCUMENTS, enforce_error_policy(validated, on_error, "doc_id")
        )


def load_binary_documents(
    warehouse: Warehouse,
    input_dir: str,
    manifest: DataFrame,
    on_error: OnError = "raise",
    now: datetime | None = None,
) -> DataFrame:
    """Load the files listed in the `doc_id, doc_name` manifest from `input_dir`, byte for byte.

    Returns one row per manifest row, with the stored file's size and digest or an error code.
    """
    with warehouse.run() as run:
        existing = _read_if_exists(run, specs.DOCUMENTS)
        validated = documents.load_binary_documents(
            run.spark, existing, input_dir, manifest, now
        )
        _insert(
            run, specs.DOCUMENTS, enforce_error_policy(validated, on_error, "doc_id")
        )
        return _build_file_load_report(run)


def _build_file_load_report(run: Run) -> DataFrame:
    accepted = run.read_appended(table_name(specs.DOCUMENTS)).selectExpr(
        "doc_id",
        "doc_name",
        "bigint(length(doc_file)) AS file_bytes",
        "sha2(doc_file, 256) AS file_sha256",
        "created_date",
    )
    rejected = run.read_appended(quarantine_name(specs.DOCUMENTS))
    return accepted.unionByName(
        rejected.select("doc_id", "doc_name", "error_code"), allowMissingColumns=True
    )


def _read_if_exists(run: Run, spec: TableSpec) -> DataFrame | None:
    return run.read(table_name(spec)) if run.has(table_name(spec)) else None


def _insert(run: Run, spec: TableSpec, validated: DataFrame) -> None:
    routes = {
        table_name(spec): Route(isnull("error_code"), spec.columns),
        quarantine_name(spec): Route(isnotnull("error_code"), validated.columns),
    }
    run.route(validated, routes, append=True)


def _get_load_outcomes(run: Run, spec: TableSpec) -> DataFrame:
    """Return `row_id` and `error_code` for the rows this run inserted or quarantined."""
    row_id_expr = f"{spec.key} AS row_id"
    accepted = run.read_appended(table_name(spec)).selectExpr(
        row_id_expr, "string(NULL) AS error_code"
    )
    return accepted.union(
        run.read_appended(quarantine_name(spec)).selectExpr(row_id_expr, "error_code")
    )
