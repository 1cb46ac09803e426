"""CLI commands. Each function's parameters define its command-line options."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from ledgerloom import catalog
from ledgerloom.operators.refusals import OnError
from ledgerloom.plans import record_loads, sales_deliveries, sales_refresh
from ledgerloom.plans.access_setup import run_access_setup
from ledgerloom.plans.exam_processing import run_exam_processing
from ledgerloom.plans.payroll_cycle import run_payroll_cycle
from ledgerloom.plans.payslip_recalculation import recalculate_payslips
from ledgerloom.plans.stock_posting import run_stock_posting
from ledgerloom.sources import files
from ledgerloom.sources.tables import InputFolder, stream_table
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import alerts, requests, sales, stock

_AREAS = (
    "sales",
    "payroll",
    "inventory",
    "exams",
    "records",
    "access",
    "audit",
    "models",
)


def refresh_sales(
    source: str, warehouse: Warehouse, run_time: datetime | None, schema_prefix: str
) -> None:
    """Rebuild the sales warehouse from the JSON feeds and register it in the Spark catalog."""
    spark = warehouse.spark
    sales_refresh.refresh_sales(
        spark, source, warehouse.root, run_time, schema_prefix
    ).show()


def load_documents(source: str, warehouse: Warehouse) -> None:
    """Overwrite the raw tables from JSON files of any layout and count the rejected documents."""
    report = sales_refresh.load_json_documents(warehouse.spark, source, warehouse.root)
    report.groupBy("feed", "error_code").count().orderBy("feed", "error_code").show()


def merge_sales(source: str, warehouse: Warehouse, every: str | None) -> None:
    """Incrementally merge new feed files into the sales fact table."""
    sales.start_sales_merge_stream(warehouse, source, every).awaitTermination()


def upsert_customers(source: str, warehouse: Warehouse) -> None:
    """Upsert the customer feed into the current customers table."""
    lines = files.read_numbered_lines(warehouse.spark, f"{source}/customers")
    sales_deliveries.upsert_customers(warehouse, lines, source)


def post_payroll(tables: InputFolder, warehouse: Warehouse, on_error: OnError) -> None:
    """Apply new pay runs and salary changes, and generate department statements."""
    inputs = tables.read("departments", "employees", "payroll_requests")
    run_payroll_cycle(warehouse, *inputs, on_error)


def reissue_payslips(
    tables: InputFolder, warehouse: Warehouse, run_time: datetime | None
) -> None:
    """Reissue payslips cancelled by salary changes, using current salaries."""
    recalculate_payslips(
        warehouse, *tables.read("employees", "payroll_requests"), run_time
    )


def post_stock(tables: InputFolder, warehouse: Warehouse, on_error: OnError) -> None:
    """Post new stock movements and generate a stock report for each category."""
    inputs = tables.read("categories", "stock_products", "stock_moves")
    run_stock_posting(warehouse, *inputs, on_error)


def post_exams(tables: InputFolder, warehouse: Warehouse, on_error: OnError) -> None:
    """Apply new exam submissions and corrections, and generate report cards."""
    run_exam_processing(
        warehouse, *tables.read("subjects", "students", "exam_requests"), on_error
    )


def load_masters(tables: InputFolder, warehouse: Warehouse, on_error: OnError) -> None:
    """Insert employees, products and students, enforcing their table constraints."""
    inputs = {spec.name: tables[spec.name] for spec in record_loads.MASTER_SPECS}
    record_loads.load_master_data(warehouse, tables["code_lists"], inputs, on_error)


def load_code_lists(
    tables: InputFolder, warehouse: Warehouse, on_error: OnError
) -> None:
    """Insert departments, categories and subjects with new names, assigning sequential IDs."""
    record_loads.load_code_lists(warehouse, tables["code_lists"], "code_id", on_error)


def load_roster(tables: InputFolder, warehouse: Warehouse, on_error: OnError) -> None:
    """Add students to the roster and generate the roster listing."""
    record_loads.load_roster(warehouse, tables["roster_requests"], on_error)


def load_texts(
    tables: InputFolder,
    warehouse: Warehouse,
    on_error: OnError,
    run_time: datetime | None,
) -> None:
    """Load text documents into the document table."""
    record_loads.load_text_documents(warehouse, tables["texts"], on_error, run_time)


def load_files(
    source: str,
    manifest: str,
    warehouse: Warehouse,
    on_error: OnError,
    run_time: datetime | None,
) -> None:
    """Load the files listed in a manifest into the document table."""
    manifest_df = warehouse.spark.read.parquet(manifest).select("doc_id", "doc_name")
    record_loads.load_binary_documents(
        warehouse, source, manifest_df, on_error, run_time
    )


def load_grants(tables: InputFolder, warehouse: Warehouse) -> None:
    """Rebuild the object, role and grant tables."""
    run_access_setup(warehouse, tables["access_statements"])


def follow_feeds(source: str, warehouse: Warehouse, every: str | None) -> None:
    """Load JSON feed files into the raw tables as they arrive."""
    sales.start_json_load_stream(warehouse, source, every).awaitTermination()


def follow_daily_sales(source: str, warehouse: Warehouse, every: str | None) -> None:
    """Aggregate daily sales from the transaction stream, using staged customers and products."""
    lines = files.stream_lines(warehouse.spark, f"{source}/transactions")
    staged = sales_refresh.read_staged(warehouse)
    dimensions = staged["customers"], staged["products"]
    sales.daily_sales_stream(
        warehouse, lines, *dimensions, every, source
    ).awaitTermination()


def follow_transactions(source: str, warehouse: Warehouse, every: str | None) -> None:
    """Deduplicate and stage transaction lines as they arrive."""
    lines = files.stream_lines(warehouse.spark, f"{source}/transactions")
    sales.start_transaction_dedup_stream(
        warehouse, lines, every, source
    ).awaitTermination()


def follow_stock(
    inbox: str, tables: InputFolder, warehouse: Warehouse, every: str | None
) -> None:
    """Post stock movements as they arrive."""
    moves = _read_inbox_stream(tables, inbox, "stock_moves")
    stock.start_stock_ledger_stream(
        warehouse, tables["stock_products"], moves, every
    ).awaitTermination()


def follow_flows(
    inbox: str, tables: InputFolder, warehouse: Warehouse, every: str | None
) -> None:
    """Aggregate hourly stock flows per category as movements arrive."""
    moves = _read_inbox_stream(tables, inbox, "stock_moves")
    stock.start_stock_flow_stream(
        warehouse, tables["stock_products"], moves, every
    ).awaitTermination()


def follow_payroll(
    inbox: str, tables: InputFolder, warehouse: Warehouse, every: str | None
) -> None:
    """Apply payroll requests as they arrive."""
    log = _read_inbox_stream(tables, inbox, "payroll_requests")
    requests.start_payroll_stream(
        warehouse, tables["employees"], log, every
    ).awaitTermination()


def follow_exams(
    inbox: str, tables: InputFolder, warehouse: Warehouse, every: str | None
) -> None:
    """Apply exam requests as they arrive."""
    inputs = *tables.read("subjects", "students"), _read_inbox_stream(
        tables, inbox, "exam_requests"
    )
    requests.start_exam_results_stream(warehouse, *inputs, every).awaitTermination()


def follow_alerts(
    inbox: str, tables: InputFolder, warehouse: Warehouse, every: str | None
) -> None:
    """Stream low-stock alerts and exam failure notifications to the alert feed."""
    stock_inputs = tables["stock_products"], _read_inbox_stream(
        tables, inbox, "stock_moves"
    )
    exam_inputs = *tables.read("subjects", "students"), _read_inbox_stream(
        tables, inbox, "exam_requests"
    )
    alerts.start_alert_stream(
        warehouse, *stock_inputs, *exam_inputs, every
    ).awaitTermination()


def query(name: str, tables: InputFolder, output: str | None) -> None:
    """Run a predefined query such as sales.daily_sales."""
    _write_or_show(_get_query(name)(tables.spark, tables.path), output)


def list_queries() -> None:
    """Print the predefined queries and their descriptions."""
    for name, function in _discover_queries().items():
        print(f"{name:40}{function.__doc__}")


def train(name: str, tables: InputFolder, warehouse: Warehouse) -> None:
    """Train a model such as exam_fail_risk and publish it with its output and metrics."""
    _get_query(f"models.{name}")(tables.spark, tables.path, warehouse=warehouse)


def sql(statement: str, warehouse: Warehouse, output: str | None) -> None:
    """Run Spark SQL over the published tables and the sales views."""
    catalog.register_tables(warehouse)
    catalog.register_functions(warehouse.spark)
    _write_or_show(warehouse.spark.sql(statement), output)


def list_tables(warehouse: Warehouse) -> None:
    """Print the names of the published tables."""
    print(*warehouse.table_names(), sep="\n")


def compact(warehouse: Warehouse) -> None:
    """Compact fragmented tables and print the folders that are no longer used."""
    warehouse.compact()
    print(*warehouse.unused_folders(), sep="\n")


def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find public query functions that require only `spark` and `folder`, keyed by `area.name`."""
    queries = {}
    for area in _AREAS:
        module = import_module(f"ledgerloom.{area}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            is_query = (
                required == ["spark", "folder"]
                and signature.return_annotation == "DataFrame"
            )
            if is_public and is_query:
                queries[f"{area}.{name}"] = function
    return queries


def _get_query(name: str) -> Callable[..., DataFrame]:
    queries = _discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. The command list-queries names them all."
        )
    return queries[name]


def _read_inbox_stream(tables: InputFolder, inbox: str, name: str) -> DataFrame:
    return stream_table(tables.spark, f"{inbox}/{name}", name)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
