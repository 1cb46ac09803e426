"""Predefined loads and integrity checks over a directory of input tables.

Queries that write tables use a temporary warehouse and return the results read back from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import REPORTING_TIME
from ledgerloom.operators import constraints, ordering, summaries
from ledgerloom.operators.summaries import union_with_label
from ledgerloom.plans import record_loads
from ledgerloom.records import roster, specs
from ledgerloom.sales.queries import stage_feed
from ledgerloom.sales.staging import CUSTOMERS, PRODUCTS
from ledgerloom.sources import tables
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Foreign key columns of each input table. The column name identifies the parent table.
_FOREIGN_KEYS = {
    "employees": ["department_id"],
    "stock_products": ["category_id"],
    "payroll_requests": ["employee_id"],
    "stock_moves": ["product_id"],
    "exam_requests": ["subject_id", "student_id"],
}


def master_data_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all employees, products and students, and return the outcome for each row."""
    incoming = {
        spec.name: read_table(spark, input_dir, spec.name)
        for spec in record_loads.MASTER_SPECS
    }
    code_lists = read_table(spark, input_dir, "code_lists")
    warehouse = Warehouse.temporary(spark)
    return record_loads.load_master_data(warehouse, code_lists, incoming, "quarantine")


def code_list_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the code list names, then the roster's departments, and return the outcome for each row."""
    code_lists = read_table(spark, input_dir, "code_lists").withColumnRenamed(
        "code_id", "row_id"
    )
    roster_depts = read_table(spark, input_dir, "roster_requests").selectExpr(
        "seq AS row_id", "'DEPARTMENT' AS list_name", "stu_dept AS code_name"
    )
    incoming = union_with_label(
        {"code_lists": code_lists, "roster_requests": roster_depts}, "table_name"
    )
    with_sort_key = incoming.selectExpr("*", "struct(table_name, row_id) AS turn")
    outcomes = record_loads.load_code_lists(
        Warehouse.temporary(spark), with_sort_key, "turn", "quarantine"
    )
    return outcomes.drop("max_marks", "turn")


def _load_roster_warehouse(spark: SparkSession, input_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    record_loads.load_roster(
        warehouse, read_table(spark, input_dir, "roster_requests"), "quarantine"
    )
    return warehouse


def add_students(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every roster request, with an `error_code` if it is rejected."""
    validated = roster.add_students(
        None, read_table(spark, input_dir, "roster_requests")
    )
    return validated.select("seq", *specs.ROSTER.columns, "error_code")


def roster_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the roster after processing all requests."""
    return _load_roster_warehouse(spark, input_dir).read(
        record_loads.table_name(specs.ROSTER)
    )


def list_students(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the roster as delimited lines."""
    return _load_roster_warehouse(spark, input_dir).read(record_loads.ROSTER_LISTING)


def text_document_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the text documents and return the length and SHA-256 digest of each stored text."""
    texts = tables.texts(read_table(spark, input_dir, "documents"))
    warehouse = Warehouse.temporary(spark)
    record_loads.load_text_documents(warehouse, texts, "quarantine", REPORTING_TIME)
    return warehouse.read(record_loads.table_name(specs.DOCUMENTS)).selectExpr(
        "doc_id",
        "doc_name",
        "bigint(length(doc_content)) AS content_length",
        "sha2(doc_content, 256) AS content_sha256",
        "doc_file IS NOT NULL AS has_file",
        "created_date",
    )


def row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count of each input table."""
    return summaries.row_counts(
        {name: read_table(spark, input_dir, name) for name in tables.SCHEMAS}
    )


def assign_keys(
    spark: SparkSession, input_dir: str, log_name: str = "stock_moves"
) -> DataFrame:
    """Return a request log with `call_no`, a gapless 1-based row number ordered by `seq`."""
    return ordering.assign_keys(
        read_table(spark, input_dir, log_name), "call_no", ["seq"]
    )


def column_conformance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find values that exceed their column's declared maximum length."""
    table_specs = {
        spec.name: spec for spec in (specs.CODE_LISTS, *record_loads.MASTER_SPECS)
    }
    table_specs |= {"stock_moves": specs.STOCK_MOVES, "roster_requests": specs.ROSTER}
    violations = {}
    for name, spec in table_specs.items():
        df = read_table(spark, input_dir, name)
        conformed = constraints.conform(df, spec)
        violations[name] = conformed.selectExpr(
            f"{df.columns[0]} AS row_id", "inline(misfits)"
        )
    return (
        union_with_label(violations, "table_name")
        .filter(f"error_code = '{constraints.TOO_LONG}'")
        .drop("error_code", "offered")
    )


def key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find null and duplicate keys in roster requests and in staged customers and products."""
    requests = read_table(spark, input_dir, "roster_requests")
    violations = {
        "roster": constraints.find_key_violations(
            requests, "stu_id", ["stu_name", "stu_dept", "marks"]
        )
    }
    for feed in (CUSTOMERS, PRODUCTS):
        key, *value_cols = feed.fields
        violations[feed.name] = constraints.find_key_violations(
            stage_feed(spark, input_dir, feed), key, value_cols
        )
    return union_with_label(violations, "table_name")


def orphan_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find foreign key values with no parent row across the payroll, stock and exam tables."""
    code_lists = read_table(spark, input_dir, "code_lists")
    parents = {
        "department_id": tables.departments(code_lists),
        "category_id": tables.categories(code_lists),
        "subject_id": tables.subjects(code_lists),
        **{
            spec.key: read_table(spark, input_dir, spec.name)
            for spec in record_loads.MASTER_SPECS
        },
    }
    violations = []
    for name, columns in _FOREIGN_KEYS.items():
        child = read_table(spark, input_dir, name)
        violations += [
            constraints.find_orphan_rows(child, parents[column], column).selectExpr(
                f"'{name}' AS table_name",
                f"'{column}' AS column_name",
                f"{child.columns[0]} AS row_id",
                f"{column} AS missing_id",
            )
            for column in columns
        ]
    return reduce(DataFrame.union, violations)
