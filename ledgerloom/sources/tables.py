"""Schemas and readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_FEED_LINE_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, raw_data string"
)
_REQUEST_BASE_SCHEMA = "seq bigint, ts timestamp_ntz"

SCHEMAS = {
    "raw_customers": _FEED_LINE_SCHEMA,
    "raw_products": _FEED_LINE_SCHEMA,
    "raw_transactions": _FEED_LINE_SCHEMA,
    "code_lists": "code_id bigint, list_name string, code_name string, max_marks decimal(6,2)",
    "employees": """employee_id bigint, first_name string, last_name string, department_id bigint,
        hire_date timestamp_ntz, basic_salary decimal(10,2)""",
    "stock_products": """product_id bigint, product_name string, category_id bigint,
        entry_date timestamp_ntz, quantity bigint, unit_price decimal(10,2)""",
    "students": """student_id bigint, first_name string, last_name string,
        enrollment_date timestamp_ntz""",
    "payroll_requests": f"""{_REQUEST_BASE_SCHEMA}, kind string, employee_id bigint, hra_pct decimal(7,4),
        bonus decimal(12,2), new_salary decimal(10,2), actor string""",
    "stock_moves": f"""{_REQUEST_BASE_SCHEMA}, product_id bigint, movement_type string, quantity bigint,
        actor string""",
    "exam_requests": f"""{_REQUEST_BASE_SCHEMA}, kind string, student_id bigint, subject_id bigint,
        marks decimal(6,2), target_seq bigint, actor string""",
    "roster_requests": f"""{_REQUEST_BASE_SCHEMA}, stu_id bigint, stu_name string, stu_dept string,
        marks decimal(6,2), created_on timestamp_ntz""",
    "access_statements": f"""{_REQUEST_BASE_SCHEMA}, verb string, object_kind string, object_name string,
        parent_name string, grant_scope string, privilege_name string, grantee_kind string,
        grantee_name string""",
    "documents": "doc_id bigint, text string, source string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, using the schema of table `name`."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        folder, recursiveFileLookup=True
    )


def repartition_small_scan(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by `partition_col` ahead of expensive work if the scan would leave most cores idle.

    Other scans are returned unchanged to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(partition_col)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def departments(code_lists: DataFrame) -> DataFrame:
    """Return the department lookup table: `department_id, department_name`."""
    return _select_code_list(code_lists, "department")


def categories(code_lists: DataFrame) -> DataFrame:
    """Return the category lookup table: `category_id, category_name`."""
    return _select_code_list(code_lists, "category")


def subjects(code_lists: DataFrame) -> DataFrame:
    """Return the subject lookup table: `subject_id, subject_name, max_marks`."""
    return _select_code_list(code_lists, "subject", "max_marks")


def texts(documents: DataFrame) -> DataFrame:
    """Return the documents as `doc_id, doc_name, doc_content`."""
    return documents.selectExpr("doc_id", "source AS doc_name", "text AS doc_content")


_DERIVED_TABLES = {
    "departments": (departments, "code_lists"),
    "categories": (categories, "code_lists"),
    "subjects": (subjects, "code_lists"),
    "texts": (texts, "documents"),
}


@dataclass(frozen=True)
class InputFolder:
    """Access by name to a folder's input tables and the tables derived from them."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        if name in _DERIVED_TABLES:
            transform, source_table = _DERIVED_TABLES[name]
            return transform(self[source_table])
        return read_table(self.spark, self.path, name)

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables, in the order given."""
        return [self[name] for name in names]


def _select_code_list(
    code_lists: DataFrame, list_name: str, *extra_cols: str
) -> DataFrame:
    return code_lists.filter(col("list_name") == list_name.upper()).selectExpr(
        f"code_id AS {list_name}_id", f"code_name AS {list_name}_name", *extra_cols
    )
