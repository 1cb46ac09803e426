"""Schemas and constraints for the record tables: columns, length limits, defaults and keys."""

from ledgerloom.functions.dates import wall_clock
from ledgerloom.operators.constraints import Field, TableSpec

DEPARTMENTS = TableSpec(
    "departments",
    [Field("department_id", "bigint"), Field("department_name", "string", 50)],
    unique=["department_name"],
)
CATEGORIES = TableSpec(
    "categories",
    [Field("category_id", "bigint"), Field("category_name", "string", 50)],
    unique=["category_name"],
)
SUBJECTS = TableSpec(
    "subjects",
    [
        Field("subject_id", "bigint"),
        Field("subject_name", "string", 50),
        Field("max_marks", "decimal(6,2)", default=100),
    ],
    unique=["subject_name"],
)
CODE_LISTS = TableSpec(
    "code_lists",
    [
        Field("code_id", "bigint"),
        Field("list_name", "string"),
        Field("code_name", "string", 50),
        Field("max_marks", "decimal(6,2)", default=100),
    ],
)
EMPLOYEES = TableSpec(
    "employees",
    [
        Field("employee_id", "bigint"),
        Field("first_name", "string", 50),
        Field("last_name", "string", 50),
        Field("department_id", "bigint"),
        Field("hire_date", "timestamp_ntz"),
        Field("basic_salary", "decimal(10,2)"),
    ],
    parents={"department_id": DEPARTMENTS.name},
)
STOCK_PRODUCTS = TableSpec(
    "stock_products",
    [
        Field("product_id", "bigint"),
        Field("product_name", "string", 50),
        Field("category_id", "bigint"),
        Field("entry_date", "timestamp_ntz"),
        Field("quantity", "bigint"),
        Field("unit_price", "decimal(10,2)"),
    ],
    parents={"category_id": CATEGORIES.name},
)
STOCK_MOVES = TableSpec(
    "stock_moves",
    [
        Field("seq", "bigint"),
        Field("ts", "timestamp_ntz"),
        Field("product_id", "bigint"),
        Field("movement_type", "string", 3),
        Field("quantity", "bigint"),
    ],
    parents={"product_id": STOCK_PRODUCTS.name},
)
STUDENTS = TableSpec(
    "students",
    [
        Field("student_id", "bigint"),
        Field("first_name", "string", 50),
        Field("last_name", "string", 50),
        Field("enrollment_date", "timestamp_ntz"),
    ],
)
ROSTER = TableSpec(
    "roster",
    [
        Field("stu_id", "bigint"),
        Field("stu_name", "string", 50),
        Field("stu_dept", "string", 30),
        Field("marks", "decimal(6,2)"),
        Field("created_on", "timestamp_ntz"),
    ],
)
DOCUMENTS = TableSpec(
    "documents",
    [
        Field("doc_id", "bigint"),
        Field("doc_name", "string", 100),
        Field("doc_content", "string"),
        Field("doc_file", "binary"),
        Field("created_date", "timestamp_ntz", default=wall_clock),
    ],
)
