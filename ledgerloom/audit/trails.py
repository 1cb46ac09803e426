"""Normalize the salary, stock and marks audit trails to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.dates import month_start
from ledgerloom.operators.summaries import union_with_label


def union_audit_trails(
    salary: DataFrame, stock: DataFrame, marks: DataFrame
) -> DataFrame:
    """Union the trails. `direction` is the sign of the change, or null if either value is null."""

    def normalize_schema(audit: DataFrame, id_col: str, value_suffix: str) -> DataFrame:
        return audit.selectExpr(
            *(["audit_id"] if "audit_id" in audit.columns else []),
            f"{id_col} AS record_id",
            f"CAST(old_{value_suffix} AS decimal(21,2)) AS old_value",
            f"CAST(new_{value_suffix} AS decimal(21,2)) AS new_value",
            f"sign(new_{value_suffix} - old_{value_suffix}) AS direction",
            "change_date",
            "changed_by",
        )

    trails = {
        "salary": normalize_schema(salary, "employee_id", "basic_salary"),
        "stock": normalize_schema(stock, "product_id", "quantity"),
        "marks": normalize_schema(marks, "result_id", "marks"),
    }
    return union_with_label(trails, "trail")


def audit_activity(changes: DataFrame) -> DataFrame:
    """Count changes per trail, author and month, with a breakdown by direction."""
    month = month_start("change_date").alias("change_month")
    return changes.groupBy("trail", "changed_by", month).agg(
        expr("count(*) AS change_count"),
        expr("count(DISTINCT record_id) AS records_touched"),
        expr("count_if(direction > 0) AS raised"),
        expr("count_if(direction < 0) AS lowered"),
        expr("count_if(direction = 0) AS unchanged"),
        expr("count_if(direction IS NULL) AS with_null"),
    )
