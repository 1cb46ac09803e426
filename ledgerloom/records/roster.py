"""Student roster operations. Student IDs are supplied by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col

from ledgerloom.functions.formats import report_date, short_number
from ledgerloom.operators.constraints import validate_inserts
from ledgerloom.operators.ordering import assign_keys
from ledgerloom.operators.reports import CELL_SEPARATOR
from ledgerloom.records.specs import ROSTER


def add_students(roster: DataFrame | None, requests: DataFrame) -> DataFrame:
    """Validate insert requests and return them as roster rows, with `error_code` set if rejected.

    `created_on` is always set to the request timestamp, overriding any caller-supplied value.
    """
    return validate_inserts(
        requests.withColumn("created_on", col("ts")), ROSTER, roster, order="seq"
    )


def list_students(roster: DataFrame) -> DataFrame:
    """Format the roster as delimited lines numbered in student ID order. Nulls become empty fields."""
    fields = array(
        col("stu_id").cast("string"),
        "stu_name",
        "stu_dept",
        short_number(col("marks")),
        report_date(col("created_on")),
    )
    line = array_join(fields, CELL_SEPARATOR, "").alias("line_text")
    return assign_keys(roster, "line_no", ["stu_id"]).select("stu_id", "line_no", line)
