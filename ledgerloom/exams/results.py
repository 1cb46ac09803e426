"""Recording, grading and correcting exam results.

A `RECORD` request submits marks. Each accepted submission inserts a result, including resits. A
`CORRECT` request updates the marks of an earlier result. Corrections are not validated, do not
recompute the grade and do not trigger notifications.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from ledgerloom.operators.joins import (
    hint_shuffle_hash_join,
    lookup_join,
    hint_shuffle_join,
)
from ledgerloom.operators.ordering import assign_keys
from ledgerloom.operators.refusals import (
    MISSING_PARENT,
    NOT_FOUND,
    OnError,
    get_accepted_rows,
    enforce_error_policy,
)
from ledgerloom.operators.updates import build_change_set, build_updated_table

# Minimum percentage for each passing grade. Anything below the lowest threshold fails.
GRADE_SCALE = ((90, "A+"), (80, "A"), (70, "B"), (60, "C"), (50, "D"), (40, "E"))
FAIL = "F"

# Error codes for marks outside the subject's range, and for 0 marks out of 0.
MARKS_OUT_OF_RANGE = "-20010"
NO_PERCENTAGE = "DIV_ZERO"

RESULT_COLUMNS = (
    "result_id",
    "student_id",
    "subject_id",
    "exam_date",
    "marks_obtained",
    "grade",
)
NOTIFICATION_COLUMNS = ("seq", "ts", "student_id", "subject_id")


def grade_sql(
    marks_col: str, max_marks_col: str, scale: Sequence[tuple[int, str]] = GRADE_SCALE
) -> str:
    """Return SQL that computes the grade from the marks and maximum marks columns.

    Avoids division so that grade boundaries are exact. Null marks get a failing grade.
    """
    when_clauses = " ".join(
        f"WHEN {marks_col} * 100 >= {percent} * {max_marks_col} THEN '{grade}'"
        for percent, grade in scale
    )
    return (
        f"CASE WHEN {max_marks_col} <= 0 THEN '{FAIL}' {when_clauses} ELSE '{FAIL}' END"
    )


def grade_marks(
    df: DataFrame, marks_col: str = "marks", max_marks_col: str = "max_marks"
) -> DataFrame:
    """Add a `grade` column computed from the marks and maximum marks columns."""
    return df.withColumn("grade", expr(grade_sql(marks_col, max_marks_col)))


def filter_submissions(requests: DataFrame) -> DataFrame:
    """Return the submissions (`RECORD` requests) in an exam log."""
    return requests.filter("kind = 'RECORD'")


def filter_corrections(requests: DataFrame) -> DataFrame:
    """Return the corrections that reference an earlier request, keyed by its `recorded_seq`."""
    return requests.filter("kind = 'CORRECT' AND target_seq < seq").selectExpr(
        "seq", "ts", "target_seq AS recorded_seq", "marks AS marks_obtained", "actor"
    )


def validate_submissions(
    subjects: DataFrame, students: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Add the subject's `max_marks` and an `error_code`. Marks and student ID may be null."""
    subject_lookup = subjects.selectExpr(
        "subject_id", "max_marks", "true AS has_subject"
    )
    student_lookup = hint_shuffle_hash_join(
        students.selectExpr("student_id", "true AS has_student")
    )
    joined = lookup_join(
        submissions.join(subject_lookup, "subject_id", "left"),
        student_lookup,
        "student_id",
        "left",
    )
    return joined.selectExpr(
        *submissions.columns,
        "max_marks",
        f"""CASE WHEN has_subject IS NULL THEN '{NOT_FOUND}'
                 WHEN marks < 0 OR marks > max_marks THEN '{MARKS_OUT_OF_RANGE}'
                 WHEN marks = 0 AND max_marks = 0 THEN '{NO_PERCENTAGE}'
                 WHEN student_id IS NOT NULL AND has_student IS NULL THEN '{MISSING_PARENT}'
            END AS error_code""",
    )


def graded_submissions(
    subjects: DataFrame, students: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return the accepted submissions with their grades, without assigning result IDs."""
    return grade_marks(
        get_accepted_rows(validate_submissions(subjects, students, submissions))
    )


def record_results(
    subjects: DataFrame,
    students: DataFrame,
    submissions: DataFrame,
    on_error: OnError = "raise",
    *,
    first_id: int = 1,
) -> DataFrame:
    """Return each submission with a `result_id` and `grade`, or an `error_code` if rejected."""
    validated = enforce_error_policy(
        validate_submissions(subjects, students, submissions), on_error
    )
    is_valid = isnull("error_code")
    with_ids = assign_keys(
        validated, "result_id", ["seq"], first_id, where=is_valid, like=submissions
    )
    return grade_marks(with_ids).withColumn("grade", when(is_valid, col("grade")))


def to_result_rows(graded: DataFrame) -> DataFrame:
    """Project graded submissions to the results table schema, keeping `result_id` if present."""
    return graded.filter("grade IS NOT NULL").selectExpr(
        *(["result_id"] if "result_id" in graded.columns else []),
        "student_id",
        "subject_id",
        "ts AS exam_date",
        "marks AS marks_obtained",
        "grade",
        "seq AS recorded_seq",
        "0L AS correction_count",
    )


def build_new_results(
    subjects: DataFrame, students: DataFrame, requests: DataFrame, first_id: int = 1
) -> DataFrame:
    """Build new result rows with sequential IDs from an exam log, before any corrections."""
    accepted = get_accepted_rows(
        validate_submissions(subjects, students, filter_submissions(requests))
    )
    with_ids = assign_keys(accepted, "result_id", ["seq"], first_id, like=requests)
    return to_result_rows(grade_marks(with_ids))


def correct_marks(
    results: DataFrame, corrections: DataFrame, key: str = "recorded_seq"
) -> DataFrame:
    """Update each result's marks from its latest correction. `key` may also be `result_id`."""
    return (
        build_updated_table(results, corrections, key, "marks_obtained")
        .withColumn("correction_count", expr("correction_count + change_count"))
        .drop("change_count")
    )


def grade_audit(
    results: DataFrame,
    corrections: DataFrame,
    key: str = "recorded_seq",
    first_id: int = 1,
) -> DataFrame:
    """Return an audit row with the old and new marks for each correction that matches a result."""
    change_set = build_change_set(results, corrections, key, "marks_obtained")
    with_ids = assign_keys(
        change_set, "audit_id", ["seq"], first_id, like=corrections, compute_once=True
    )
    return with_ids.selectExpr(
        "audit_id",
        "result_id",
        "student_id",
        "subject_id",
        "old_value AS old_marks",
        "new_value AS new_marks",
        "ts AS change_date",
        "actor AS changed_by",
    )


def fail_notifications(graded: DataFrame) -> DataFrame:
    """Return a notification for each accepted submission with a failing grade."""
    return graded.filter(col("grade") == FAIL).select(*NOTIFICATION_COLUMNS)


def request_outcomes(
    requests: DataFrame, validated: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each request with an `applied` flag and its `error_code` or `grade`.

    `validated` holds the log's validated submissions. `results` holds the rows that its corrections
    can target.
    """
    targets = hint_shuffle_join(
        results.selectExpr("recorded_seq AS target_seq", "true AS has_target")
    )
    other_requests = lookup_join(
        requests.filter("kind IS DISTINCT FROM 'RECORD'"), targets, "target_seq", "left"
    )
    applied_expr = "kind = 'CORRECT' AND target_seq < seq AND has_target AS applied"
    grade_expr = (
        f"IF(error_code IS NULL, {grade_sql('marks', 'max_marks')}, NULL) AS grade"
    )
    return validated.selectExpr(
        "*", grade_expr, "error_code IS NULL AS applied"
    ).unionByName(
        other_requests.selectExpr(*requests.columns, applied_expr),
        allowMissingColumns=True,
    )


def final_results(
    subjects: DataFrame, students: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build the results table from a full exam log, skipping rejected submissions."""
    return correct_marks(
        build_new_results(subjects, students, requests), filter_corrections(requests)
    )


def final_marks(
    subjects: DataFrame, students: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return `final_results` without `result_id`, which avoids sorting the log."""
    graded = graded_submissions(subjects, students, filter_submissions(requests))
    return correct_marks(to_result_rows(graded), filter_corrections(requests))
