"""Predefined exam queries over a folder of input tables.

Queries that write tables use a temporary warehouse and return the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.exams import analysis, results
from ledgerloom.exams.results import RESULT_COLUMNS
from ledgerloom.plans.steps import advance_log_offset, materialise_outcomes, reserve_ids
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse, round_trip_table


def read_exam_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the subjects, students and exam request log."""
    return (
        tables.subjects(read_table(spark, folder, "code_lists")),
        read_table(spark, folder, "students"),
        read_table(spark, folder, "exam_requests"),
    )


def graded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted submissions with grades computed on the fly."""
    subjects, students, requests = read_exam_inputs(spark, folder)
    return results.graded_submissions(
        subjects, students, results.filter_submissions(requests)
    )


def grade_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marks, maximum marks and grade of each accepted submission."""
    return graded(spark, folder).select(
        "seq", "subject_id", "marks", "max_marks", "grade"
    )


def correct_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results after all corrections, each with its correction count."""
    return results.final_results(*read_exam_inputs(spark, folder)).drop("recorded_seq")


def fail_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return a notification for each result recorded with a failing grade."""
    return results.fail_notifications(graded(spark, folder))


def stale_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected results whose marks no longer match their grade or are out of range."""
    subjects, students, requests = read_exam_inputs(spark, folder)
    return analysis.stale_grades(
        subjects, results.final_results(subjects, students, requests)
    )


def subject_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return attempt counts, grade counts, and mean and median marks per subject."""
    subjects, students, requests = read_exam_inputs(spark, folder)
    final_marks = results.final_marks(subjects, students, requests)
    return analysis.subject_grade_summary(subjects, final_marks)


def subject_merit_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank students within each subject by their latest attempt."""
    return analysis.subject_merit_list(
        results.final_results(*read_exam_inputs(spark, folder))
    )


def resit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count students per subject who failed their first attempt, resat and later passed."""
    return analysis.resit_outcomes(
        results.final_marks(*read_exam_inputs(spark, folder))
    )
