"""Analytics over the exam results table.

Medians and ranks are computed from a histogram of marks per subject. Its size is bounded by the
precision of the marks column, so window partitions stay small regardless of the number of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by

from ledgerloom.exams.results import FAIL, GRADE_SCALE, grade_sql
from ledgerloom.functions.amounts import rounded_mean
from ledgerloom.sources.scratch import materialize


def stale_grades(subjects: DataFrame, results: DataFrame) -> DataFrame:
    """Return corrected results whose marks no longer match their grade or are out of range."""
    return (
        results.filter("correction_count > 0")
        .join(subjects, "subject_id")
        .select(
            "result_id",
            "student_id",
            "subject_id",
            "marks_obtained",
            "grade",
            expr(grade_sql("marks_obtained", "max_marks")).alias("due_grade"),
            expr(
                "(marks_obtained < 0 OR marks_obtained > max_marks) IS TRUE AS out_of_range"
            ),
        )
        .filter("due_grade != grade OR out_of_range")
    )


def subject_grade_summary(subjects: DataFrame, results: DataFrame) -> DataFrame:
    """Return attempt, student and grade counts and the exact mean and median marks per subject."""
    grades = [*(grade for _, grade in GRADE_SCALE), FAIL]
    counts = results.groupBy("subject_id").agg(
        count("*").alias("result_count"),
        count_distinct("student_id").alias("student_count"),
        *(
            expr(
                f"count_if(grade = '{grade}') AS grade_{grade.lower().replace('+', '_plus')}"
            )
            for grade in grades
        ),
    )
    mark_stats = (
        _marks_histogram(results)
        .groupBy("subject_id")
        .agg(
            expr("sum(marks_obtained * holders) AS total"),
            expr("sum(holders) AS marked"),
            expr(
                "min(marks_obtained) FILTER (WHERE 2 * (below + holders) >= marked) AS low"
            ),
            expr("max(marks_obtained) FILTER (WHERE 2 * below <= marked) AS high"),
        )
        .select(
            "subject_id",
            rounded_mean(col("total"), col("marked"))
            .cast("decimal(6,2)")
            .alias("mean_marks"),
            expr("CAST((low + high) / 2 AS decimal(7,3)) AS median_marks"),
        )
    )
    return (
        subjects.select("subject_id", "subject_name")
        .join(counts, "subject_id", "left")
        .fillna(0, counts.columns[1:])
        .join(mark_stats, "subject_id", "left")
    )


def subject_merit_list(results: DataFrame) -> DataFrame:
    """Rank students within each subject by their latest attempt. Ties share a rank."""
    latest_attempts = materialize(
        results.filter("student_id IS NOT NULL")
        .groupBy("subject_id", "student_id")
        .agg(
            count("*").alias("attempts"),
            F.max("result_id").alias("result_id"),
            max_by("marks_obtained", "result_id").alias("marks_obtained"),
        )
    )
    joined = latest_attempts.join(
        _marks_histogram(latest_attempts), ["subject_id", "marks_obtained"], "left"
    )
    return joined.selectExpr(
        *latest_attempts.columns,
        "marked - below - holders + 1 AS merit_rank",
        "below / marked AS share_below",
    )


def resit_outcomes(results: DataFrame) -> DataFrame:
    """Count students per subject who failed their first attempt, resat and later passed."""
    student_outcomes = (
        results.filter("student_id IS NOT NULL")
        .groupBy("subject_id", "student_id")
        .agg(
            expr("count(*) AS attempts"),
            expr(f"min_by(grade = '{FAIL}', recorded_seq) AS began_badly"),
            expr(f"bool_or(grade != '{FAIL}') AS has_passed"),
        )
    )
    return student_outcomes.groupBy("subject_id").agg(
        expr("count(*) AS student_count"),
        expr("count_if(began_badly) AS failed_first"),
        expr("count_if(began_badly AND attempts > 1) AS resat"),
        expr("count_if(began_badly AND has_passed) AS passed_later"),
    )


def _marks_histogram(df: DataFrame) -> DataFrame:
    """Build a histogram of non-null marks per subject.

    `holders` counts rows with that mark, `below` counts rows with a lower mark, and `marked` counts
    all of the subject's rows that have marks.
    """
    subject_window = Window.partitionBy("subject_id")
    cumulative_count = F.sum("holders").over(subject_window.orderBy("marks_obtained"))
    return (
        df.filter("marks_obtained IS NOT NULL")
        .groupBy("subject_id", "marks_obtained")
        .agg(count("*").alias("holders"))
        .withColumn("below", cumulative_count - col("holders"))
        .withColumn("marked", F.sum("holders").over(subject_window))
    )
