"""Predict the probability of failing an exam attempt from subject difficulty and student ability."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from ledgerloom.exams.results import FAIL
from ledgerloom.functions.dates import wall_clock
from ledgerloom.models.logistic import LogisticModel
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

# Pseudo-counts that shrink the estimates towards the global mean.
_SUBJECT_PRIOR = 5
_STUDENT_PRIOR = 1


def fail_risk(graded: DataFrame, cutoff: datetime) -> tuple[LogisticModel, DataFrame]:
    """Train on attempts before `cutoff`; return the model and later attempts with a `probability`."""
    attempts = materialize(
        graded.select(
            "seq",
            "student_id",
            "subject_id",
            (col("ts") < wall_clock(cutoff)).alias("is_history"),
            expr(f"grade = '{FAIL}' AS failed"),
            expr("(max_marks > 0) IS TRUE AS can_pass"),
            expr(
                "IF(is_history AND can_pass, double(marks / max_marks), NULL) AS score"
            ),
        )
    )
    global_mean = attempts.agg(avg("score")).first()[0] or 0.0
    attempts = attempts.withColumn("score", col("score") - global_mean)
    subject_stats = materialize(
        attempts.groupBy("subject_id").agg(
            expr(
                f"nvl(sum(score), 0) / (count(score) + {_SUBJECT_PRIOR}) AS subject_ease"
            )
        )
    )
    attempts = attempts.join(subject_stats, "subject_id").selectExpr(
        "*", "score - subject_ease AS edge"
    )
    student_stats = attempts.groupBy("student_id").agg(
        F.sum("edge").alias("edges"), count("edge").alias("results")
    )
    # Leave each past attempt's own marks out of `student_ability` to avoid target leakage: they are
    # not available when scoring a future attempt.
    features = lookup_join(attempts, student_stats, "student_id", "left").selectExpr(
        "*",
        f"""nvl((edges - nvl(edge, 0)) / (results - int(edge IS NOT NULL) + {_STUDENT_PRIOR}), 0)
            AS student_ability""",
    )
    model = LogisticModel.fit(
        features.filter("is_history AND can_pass"),
        ["subject_ease", "student_ability"],
        "failed",
    )
    probability = when(col("can_pass"), model.probability()).otherwise(1.0)
    return model, features.filter("NOT is_history").select(
        "seq", "student_id", "subject_id", "failed", probability.alias("probability")
    )
