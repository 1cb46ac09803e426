"""Tests for exam results. All students and marks are synthetic."""

import pytest

from ledgerloom.exams import results
from ledgerloom.operators.refusals import Refused
from tests.support import NOW, column, make_df, rows


def record(student_id, subject_id, marks):
    return "RECORD", student_id, subject_id, marks, None


def correct_marks(target_seq, marks):
    return "CORRECT", None, None, marks, target_seq


def log(*requests):
    return make_df(
        "exam_requests",
        *((seq, NOW, *req, "tester") for seq, req in enumerate(requests, 1)),
    )


EXAM_REQUESTS = [
    record(1, 1, 85),
    record(1, 2, 72),
    record(2, 1, 91),
    record(2, 4, 88),
    record(3, 3, 35),
    record(3, 4, 55),
    correct_marks(5, 42),
    record(3, 3, 42),
]


@pytest.fixture
def subjects(spark):
    names = ["Algebra", "Biology", "History", "English"]
    return make_df(
        "subject_id bigint, subject_name string, max_marks decimal(6,2)",
        *((subject_id, name, 100) for subject_id, name in enumerate(names, 1)),
        (5, "Attendance", 0),
        (6, "Essay", None),
    )


@pytest.fixture
def students(spark):
    return make_df(
        "students",
        (1, "Ira", "Voss"),
        (2, "Jo", "Lund"),
        (3, "Kai", "Reed"),
        (4, "Lou"),
    )


def test_grade_boundaries_are_exact(spark):
    expected = {
        (90, 100): "A+",
        ("89.99", 100): "A",
        (60, 100): "C",
        (40, 100): "E",
        ("39.99", 100): "F",
        (45, 50): "A+",
        (21, 30): "B",
        (None, 100): "F",
        (5, None): "F",
        (5, 0): "F",
    }
    graded = results.grade_marks(
        make_df("marks decimal(6,2), max_marks int", *expected)
    )
    assert [row.grade for row in graded.collect()] == list(expected.values())


def test_first_failed_validation_rule_sets_error_code(subjects, students):
    expected = {
        (1, 1, -1): "-20010",
        (9, 1, 101): "-20010",
        (1, 1, 0): None,
        (1, 1, 100): None,
        (9, 5, 0): "DIV_ZERO",
        (9, 1, 50): "FK",
        (9, 9, -1): "NOT_FOUND",
        (None, 1, None): None,
        (1, 6, 9999): None,
    }
    submissions = results.filter_submissions(log(*(record(*args) for args in expected)))
    validated = results.validate_submissions(subjects, students, submissions)
    assert column(validated, "error_code", "seq") == list(expected.values())
    with pytest.raises(Refused, match="-20010"):
        results.record_results(subjects, students, submissions)


def test_corrections_can_be_keyed_by_result_id(subjects, students):
    recorded = results.final_results(subjects, students, log(*EXAM_REQUESTS[:2]))
    corrections = make_df(
        "seq int, ts timestamp_ntz, result_id bigint, marks_obtained decimal(6,2), actor string",
        (1, NOW, 2, 500, "tester"),
    )
    corrected = results.correct_marks(recorded, corrections, key="result_id")
    assert rows(corrected, "result_id", "marks_obtained", "grade") == [
        (1, 85, "A"),
        (2, 500, "B"),
    ]
    assert column(
        results.grade_audit(recorded, corrections, key="result_id"), "old_marks"
    ) == [72]
