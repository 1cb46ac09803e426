"""Tests for quality grading. The noisy texts are deliberately corrupted."""

import numpy as np
import pytest

from ledgerloom.llm import quality, queries
from tests.llm.samples import (
    collect_multiset,
    read_column_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import column, make_df

NUM_GRADES = 4


def generate_graded_text(seed: int, grade: int) -> str:
    words = generate_text(seed, 60).split()
    return " ".join(word + "$$$" * (n % 3 >= grade) for n, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents([(n, generate_graded_text(n, n % NUM_GRADES)) for n in range(200)])
    ratings = [
        *((n, n % NUM_GRADES) for n in range(200)),
        (None, 1),
        (3, None),
        (4, 99),
        (999, 0),
    ]
    return quality.train_quality(
        docs, make_df("doc_id bigint, grade int", *ratings), NUM_GRADES
    )


def test_predicts_grades_for_unseen_documents(model):
    assert (np.diff(model.thresholds) > 0).all()
    docs = documents(
        [
            (grade, generate_graded_text(500 + grade, grade))
            for grade in range(NUM_GRADES)
        ]
    )
    predicted_grades = column(
        quality.grade_documents(docs, model), "expected_grade", "doc_id"
    )
    assert predicted_grades == pytest.approx(range(NUM_GRADES), abs=0.4)


def test_selection_filters_by_min_grade_and_preserves_columns(model):
    docs = documents(
        [(grade, generate_graded_text(500 + grade, grade)) for grade in (0, 1, 2, 3, 3)]
    )
    selected_df = quality.select_documents(docs, model, min_grade=2)
    assert selected_df.columns == docs.columns
    assert collect_multiset(selected_df, "*") == collect_multiset(
        docs.filter("doc_id >= 2"), "*"
    )


def test_handles_edge_case_rows(model):
    rows = quality.grade_documents(documents(make_edge_case_rows()), model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and 0 <= row.expected_grade < NUM_GRADES for row in rows
    )
    assert {
        (row.score, row.expected_grade) for row in rows if row.doc_id in (1, 2, 3)
    } == {(0, 0)}


def test_handles_empty_input(spark):
    model = quality.train_quality(documents([]), make_df("doc_id bigint, grade int"), 3)
    assert quality.grade_documents(documents([]), model).collect() == []
    row = quality.grade_documents(documents([(1, "anything")]), model).first()
    assert (row.expected_grade, row.score) == pytest.approx((1, 2 / 3), abs=0.01)


def test_held_out_accuracy(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    labels = read_column_by_id(corpus_dir / "labels.parquet", "quality")
    rows = queries.quality_grades(spark, str(corpus_dir)).filter("held_out").collect()
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        class_rows = [row for row in rows if labels.get(row.doc_id) == label]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall
