"""Tests for splitting files into JSON documents in bounded tasks. Malformed files are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators.sizing import TASK_ROWS_SETTING
from ledgerloom.sources.json_documents import UNBALANCED, split_documents
from tests.support import NOW, column, make_df, rows, setting

DOCUMENTS = [
    '{\n"a": [\n1,\n{"b": "]"},\n[\n2\n]\n]\n}',
    "7",
    "[]",
    '{"c":\n{\n}}',
] * 100
TEXT = " ".join(DOCUMENTS)


def make_lines_df(text: str, get_landed_at=lambda line_no: NOW):
    numbered_lines = enumerate(text.split("\n"), 1)
    return make_df(
        "raw_customers",
        *(("feed.json", n, get_landed_at(n), line) for n, line in numbered_lines),
    )


def test_large_file_is_split_into_bounded_partitions(spark):
    with setting(spark, TASK_ROWS_SETTING, "60"):
        documents = split_documents(make_lines_df(TEXT))
        assert rows(documents, "doc_no", "raw_data") == list(enumerate(DOCUMENTS, 1))
        assert (
            max(column(documents.groupBy(spark_partition_id()).count(), "count")) <= 35
        )


@pytest.mark.parametrize("task_rows", ["200", None])
@pytest.mark.parametrize("bracket", ["[", "}", "] ["])
def test_unbalanced_remainder_yields_one_row_regardless_of_block_count(
    spark, bracket, task_rows
):
    earlier_ts = NOW - timedelta(hours=1)
    last_valid_line = TEXT.count("\n") + 1
    lines = make_lines_df(
        f"{TEXT} {bracket} {TEXT}",
        lambda line_no: earlier_ts if line_no > 1501 else NOW,
    )
    with setting(spark, TASK_ROWS_SETTING, task_rows):
        documents = split_documents(lines)
        *valid_rows, remainder = rows(
            documents, "doc_no", "raw_data", "reason", "line_no", "landed_at"
        )
    assert [row[:3] for row in valid_rows] == [
        (*doc, None) for doc in enumerate(DOCUMENTS, 1)
    ]
    assert remainder == (
        len(DOCUMENTS) + 1,
        None,
        UNBALANCED,
        last_valid_line,
        earlier_ts,
    )
