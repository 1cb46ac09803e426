"""Tests for table constraints and record loads. All names and file contents are synthetic."""

import hashlib
import random
from datetime import datetime

import pytest

from ledgerloom.operators.constraints import append_rows, conform, validate_inserts
from ledgerloom.operators.refusals import Refused
from ledgerloom.plans import record_loads as loads
from ledgerloom.records import specs
from tests.support import NOW, column, make_df, read_text_table, rows

pytestmark = pytest.mark.usefixtures("spark")

DEPARTMENT_SCHEMA = "department_id bigint, department_name string"


def test_default_fills_missing_column_but_not_explicit_null():
    missing_column_df = conform(make_df("subject_id int", (1,)), specs.SUBJECTS)
    explicit_null_df = conform(
        make_df("subject_id int, max_marks int", (1, None)), specs.SUBJECTS
    )
    assert rows(missing_column_df) == [(1, None, 100, [])]
    assert rows(explicit_null_df) == [(1, None, None, [])]


def test_conform_flags_values_that_violate_column_types():
    input_df = make_df(
        "subject_id string, subject_name string, max_marks decimal(10,3)",
        ("1.5", "😀" * 50, "9999.994"),
        ("3", "x" * 50 + " ", "9999.995"),
        ("three", None, None),
    )
    conformed_df = conform(input_df, specs.SUBJECTS)
    assert rows(
        conformed_df, "subject_id", "misfits.error_code", "misfits.offered"
    ) == [
        (None, ["BAD_VALUE"], ["three"]),
        (2, [], []),
        (3, ["TOO_LONG", "TOO_LARGE"], [None, "9999.995"]),
    ]


def test_two_unique_constraints_match_sequential_insert_semantics():
    rng = random.Random(0)
    records = [(rng.randrange(12), f"n{rng.randrange(12)}", seq) for seq in range(40)]
    ids, names, expected = {0}, {"n0"}, []
    for department_id, name, _ in records:
        is_duplicate = department_id in ids or name in names
        expected.append("DUPLICATE_KEY" if is_duplicate else None)
        if not is_duplicate:
            ids.add(department_id)
            names.add(name)

    target_df = make_df(DEPARTMENT_SCHEMA, (0, "n0"))
    input_df = make_df(f"{DEPARTMENT_SCHEMA}, seq int", *records)
    validated_df = validate_inserts(input_df, specs.DEPARTMENTS, target_df, order="seq")
    assert column(validated_df, "error_code", "seq") == expected


def test_unordered_append_rejects_all_rows_with_duplicate_key():
    target_df = make_df(DEPARTMENT_SCHEMA, (1, "IT"))
    input_df = make_df(
        DEPARTMENT_SCHEMA, (2, "HR"), (3, "Legal"), (3, "Law"), (4, "IT"), (5, None)
    )
    updated_df, rejected_df = append_rows(
        target_df, input_df, specs.DEPARTMENTS, "quarantine"
    )
    assert rows(updated_df) == [(1, "IT"), (2, "HR")]
    assert column(rejected_df, "error_code", "department_id") == [
        "DUPLICATE_KEY"
    ] * 3 + ["NULL_KEY"]
    with pytest.raises(Refused, match="DUPLICATE_KEY"):
        append_rows(target_df, input_df, specs.DEPARTMENTS)


def test_master_data_load_is_idempotent(warehouse):
    code_lists_df = make_df(
        "code_lists", (1, "DEPARTMENT", "IT"), (2, "CATEGORY", "Tools")
    )
    employees_df = make_df(
        "employees",
        (1, "Ada", None, 1),
        (2, "x" * 51, None, 2),
        (3, "Cy", None, 2),
        (4,),
    )
    results = [
        loads.load_master_data(
            warehouse, code_lists_df, {"employees": employees_df}, "quarantine"
        )
        for _ in range(2)
    ]
    assert column(results[0], "error_code", "row_id") == [None, "TOO_LONG", "FK", None]
    assert column(results[1], "error_code", "row_id")[::3] == ["DUPLICATE_KEY"] * 2
    assert rows(warehouse.read("records.employees")) == rows(employees_df)[::3]


def test_roster_rows_are_timestamped_and_rejected_requests_do_not_reserve_ids(
    warehouse,
):
    requests_df = make_df(
        "roster_requests",
        (1, NOW, 7, "Mira", "d" * 31, 50),
        (2, NOW, 7, "Mira", "CSE", 78, datetime(1999, 1, 1)),
        (3, NOW, 7, "Noor", "ME", 60),
        (4, NOW, 2, None, None, "0.5"),
    )
    for _ in range(2):
        loads.load_roster(warehouse, requests_df, "quarantine")
    assert read_text_table(warehouse, f"{loads.ROSTER_LISTING}_text") == [
        "2 |  |  | .5 | 05-MAR-2024",
        "7 | Mira | CSE | 78 | 05-MAR-2024",
    ]


def test_text_and_binary_documents_round_trip(warehouse, tmp_path):
    text = " é\r\n\0" * 400_000
    content = random.Random(0).randbytes(3_000_000)
    folder = tmp_path / "scans"
    folder.mkdir()
    (folder / "front page 100%.png").write_bytes(content)
    (folder / "empty.png").write_bytes(b"")
    (folder / "unlisted.png").write_bytes(b"x")
    manifest_df = make_df(
        "doc_id bigint, doc_name string",
        (1, "front page 100%.png"),
        (2, "front page 100%.png"),
        (3, "empty.png"),
        (4, "missing.png"),
    )
    texts_df = make_df(
        "doc_id bigint, doc_name string, doc_content string", (1, "notes", text)
    )

    loads.load_text_documents(warehouse, texts_df, now=NOW)
    report_df = loads.load_binary_documents(
        warehouse, str(folder), manifest_df, "quarantine", NOW
    )
    assert rows(warehouse.read("records.documents")) == [
        (1, "notes", text, None, NOW),
        (2, "front page 100%.png", None, content, NOW),
    ]
    assert rows(report_df, "doc_id", "error_code", "file_sha256") == [
        (1, "DUPLICATE_KEY", None),
        (2, None, hashlib.sha256(content).hexdigest()),
        (3, "NOT_FOUND", None),
        (4, "NOT_FOUND", None),
    ]


def test_hidden_files_are_loaded_and_report_covers_only_current_load(
    warehouse, tmp_path
):
    names = ["_scan 1%.png", ".x.png", "_a=b.png", "plain.png"]
    (folder := tmp_path / "my scans").mkdir()
    for size, name in enumerate(names, 1):
        (folder / name).write_bytes(b"x" * size)
    manifest_df = make_df("doc_id bigint, doc_name string", *enumerate(names, 1))
    first_report_df, second_report_df = (
        loads.load_binary_documents(warehouse, str(folder), manifest_df, "quarantine")
        for _ in range(2)
    )
    assert rows(first_report_df, "doc_id", "file_bytes") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert column(second_report_df, "error_code") == ["DUPLICATE_KEY"] * 4


def test_each_code_list_rejects_duplicate_names_and_continues_id_sequence(warehouse):
    entries = [
        (1, "DEPARTMENT", "IT"),
        (2, "DEPARTMENT", None),
        (3, "SUBJECT", "IT", 50),
        (4, "DEPARTMENT", "é" * 51),
        (5, "DEPARTMENT", "é" * 50),
        (6, "DEPARTMENT", "IT"),
    ]

    def load(*records):
        input_df = make_df("code_lists", *records)
        loaded_df = loads.load_code_lists(warehouse, input_df, "code_id", "quarantine")
        return [
            row[1:] for row in rows(loaded_df, "code_id", "stored_id", "error_code")
        ]

    assert load(*entries) == [
        *[(1, None), (None, "NULL_KEY"), (1, None)],
        *[(None, "TOO_LONG"), (2, None), (1, "DUPLICATE_KEY")],
    ]
    assert load(entries[0], (7, "DEPARTMENT", "it")) == [
        (1, "DUPLICATE_KEY"),
        (3, None),
    ]
    assert rows(warehouse.read("records.subjects")) == [(1, "IT", 50)]
