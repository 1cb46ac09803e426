"""Tests for JSON parsing and casting. All lines are synthetic; some are deliberately malformed."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.functions.json_values import split_regular_line
from ledgerloom.sales import staging
from ledgerloom.sales.staging import CUSTOMERS, FEEDS, TRANSACTIONS
from ledgerloom.sources.scratch import materialize
from tests.support import NOW, column, make_df, rows

pytestmark = pytest.mark.usefixtures("spark")

BAD = "bad"


def lines(*texts):
    return make_df(
        "raw_customers", *(("a.json", n, NOW, text) for n, text in enumerate(texts))
    )


def assert_parses_field(feed, key, expected):
    typed_df = staging.cast_lines(
        lines(*(f'{{"{key}": {value}}}' for value in expected)), feed
    )
    actual = [
        BAD if bad_key else value
        for _, value, bad_key in rows(typed_df, "line_no", key, "bad_key")
    ]
    assert dict(zip(expected, actual)) == expected


def test_line_must_be_exactly_one_json_value():
    expected = {
        "": "BLANK",
        " \t ": "BLANK",
        ' {"a": 1}\r': None,
        "null": None,
        "[1, 2]": None,
        '"text"': None,
        " ": "MALFORMED",
        '{"a": 1} x': "MALFORMED",
        '{"a": 1}{"a": 2}': "MALFORMED",
        '{"a": 1}, 2': "MALFORMED",
        '{"a": 1}}': "MALFORMED",
        '{"a": "}': "MALFORMED",
        '{"a": "}"}': None,
        "1] [2": "MALFORMED",
        "[1": "MALFORMED",
        '{"a": {"b": 1, "\\u0062": 2}}': "MALFORMED",
        '{"a": 1,}': "MALFORMED",
        '{"a": NaN}': "MALFORMED",
        '{"a": 01}': "MALFORMED",
        "{'a': 1}": "MALFORMED",
    }
    reasons = column(staging.parse_lines(lines(*expected)), "reason", "line_no")
    assert dict(zip(expected, reasons)) == expected


def test_parses_integers():
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        '"+7"': 7,
        '"007.5"': 8,
        "1e2": 100,
        "0e99": 0,
        "1e-999999999": 0,
        "9007199254740993e0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "null": None,
        "9223372036854775807.5": BAD,
        "1e400": BAD,
        '"1e2"': BAD,
        '" 1"': BAD,
        '"1\\n"': BAD,
        '"1."': BAD,
        '".5"': BAD,
        '""': BAD,
        '"٣"': BAD,
        "true": BAD,
        "[1]": BAD,
    }
    assert_parses_field(TRANSACTIONS, "quantity", expected)


def test_parses_decimal_prices():
    expected = {
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "1.004" + "9" * 40: Decimal("1.00"),
        "100.5E-2": Decimal("1.01"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": BAD,
        '"12,50"': BAD,
    }
    assert_parses_field(TRANSACTIONS, "unit_price", expected)


def test_parses_dates_without_timezone_conversion():
    expected = {
        '"2024-02-29"': date(2024, 2, 29),
        '"2024-01-01T23:30:00-08:00"': date(2024, 1, 1),
        '"2024-01-01 00:00:00.5Z"': date(2024, 1, 1),
        '"2023-02-29"': BAD,
        '"2024-1-1"': BAD,
        '"2024-01-01Z"': BAD,
        '"2024-01-01T24:00:00"': BAD,
        '"2024-01-01T10:00"': BAD,
        '"0000-01-01"': BAD,
        "20240101": BAD,
    }
    assert_parses_field(TRANSACTIONS, "transaction_date", expected)


def test_timestamps_drop_timezone_and_truncate_to_microseconds():
    expected = {
        '"2024-03-10"': datetime(2024, 3, 10),
        '"2024-03-10T02:30:00.9999999+05:30"': datetime(2024, 3, 10, 2, 30, 0, 999999),
        '"2024-03-10 02:30:60"': BAD,
    }
    assert_parses_field(CUSTOMERS, "created_at", expected)


def test_string_column_preserves_text_and_serializes_other_values_as_json():
    expected = {
        '" Zo\\u00eb "': " Zoë ",
        '"null"': "null",
        '""': "",
        "null": None,
        "4471": "4471",
        "true": "true",
        '{"z": 1, "a": [1, "x y"]}': '{"z":1,"a":[1,"x y"]}',
    }
    assert_parses_field(CUSTOMERS, "name", expected)


def test_string_column_preserves_number_formatting():
    numbers = ["12345678.5", "0.0001", "12345678901234567890.123", "1e400", "-1.50E-3"]
    nested = f'{{"~a":[{",".join(numbers)}],"7~":"~1.0\\"2~","b":null}}'
    assert_parses_field(
        CUSTOMERS, "name", {value: value for value in [*numbers, nested]}
    )


def test_key_lookup_is_case_sensitive_and_top_level_only():
    texts = ['{"QUANTITY": 1}', '{"box": {"quantity": "x"}}', '[{"quantity": 1}]']
    assert column(staging.stage_transactions(lines(*texts)), "quantity") == [None] * 3


def test_rejected_line_reports_first_bad_key_in_column_order():
    text = '{"unit_price": "free", "customer_id": "none"}'
    duplicated_df = lines(text, "").union(lines(text))
    report_df = staging.get_rejected_lines(
        {"transactions": staging.cast_lines(duplicated_df, TRANSACTIONS)}
    )
    assert rows(report_df) == [
        ("transactions", "a.json", 0, 2, "BAD_VALUE", "customer_id", text)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_fast_path_matches_full_json_parser(feed):
    numbers = ["0", "-0", "7", "-12", "9" * 18] * 4 + ["9" * 19, "01", "1.", "null"]
    choices = {
        "bigint": numbers,
        "decimal(10,2)": [
            *numbers,
            *["1.005", "-0.004", "99999999.995", "0." + "9" * 18] * 4,
        ],
        "string": [
            *['""', '" a, b: {c} "', '"é😀"', '"null"'] * 4,
            '"\\u0041\\""',
            '"\t"',
            "7",
        ],
        "date": [*['"2024-02-29"', '"0001-01-01"'] * 3, '"2023-02-29"', '"0000-01-01"'],
        "timestamp_ntz": [
            '"2024-03-10T02:30:00"',
            '"2024-13-01 00:00:00"',
            '"2024-03-10"',
        ],
    }
    rng = random.Random(0)
    texts = []
    for _ in range(400):
        colon, comma = rng.choice([":", ": "]), rng.choice([",", ", "])
        members = (
            f'"{k}"{colon}{rng.choice(choices[dtype])}'
            for k, dtype in feed.fields.items()
        )
        texts.append("{" + comma.join(members) + "}")
    # A leading space is insignificant in JSON, but makes the line bypass the fast path.
    plain_df = lines(*texts)
    indented_df = lines(*(f" {text}" for text in texts))
    uses_fast_path = f"{split_regular_line(feed.fields)} IS NOT NULL"
    assert plain_df.filter(uses_fast_path).count() > 80
    assert indented_df.filter(uses_fast_path).count() == 0

    output_cols = ("line_no", *feed.columns, "reason", "bad_key")
    fast_path_rows, parser_rows = (
        rows(staging.cast_lines(df, feed, NOW), *output_cols)
        for df in (plain_df, indented_df)
    )
    assert fast_path_rows == parser_rows


def test_json_is_parsed_once_when_filtering_on_multiple_fields():
    staged_df = staging.stage_transactions(materialize(lines("{}"))).dropna()
    plan = staged_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
