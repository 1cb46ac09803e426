"""Extract typed values from the top-level keys of a JSON line.

The SQL expressions read two columns: `raw_data` (the line's text) and `document` (its parsed
variant). Keys are case-sensitive. Missing keys, JSON nulls and invalid values all yield null; of
these, only invalid values have a non-null `extract_field_text`.

Nearly all source lines share one layout: the declared keys in order, with simple scalar values.
These *regular* lines take a fast path: a single regex validates the line and values are extracted
directly from the text. This is several times faster than parsing and gives identical results.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all

_TIME_TYPES = ("date", "timestamp_ntz")

_PLAIN_NUMBER = r"^[+-]?\d+(?:\.\d+)?\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"[T ]{_HOUR_MINUTE}:[0-5]\d"
_LOCAL_TIME = rf"^({_DATE}(?:\z|{_TIME_OF_DAY}(?:\.\d+)?))(?:Z|[+-]{_HOUR_MINUTE})?\z"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER_TOKEN = r"-?\d[\d.eE+-]*"
_STRING_OR_NUMBER_TOKEN = rf'"({_STRING_BODY})"|({_NUMBER_TOKEN})'

# Value patterns for each column type in a regular line. All can be converted with a plain cast.
_INTEGER = r"-?(?:0|[1-9]\d{0,17}+)"
_REGULAR_VALUE = {
    "bigint": _INTEGER,
    "decimal": rf"{_INTEGER}(?:\.\d{{1,18}}+)?",
    "string": r'"[^"\\\x00-\x1f]*+"',
    "date": f'"{_DATE}"',
    "timestamp_ntz": f'"{_DATE}{_TIME_OF_DAY}"',
}


def with_parsed_document(lines: DataFrame, skip_when: str = "false") -> DataFrame:
    """Add `document`, which is null if the line is not exactly one JSON value or `skip_when` holds.

    Spark's parser ignores trailing content after the first value. An object whose only closing
    brace ends the line cannot have any, so it is parsed directly. Every other line is wrapped in an
    array with its own hash appended as a sentinel, which is the second element only if there is no
    trailing content.
    """
    brace_offset = "octet_length(substring_index(raw_data, '}', 1))"
    is_flat = (
        f"startswith(raw_data, '{{') AND {brace_offset} + 1 = octet_length(raw_data)"
    )
    wrapped = "concat('[', raw_data, ',', _seal, ']')"
    return (
        lines.selectExpr(
            "*", f"IF({skip_when} OR {is_flat}, NULL, xxhash64(raw_data)) AS _seal"
        )
        .selectExpr(
            "*",
            f"IF({skip_when}, NULL, try_parse_json(nvl({wrapped}, raw_data))) AS _parsed",
        )
        .selectExpr(
            "* EXCEPT (_seal, _parsed)",
            """CASE WHEN _seal IS NULL THEN _parsed
                    WHEN try_variant_get(_parsed, '$[1]', 'bigint') = _seal
                    THEN variant_get(_parsed, '$[0]') END AS document""",
        )
    )


def is_regular(fields: Mapping[str, str]) -> str:
    """Return a SQL predicate matching objects with exactly these keys, in order, and simple values."""
    members_pattern = ", ?".join(
        f'"{re.escape(key)}": ?{_REGULAR_VALUE[sql_type.partition("(")[0]]}'
        for key, sql_type in fields.items()
    )
    return rf"raw_data RLIKE r'^\{{{members_pattern}\}}\z'"


def regular_type(sql_type: str) -> str:
    """Return the JSON type that represents `sql_type` in a regular line."""
    return "string" if sql_type in ("string", *_TIME_TYPES) else "number"


def split_regular_line(fields: Mapping[str, str]) -> str:
    """Return SQL that splits a regular line on double quotes and yields null for other lines."""
    return f"""IF({is_regular(fields)}, split(raw_data, '"'), NULL)"""


def extract_regular_fields(fields: Mapping[str, str], parts_col: str) -> dict[str, str]:
    """Return the fast-path equivalent of `extract_field_text` for each key of a regular line.

    `parts_col` is the column holding the result of `split_regular_line`.
    """
    # `{"a":1,"b":"x"}` splits into `{`, `a`, `:1,`, `b`, `:`, `x` and `}`.
    field_exprs, offset = {}, 0
    for key, sql_type in fields.items():
        if regular_type(sql_type) == "string":
            field_exprs[key] = f"get({parts_col}, {offset + 3})"
            offset += 4
        else:
            delimiter = "}" if len(field_exprs) == len(fields) - 1 else ","
            after_colon = f"substring_index(get({parts_col}, {offset + 2}), ':', -1)"
            field_exprs[key] = f"substring_index({after_colon}, '{delimiter}', 1)"
            offset += 2
    return field_exprs


def extract_field_text(key: str) -> str:
    """Return SQL that extracts the value of `key` as a string, for use with `cast_field`."""
    return f"try_variant_get(document, '$.{key}', 'string')"


def cast_field(key: str, text_col: str, sql_type: str) -> str:
    """Return SQL that casts the value of `key` to `sql_type`.

    `text_col` is the column holding the result of `extract_field_text` for that key.
    """
    if sql_type == "string":
        return _as_string(key, text_col)
    if sql_type in _TIME_TYPES:
        return _as_time(text_col, sql_type)
    return _as_number(key, text_col, sql_type)


def json_type(variant_col: str) -> str:
    """Return SQL for the JSON type of a variant column.

    The type is one of `string`, `number`, `boolean`, `null`, `array` or `object`.
    """
    type_map = """map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
                   'ARRAY', 'array', 'OBJECT', 'object')"""
    return f"coalesce({type_map}[substring_index(schema_of_variant({variant_col}), '<', 1)], 'number')"


def extract_scalar_tokens() -> Column:
    """Extract the raw string, number, boolean and null tokens of valid JSON, excluding keys."""
    pattern = rf'"{_STRING_BODY}"(?:\s*+:)?|[^\s"{{}}\[\],:]++'
    tokens = regexp_extract_all("raw_data", lit(pattern), 0)
    return F.filter(tokens, lambda token: ~token.endswith(":"))


def _as_string(key: str, text_col: str) -> str:
    """Return SQL that leaves strings unchanged and serializes other values as compact JSON.

    Keys and numbers are preserved as written in the source.
    """
    # The parser would convert numbers to doubles. To preserve them, encode numbers as the strings
    # `"<number>~"` and prefix real strings with `~`, then decode both after extraction.
    encoded = f"""regexp_replace(raw_data, r'{_STRING_OR_NUMBER_TOKEN}', '"$2~$1"')"""
    token_pattern = rf'"?({_NUMBER_TOKEN})~"?|(")~({_STRING_BODY}")'
    decoded = f"regexp_replace(get_json_object({encoded}, '$.~{key}'), r'{token_pattern}', '$1$2$3')"
    return f"""CASE WHEN {_variant_type(key)} = 'STRING' THEN {text_col}
                    WHEN {text_col} IS NOT NULL THEN {decoded} END"""


def _as_number(key: str, text_col: str, sql_type: str) -> str:
    """Return SQL that casts a JSON number or plain numeric string to `sql_type`.

    Rounds half away from zero.
    """
    # Variants store scientific notation and very long numbers as doubles, so read those from the
    # raw line to avoid losing precision.
    numbers_quoted = (
        f"""regexp_replace(raw_data, r'{_STRING_OR_NUMBER_TOKEN}', '"$1$2"')"""
    )
    number_text = f"""CASE WHEN {_variant_type(key)} = 'DOUBLE' AND try_cast({text_col} AS double) != 0
                      THEN get_json_object({numbers_quoted}, '$.{key}')
                      WHEN {text_col} RLIKE r'{_PLAIN_NUMBER}' THEN {text_col} END"""
    decimal_type = "decimal(19,0)" if sql_type == "bigint" else sql_type
    return f"try_cast(try_cast({number_text} AS {decimal_type}) AS {sql_type})"


def _as_time(text_col: str, sql_type: str) -> str:
    """Return SQL that casts an ISO date with an optional time to `date` or `timestamp_ntz`.

    Any time zone offset is dropped.
    """
    return f"try_cast(regexp_extract({text_col}, r'{_LOCAL_TIME}') AS {sql_type})"


def _variant_type(key: str) -> str:
    return f"schema_of_variant(try_variant_get(document, '$.{key}'))"
