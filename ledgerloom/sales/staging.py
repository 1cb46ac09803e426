"""Parse JSON lines into typed staging rows without a shuffle.

Staging does not filter or deduplicate records: duplicates and null ids are kept. A line is excluded
only if it is blank, is not exactly one JSON value, or has a value that does not fit its column type.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit

from ledgerloom.functions import json_values
from ledgerloom.functions.amounts import MONEY_TYPE
from ledgerloom.functions.dates import wall_clock
from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.operators.summaries import count_of, union_with_label

BLANK = "BLANK"
MALFORMED = "MALFORMED"
BAD_VALUE = "BAD_VALUE"

ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")
QUARANTINE_COLUMNS = (
    "file_name",
    "line_no",
    "landed_at",
    "raw_data",
    "reason",
    "bad_key",
)


class Feed(NamedTuple):
    """A feed's name and schema, which maps JSON keys to SQL types in column order."""

    name: str
    fields: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The columns of the feed's staging table."""
        names = list(self.fields)
        if "quantity" in names:
            names.insert(names.index("unit_price") + 1, "transaction_total")
        return [*names, "loaded_at"]


CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "country": "string",
        "created_at": "timestamp_ntz",
    },
)
TRANSACTIONS = Feed(
    "transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": "decimal(10,2)",
        "transaction_date": "date",
    },
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(10,2)",
        "supplier_id": "bigint",
    },
)
FEEDS = (CUSTOMERS, TRANSACTIONS, PRODUCTS)


def transaction_total() -> Column:
    """Return quantity times unit price, both already rounded to their column types."""
    return (col("quantity") * col("unit_price")).cast(MONEY_TYPE)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_data` into the variant column `document`, setting `reason` on failure."""
    return add_pushdown_barrier(_parse(lines), "document", "reason")


def _parse(lines: DataFrame, unless: str = "false") -> DataFrame:
    """Add `document` and `reason`, leaving both null where the SQL predicate `unless` is true."""
    return json_values.with_parsed_document(lines, unless).selectExpr(
        "*",
        rf"""CASE WHEN {unless} OR document IS NOT NULL THEN NULL
                  WHEN btrim(raw_data, ' \t') = '' THEN '{BLANK}'
                  ELSE '{MALFORMED}' END AS reason""",
    )


def cast_lines(lines: DataFrame, feed: Feed, now: datetime | None = None) -> DataFrame:
    """Add the typed staging columns, flagging invalid lines with `reason` and `bad_key`.

    `lines` must have a `raw_data` column and may be a raw table.
    """
    lines = lines.drop("document")
    cast_exprs, bad_key_cases = [], []
    for key, sql_type in feed.fields.items():
        text_col = f"_text_{key}"
        checked_cast = json_values.cast_field(key, text_col, sql_type)
        cast_exprs.append(
            f"IF(_regular, try_cast({text_col} AS {sql_type}), {checked_cast}) AS {key}"
        )
        bad_key_cases.append(
            f"WHEN {key} IS NULL AND {text_col} IS NOT NULL THEN '{key}'"
        )
    typed_df = _extract_text_fields(lines, feed).selectExpr("*", *cast_exprs)
    validated_df = typed_df.selectExpr(
        *lines.columns,
        *feed.fields,
        "reason",
        f"CASE {' '.join(bad_key_cases)} END AS bad_key",
    )
    derived_cols = {
        "reason": expr(f"IF(bad_key IS NULL, reason, '{BAD_VALUE}')"),
        "loaded_at": wall_clock(now),
    }
    if "transaction_total" in feed.columns:
        derived_cols["transaction_total"] = transaction_total()
    return add_pushdown_barrier(
        validated_df, *feed.fields, "reason", "bad_key"
    ).withColumns(derived_cols)


def parse_and_cast_lines(
    lines: DataFrame, feed: Feed, now: datetime | None = None
) -> DataFrame:
    """Apply `cast_lines` and add the parsed `document` column stored in raw tables."""
    return add_pushdown_barrier(
        json_values.with_parsed_document(cast_lines(lines, feed, now)), "document"
    )


def _extract_text_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add `_text_<key>` for each key by splitting `_regular` lines and parsing the rest as JSON."""
    is_regular = "_pieces IS NOT NULL"
    text_exprs = (
        f"IF({is_regular}, {field_expr}, {json_values.extract_field_text(key)}) AS _text_{key}"
        for key, field_expr in json_values.extract_regular_fields(
            feed.fields, "_pieces"
        ).items()
    )
    split_df = lines.selectExpr(
        "*", f"{json_values.split_regular_line(feed.fields)} AS _pieces"
    )
    extracted_df = _parse(split_df, unless=is_regular).selectExpr(
        "*", f"{is_regular} AS _regular", *text_exprs
    )
    # The barrier also splits the codegen method, which would otherwise be too large for the JVM to compile.
    return add_pushdown_barrier(extracted_df, "_regular")


def get_valid_lines(
    lines: DataFrame, feed: Feed, now: datetime | None = None
) -> DataFrame:
    """Return the valid typed rows, keeping their source metadata columns."""
    return cast_lines(lines, feed, now).filter("reason IS NULL")


def stage(lines: DataFrame, feed: Feed, now: datetime | None = None) -> DataFrame:
    """Build the feed's staging table."""
    return get_valid_lines(lines, feed, now).select(*feed.columns)


def stage_customers(lines: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one typed customer row per valid line."""
    return stage(lines, CUSTOMERS, now)


def stage_transactions(lines: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one typed transaction row per valid line, including `transaction_total`."""
    return stage(lines, TRANSACTIONS, now)


def stage_products(lines: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one typed product row per valid line."""
    return stage(lines, PRODUCTS, now)


def is_rejected() -> Column:
    """Return a predicate for typed lines to quarantine. Blank lines are skipped, not rejected."""
    return col("reason") != BLANK


def get_rejected_lines(typed_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return the deduplicated rejected lines of all feeds, for the senders to fix."""
    line_keys = ("file_name", "line_no")
    error_cols = ("reason", "bad_key", "raw_data")
    rejected_by_feed = {
        name: df.filter(is_rejected()).select(*line_keys, *error_cols)
        for name, df in typed_by_feed.items()
    }
    return (
        union_with_label(rejected_by_feed, "feed")
        .groupBy("feed", *line_keys, *error_cols)
        .agg(F.count("*").alias("copies"))
        .select("feed", *line_keys, "copies", *error_cols)
    )


def compute_staging_checks(staging_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per staging table and transactions with no `customer_id`. Checks are non-blocking."""
    transactions_name = TRANSACTIONS.name
    pruned_tables = {name: df.select() for name, df in staging_tables.items()}
    pruned_tables[transactions_name] = staging_tables[transactions_name].select(
        "customer_id"
    )
    checks = [("row_count", count_of(name)) for name in staging_tables]
    checks.append(
        ("null_customer_id", count_of(transactions_name, where="customer_id IS NULL"))
    )
    check_structs = (
        count.withField("check_name", lit(check_name)) for check_name, count in checks
    )
    counts_df = union_with_label(pruned_tables, "table_name").select(
        inline(array(*check_structs))
    )
    return counts_df.select("check_name", "table_name", "row_count")


def profile_json_keys(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Profile counts and landing times per top-level key and JSON type to detect schema drift."""
    profiles = {
        feed.name: _count_keys_by_type(lines_by_feed[feed.name], feed) for feed in FEEDS
    }
    return (
        union_with_label(profiles, "feed")
        .groupBy("feed", "json_key", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
    )


def _count_keys_by_type(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute partial counts per key and type. Regular lines share a schema, so they skip parsing."""
    flagged_df = lines.selectExpr(
        "*", f"{json_values.is_regular(feed.fields)} AS regular"
    )
    explode_expr = (
        "explode_outer(try_cast(document AS map<string, variant>)) AS (key, value)"
    )
    schema_entries = (
        f"('{key}', '{json_values.regular_type(t)}')" for key, t in feed.fields.items()
    )
    entries_expr = f"IF(regular, array({', '.join(schema_entries)}), array((key AS col1, type AS col2)))"
    return (
        _parse(flagged_df, unless="regular")
        .selectExpr("landed_at", "regular", explode_expr)
        .groupBy("regular", "key", expr(f"{json_values.json_type('value')} AS type"))
        .agg(
            F.count("*").alias("lines"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        .filter("regular OR key IS NOT NULL")
        .selectExpr(
            "lines", "first", "last", f"inline({entries_expr}) AS (json_key, json_type)"
        )
    )
