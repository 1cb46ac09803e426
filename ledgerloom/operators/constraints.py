"""Schema, unique key and foreign key constraints, validated in jobs since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.refusals import (
    MISSING_PARENT,
    OnError,
    get_accepted_rows,
    enforce_error_policy,
    get_rejected_rows,
)
from ledgerloom.sources.scratch import materialize

TOO_LONG = "TOO_LONG"
TOO_LARGE = "TOO_LARGE"
BAD_VALUE = "BAD_VALUE"
NULL_KEY = "NULL_KEY"
DUPLICATE_KEY = "DUPLICATE_KEY"

_VIOLATIONS_TYPE = """array<struct<column_name: string, error_code: string, offered: string,
    actual_length: bigint, max_length: bigint>>"""


class Field(NamedTuple):
    """A column definition. `default` is a literal or a function from run timestamp to Column."""

    name: str
    sql_type: str
    max_length: int | None = None
    default: object | Callable[[datetime | None], Column] = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints. The first field is the primary key.

    `unique` columns must also be non-null. `parents` maps each foreign key to its parent table.
    """

    name: str
    fields: Sequence[Field]
    unique: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]


def conform(df: DataFrame, spec: TableSpec, now: datetime | None = None) -> DataFrame:
    """Cast `df` to `spec`, returning the declared columns, any extra columns, then `misfits`.

    Missing columns get their defaults; explicit nulls stay null. `misfits` lists the violations:
    values that are too long, which are not truncated, and values that fail to cast, which become
    null.
    """
    input_types = dict(df.dtypes)
    projections, violations = [], []
    for name, sql_type, max_length, default in spec.fields:
        if name not in input_types:
            default_col = default(now) if callable(default) else lit(default)
            projections.append(default_col.cast(sql_type).alias(name))
            continue
        value = name
        if input_types[name] != sql_type:
            rounded = (
                f"try_cast({name} AS decimal(19,0))" if sql_type == "bigint" else name
            )
            value = f"try_cast({rounded} AS {sql_type})"
            code = f"IF(try_cast(string({name}) AS double) IS NULL, '{BAD_VALUE}', '{TOO_LARGE}')"
            cast_failed = f"{name} IS NOT NULL AND {value} IS NULL"
            violations.append(
                f"IF({cast_failed}, ('{name}', {code}, string({name}), NULL, NULL), NULL)"
            )
        if max_length is not None:
            violation = f"('{name}', '{TOO_LONG}', NULL, length({value}), {max_length})"
            violations.append(f"IF(length({value}) > {max_length}, {violation}, NULL)")
        projections.append(expr(f"{value} AS {name}"))
    violations_col = expr(
        f"array_compact(CAST(array({', '.join(violations)}) AS {_VIOLATIONS_TYPE})) AS misfits"
    )
    return df.select(
        *projections,
        *(name for name in input_types if name not in spec.columns),
        violations_col,
    )


def find_key_violations(
    df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return null or duplicate keys with counts of their rows and distinct `value_cols` tuples."""
    return (
        df.groupBy(key, *value_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter("key_value IS NULL OR row_count > 1")
        .selectExpr(
            "key_value",
            f"IF(key_value IS NULL, '{NULL_KEY}', '{DUPLICATE_KEY}') AS violation",
            "row_count",
            "version_count",
        )
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of `child` whose non-null `join_key` has no match in `parent`."""
    return (
        child.filter(isnotnull(join_key))
        .join(parent, join_key, "left_anti")
        .select(*child.columns)
    )


def validate_inserts(
    df: DataFrame,
    spec: TableSpec,
    target: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    *,
    order: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Conform rows for insertion into `target` and set `error_code` on rejected rows.

    Values are checked first, then null keys, foreign keys and duplicate keys. Among rows sharing a
    key, the first by `order` is accepted, and rejected rows do not reserve keys. Without `order`
    there is no tie-breaker, so all duplicates are rejected. An existing `error_code` is preserved.
    """
    unique_cols = [spec.key, *spec.unique]
    validated = conform(df, spec, now)
    columns = [
        name for name in validated.columns if name not in ("misfits", "error_code")
    ]
    error_exprs = ["error_code"] if "error_code" in df.columns else []
    error_exprs.append("get(misfits, 0).error_code")
    error_exprs += [f"IF({name} IS NULL, '{NULL_KEY}', NULL)" for name in unique_cols]
    for name, parent in spec.parents.items():
        parent_keys = parents[parent].selectExpr(name, f"true AS _has_{name}")
        validated = validated.join(parent_keys, name, "left")
        error_exprs.append(
            f"IF({name} IS NOT NULL AND _has_{name} IS NULL, '{MISSING_PARENT}', NULL)"
        )
    validated = validated.selectExpr(
        *columns, f"coalesce({', '.join(error_exprs)}) AS error_code"
    )

    order_expr = order or "CAST(NULL AS bigint)"
    candidates = get_accepted_rows(validated).selectExpr(
        *unique_cols, f"{order_expr} AS _turn"
    )
    if order and spec.unique:
        candidates = _resolve_unique_conflicts(candidates, target, unique_cols)
    for name in unique_cols:
        # Join back only the conflicting keys. There are usually few, so wide rows are not shuffled.
        conflicts = materialize(_contested(candidates, target, name))
        is_duplicate = f"_contested AND ({order_expr} = _winner) IS NOT TRUE"
        validated = validated.join(conflicts, name, "left").selectExpr(
            *columns,
            f"coalesce(error_code, IF({is_duplicate}, '{DUPLICATE_KEY}', NULL)) AS error_code",
        )
    return validated


def append_rows(
    target: DataFrame,
    df: DataFrame,
    spec: TableSpec,
    on_error: OnError = "raise",
    parents: Mapping[str, DataFrame] | None = None,
    *,
    order: str | None = None,
    now: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the rows of `df` that pass `validate_inserts` to `target`.

    Return the combined table and the rejected rows with their error codes.
    """
    validated = validate_inserts(df, spec, target, parents, order=order, now=now)
    enforce_error_policy(validated, on_error, order or spec.key)
    return target.unionByName(
        get_accepted_rows(validated).select(*spec.columns)
    ), get_rejected_rows(validated)


def _contested(candidates: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Return `key` values that occur more than once across `candidates` and `target`.

    `_winner` is the earliest `_turn` for the value, or null if it already exists in `target`.
    """
    all_keys = candidates.selectExpr(key, "_turn", "false AS _stored")
    if target is not None:
        all_keys = all_keys.union(target.selectExpr(key, "NULL", "true"))
    return (
        all_keys.groupBy(key)
        .agg(
            expr("count(*) > 1 AS _contested"),
            expr("IF(bool_or(_stored), NULL, min(_turn)) AS _winner"),
        )
        .filter("_contested")
    )


def _resolve_unique_conflicts(
    candidates: DataFrame, target: DataFrame | None, unique_cols: list[str]
) -> DataFrame:
    """Set `_turn` to null for rows rejected on any unique key, releasing their other keys.

    Each iteration accepts the rows that rank first for all their keys, drops the rows that conflict
    with them, and repeats on the rest.
    """
    accepted, reserved_keys, pending = candidates.limit(0), target, candidates
    while True:
        if reserved_keys is not None:
            for name in unique_cols:
                pending = pending.join(reserved_keys, name, "left_anti")
        pending = materialize(pending)
        if pending.isEmpty():
            break
        earliest_per_key = (
            pending.groupBy(name).agg(F.min("_turn").alias("_turn"))
            for name in unique_cols
        )
        newly_accepted = reduce(
            lambda acc, df: acc.join(df, "_turn", "left_semi"),
            earliest_per_key,
            pending,
        )
        reserved_keys = accepted = materialize(accepted.unionByName(newly_accepted))
    accepted_flags = accepted.selectExpr("_turn", "true AS _won")
    return lookup_join(candidates, accepted_flags, "_turn", "left").selectExpr(
        *unique_cols, "IF(_won, _turn, NULL) AS _turn"
    )
