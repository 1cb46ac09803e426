"""Optimizer barrier that blocks predicate pushdown on selected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Pass `columns` through a single-row generator, leaving the data unchanged.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a JSON line once per field reference. Filters on a generator's output are not pushed
    down, so the value is computed once, still within whole-stage code generation. The planner also
    loses any partitioning information for these columns, which `joins` relies on.
    """
    fields = ", ".join(f"`{name}` AS `_opaque_{name}`" for name in columns)
    output_exprs = (
        f"`_opaque_{c}` AS `{c}`" if c in columns else f"`{c}`" for c in df.columns
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))").selectExpr(
        *output_exprs
    )
