"""Table inspection helpers: previews, row counts and labelled unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `tables` by column name, with a leading `label_col` holding the source table's name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name, row_count` for every table, including empty ones."""
    union_df = union_with_label(
        {name: df.select() for name, df in tables.items()}, "table_name"
    )
    return union_df.select(inline(array(*map(count_of, tables))))


def count_of(table: str, where: str = "true") -> Column:
    """Build an aggregate that returns a `table_name, row_count` struct for `table`.

    Apply it to the output of `union_with_label`, with `table_name` as the label column.
    """
    row_count = count_if((col("table_name") == table) & expr(where))
    return struct(lit(table).alias("table_name"), row_count.alias("row_count"))


def null_key_count(df: DataFrame, key: str) -> DataFrame:
    """Return a single row whose `row_count` is the number of rows with a null `key`."""
    return df.agg(count_if(isnull(key)).alias("row_count"))
