"""Ordered updates by key, with the value before and after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.operators.joins import hint_shuffle_join
from ledgerloom.operators.ordering import Ordering, previous_non_null


def build_updated_table(
    target_df: DataFrame,
    updates: DataFrame,
    key: str,
    value_col: str,
    order_col: str = "seq",
) -> DataFrame:
    """Return `target_df` with the updates applied and a `change_count` per row.

    The latest update per key wins, even if it sets null. Updates to unknown keys are ignored.
    """
    latest_updates = updates.groupBy(key).agg(
        max_by(value_col, order_col).alias("_latest"), count("*").alias("change_count")
    )
    updated_value = when(isnotnull("change_count"), col("_latest")).otherwise(
        col(value_col)
    )
    return (
        target_df.join(hint_shuffle_join(latest_updates), key, "left")
        .withColumn(value_col, updated_value.cast(target_df.schema[value_col].dataType))
        .select(*target_df.columns, zeroifnull("change_count").alias("change_count"))
    )


def build_change_set(
    target_df: DataFrame,
    updates: DataFrame,
    key: str,
    value_col: str,
    order_col: str = "seq",
) -> DataFrame:
    """Return one row per update that matches `target_df`, with its `old_value` and `new_value`.

    The other columns of both DataFrames are kept, so their names must not collide.
    """
    matched_df = updates.withColumnRenamed(value_col, "new_value").join(
        hint_shuffle_join(
            add_pushdown_barrier(target_df, key).withColumnRenamed(
                value_col, "old_value"
            )
        ),
        key,
    )
    lagged_df = Ordering.fit(updates, [order_col], key).scan(
        matched_df, _earlier=previous_non_null(struct("new_value"))
    )
    old_value = expr("IF(_earlier IS NULL, old_value, _earlier.new_value)")
    return lagged_df.withColumn("old_value", old_value).drop("_earlier")


def apply_updates(
    target_df: DataFrame,
    updates: DataFrame,
    key: str,
    value_col: str,
    order_col: str = "seq",
) -> tuple[DataFrame, DataFrame]:
    """Apply `updates` and return the updated table and its change set."""
    updated_df = build_updated_table(
        target_df, updates, key, value_col, order_col
    ).drop("change_count")
    return updated_df, build_change_set(
        target_df.select(key, value_col), updates, key, value_col, order_col
    )
