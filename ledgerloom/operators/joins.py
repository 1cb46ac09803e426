"""Join helpers that keep skewed joins eligible for adaptive query execution (AQE) skew handling.

Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
operator relies on its partitioning. A side that was just aggregated by the join key violates the
first condition, and a downstream window or aggregate on that key violates the second. Hiding the
key from the planner restores both. Spark still broadcasts a side it estimates to be small, unless
a join hint says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, isnull, lit, pmod, xxhash64

from ledgerloom.operators.barrier import add_pushdown_barrier


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is broadcast.

    Spark decides by compressed size, but the hash table it builds in one process is many times
    larger. A job with concurrent writes would hold one for every join of every write.
    """
    return df.hint("merge")


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow dimension table that is joined to a large log.

    Like `hint_shuffle_join`, this prevents a broadcast. Each task builds a hash table from its
    partition of the dimension and probes it with the log, without sorting either side.
    """
    return df.hint("shuffle_hash")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to `lookup_df` on `key`."""
    return add_pushdown_barrier(
        df.join(add_pushdown_barrier(lookup_df, key), key, how), key
    )


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, key: str, block_rows: int = 128
) -> DataFrame:
    """Inner join two DataFrames with salting, for keys that may be skewed on both sides.

    Spark sizes tasks by their input, which does not reflect the fan-out of a hot key. Each key's
    rows in `right_df` are therefore salted into blocks, and its rows in `left_df` are replicated
    to every block so that each block can be joined in a separate task.
    """
    block_counts = right_df.groupBy(key).agg(
        ceil(count("*") / block_rows).alias("_blocks")
    )
    salt = pmod(xxhash64(*right_df.columns), "_blocks")
    all_salts = expr("explode(sequence(0, _blocks - 1))")
    salted_df = lookup_join(right_df, block_counts, key).select(
        *right_df.columns, salt.alias("_block")
    )
    replicated_df = lookup_join(left_df, block_counts, key).select(
        *left_df.columns, all_salts.alias("_block")
    )
    return replicated_df.join(salted_df, [key, "_block"]).drop("_block")


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with a null-safe match on all columns of the distinct keys in `keys_df`."""
    return _filter_by_keys(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no null-safe match on all columns of the distinct keys in `keys_df`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def filter_by_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the min/max range of the first column of `keys_df`.

    The bounds are pushed down to the scan as literals, so Parquet skips row groups outside them.
    """
    key = keys_df.schema[0].name
    data_type = keys_df.schema[0].dataType
    bounds = (f"string({agg_func}(`{key}`))" for agg_func in ("min", "max"))
    low, high, has_null = keys_df.selectExpr(
        *bounds, f"bool_or(`{key}` IS NULL)"
    ).first()
    in_range = col(key).between(lit(low).cast(data_type), lit(high).cast(data_type))
    return df.filter(in_range | isnull(key) if has_null else in_range)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_aliases = [f"_key_{name}" for name in keys_df.columns]
    join_condition = " AND ".join(
        f"`{name}` <=> `_key_{name}`" for name in keys_df.columns
    )
    return df.join(
        hint_shuffle_join(keys_df.toDF(*key_aliases)), expr(join_condition), how
    )
