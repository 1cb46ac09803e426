"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Enumerating every pair in every basket is quadratic in the size of the largest basket. Three
optimizations avoid that without changing the result:

* An item in fewer than `support` baskets cannot be in a frequent pair and is pruned first.
* A frequent pair shares at least `support` baskets, so it is still found if each item defers its
  `support - 1` largest ones. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti
  and Kaushik, ICDE 2006). Deferred baskets are only probed for candidate pairs found elsewhere.
* The rest of a large basket is hashed into blocks, and each pair of blocks is a separate unit
  of work, so no task holds or explodes a whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc, expr, lit, row_number

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

_PAIR = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, support: int, block_items: int = 256
) -> DataFrame:
    """Return the item pairs that occur together in at least `support` baskets.

    `basket_items` is a materialized table of distinct `basket, item` rows. The result has
    `item_a < item_b`, with the counts `pair_baskets`, `baskets_a` and `baskets_b`.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {support}")
    )
    pruned_df = basket_items.join(frequent_items, "item", "left_semi")
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(f"size > {block_items}")
    )
    if large_baskets.isEmpty():
        pair_counts = _count_pairs(pruned_df.withColumn("blocks", lit(1)))
    else:
        pair_counts = _count_pairs_with_large_baskets(
            pruned_df, large_baskets, support, block_items
        )

    pairs = pair_counts.filter(f"pair_baskets >= {support}")
    for side in "ab":
        pairs = pairs.join(
            frequent_items.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs.select(*_PAIR, "pair_baskets", "baskets_a", "baskets_b")


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, support: int, block_items: int
) -> DataFrame:
    # Spark also applies this rank limit before the shuffle, so popular items do not cause skew.
    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
    deferred_df = materialize(
        large_basket_items.withColumn("rank", row_number().over(largest_first))
        .filter(f"rank < {support}")
        .select("item", "basket")
    )
    block_counts = (
        large_basket_items.join(deferred_df, ["item", "basket"], "left_anti")
        .groupBy("basket")
        .agg(ceil(count("*") / block_items).alias("blocks"))
    )
    prefix_df = basket_items.join(deferred_df, ["item", "basket"], "left_anti")
    pair_counts = _count_pairs(
        lookup_join(prefix_df, block_counts, "basket", "left").fillna({"blocks": 1})
    )
    # Prune pairs that cannot reach the minimum support even with their items' deferred baskets.
    deferred_counts = deferred_df.groupBy("item").count()
    for item_col in _PAIR:
        pair_counts = lookup_join(
            pair_counts,
            deferred_counts.toDF(item_col, f"spare_{item_col}"),
            item_col,
            "left",
        )
    upper_bound = "pair_baskets + nvl(spare_item_a, 0) + nvl(spare_item_b, 0)"
    candidate_pairs = materialize(
        pair_counts.filter(f"{upper_bound} >= {support}").select(*_PAIR, "pair_baskets")
    )

    def probe_deferred(deferred_col: str, other_col: str) -> DataFrame:
        candidate_baskets = candidate_pairs.join(
            deferred_df.withColumnRenamed("item", deferred_col), deferred_col
        )
        shared_baskets = candidate_baskets.join(
            large_basket_items.withColumnRenamed("item", other_col),
            [other_col, "basket"],
        )
        return shared_baskets.select(*_PAIR, "basket")

    deferred_matches = (
        probe_deferred("item_a", "item_b")
        .union(probe_deferred("item_b", "item_a"))
        .distinct()
    )
    return (
        candidate_pairs.unionByName(
            deferred_matches.selectExpr(*_PAIR, "1 AS pair_baskets")
        )
        .groupBy(*_PAIR)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count item pairs across all block pairs. `blocks` holds each basket's number of blocks."""
    block_pairs = (
        basket_items.selectExpr(
            "basket", "item", "blocks", "pmod(xxhash64(item), blocks) AS block"
        )
        .selectExpr(
            "basket", "item", "block", "explode(sequence(0, blocks - 1)) AS partner"
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            expr("collect_list(item) FILTER (WHERE block = low) AS low_items"),
            expr("collect_list(item) FILTER (WHERE block = high) AS high_items"),
        )
    )
    return (
        block_pairs.selectExpr(
            "low = high AS mirrored", "high_items", "explode(low_items) AS one"
        )
        .selectExpr("mirrored", "one", "explode(high_items) AS other")
        .filter("one < other OR NOT mirrored")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
        .groupBy(*_PAIR)
        .agg(count("*").alias("pair_baskets"))
    )
