"""Recommend new products to each customer based on purchase history.

Products are clustered by their buyers. A product's score for a customer is its buyer count times
the customer's affinity for its cluster. The ranking within a cluster is therefore the same for all
customers, as is the ranking across the clusters a customer has never bought from. The exact top N
can be found by reading the top of a few shared ranked lists and excluding products already
purchased. This avoids both a customer-product cross join and pairwise product comparisons.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, when

from ledgerloom.models.kmeans import fit_centres, assign_nearest_centre
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import Ordering
from ledgerloom.sources.scratch import materialize

_DIMENSIONS = 24
_SMOOTHING_STEPS = 4
# Smoothing prior: each customer gets this many pseudo-purchases, distributed by overall popularity.
_MIN_GROUP_PURCHASES = 3
_WHOLE_CATALOGUE = -1


def get_distinct_purchases(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct `customer_id, product_id` pairs, flagged if first seen before `cutoff`."""
    return (
        transactions.dropna(subset=["customer_id", "product_id", "transaction_date"])
        .groupBy("customer_id", "product_id")
        .agg((F.min("transaction_date") < cutoff).alias("is_history"))
    )


def cluster_products(purchases: DataFrame, num_clusters: int = 32) -> DataFrame:
    """Cluster products by their buyers and return `product_id, buyers, taste` (the cluster ID).

    `purchases` must hold materialized, distinct `customer_id, product_id` pairs.

    Product embeddings are initialised pseudo-randomly. Each iteration sets a customer's embedding
    to the mean of their products and a product's to the mean of its buyers. Products with similar
    buyers converge, as in power iteration clustering (Lin and Cohen, ICML 2010). The embeddings are
    then clustered with k-means.
    """
    embedding_cols = [f"x{i}" for i in range(_DIMENSIONS)]
    mean_exprs = [expr(f"float(avg({c})) AS {c}") for c in embedding_cols]
    embedded = purchases.selectExpr(
        "*", *(f"sign(xxhash64(product_id, '{c}')) AS {c}" for c in embedding_cols)
    )
    for _ in range(_SMOOTHING_STEPS):
        customers = embedded.groupBy("customer_id").agg(*mean_exprs)
        products = materialize(
            lookup_join(purchases, customers, "customer_id")
            .groupBy("product_id")
            .agg(count("*").alias("buyers"), *mean_exprs)
        )
        embedded = purchases.join(products, "product_id")

    points = materialize(_normalise_embeddings(products, embedding_cols))
    centres = fit_centres(
        points, "product_id", k=num_clusters, weightCol="buyers", maxIter=8
    )
    return assign_nearest_centre(points, centres, "taste").drop("point")


def recommend_products(
    purchases: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's `top_n` highest-scoring products, excluding those already purchased.

    `products` is the materialized output of `cluster_products`.
    """
    list_expr = f"explode(array(taste, {_WHOLE_CATALOGUE})) AS list"
    entries = products.selectExpr("*", list_expr)
    ordering = Ordering.fit(entries, [-col("buyers"), "product_id"], "list")
    ranked_lists = materialize(ordering.number(entries, "place"))
    list_stats = materialize(
        entries.groupBy("list").agg(
            count("*").alias("length"), F.sum("buyers").alias("sold")
        )
    )
    total_purchases = (
        list_stats.filter(col("list") == _WHOLE_CATALOGUE).select("sold").scalar()
    )

    # If a customer has bought n products on a list, its top n + `top_n` give enough candidates.
    affinity = when(
        col("list") != _WHOLE_CATALOGUE, col("held") / col("sold")
    ).otherwise(0)
    candidate_ranges = (
        purchases.join(products, "product_id")
        .selectExpr("customer_id", list_expr)
        .groupBy("customer_id", "list")
        .agg(count("*").alias("held"))
        .join(list_stats, "list")
        .select(
            "customer_id",
            "list",
            (affinity + _MIN_GROUP_PURCHASES / total_purchases).alias("liking"),
            expr(f"least(held + {top_n}, length) AS depth"),
        )
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        _explode_ranks(candidate_ranges)
        .join(ranked_lists, ["list", "place"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(col("liking") * col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(score_window).alias("offer_no"),
            "product_id",
        )
        .filter(col("offer_no") <= top_n)
    )


def count_recommendation_hits(
    recommendations: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row counting customers with recommendations and those who later bought one."""
    purchases = holdout.selectExpr("customer_id", "product_id", "customer_id AS taker")
    return recommendations.join(
        purchases, ["customer_id", "product_id"], "left"
    ).selectExpr("count_if(offer_no = 1) AS customers", "count(DISTINCT taker) AS hits")


def _normalise_embeddings(products: DataFrame, embedding_cols: list[str]) -> DataFrame:
    """Centre the embeddings on their buyer-weighted mean and L2-normalise them into `point`."""
    mean_exprs = (f"nvl(sum({c} * buyers) / sum(buyers), 0)" for c in embedding_cols)
    centroid = products.selectExpr(*mean_exprs).first()
    centred_exprs = (
        f"{c} - {mean:.7f}D AS {c}" for c, mean in zip(embedding_cols, centroid)
    )
    norm_expr = f"sqrt(1e-12D + {' + '.join(f'{c} * {c}' for c in embedding_cols)})"
    point_expr = f"array({', '.join(f'{c} / length' for c in embedding_cols)})"
    return (
        products.selectExpr("product_id", "buyers", *centred_exprs)
        .selectExpr("*", f"{norm_expr} AS length")
        .selectExpr("product_id", "buyers", f"{point_expr} AS point")
    )


def _explode_ranks(candidate_ranges: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Explode to one row per `place` from 1 to `depth`, repartitioning in chunks to avoid skew."""
    return (
        candidate_ranges.selectExpr(
            "*", f"explode(sequence(1, depth, {chunk_size})) AS first"
        )
        .repartition("customer_id", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_size - 1}, depth))) AS place",
        )
    )
