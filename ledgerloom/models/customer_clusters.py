"""Customer segmentation by k-means on recency, frequency and value (RFM), without fixed thresholds."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    datediff,
    expr,
    lit,
    stddev_pop,
    zeroifnull,
)

from ledgerloom.functions.amounts import money_sum
from ledgerloom.models.kmeans import fit_centres, assign_nearest_centre

FEATURES = ("recency_days", "transaction_count", "total_value")

_MODEL_SCHEMA = pa.schema(
    [("cluster_no", pa.int32())]
    + [(name, pa.list_(pa.float64())) for name in ("centre", "means", "deviations")]
)


def build_customer_profiles(transactions: DataFrame, as_of_date: date) -> DataFrame:
    """Compute days since last purchase, distinct transaction count and total value per customer."""
    return (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), F.max("transaction_date"))
            .cast("long")
            .alias("recency_days"),
            count_distinct("transaction_id").alias("transaction_count"),
            money_sum(zeroifnull("transaction_total")).alias("total_value"),
        )
    )


def fit_clusters(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Fit k-means and return one row per cluster with its centre and the feature scaling statistics."""
    log_features = _log_transform_features()
    means, stddevs = profiles.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    points = profiles.select("customer_id", _standardise_features(means, stddevs))
    centres = fit_centres(
        points, "customer_id", starts=3, k=num_clusters, maxIter=60, tol=5e-3
    )
    rows = [
        {
            "cluster_no": cluster_no,
            "centre": centre,
            "means": means,
            "deviations": stddevs,
        }
        for cluster_no, centre in enumerate(centres)
    ]
    return profiles.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _MODEL_SCHEMA)
    )


def assign_clusters(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `cluster_no` of the nearest centre, including for customers not seen in training."""
    clusters = sorted(model.collect())
    if not clusters:
        return profiles.withColumn("cluster_no", lit(None).cast("int"))
    points = profiles.select(
        "*", _standardise_features(clusters[0].means, clusters[0].deviations)
    )
    centres = [cluster.centre for cluster in clusters]
    return assign_nearest_centre(points, centres, "cluster_no").drop("point")


def _log_transform_features() -> list[Column]:
    return [expr(f"log1p(double(greatest({name}, 0)))") for name in FEATURES]


def _standardise_features(
    means: list[float | None], stddevs: list[float | None]
) -> Column:
    """Return the z-scores of the log-transformed features. Zero-variance features become 0."""
    scaled = (
        (value - mean) / stddev if (stddev or 0) > 1e-12 else lit(0.0)
        for value, mean, stddev in zip(_log_transform_features(), means, stddevs)
    )
    return array(*scaled).alias("point")
