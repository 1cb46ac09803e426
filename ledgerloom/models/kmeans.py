"""Deterministic k-means: the centres do not depend on input partitioning or row order."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.concurrency import run_concurrently
from ledgerloom.operators.barrier import add_pushdown_barrier


def fit_centres(
    points: DataFrame, key_col: str, starts: int = 1, **params
) -> list[list[float]]:
    """Fit k-means `starts` times on the array column `point` and return the best fit's sorted centres.

    Initialisation samples rows by position, so they are first repartitioned and sorted by `key_col`.
    """
    spark = points.sparkSession
    sorted_points = points.repartition(
        spark.sparkContext.defaultParallelism, key_col
    ).sortWithinPartitions(key_col)
    sorted_points.persist()
    try:
        min_point, max_point = sorted_points.agg(F.min("point"), F.max("point")).first()
        # MLlib requires at least two distinct points.
        if min_point == max_point:
            return [min_point] if min_point else []
        vectors = sorted_points.withColumn("features", array_to_vector("point"))
        fit_tasks = (
            partial(KMeans(seed=seed, **params).fit, vectors) for seed in range(starts)
        )
        best_model = min(
            run_concurrently(spark, *fit_tasks),
            key=lambda model: round(model.summary.trainingCost, 3),
        )
        return sorted(centre.tolist() for centre in best_model.clusterCenters())
    finally:
        sorted_points.unpersist()


def assign_nearest_centre(
    points: DataFrame, centres: list[list[float]], output_col: str
) -> DataFrame:
    """Add `output_col` with the 0-based index of the centre closest to the array column `point`."""
    if not centres:
        return points.withColumn(output_col, lit(None).cast("int"))
    centres_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centre)})" for centre in centres
    )
    squared_distance_sql = " + ".join(
        f"pow(point[{n}] - centre[{n}], 2)" for n in range(len(centres[0]))
    )
    candidates_sql = f"transform(array({centres_sql}), (centre, number) -> struct({squared_distance_sql}, number))"
    return add_pushdown_barrier(points, "point").selectExpr(
        "*", f"array_min({candidates_sql}).number AS {output_col}"
    )
