"""Detect anomalous changes in audit trails.

Each trail has its own baseline for change size, hour of day and how often a value is set to null.
The anomaly score sums the surprisal (natural log) of these three features, so a score of 7 means
about a thousand times rarer than a typical change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, log

from ledgerloom.operators.joins import hint_shuffle_hash_join, lookup_join
from ledgerloom.operators.ordering import assign_keys
from ledgerloom.sources.scratch import materialize, materialize_all

# Lower bound on the interquartile range, so low-variance trails do not flag every small deviation.
_MIN_SPREAD = 0.01


def score_changes(changes: DataFrame) -> DataFrame:
    """Add an anomaly `score` to each change, and a `reason` naming its largest component."""
    features = materialize(
        _with_change_size(changes).selectExpr(
            "*",
            "hour(change_date) AS hour",
            "old_value IS NOT NULL AND new_value IS NULL AS erased",
        )
    )
    # Sizes are rounded logarithms or marks, so the exact quartiles come from a small histogram.
    baselines = (
        features.groupBy("trail", "size", "erased")
        .count()
        .groupBy("trail")
        .agg(
            expr("percentile(size, array(0.25, 0.5, 0.75), count) AS quartiles"),
            expr("sum(IF(erased, count, 0)) / sum(count) AS erased_share"),
        )
    )
    peak_hour_count = F.max("count").over(Window.partitionBy("trail"))
    hour_scores = (
        features.groupBy("trail", "hour")
        .count()
        .select("trail", "hour", log(peak_hour_count / col("count")).alias("odd_hour"))
    )
    baselines, hour_scores = materialize_all(baselines, hour_scores)
    # Sizes are heavy-tailed, so score them against Student's t with four degrees of freedom.
    deviation = (
        f"(size - quartiles[1]) / greatest(quartiles[2] - quartiles[0], {_MIN_SPREAD})"
    )
    return (
        features.join(broadcast(baselines), "trail")
        .join(broadcast(hour_scores), ["trail", "hour"])
        .selectExpr(
            "*",
            f"nvl(2.5 * log1p(pow(1.48 * {deviation}, 2) / 4), 0) AS odd_size",
            "IF(erased, -ln(erased_share), 0) AS odd_erasure",
        )
        .selectExpr(
            *changes.columns,
            "round(odd_size + odd_hour + odd_erasure, 4) AS score",
            """CASE greatest(odd_size, odd_hour, odd_erasure)
                   WHEN odd_size THEN 'SIZE' WHEN odd_hour THEN 'HOUR' ELSE 'ERASED'
               END AS reason""",
        )
    )


def find_anomalous_changes(changes: DataFrame, min_score: float = 7.0) -> DataFrame:
    """Return changes scoring at least `min_score`, ranked by descending score, with author ranks.

    Authors are ranked by how far their flagged count exceeds the count expected for their volume.
    """
    scored = score_changes(changes).withColumn("flagged", col("score") >= min_score)
    flagged, author_stats = materialize_all(
        scored.filter("flagged").drop("flagged"),
        scored.groupBy("trail", "changed_by").agg(
            count("*").alias("author_changes"),
            count_if("flagged").alias("author_flagged"),
        ),
    )
    flag_rates = author_stats.groupBy("trail").agg(
        expr("sum(author_flagged) / sum(author_changes) AS rate")
    )
    authors = lookup_join(
        author_stats.filter("author_flagged > 0"), flag_rates, "trail"
    ).selectExpr(
        "*",
        "(author_flagged - rate * author_changes) / sqrt(rate * author_changes + 1) AS excess",
    )
    ranked_authors = assign_keys(
        authors, "author_rank", [-col("excess"), "trail", "changed_by"]
    )
    ranked_changes = assign_keys(
        flagged, "anomaly_rank", [-col("score"), "trail", "audit_id"]
    )
    return ranked_changes.join(ranked_authors, ["trail", "changed_by"]).select(
        "anomaly_rank",
        *flagged.columns,
        "author_rank",
        "author_flagged",
        "author_changes",
    )


def _with_change_size(changes: DataFrame) -> DataFrame:
    """Add `size`: relative for salaries, absolute for marks, normalized per product for stock."""
    deltas = changes.selectExpr(
        "*", "double(new_value - old_value) AS step"
    ).selectExpr("*", "log1p(abs(step)) AS bulk")
    product_baselines = (
        deltas.filter("trail = 'stock'")
        .groupBy("record_id")
        .agg(
            expr("avg(bulk) FILTER (WHERE step > 0) AS usual_rise"),
            expr("avg(bulk) FILTER (WHERE step <= 0) AS usual_fall"),
        )
    )
    return lookup_join(
        deltas,
        hint_shuffle_hash_join(materialize(product_baselines)),
        "record_id",
        "left",
    ).selectExpr(
        *changes.columns,
        """round(CASE trail WHEN 'salary' THEN asinh(new_value) - asinh(old_value)
                            WHEN 'stock' THEN bulk - IF(step > 0, usual_rise, usual_fall)
                            ELSE step END, 3) AS size""",
    )
