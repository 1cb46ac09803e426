"""Approximate distinct counts and percentiles computed from compact, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

PERCENT_LEVELS = (25, 50, 75, 90, 99)


def daily_customer_sketches(
    transactions: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each day.

    At the default precision, each sketch is at most 32 kB and has a standard error of 0.6%.
    """
    return (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy(col("transaction_date").alias("day"))
        .agg(hll_sketch_agg("customer_id", precision_bits).alias("sketch"))
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging the daily sketches."""
    periods = (
        sketches.select(
            month_start("day").alias("month"), col("day").alias("date"), "*"
        )
        .rollup("month", "date")
        .agg(
            F.min("day").alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )
    return periods.selectExpr(
        """CASE WHEN date IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
                ELSE 'all' END AS period_kind""",
        "coalesce(date, month, period_start) AS period_start",
        "approx_customers",
    )


def lifetime_value_quantiles(
    customer_summary: DataFrame,
    percentiles: Sequence[int] = PERCENT_LEVELS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate lifetime value percentiles per country for customers with purchases.

    The relative rank error is at most `1 / accuracy`.
    """
    values = materialize(
        customer_summary.filter(
            "lifetime_transactions > 0 AND lifetime_value IS NOT NULL"
        ).select(
            "country",
            "lifetime_value",
            col("lifetime_value").cast("double").alias("estimate"),
        )
    )
    estimates = percentile_approx(
        "estimate", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = (
        values.groupBy("country")
        .agg(count("*").alias("customer_count"), estimates.alias("estimate"))
        .withColumn("percent_level", lit(list(percentiles)))
        .select(
            "country", "customer_count", inline(arrays_zip("percent_level", "estimate"))
        )
    )
    # The sketch uses doubles, so join back to the input to recover the original decimal values.
    join_key = struct("country", "estimate").alias("place")
    return (
        lookup_join(
            values.select(join_key, "lifetime_value"),
            quantiles.select(join_key, "*"),
            "place",
        )
        .groupBy("country", "percent_level", "customer_count")
        .agg(F.min("lifetime_value").alias("approx_value"))
    )
