"""Predict the probability that a customer buys again in the next period.

The model is trained on earlier periods of the same length. Features are computed as of the start
of each period, and the label is whether the customer bought during it. Data on or after the cutoff
is excluded from training.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, lit

from ledgerloom.models.logistic import LogisticModel
from ledgerloom.sources.scratch import materialize

# Each feature aggregates `age`, the number of days from a customer's visit to the period start.
_FEATURES = {
    "visits": "count(age)",
    "visits_last_quarter": "count_if(age <= 91)",
    "visits_last_half_year": "count_if(age <= 182)",
    "days_since_last": "min(age)",
    "days_since_first": "max(age)",
    "visits_overdue": "min(age) * count(age) / (max(age) - min(age) + 30)",
}


def predict_repeat_purchases(
    transactions: DataFrame,
    cutoff: date,
    period_days: int = 91,
    training_periods: int = 2,
) -> tuple[LogisticModel, DataFrame]:
    """Return the fitted model and each existing customer's `probability` and actual outcome."""
    purchases = materialize(
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .select("customer_id", "transaction_date", "transaction_id")
        .distinct()
    )
    snapshots = materialize(
        _build_feature_snapshots(purchases, cutoff, period_days, training_periods)
    )
    model = LogisticModel.fit(
        snapshots.filter("periods_ago > 0"), list(_FEATURES), "bought_again"
    )

    history = (
        purchases.filter(col("transaction_date") < cutoff)
        .groupBy("customer_id")
        .agg(
            count_distinct("transaction_id").alias("past_transactions"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
    )
    scores = snapshots.filter("periods_ago = 0").select(
        "customer_id", "bought_again", model.probability().alias("probability")
    )
    return model, history.join(scores, "customer_id")


def _build_feature_snapshots(
    purchases: DataFrame, cutoff: date, period_days: int, num_periods: int
) -> DataFrame:
    """Build features and labels for customers known at the cutoff and each earlier period start."""
    return (
        purchases.select(
            "customer_id", datediff(lit(cutoff), "transaction_date").alias("days")
        )
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {num_periods})) AS periods_ago")
        .selectExpr("*", f"days - periods_ago * {period_days} AS lead")
        .selectExpr("*", "IF(lead > 0, lead, NULL) AS age")
        .groupBy("customer_id", "periods_ago")
        .agg(
            expr(f"bool_or(lead BETWEEN {1 - period_days} AND 0) AS bought_again"),
            *(expr(f"log1p({sql}) AS {name}") for name, sql in _FEATURES.items()),
        )
        .filter("visits > 0")
    )
