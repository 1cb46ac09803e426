"""Customer deduplication and identity resolution."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct, translate, trim

from ledgerloom.concurrency import run_concurrently
from ledgerloom.functions.amounts import money_sum
from ledgerloom.operators.graphs import find_connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sales.staging import ARRIVAL_ORDER
from ledgerloom.sources.scratch import materialize

CUSTOMER_DETAILS = ("name", "email", "country", "created_at")

# Placeholders that shops enter when the customer provides no email address.
PLACEHOLDER_EMAILS = ("", "none@mail.invalid")


def current_customers(
    customer_lines: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest record for each customer in `customer_lines`, merged with `existing` rows.

    Each row retains its arrival order key, so batches can be applied in any order.
    """
    versions = customer_lines.select(
        "customer_id",
        *CUSTOMER_DETAILS,
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
        struct(*ARRIVAL_ORDER).alias("arrival"),
    )
    if existing is not None:
        incoming_ids = versions.select("customer_id").distinct()
        versions = versions.unionByName(
            existing.join(incoming_ids, "customer_id", "left_semi")
        )
    merged = versions.groupBy("customer_id").agg(
        max_by(struct(*CUSTOMER_DETAILS), "arrival").alias("latest"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.max("arrival").alias("arrival"),
    )
    return merged.select(
        "customer_id", "latest.*", "first_landed_at", "last_landed_at", "arrival"
    )


def resolve_identities(
    customers: DataFrame,
    transactions: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Link accounts by shared email address and return each with its group's ID, size and value."""
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    accounts = materialize(
        customers.filter("customer_id IS NOT NULL")
        .select("customer_id", normalized_email.alias("address"))
        .distinct()
    )
    # Linking to the lowest customer ID per address connects its accounts with one edge each.
    accounts_with_email = accounts.filter(
        isnotnull("address") & ~col("address").isin(*placeholders)
    )
    min_ids = accounts_with_email.groupBy("address").agg(
        F.min("customer_id").alias("dst")
    )
    edges = lookup_join(accounts_with_email, min_ids, "address").selectExpr(
        "customer_id AS src", "dst"
    )
    totals = transactions.groupBy("customer_id").agg(
        F.sum("transaction_total").alias("spent")
    )
    components, customer_spend = run_concurrently(
        accounts.sparkSession,
        lambda: find_connected_components(edges).withColumnRenamed(
            "node", "customer_id"
        ),
        lambda: materialize(totals),
    )
    members = materialize(
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .join(customer_spend, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(root, customer_id) AS group_id", "spent")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), money_sum("spent").alias("group_value")
    )
    return lookup_join(members, groups, "group_id").select(
        "customer_id", "group_id", "group_size", "group_value"
    )
