"""Production data marts: the sales fact table, the customer dimension and their reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    lit,
    when,
)

from ledgerloom.functions.amounts import MONEY_TYPE, money_sum, rounded_mean
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import assign_keys, nulls_last
from ledgerloom.sources.scratch import materialize_and_cache_count

FACT_KEY = ("sales_date", "customer_id", "product_id", "category", "country")

# Minimum lifetime value for each customer segment, and the default segment below all thresholds.
SEGMENTS = ((10000, "VIP"), (5000, "Gold"), (1000, "Silver"))
LOWEST_SEGMENT = "Bronze"


def assign_segment(
    value: Column, segments: Sequence[tuple[int, str]] = SEGMENTS
) -> Column:
    """Return the first segment whose threshold `value` meets.

    Nulls and values below all thresholds default to `LOWEST_SEGMENT`.
    """
    segment_cases = (when(value >= threshold, name) for threshold, name in segments)
    return coalesce(*segment_cases, lit(LOWEST_SEGMENT))


def fact_sales(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate quantity, revenue and distinct transactions by day, customer and product.

    As in an inner join, a transaction is summed once per matching pair of staged customer and
    product rows, and dropped if either is missing. To avoid join fan-out on heavily duplicated
    keys, each side is pre-aggregated and the sums are multiplied by the row counts.
    """
    sales = transactions.groupBy("transaction_date", "customer_id", "product_id").agg(
        F.sum(col("quantity").cast("decimal(19,0)")).alias("quantity"),
        F.sum("transaction_total").alias("total"),
        count_distinct("transaction_id").alias("transaction_count"),
    )
    customer_counts = customers.groupBy("customer_id", "country").agg(
        count("*").alias("customers")
    )
    product_counts = products.groupBy("product_id", "category").agg(
        count("*").alias("products")
    )
    return lookup_join(
        sales.join(customer_counts, "customer_id"), product_counts, "product_id"
    ).selectExpr(
        "transaction_date AS sales_date",
        *FACT_KEY[1:],
        "CAST(quantity * (customers * products) AS bigint) AS quantity_sold",
        f"CAST(total * (customers * products) AS {MONEY_TYPE}) AS total_sales",
        "transaction_count",
    )


def dim_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute lifetime metrics for each customer version, including sales of unknown products.

    As in the fact table, duplicate customer rows multiply the value but not the transaction count.
    """
    customer_columns = ("customer_id", "name", "email", "country", "created_at")
    versions = customers.groupBy(*customer_columns).agg(count("*").alias("copies"))
    purchases = transactions.groupBy("customer_id").agg(
        count_distinct("transaction_id").alias("transactions"),
        F.sum("transaction_total").alias("total"),
        F.max("transaction_date").alias("last_purchase_date"),
    )
    return lookup_join(versions, purchases, "customer_id", "left").selectExpr(
        *customer_columns,
        "coalesce(transactions, 0) AS lifetime_transactions",
        f"CAST(total * copies AS {MONEY_TYPE}) AS lifetime_value",
        "last_purchase_date",
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct customers and units by day. The result is unsorted."""
    return fact.groupBy("sales_date").agg(
        money_sum("total_sales").alias("daily_total"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity_sold").alias("units_sold"),
    )


def with_order_value(totals: DataFrame) -> DataFrame:
    """Add `avg_order_value`, which is the day's revenue per customer, not per transaction."""
    revenue_per_customer = rounded_mean(col("daily_total"), col("unique_customers"))
    return totals.withColumn("avg_order_value", revenue_per_customer)


def daily_sales(fact: DataFrame) -> DataFrame:
    """Build the daily sales report, sorted by date descending."""
    return with_order_value(daily_totals(fact)).orderBy(desc_nulls_first("sales_date"))


def product_sales(fact: DataFrame) -> DataFrame:
    """Aggregate units and revenue by product and category."""
    return fact.groupBy("product_id", "category").agg(
        F.sum("quantity_sold").alias("total_quantity"),
        money_sum("total_sales").alias("total_sales"),
    )


def revenue_sort_keys() -> list[Column]:
    """Return ascending sort keys that put the highest revenue first and break all ties."""
    return [lit(0) - col("total_sales"), col("product_id"), *nulls_last("category")]


def top_products(fact: DataFrame) -> DataFrame:
    """Rank all sold products by revenue, highest first."""
    totals = materialize_and_cache_count(product_sales(fact))
    return assign_keys(totals, "row_no", revenue_sort_keys()).select(
        "row_no", *totals.columns
    )


def customer_segments(
    customer_summary: DataFrame, segments: Sequence[tuple[int, str]] = SEGMENTS
) -> DataFrame:
    """Summarize customers with purchases by segment, sorted by total value descending."""
    totals = segment_totals(customer_summary, segments)
    # There is only one row per segment, so sort in one partition to avoid a sampling job and a shuffle.
    return totals.coalesce(1).orderBy(
        desc_nulls_first("segment_total_value"), "segment"
    )


def segment_totals(
    customer_summary: DataFrame, segments: Sequence[tuple[int, str]] = SEGMENTS
) -> DataFrame:
    """Return the same rows as `customer_segments`, unsorted."""
    totals = (
        customer_summary.filter("lifetime_transactions > 0")
        .groupBy(assign_segment(col("lifetime_value"), segments).alias("segment"))
        .agg(
            count("*").alias("customer_count"),
            money_sum("lifetime_value").alias("segment_total_value"),
            count("lifetime_value").alias("valued"),
            F.max("last_purchase_date").alias("most_recent_purchase"),
        )
    )
    return totals.select(
        "segment",
        "customer_count",
        "segment_total_value",
        rounded_mean(col("segment_total_value"), col("valued")).alias(
            "avg_customer_value"
        ),
        "most_recent_purchase",
    )
