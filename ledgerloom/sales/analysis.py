"""Analytics on the staging tables and the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    max_by,
    struct,
    to_date,
)

from ledgerloom.functions.amounts import MONEY_TYPE, money_sum
from ledgerloom.functions.dates import month_start
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import Ordering, previous_non_null
from ledgerloom.operators.pairs import find_frequent_pairs
from ledgerloom.operators.sizing import repartition_by_keys, estimate_task_count
from ledgerloom.sales.marts import assign_segment
from ledgerloom.sales.staging import ARRIVAL_ORDER
from ledgerloom.sources.scratch import (
    materialize,
    materialize_and_cache_count,
    get_row_count,
)


def reconcile_revenue(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile daily revenue between staging and the fact table.

    The fact table drops sales with no matching customer or product, and overcounts sales that
    match duplicate customer or product rows.
    """
    customer_counts = customers.groupBy("customer_id").agg(
        count("*").alias("customers")
    )
    product_counts = products.groupBy("product_id").agg(count("*").alias("products"))
    sales = transactions.selectExpr(
        "transaction_date AS sales_date",
        "customer_id",
        "product_id",
        "transaction_total",
    )
    sales = lookup_join(sales, customer_counts, "customer_id", "left")
    sales = lookup_join(sales, product_counts, "product_id", "left")
    weights = {
        "staged_total": "1",
        "no_customer_total": "int(customers IS NULL)",
        "no_product_total": "int(customers IS NOT NULL AND products IS NULL)",
        "repeat_excess": "customers * products - 1",
        "fact_total": "customers * products",
    }
    return sales.groupBy("sales_date").agg(
        *(
            expr(
                f"CAST(coalesce(sum(transaction_total * ({weight})), 0) AS {MONEY_TYPE}) AS {name}"
            )
            for name, weight in weights.items()
        )
    )


def rollup(fact: DataFrame) -> DataFrame:
    """Aggregate sales by month, category and country with all subtotals, as in SQL `CUBE`.

    `total_level` is a grouping ID with one bit set per rolled-up dimension, which distinguishes
    subtotals from null dimension values.
    """
    dimensions = ("sales_month", "category", "country")
    num_grouping_sets = 2 ** len(dimensions)
    # Each row is replicated per grouping set, so pre-aggregate across products and days.
    customer_totals = materialize_and_cache_count(
        fact.withColumn("sales_month", month_start("sales_date"))
        .groupBy(*dimensions, "customer_id")
        .agg(F.sum("quantity_sold").alias("units"), F.sum("total_sales").alias("sales"))
    )
    num_tasks = estimate_task_count(
        fact.sparkSession, num_grouping_sets * get_row_count(customer_totals)
    )
    grouping_columns = {
        dimension: expr(f"IF(total_level & {2**bit} = 0, {dimension}, NULL)")
        for bit, dimension in enumerate(reversed(dimensions))
    }
    # Partition by customer so each customer's rows are exploded and aggregated in one task.
    # Only the aggregated counts are shuffled after that.
    return (
        repartition_by_keys(customer_totals, num_tasks, "customer_id")
        .withColumn("total_level", explode(lit(list(range(num_grouping_sets)))))
        .withColumns(grouping_columns)
        .groupBy("customer_id", "total_level", *dimensions)
        .agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))
        .groupBy("total_level", *dimensions)
        .agg(
            F.sum("units").alias("units_sold"),
            money_sum("sales").alias("total_sales"),
            count("customer_id").alias("unique_customers"),
        )
    )


def catalogue_price_variance(
    transactions: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Compare prices paid with the catalogue price as of the sale date, per product and supplier.

    `product_lines` holds staged products with their arrival columns. The as-of join is done by
    unioning catalogue entries with sales and forward-filling the latest entry for each product.
    """
    entry = struct("supplier_id", col("unit_price").alias("price"))
    catalogue_entries = product_lines.groupBy(
        "product_id", to_date("landed_at").alias("day")
    ).agg(max_by(entry, struct(*ARRIVAL_ORDER)).alias("entry"))
    sales = (
        transactions.dropna(
            subset=["product_id", "transaction_date", "transaction_total"]
        )
        .groupBy("product_id", col("transaction_date").alias("day"), "unit_price")
        .agg(
            count("*").alias("lines"),
            F.sum(col("quantity").cast("decimal(19,0)")).alias("units"),
        )
    )
    timeline = materialize(
        catalogue_entries.unionByName(sales, allowMissingColumns=True)
    )
    # Catalogue entries have a null `unit_price`, so they sort before sales on the same day.
    ordering = Ordering.fit(timeline, ["day", "unit_price"], "product_id")
    filled_timeline = ordering.scan(timeline, listed=previous_non_null(col("entry")))
    return (
        filled_timeline.filter("lines IS NOT NULL AND listed.price IS NOT NULL")
        .groupBy("product_id", "listed.supplier_id")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(IF(unit_price < listed.price, lines, 0)) AS lines_below"),
            money_sum(expr("units * unit_price")).alias("paid_total"),
            money_sum(expr("units * listed.price")).alias("catalogue_total"),
        )
        .selectExpr(
            "*", f"CAST(paid_total - catalogue_total AS {MONEY_TYPE}) AS price_variance"
        )
    )


def segment_migration(transactions: DataFrame) -> DataFrame:
    """Count customer transitions between value segments for each month."""
    monthly_sales = (
        transactions.dropna(
            subset=["customer_id", "transaction_date", "transaction_total"]
        )
        .groupBy("customer_id", month_start("transaction_date").alias("sales_month"))
        .agg(F.sum("transaction_total").alias("sales"))
    )
    # Each window partition has one row per month, regardless of the customer's transaction volume.
    customer_window = Window.partitionBy("customer_id").orderBy("sales_month")
    return (
        monthly_sales.withColumn("value", F.sum("sales").over(customer_window))
        .withColumn("to_segment", assign_segment(col("value")))
        .withColumn(
            "from_segment", lag("to_segment", default="New").over(customer_window)
        )
        .groupBy("sales_month", "from_segment", "to_segment")
        .agg(
            count("*").alias("customer_count"), money_sum("sales").alias("month_sales")
        )
    )


def customer_cohorts(transactions: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase month and compute monthly retention."""
    monthly_sales = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", month_start("transaction_date").alias("sales_month"))
        .agg(F.sum("transaction_total").alias("sales"))
    )
    # In both windows, each partition has one row per month.
    customer_window = Window.partitionBy("customer_id")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        monthly_sales.withColumn(
            "cohort_month", F.min("sales_month").over(customer_window)
        )
        .groupBy("cohort_month", "sales_month")
        .agg(
            count("*").alias("active_customers"),
            money_sum("sales").alias("month_sales"),
        )
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def products_bought_together(
    transactions: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` transactions, with their lift."""
    basket_items = materialize(
        transactions.filter("quantity > 0")
        .selectExpr("transaction_id AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return (
        find_frequent_pairs(basket_items, min_baskets)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("lift", col("pair_baskets") * total_baskets / lift_denominator)
    )
