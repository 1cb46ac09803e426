"""Predefined sales queries over a directory of input tables.

Queries that persist tables write to a temporary warehouse and return the data read back from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import REPORTING_TIME, wall_clock
from ledgerloom.operators import summaries
from ledgerloom.operators.ordering import split_at
from ledgerloom.plans import sales_deliveries, sales_refresh
from ledgerloom.sales import analysis, customers, estimates, marts, staging
from ledgerloom.sales.staging import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    TRANSACTIONS,
    Feed,
)
from ledgerloom.sources.scratch import materialize_all
from ledgerloom.sources.tables import read_table, repartition_small_scan
from ledgerloom.sources.warehouse import Warehouse, round_trip_table


def read_feed_lines(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's raw lines, repartitioning the largest feed (transactions) for parallel parsing."""
    lines = read_table(spark, folder, f"raw_{feed.name}")
    return repartition_small_scan(lines, "line_no") if feed is TRANSACTIONS else lines


def stage_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Build a feed's staging rows without persisting them."""
    return staging.stage(read_feed_lines(spark, folder, feed), feed, REPORTING_TIME)


def build_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact table without persisting it."""
    return marts.fact_sales(*_stage_all_feeds(spark, folder))


def _stage_all_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        stage_feed(spark, folder, feed) for feed in (TRANSACTIONS, CUSTOMERS, PRODUCTS)
    ]


def _build_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_customers(
        stage_feed(spark, folder, CUSTOMERS), stage_feed(spark, folder, TRANSACTIONS)
    )


def _load_staging_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    with warehouse.run() as run:
        lines = read_feed_lines(spark, folder, feed)
        sales_refresh.store_staged(run, feed, lines, REPORTING_TIME, append=False)
    return warehouse.read(f"staging.{feed.name}")


def _split_deliveries(
    spark: SparkSession, folder: str, feed: Feed, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    return split_at(
        read_feed_lines(spark, folder, feed),
        "landed_at",
        [wall_clock(ts) for ts in cutoffs],
    )


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five lines of each feed, in arrival order."""
    feeds = {feed.name: read_table(spark, folder, f"raw_{feed.name}") for feed in FEEDS}
    previews = {
        name: summaries.preview(df, order_by=ARRIVAL_ORDER)
        for name, df in feeds.items()
    }
    return summaries.union_with_label(previews, "feed")


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed customer staging table."""
    return _load_staging_table(spark, folder, CUSTOMERS)


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed transaction staging table, including line totals."""
    return _load_staging_table(spark, folder, TRANSACTIONS)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed product staging table."""
    return _load_staging_table(spark, folder, PRODUCTS)


def sales_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected during staging, with the rejection reason."""
    typed_lines = {
        feed.name: staging.cast_lines(read_feed_lines(spark, folder, feed), feed)
        for feed in FEEDS
    }
    return round_trip_table("quarantine.lines", staging.get_rejected_lines(typed_lines))


def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each staging table and the transactions with a null `customer_id`."""
    return staging.compute_staging_checks(
        {feed.name: stage_feed(spark, folder, feed) for feed in FEEDS}
    )


def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged transactions with a null `customer_id`."""
    return summaries.null_key_count(
        stage_feed(spark, folder, TRANSACTIONS), "customer_id"
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audit log rows that a refresh would add, without publishing any tables."""
    tables = materialize_all(*(stage_feed(spark, folder, feed) for feed in FEEDS))
    staging_tables = {feed.name: table for feed, table in zip(FEEDS, tables)}
    layers = {
        "staging": staging_tables,
        "production": sales_refresh.build_production_tables(staging_tables),
    }
    return sales_refresh.load_audit(layers, REPORTING_TIME)


def json_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and value types in each feed."""
    return staging.profile_json_keys(
        {feed.name: read_feed_lines(spark, folder, feed) for feed in FEEDS}
    )


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table, aggregated by day, customer and product."""
    return round_trip_table(sales_refresh.FACT_SALES, build_sales_fact(spark, folder))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension with lifetime metrics."""
    return round_trip_table(
        sales_refresh.DIM_CUSTOMERS, _build_customer_summary(spark, folder)
    )


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, distinct customers, units sold and revenue per customer."""
    return marts.daily_sales(build_sales_fact(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sold products by revenue."""
    return marts.top_products(build_sales_fact(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize customers with purchases across the four value segments."""
    return marts.customer_segments(_build_customer_summary(spark, folder))


def sales_incremental_merge(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2024, 2, 1)),
) -> DataFrame:
    """Build the fact table incrementally from batches split on `landed_at` at `cutoffs`."""
    warehouse = Warehouse.temporary(spark)
    for feed_batches in zip(
        *(_split_deliveries(spark, folder, feed, cutoffs) for feed in FEEDS)
    ):
        delivery = {feed.name: lines for feed, lines in zip(FEEDS, feed_batches)}
        sales_deliveries.merge_delivery(warehouse, delivery, REPORTING_TIME)
    return warehouse.read(sales_refresh.FACT_SALES)


def customer_upsert(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime] = (datetime(2023, 3, 1),),
) -> DataFrame:
    """Upsert batches split on `landed_at` at `cutoffs` and return the latest record per customer."""
    warehouse = Warehouse.temporary(spark)
    for lines in _split_deliveries(spark, folder, CUSTOMERS, cutoffs):
        sales_deliveries.upsert_customers(warehouse, lines)
    return warehouse.read(sales_deliveries.CURRENT_CUSTOMERS).drop("arrival")


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily revenue between staging and the fact table."""
    return analysis.reconcile_revenue(*_stage_all_feeds(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by month, category and country, with all subtotals."""
    return analysis.rollup(build_sales_fact(spark, folder))


def catalogue_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prices paid with catalogue prices, per product and supplier."""
    catalogue = staging.get_valid_lines(
        read_feed_lines(spark, folder, PRODUCTS), PRODUCTS
    )
    return analysis.catalogue_price_variance(
        stage_feed(spark, folder, TRANSACTIONS), catalogue
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between value segments for each month."""
    return analysis.segment_migration(stage_feed(spark, folder, TRANSACTIONS))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue for cohorts defined by first purchase month."""
    return analysis.customer_cohorts(stage_feed(spark, folder, TRANSACTIONS))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three transactions."""
    return analysis.products_bought_together(stage_feed(spark, folder, TRANSACTIONS))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer identities by grouping accounts that share email addresses."""
    return customers.resolve_identities(
        stage_feed(spark, folder, CUSTOMERS), stage_feed(spark, folder, TRANSACTIONS)
    )


def unique_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from persisted daily sketches."""
    sketches = estimates.daily_customer_sketches(
        stage_feed(spark, folder, TRANSACTIONS)
    )
    return estimates.unique_customers(
        round_trip_table("production.customer_sketches", sketches)
    )


def lifetime_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lifetime value percentiles per country."""
    return estimates.lifetime_value_quantiles(_build_customer_summary(spark, folder))
