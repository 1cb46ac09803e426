"""Streaming jobs for the raw lines of the sales feeds.

When given `source`, the root of the feed directories, a job reports skipped files in each batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.amounts import money_sum
from ledgerloom.operators.joins import null_safe_anti_join
from ledgerloom.operators.summaries import union_with_label
from ledgerloom.plans.sales_deliveries import post_delivery
from ledgerloom.plans.sales_refresh import report_skipped_files, store_raw
from ledgerloom.sales import marts, staging
from ledgerloom.sales.staging import FEEDS, TRANSACTIONS
from ledgerloom.session import use_rocksdb_state_store
from ledgerloom.sources import files
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Run, Warehouse
from ledgerloom.streaming.batches import start_foreach_batch

DAILY_SALES = "production.daily_sales"
DAILY_BUYERS = "production.daily_buyers"
UNIQUE_TRANSACTIONS = "staging.unique_transactions"
DAILY_SALES_QUARANTINE = "quarantine.daily_sales"
DEDUP_QUARANTINE = "quarantine.unique_transactions"


def start_json_load_stream(
    warehouse: Warehouse, source: str, every: str | None = None
) -> StreamingQuery:
    """Append each new file under `source` to its feed's raw table exactly once."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        lines_by_feed = _split_by_feed(batch)
        for feed in FEEDS:
            store_raw(run, feed, lines_by_feed[feed.name], append=True)
        report_skipped_files(run, source)

    return start_foreach_batch(
        _stream_all_feeds(warehouse.spark, source),
        warehouse,
        "raw_load",
        process_batch,
        every,
    )


def start_sales_merge_stream(
    warehouse: Warehouse, source: str, every: str | None = None
) -> StreamingQuery:
    """Merge each new file under `source` into staging and the fact table exactly once."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        post_delivery(run, _split_by_feed(batch), datetime.now())
        report_skipped_files(run, source)

    return start_foreach_batch(
        _stream_all_feeds(warehouse.spark, source),
        warehouse,
        "sales_merge",
        process_batch,
        every,
    )


def daily_sales_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    every: str | None = None,
    source: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily sales report. Late data updates its sales date, however old.

    Sums are added to the existing totals. Distinct customer counts are kept exact using a table of
    (date, customer) pairs, from which each batch reads only the affected dates.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        parsed = materialize(batch)
        run.append(DAILY_SALES_QUARANTINE, _get_rejected_lines(parsed))
        sales = parsed.filter("rejected IS NULL")
        customer_totals = materialize(
            marts.fact_sales(sales, customers, products)
            .groupBy("sales_date", "customer_id")
            .agg(
                F.sum("total_sales").alias("daily_total"),
                F.sum("quantity_sold").alias("units"),
            )
        )
        buyers = customer_totals.select("sales_date", "customer_id")
        partial_totals = customer_totals.selectExpr(
            "sales_date", "daily_total", "units AS units_sold"
        )
        if run.has(DAILY_SALES):
            affected_dates = customer_totals.select("sales_date").distinct()
            buyers = null_safe_anti_join(
                buyers, run.read_matching(DAILY_BUYERS, affected_dates)
            )
            existing_totals = run.read_matching(DAILY_SALES, affected_dates)
            partial_totals = partial_totals.unionByName(
                existing_totals, allowMissingColumns=True
            )
        run.append(DAILY_BUYERS, buyers)
        new_buyers = run.read_appended(DAILY_BUYERS)
        new_buyer_counts = new_buyers.selectExpr("sales_date", "1L AS unique_customers")
        totals = (
            partial_totals.unionByName(new_buyer_counts, allowMissingColumns=True)
            .groupBy("sales_date")
            .agg(
                money_sum("daily_total").alias("daily_total"),
                F.sum("unique_customers").alias("unique_customers"),
                F.sum("units_sold").alias("units_sold"),
            )
        )
        run.upsert(DAILY_SALES, marts.with_order_value(totals), ["sales_date"])
        report_skipped_files(run, source)

    return start_foreach_batch(
        _parse_transactions(lines), warehouse, "daily_sales", process_batch, every
    )


def start_transaction_dedup_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    every: str | None = None,
    source: str | None = None,
) -> StreamingQuery:
    """Deduplicate transaction lines into staging, regardless of how late duplicates arrive.

    Previously seen lines are kept in Spark's state store, on disk and with no TTL, so batch cost is
    independent of table size. The state store only identifies new lines. `first_landed_at` is the
    minimum `landed_at` across a new line's duplicates in the same batch.
    """
    parsed = _parse_transactions(lines)
    dedup_key = [*TRANSACTIONS.fields, "rejected"]
    labeled = union_with_label(
        {"new": parsed.select(dedup_key).dropDuplicates(), "copy": parsed}, "sighting"
    )

    def process_batch(run: Run, batch: DataFrame) -> None:
        deduplicated = batch.groupBy(dedup_key).agg(
            F.min("landed_at").alias("first_landed_at"),
            expr("bool_or(sighting = 'new') AS is_new"),
        )
        new_lines = materialize(deduplicated.filter("is_new"))
        total = staging.transaction_total().alias("transaction_total")
        valid_lines = new_lines.filter("rejected IS NULL")
        run.append(
            UNIQUE_TRANSACTIONS,
            valid_lines.select(*TRANSACTIONS.fields, total, "first_landed_at"),
        )
        run.append(DEDUP_QUARANTINE, _get_rejected_lines(new_lines))
        report_skipped_files(run, source)

    with use_rocksdb_state_store(warehouse.spark):
        return start_foreach_batch(
            labeled, warehouse, "transaction_dedup", process_batch, every
        )


def _stream_all_feeds(spark: SparkSession, source: str) -> DataFrame:
    feeds = {
        f.name: files.stream_lines(spark, f"{source}/{f.name}", positions=True)
        for f in FEEDS
    }
    return union_with_label(feeds, "feed")


def _split_by_feed(batch: DataFrame) -> dict[str, DataFrame]:
    materialized = materialize(files.with_line_positions(batch))
    lines = files.with_line_numbers(
        materialized, materialize(files.compute_split_offsets(materialized, "feed"))
    )
    return {
        feed.name: lines.filter(col("feed") == feed.name).drop("feed") for feed in FEEDS
    }


def _parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse transaction lines. Invalid rows keep their original columns in `rejected`."""
    rejection_details = when(
        staging.is_rejected(), struct(*lines.columns, "reason", "bad_key")
    )
    return (
        staging.cast_lines(lines, TRANSACTIONS)
        .filter(isnull("reason") | staging.is_rejected())
        .select(
            *TRANSACTIONS.fields,
            "transaction_total",
            "landed_at",
            rejection_details.alias("rejected"),
        )
    )


def _get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("rejected IS NOT NULL").select("rejected.*")
