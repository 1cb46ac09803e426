"""Incremental loads of the sales warehouse, one delivery (a batch of feed lines) at a time.

A file is identified by its name and landing time. Previously loaded files are skipped, so
reprocessing all or part of a delivery is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerloom.operators.constraints import NULL_KEY
from ledgerloom.operators.joins import (
    null_safe_semi_join,
    filter_by_key_range,
    null_safe_anti_join,
)
from ledgerloom.plans.sales_refresh import (
    FACT_SALES,
    LOADED_FILES,
    REPORTS_CURRENT,
    list_feed_files,
    read_staged,
    report_skipped_files,
    store_staged,
)
from ledgerloom.sales import marts, staging
from ledgerloom.sales.customers import current_customers
from ledgerloom.sales.staging import CUSTOMERS, FEEDS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Run, Warehouse

CURRENT_CUSTOMERS = "production.current_customers"
CUSTOMER_FILES = "production.current_customer_files"
CUSTOMER_QUARANTINE = "quarantine.current_customers"


def merge_delivery(
    warehouse: Warehouse, delivery: Mapping[str, DataFrame], now: datetime | None = None
) -> None:
    """Merge `delivery`, a mapping of feed name to lines, into the warehouse in a single run."""
    with warehouse.run() as run:
        post_delivery(run, delivery, now)


def post_delivery(
    run: Run, delivery: Mapping[str, DataFrame], now: datetime | None
) -> None:
    """Append each feed's lines to staging and incrementally update the fact table.

    Only fact rows affected by the delivery are recomputed. They are rebuilt from all their staged
    transactions, which keeps distinct counts exact and lets late-arriving customer or product rows
    backfill previously unmatched sales. Only changed rows are upserted, and because the table is
    laid out by date, files for other dates are not rewritten.
    """
    new_lines = _register_new_files(run, LOADED_FILES, delivery)
    for feed in FEEDS:
        store_staged(run, feed, new_lines[feed.name], now, append=True)
    run.counters[REPORTS_CURRENT] = 0

    staged = read_staged(run)
    if not run.has(FACT_SALES):
        run.replace(FACT_SALES, marts.fact_sales(**staged), layout="sales_date")
        return
    appended = {name: run.read_appended(f"staging.{name}") for name in staged}
    affected_keys = materialize(_find_affected_keys(staged["transactions"], appended))
    staged["transactions"] = null_safe_semi_join(
        filter_by_key_range(staged["transactions"], affected_keys), affected_keys
    )
    existing_facts = run.read_matching(
        FACT_SALES, affected_keys.toDF(*marts.FACT_KEY[:3])
    )
    changed_facts = null_safe_anti_join(marts.fact_sales(**staged), existing_facts)
    run.upsert(FACT_SALES, changed_facts, marts.FACT_KEY, layout="sales_date")


def upsert_customers(
    warehouse: Warehouse, lines: DataFrame, source: str | None = None
) -> None:
    """Upsert the latest row per customer, quarantining invalid lines and rows with a null id.

    If `source` is given, also report the files skipped in its feed directories.
    """
    with warehouse.run() as run:
        report_skipped_files(run, source)
        new_lines = _register_new_files(run, CUSTOMER_FILES, {CUSTOMERS.name: lines})[
            CUSTOMERS.name
        ]
        reason = expr(f"coalesce(reason, IF(customer_id IS NULL, '{NULL_KEY}', NULL))")
        typed = staging.cast_lines(new_lines, CUSTOMERS).withColumn("reason", reason)
        typed = materialize(typed.drop("document"))
        rejected = typed.filter(staging.is_rejected()).select(
            *staging.QUARANTINE_COLUMNS
        )
        run.append(CUSTOMER_QUARANTINE, rejected)

        existing = run.read(CURRENT_CUSTOMERS) if run.has(CURRENT_CUSTOMERS) else None
        latest = current_customers(typed.filter("reason IS NULL"), existing)
        run.upsert(CURRENT_CUSTOMERS, latest, ["customer_id"])


def _register_new_files(
    run: Run, tracking_table: str, delivery: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Record files not yet in `tracking_table` and return their lines, keyed by feed name."""
    files = list_feed_files(delivery)
    new_lines = dict(delivery)
    if run.has(tracking_table):
        loaded = run.read(tracking_table)
        files = files.join(loaded, files.columns, "left_anti")
        for feed, lines in delivery.items():
            new_lines[feed] = null_safe_anti_join(
                lines, loaded.filter(col("feed") == feed).drop("feed")
            )
    run.append(tracking_table, files)
    return new_lines


def _find_affected_keys(
    transactions: DataFrame, appended: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the (date, customer, product) keys with a new transaction, customer or product row.

    Historical transactions are scanned only for dimension feeds that have new rows.
    """
    key_cols = ["transaction_date", "customer_id", "product_id"]
    affected_keys = appended["transactions"].select(key_cols)
    for feed, join_key in (("customers", "customer_id"), ("products", "product_id")):
        if appended[feed].inputFiles():
            matched_keys = transactions.select(key_cols).join(
                appended[feed].select(join_key), join_key, "left_semi"
            )
            affected_keys = affected_keys.unionByName(matched_keys)
    return affected_keys.distinct()
