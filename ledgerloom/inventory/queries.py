"""Predefined stock queries over a directory of input tables.

Queries that write tables use a temporary warehouse and return the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import REPORTING_TIME
from ledgerloom.inventory import analysis, ledger
from ledgerloom.plans.steps import advance_log_offset, materialise_outcomes, reserve_ids
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse, round_trip_table

_REQUEST_COLUMNS = ("ts", "movement_type", "quantity")


def _read_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "stock_products"), read_table(
        spark, input_dir, "stock_moves"
    )


def _read_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return tables.categories(read_table(spark, input_dir, "code_lists"))


def _build_ledger(
    spark: SparkSession, input_dir: str, *passthrough_cols: str
) -> DataFrame:
    return ledger.stock_ledger_quarantine(
        *_read_inputs(spark, input_dir), passthrough_cols
    )


def stock_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stock status of every product before any moves are applied."""
    return ledger.stock_status(read_table(spark, input_dir, "stock_products"))


def stock_ledger_strict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ledger for products with no rejected moves."""
    products, moves = _read_inputs(spark, input_dir)
    failed_products = round_trip_table(
        "quarantine.stock_blocks", ledger.find_failed_products(products, moves)
    )
    return ledger.stock_ledger_strict(
        products, moves.drop("ts", "actor"), failed_products
    )


def closing_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the products with their quantities after all moves are processed."""
    products = read_table(spark, input_dir, "stock_products")
    return ledger.closing_stock(products, _build_ledger(spark, input_dir))


def stock_level_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the closing stock level of each product in the moves, flagging unknown products."""
    moves = read_table(spark, input_dir, "stock_moves")
    return ledger.stock_level_lookup(closing_stock(spark, input_dir), moves)


def low_stock_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every accepted move that leaves the balance below the low-stock level."""
    return ledger.low_stock_alerts(_build_ledger(spark, input_dir, "ts"))


def stock_value_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly flows and month-end value per category."""
    entries = _build_ledger(spark, input_dir, *_REQUEST_COLUMNS)
    return analysis.stock_value_by_month(*_read_inputs(spark, input_dir), entries)


def low_stock_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every continuous period in which a product was low on stock."""
    return analysis.low_stock_spells(_build_ledger(spark, input_dir, "ts"))


def reorder_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the order quantities needed to avoid low stock over the next 30 days."""
    return analysis.reorder_list(
        _build_ledger(spark, input_dir, *_REQUEST_COLUMNS), REPORTING_TIME
    )


def stock_ageing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the closing stock as FIFO lots with their age and value."""
    products = read_table(spark, input_dir, "stock_products")
    return analysis.stock_ageing(
        products, _build_ledger(spark, input_dir, "ts"), REPORTING_TIME
    )


def busiest_products_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of all moves."""
    return analysis.estimate_frequent_products(
        read_table(spark, input_dir, "stock_moves")
    )
