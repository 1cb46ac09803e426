"""Analyses of the stock ledger and the movement log."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    concat,
    datediff,
    expr,
    isnull,
    max_by,
    posexplode,
    spark_partition_id,
    struct,
    when,
    window,
    zeroifnull,
)

from ledgerloom.functions.amounts import MONEY_TYPE
from ledgerloom.functions.dates import month_start, wall_clock
from ledgerloom.inventory.ledger import (
    INSUFFICIENT_STOCK,
    LOW_STOCK_LEVEL,
    closing_stock,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import (
    Ordering,
    next_non_null,
    previous_non_null,
    running_total,
)
from ledgerloom.operators.refusals import get_accepted_rows
from ledgerloom.sources.scratch import materialize

FLOW_KEY = ("hour_start", "category_id")

_UNITS_TYPE = "decimal(19,0)"
_SKETCH_MERGE_TASKS = 256


def hourly_flows(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Aggregate requested moves and units per hour and category, regardless of available stock."""
    per_product = (
        moves.filter("movement_type IN ('IN', 'OUT')")
        .withColumn("hour_start", window("ts", "1 hour").start)
        .groupBy("hour_start", "product_id")
        .agg(
            expr("count(*) AS move_count"),
            expr("sum(IF(movement_type = 'IN', nvl(quantity, 0), 0)) AS units_in"),
            expr("sum(IF(movement_type = 'OUT', nvl(quantity, 0), 0)) AS units_out"),
        )
    )
    return sum_hourly_flows(
        per_product.join(products.select("product_id", "category_id"), "product_id")
    )


def sum_hourly_flows(flows: DataFrame) -> DataFrame:
    """Merge partial `hourly_flows` aggregates."""
    measures = ("move_count", "units_in", "units_out")
    return flows.groupBy(*FLOW_KEY).agg(*(F.sum(name).alias(name) for name in measures))


def stock_value_by_month(
    products: DataFrame, moves: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute flows and month-end stock per category for every month with a requested move.

    Products with a null price or balance cannot be valued and are excluded from all months.
    """
    flows = (
        get_accepted_rows(ledger)
        .withColumn("units", col("quantity").cast(_UNITS_TYPE))
        .groupBy("product_id", month_start("ts").alias("stock_month"))
        .agg(
            expr("sum(IF(movement_type = 'IN', units, 0)) AS units_in"),
            expr("sum(IF(movement_type = 'OUT', units, 0)) AS units_out"),
            expr("bool_or(new_quantity IS NULL) AS lost"),
        )
    )
    # The collected list has one entry per month, regardless of the product's move count.
    history = flows.groupBy("product_id").agg(
        expr("collect_list(struct(stock_month, units_in, units_out)) AS months"),
        expr("bool_or(lost) AS lost"),
    )
    # Model the opening stock as a receipt with a null month, which sorts first.
    opening_entry_sql = (
        "struct(date(NULL) AS stock_month, quantity AS units_in, 0 AS units_out)"
    )
    entries = (
        products.dropna(subset=["quantity", "unit_price"])
        .join(history, "product_id", "left")
        .filter("lost IS NOT TRUE")
        .selectExpr(
            "category_id",
            "unit_price",
            f"inline(concat(array({opening_entry_sql}), nvl(months, array())))",
        )
    )
    measures = ("units_in", "units_out", "value")
    totals = (
        entries.selectExpr("*", "(units_in - units_out) * unit_price AS value")
        .groupBy("category_id", "stock_month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

    # Fill gaps by exploding each category's opening row into an extra zero row per calendar month.
    calendar = (
        moves.select(month_start("ts").alias("month"))
        .distinct()
        .agg(collect_list("month"))
    )
    row_month = array("stock_month")
    opening_row_months = when(
        isnull("stock_month"), concat(row_month, calendar.scalar())
    )
    gap_filled = (
        totals.select(
            "*",
            posexplode(opening_row_months.otherwise(row_month)).alias("copy", "month"),
        )
        .groupBy("category_id", "month")
        .agg(*(expr(f"sum(IF(copy = 0, {name}, 0)) AS {name}") for name in measures))
    )
    cumulative_window = Window.partitionBy("category_id").orderBy("month")
    return gap_filled.select(
        "category_id",
        col("month").alias("stock_month"),
        col("units_in").cast("bigint"),
        col("units_out").cast("bigint"),
        F.sum(expr("units_in - units_out"))
        .over(cumulative_window)
        .cast("bigint")
        .alias("closing_units"),
        F.sum("value").over(cumulative_window).cast(MONEY_TYPE).alias("closing_value"),
    ).filter("stock_month IS NOT NULL")


def low_stock_spells(
    ledger: DataFrame, low_stock_level: int = LOW_STOCK_LEVEL
) -> DataFrame:
    """Return each run of consecutive accepted moves that left a product low on stock.

    All moves in a run share the same next recovery move, so it serves as the grouping key.
    """
    flagged_moves = materialize(
        ledger.filter(f"error_code IS NULL OR error_code = '{INSUFFICIENT_STOCK}'")
        .filter(f"least(old_quantity, new_quantity) <= {low_stock_level}")
        .selectExpr(
            "product_id",
            "seq",
            "ts",
            "new_quantity",
            f"IF(error_code IS NULL, (new_quantity <= {low_stock_level}) IS TRUE, NULL) AS is_low",
        )
    )
    with_recovery = Ordering.fit(flagged_moves, ["seq"], "product_id").scan(
        flagged_moves,
        was_low=previous_non_null(col("is_low")),
        recovery=next_non_null(when(~col("is_low"), struct("seq", "ts"))),
    )
    spells = (
        with_recovery.filter("coalesce(is_low, was_low)")
        .selectExpr("*", "recovery.seq AS end_seq", "recovery.ts AS ended_at")
        .groupBy("product_id", "end_seq", "ended_at")
        .agg(
            expr("min(seq) AS start_seq"),
            expr("min_by(ts, seq) AS started_at"),
            expr("count(is_low) AS move_count"),
            expr("min(new_quantity) AS lowest_quantity"),
            expr("count_if(is_low IS NULL) AS refused_moves"),
        )
    )
    return spells.select(
        "product_id",
        "start_seq",
        "started_at",
        "end_seq",
        "ended_at",
        "move_count",
        "lowest_quantity",
        "refused_moves",
    )


def reorder_list(
    ledger: DataFrame,
    now: datetime,
    history_days: int = 90,
    cover_days: int = 30,
    low_stock_level: int = LOW_STOCK_LEVEL,
) -> DataFrame:
    """Return the products projected to run low within `cover_days` at their recent demand rate.

    Withdrawals rejected for insufficient stock count as demand and appear in `units_refused`.
    `order_units` is the minimum that keeps a product above `low_stock_level` for that period, so
    every low-stock product with any demand is listed.
    """
    history_start = wall_clock(now - timedelta(days=history_days))
    is_recent = (col("ts") >= history_start) & (col("ts") < wall_clock(now))
    requested_units = when(
        expr("movement_type = 'OUT'") & is_recent, col("quantity").cast(_UNITS_TYPE)
    )
    demand_sql = "greatest(units_issued, 0) + units_refused"
    forecast_sql = (
        f"(({demand_sql}) * {cover_days} + {history_days - 1}) DIV {history_days}"
    )
    return (
        ledger.filter(f"error_code IS NULL OR error_code = '{INSUFFICIENT_STOCK}'")
        .withColumn("asked", zeroifnull(requested_units))
        .groupBy("product_id")
        .agg(
            max_by("new_quantity", "seq").alias("quantity"),
            expr("sum(IF(error_code IS NULL, asked, 0)) AS units_issued"),
            expr("sum(IF(error_code IS NULL, 0, greatest(asked, 0))) AS units_refused"),
            expr("bool_or(asked > 0) AS is_wanted"),
        )
        .filter("is_wanted")
        .selectExpr(
            "product_id",
            "quantity",
            "bigint(units_issued) AS units_issued",
            "bigint(units_refused) AS units_refused",
            f"{forecast_sql} + {low_stock_level + 1} - quantity AS order_units",
        )
        .filter("order_units > 0")
    )


def stock_ageing(products: DataFrame, ledger: DataFrame, now: datetime) -> DataFrame:
    """Split the stock on hand into FIFO lots by originating receipt.

    A receipt is a positive opening stock or an accepted move that increases the balance. `lot_no`
    starts at the oldest receipt with units remaining, the only one that can be partially consumed.
    """
    accepted_moves = materialize(ledger.filter("error_code IS NULL"))
    balance_deltas = accepted_moves.selectExpr(
        "product_id", "seq", "ts", "new_quantity - old_quantity"
    )
    receipts = (
        balance_deltas.union(
            products.selectExpr("product_id", "NULL", "entry_date", "quantity")
        )
        .toDF("product_id", "receipt_seq", "received_at", "units_received")
        .filter("units_received > 0")
    )
    closing_balances = closing_stock(products, accepted_moves).select(
        "product_id", "quantity", "unit_price"
    )
    newest_first = [isnull("receipt_seq"), bitwise_not("receipt_seq")]
    cumulative_receipts = Ordering.fit(receipts, newest_first, "product_id").scan(
        lookup_join(receipts, closing_balances.filter("quantity > 0"), "product_id"),
        since=running_total(col("units_received").cast(_UNITS_TYPE)),
    )
    units_left = expr("least(units_received, quantity - since + units_received)")
    lots = materialize(
        cumulative_receipts.withColumn("units_left", units_left).filter(
            "units_left > 0"
        )
    )
    numbered_lots = Ordering.fit(lots, ["receipt_seq"], "product_id").number(
        lots, "lot_no"
    )
    return numbered_lots.select(
        *("product_id", "lot_no", "receipt_seq", "received_at", "units_received"),
        col("units_left").cast("bigint"),
        datediff(wall_clock(now), "received_at").cast("bigint").alias("age_days"),
        (col("units_left") * col("unit_price")).cast(MONEY_TYPE).alias("value_left"),
    )


def estimate_frequent_products(
    moves: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return the most frequently moved products with approximate move counts.

    Includes all products with at least a `min_support` fraction of the moves, and none with less
    than half that. Each task builds a fixed-size frequent-items sketch, so no moves are shuffled.
    Sketches are merged in two stages because a large scan produces too many for one task to read.
    """
    max_items_tracked = math.ceil(12 / min_support)
    merge_aggs = expr(
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"
    ), expr("sum(n) AS n")
    sketch = (
        moves.filter("product_id IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
        .groupBy(col("merger") >= 0)
        .agg(*merge_aggs)
    )
    top_products = sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))", "n"
    ).toDF("product_id", "approx_moves", "total_moves")
    return top_products.filter(
        col("approx_moves") >= col("total_moves") * (0.75 * min_support)
    )
