"""Apply stock moves per product in `seq` order.

`IN` adds the quantity and `OUT` subtracts it. Quantities are not validated: a negative quantity
reverses the direction, and a null quantity is accepted and makes all subsequent balances null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, min_by

from ledgerloom.operators.balances import compute_guarded_balances
from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.operators.ordering import Ordering, assign_keys, running_total
from ledgerloom.operators.refusals import (
    NOT_FOUND,
    get_accepted_rows,
    enforce_error_policy,
    select_parents,
    get_rejected_rows,
)
from ledgerloom.operators.updates import build_updated_table

# Error codes for a movement type other than IN or OUT, and for a negative resulting balance.
BAD_MOVEMENT_TYPE = "-20001"
INSUFFICIENT_STOCK = "-20002"

# Stock is low at or below this threshold, but only an update strictly below it triggers an alert.
LOW_STOCK_LEVEL = 20

_SIGNED_QUANTITY = (
    "CASE movement_type WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END"
)
_IS_INVALID_TYPE = "(movement_type IN ('IN', 'OUT')) IS NOT TRUE"

JOURNAL_COLUMNS = (
    "movement_id",
    "product_id",
    "movement_date",
    "movement_type",
    "quantity_changed",
)
AUDIT_COLUMNS = (
    "audit_id",
    "product_id",
    "old_quantity",
    "new_quantity",
    "change_date",
    "changed_by",
)
ALERT_COLUMNS = ("seq", "ts", "product_id", "new_quantity")


def stock_status_sql(quantity_col: str, low_stock_level: int = LOW_STOCK_LEVEL) -> str:
    """Build the SQL expression that derives the stock status from `quantity_col`."""
    return f"IF({quantity_col} <= {low_stock_level}, 'Low Stock', 'In Stock')"


def stock_status(
    products: DataFrame,
    low_stock_level: int = LOW_STOCK_LEVEL,
    product_id: int | None = None,
) -> DataFrame:
    """Return the stock status of every product, or only of `product_id` if given.

    A null quantity counts as in stock. An unknown `product_id` raises `Refused`.
    """
    status_sql = f"{stock_status_sql('quantity', low_stock_level)} AS stock_status"
    return select_parents(products, "product_id", product_id).selectExpr(
        "product_id", "quantity", status_sql
    )


def stock_level_lookup(
    products: DataFrame, requests: DataFrame, low_stock_level: int = LOW_STOCK_LEVEL
) -> DataFrame:
    """Return the `stock_status` or an `error_code` for each distinct `product_id` in `requests`."""
    product_ids = requests.select("product_id").distinct()
    return product_ids.join(
        stock_status(products, low_stock_level), "product_id", "left"
    ).selectExpr("*", f"IF(stock_status IS NULL, '{NOT_FOUND}', NULL) AS error_code")


def stock_ledger_quarantine(
    products: DataFrame,
    moves: DataFrame,
    carry: Sequence[str] | None = None,
    watch: Observation | None = None,
) -> DataFrame:
    """Validate each move individually and add `old_quantity`, `new_quantity` and `error_code`.

    A rejected move leaves the balance unchanged. Spark cannot prune columns through the balance
    computation, so `carry` can list the columns to retain besides `seq` and `product_id`. `watch`
    records a `ties` metric: the number of moves with the same product and `seq` as an earlier one.
    """
    passthrough_cols = moves.columns if carry is None else ["seq", "product_id", *carry]
    balances = compute_guarded_balances(
        moves.selectExpr(
            *passthrough_cols,
            f"{_SIGNED_QUANTITY} AS amount",
            f"{_IS_INVALID_TYPE} AS has_bad_type",
        ),
        products.selectExpr("product_id", "quantity AS amount"),
        "product_id",
        like=moves,
    )
    if watch is not None:
        balances = balances.observe(watch, count_if("is_tied").alias("ties"))
    is_overdrawn = "(balance < 0 AND amount < 0) OR balance + amount < 0"
    validated = balances.selectExpr(
        "*", _error_code_sql("has_account", "has_bad_type", is_overdrawn)
    )
    return validated.selectExpr(
        *passthrough_cols,
        "balance AS old_quantity",
        "IF(error_code IS NULL, balance + amount, balance) AS new_quantity",
        "error_code",
    )


def stock_ledger(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the ledger as one atomic batch. The first rejection raises `Refused`."""
    # An invalid type is detectable without balances, and no later move can be the first rejection.
    first_invalid_seq = moves.filter(_IS_INVALID_TYPE).agg(F.min("seq")).first()[0]
    candidate_moves = (
        moves
        if first_invalid_seq is None
        else moves.filter(col("seq") <= first_invalid_seq)
    )
    return _select_ledger_columns(
        enforce_error_policy(
            _compute_running_balances(products, candidate_moves), "raise"
        ),
        products,
        moves,
    )


def find_failed_products(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the first rejected move for each product that has one."""
    return (
        get_rejected_rows(_compute_running_balances(products, moves))
        .groupBy("product_id", "error_code")
        .agg(F.min("seq").alias("seq"))
        .groupBy("product_id")
        .agg(F.min("seq").alias("seq"), min_by("error_code", "seq").alias("error_code"))
    )


def stock_ledger_strict(
    products: DataFrame, moves: DataFrame, failed_products: DataFrame
) -> DataFrame:
    """Build the ledger atomically per product, excluding all moves of `failed_products`."""
    valid_products = products.join(failed_products, "product_id", "left_anti")
    return _select_ledger_columns(
        _compute_running_balances(valid_products, moves, "inner"), products, moves
    )


def _compute_running_balances(
    products: DataFrame, moves: DataFrame, how: str = "left"
) -> DataFrame:
    """Compute balances as a running sum of all moves, valid up to a product's first rejection."""
    sum_type = f"decimal(28,{getattr(moves.schema['quantity'].dataType, 'scale', 0)})"
    opening_balances = products.selectExpr(
        "product_id", "quantity AS opening", "true AS known"
    )
    entries = moves.join(
        add_pushdown_barrier(opening_balances, "product_id"), "product_id", how
    ).selectExpr("*", f"CAST({_SIGNED_QUANTITY} AS {sum_type}) AS amount")
    running_totals = Ordering.fit(moves, ["seq"], "product_id").scan(
        entries,
        net=running_total(col("amount")),
        nulls=running_total(expr("int(amount IS NULL)")),
    )
    return running_totals.selectExpr(
        *moves.columns,
        "IF(nulls = int(amount IS NULL), opening + net - nvl(amount, 0), NULL) AS old_quantity",
        "IF(nulls = 0, opening + net, NULL) AS new_quantity",
        _error_code_sql("known IS NOT NULL", _IS_INVALID_TYPE, "new_quantity < 0"),
    )


def _select_ledger_columns(
    balances: DataFrame, products: DataFrame, moves: DataFrame
) -> DataFrame:
    quantity_type = (
        products.select("quantity").union(moves.select("quantity")).schema[0].dataType
    )
    balance_cols = (
        col(name).cast(quantity_type) for name in ("old_quantity", "new_quantity")
    )
    return balances.select(*moves.columns, *balance_cols)


def _error_code_sql(
    product_exists: str, is_invalid_type: str, is_overdrawn: str
) -> str:
    return f"""CASE WHEN NOT ({product_exists}) THEN '{NOT_FOUND}'
                    WHEN {is_invalid_type} THEN '{BAD_MOVEMENT_TYPE}'
                    WHEN {is_overdrawn} THEN '{INSUFFICIENT_STOCK}' END AS error_code"""


def closing_stock(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return products with the quantity after their last accepted move and their `change_count`."""
    balances = get_accepted_rows(ledger).selectExpr(
        "product_id", "seq", "new_quantity AS quantity"
    )
    return build_updated_table(products, balances, "product_id", "quantity")


def number_postings(ledger: DataFrame, moves: DataFrame) -> DataFrame:
    """Add `posting_no` to the ledger of `moves`, numbering accepted moves across all products."""
    is_accepted = isnull("error_code")
    return assign_keys(
        ledger, "posting_no", ["seq"], where=is_accepted, like=moves, compute_once=True
    )


def journal_column_mapping(first_id: int) -> dict[str, Column]:
    """Return expressions for the `JOURNAL_COLUMNS` that a numbered ledger names differently."""
    return {
        "movement_id": col("posting_no") + (first_id - 1),
        "movement_date": col("ts"),
        "quantity_changed": col("quantity"),
    }


def audit_column_mapping(first_id: int) -> dict[str, Column]:
    """Return expressions for the `AUDIT_COLUMNS` that a numbered ledger names differently."""
    return {"audit_id": col("posting_no") + (first_id - 1), **_audit_metadata_columns()}


def is_low_stock_alert(low_stock_level: int = LOW_STOCK_LEVEL) -> Column:
    """Return a predicate for accepted moves that leave the balance below `low_stock_level`."""
    return isnull("error_code") & (col("new_quantity") < low_stock_level)


def stock_movements(postings: DataFrame, first_id: int = 1) -> DataFrame:
    """Build the journal of accepted moves from a numbered ledger, with quantities as submitted."""
    return (
        get_accepted_rows(postings)
        .withColumns(journal_column_mapping(first_id))
        .select(*JOURNAL_COLUMNS)
    )


def stock_audit(postings: DataFrame, first_id: int = 1) -> DataFrame:
    """Return the old quantity, new quantity and actor of each accepted move in a numbered ledger."""
    return (
        get_accepted_rows(postings)
        .withColumns(audit_column_mapping(first_id))
        .select(*AUDIT_COLUMNS)
    )


def stock_changes(ledger: DataFrame) -> DataFrame:
    """Return the `stock_audit` rows without their IDs, which avoids sorting the ledger."""
    return (
        get_accepted_rows(ledger)
        .withColumns(_audit_metadata_columns())
        .select(*AUDIT_COLUMNS[1:])
    )


def low_stock_alerts(
    ledger: DataFrame, low_stock_level: int = LOW_STOCK_LEVEL
) -> DataFrame:
    """Return accepted moves ending below `low_stock_level`, including receipts and repeat alerts."""
    return ledger.filter(is_low_stock_alert(low_stock_level)).select(*ALERT_COLUMNS)


def _audit_metadata_columns() -> dict[str, Column]:
    return {"change_date": col("ts"), "changed_by": col("actor")}
