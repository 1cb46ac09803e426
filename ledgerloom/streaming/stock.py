"""Streaming jobs for stock moves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.inventory.analysis import FLOW_KEY, hourly_flows, sum_hourly_flows
from ledgerloom.inventory.ledger import stock_ledger_quarantine
from ledgerloom.operators.refusals import LATE, NOT_FOUND
from ledgerloom.plans.steps import read_with_new_rows
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Run, Warehouse
from ledgerloom.streaming.batches import start_foreach_batch

LEDGER = "inventory.ledger"
BALANCES = "inventory.balances"
HOURLY_FLOWS = "inventory.hourly_flows"

_MOVE_KEYS = ["product_id", "seq"]


def start_stock_ledger_stream(
    warehouse: Warehouse,
    products: DataFrame,
    moves: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming moves to the ledger, each with its balances or its error code."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        def write_entries(entries: DataFrame) -> DataFrame:
            run.discard(LEDGER)
            run.append(LEDGER, entries)
            return run.read_appended(LEDGER)

        update_balances(
            run,
            BALANCES,
            continue_ledger(run, BALANCES, products, batch, write_entries),
        )

    return start_foreach_batch(moves, warehouse, "stock_ledger", process_batch, every)


def continue_ledger(
    run: Run,
    balances_table: str,
    products: DataFrame,
    moves: DataFrame,
    write_entries: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build a batch's ledger from `balances_table` and return it as persisted by `write_entries`.

    A move at or before its product's last applied `seq` is rejected as `LATE`. Duplicates within a
    batch are rare, so there is no upfront check: the running balance computation detects them,
    and only then is the ledger rewritten. Balances are kept in a table because per-key streaming
    state would send all moves for a hot product to a single task.
    """
    opening_balances = products.selectExpr(
        "product_id", "quantity", "bigint(NULL) AS last_seq"
    )
    balances = read_with_new_rows(run, balances_table, opening_balances, "product_id")
    if not (
        run.has(balances_table) and _has_late_moves(moves, run.read(balances_table))
    ):
        observation = Observation()
        entries = write_entries(
            stock_ledger_quarantine(balances, moves, watch=observation)
        )
        if not observation.get["ties"]:
            return entries
    return write_entries(_build_ledger_with_late_moves(balances, moves))


def _has_late_moves(moves: DataFrame, balances: DataFrame) -> bool:
    min_seqs = moves.groupBy("product_id").agg(F.min("seq").alias("seq"))
    return not min_seqs.join(balances, "product_id").filter("seq <= last_seq").isEmpty()


def _build_ledger_with_late_moves(balances: DataFrame, moves: DataFrame) -> DataFrame:
    flagged_keys = (
        moves.groupBy(*_MOVE_KEYS)
        .count()
        .join(balances, "product_id")
        .filter("seq <= last_seq OR count > 1")
        .selectExpr(*_MOVE_KEYS, "(seq <= last_seq) IS TRUE AS has_passed")
    )
    on_time, late = _split_late_moves(moves, materialize(flagged_keys))
    unchanged_balances = balances.selectExpr(
        "product_id", "quantity AS old_quantity", "quantity AS new_quantity"
    )
    rejected = late.join(unchanged_balances, "product_id").withColumn(
        "error_code", lit(LATE)
    )
    return stock_ledger_quarantine(balances, on_time).unionByName(rejected)


def update_balances(run: Run, balances_table: str, entries: DataFrame) -> None:
    """Upsert the closing balances of the persisted ledger `entries` into `balances_table`."""
    closing_balances = (
        entries.filter(
            f"error_code IS NULL OR error_code NOT IN ('{NOT_FOUND}', '{LATE}')"
        )
        .groupBy("product_id")
        .agg(
            max_by("new_quantity", "seq").alias("quantity"),
            F.max("seq").alias("last_seq"),
        )
    )
    run.upsert(balances_table, closing_balances, ["product_id"])


def _split_late_moves(
    moves: DataFrame, flagged_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split moves into on-time and late. In-batch duplicates after the first count as late."""
    flagged_moves = moves.join(flagged_keys, _MOVE_KEYS, "left_semi").select(
        *moves.columns
    )
    deduplicated = (
        flagged_moves.join(
            flagged_keys.filter("NOT has_passed"), _MOVE_KEYS, "left_semi"
        )
        .groupBy(*_MOVE_KEYS)
        .agg(F.min(struct(*moves.columns)).alias("move"))
        .select("move.*")
    )
    return deduplicated.unionByName(
        moves.join(flagged_keys, _MOVE_KEYS, "left_anti")
    ), flagged_moves.exceptAll(deduplicated)


def start_stock_flow_stream(
    warehouse: Warehouse,
    products: DataFrame,
    moves: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate requested stock flows by category and event-time hour.

    There is no watermark: a client's clock can be weeks behind, and its moves must still count. Each
    batch is merged into the stored totals for the affected hours, avoiding unbounded streaming state.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        flows = hourly_flows(products, batch)
        if run.has(HOURLY_FLOWS):
            flows = materialize(flows)
            existing_flows = run.read_matching(HOURLY_FLOWS, flows.select(*FLOW_KEY))
            flows = sum_hourly_flows(flows.unionByName(existing_flows))
        run.upsert(HOURLY_FLOWS, flows, FLOW_KEY)

    return start_foreach_batch(moves, warehouse, "stock_flows", process_batch, every)
