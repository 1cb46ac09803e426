"""Stream low-stock alerts and exam failure notifications into a single feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.exams import results
from ledgerloom.inventory.ledger import low_stock_alerts
from ledgerloom.operators.summaries import union_with_label
from ledgerloom.sources.warehouse import Run, Warehouse
from ledgerloom.streaming.batches import start_foreach_batch
from ledgerloom.streaming.stock import continue_ledger, update_balances

ALERT_FEED = "alerts.feed"
ALERT_BALANCES = "alerts.stock_balances"


def build_alert_feed(ledger: DataFrame, graded: DataFrame) -> DataFrame:
    """Build `kind, seq, entity_id, detail, ts` alerts from ledger entries and graded submissions.

    The transformation is stateless, so the inputs may be both batch or both streaming DataFrames.
    """
    alerts = {
        "LOW_STOCK": low_stock_alerts(ledger).selectExpr(
            "seq", "product_id AS entity_id", "new_quantity AS detail", "ts"
        ),
        "FAIL": results.fail_notifications(graded).selectExpr(
            "seq", "student_id AS entity_id", "subject_id AS detail", "ts"
        ),
    }
    return union_with_label(alerts, "kind")


def start_alert_stream(
    warehouse: Warehouse,
    products: DataFrame,
    moves: DataFrame,
    subjects: DataFrame,
    students: DataFrame,
    exam_requests: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Consume the stock and exam logs in one query and append each batch's alerts to the feed."""
    logs = {"stock": moves.drop("actor"), "exams": exam_requests.drop("actor")}

    def process_batch(run: Run, batch: DataFrame) -> None:
        batch_moves, batch_requests = (
            batch.filter(f"log = '{name}'").select(*log.columns)
            for name, log in logs.items()
        )
        ledger = continue_ledger(run, ALERT_BALANCES, products, batch_moves)
        update_balances(run, ALERT_BALANCES, ledger)
        graded = results.graded_submissions(
            subjects, students, results.filter_submissions(batch_requests)
        )
        run.append(ALERT_FEED, build_alert_feed(ledger, graded))

    return start_foreach_batch(
        union_with_label(logs, "log"), warehouse, "alerts", process_batch, every
    )
