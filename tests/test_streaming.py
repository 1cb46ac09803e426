"""Streaming tests that restart each query between input batches. All test data is synthetic."""

import json
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from ledgerloom.exams import results
from ledgerloom.inventory.ledger import stock_ledger_quarantine
from ledgerloom.operators.ordering import split_into_ranges
from ledgerloom.payroll.payslips import payroll_replay
from ledgerloom.plans import sales_refresh
from ledgerloom.sales import marts, staging
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.tables import stream_table, subjects
from ledgerloom.streaming import alerts, sales, stock
from tests.awkward_tables import generate_edge_case_tables
from tests.support import NOW, column, make_df, rows, setting, stopped_before_publishing

TABLES = generate_edge_case_tables(seed=2)


def table(name):
    return make_df(name, *TABLES[name])


def split_into_two_batches(name):
    return split_into_ranges(table(name), "seq", 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch to a table's source directory and return a streaming DataFrame over it."""

    def append_batch(table_name, batch_df):
        batch_df.write.mode("append").parquet(str(tmp_path / table_name))
        return stream_table(spark, str(tmp_path / table_name), table_name)

    return append_batch


def test_each_feed_file_is_loaded_once(warehouse, tmp_path):
    def load(**files):
        for file_name, content in files.items():
            (tmp_path / "customers" / file_name).write_text(content)
        sales.start_json_load_stream(warehouse, str(tmp_path)).awaitTermination()

    for feed in staging.FEEDS:
        (tmp_path / feed.name).mkdir()
    load(a='{"x": 1}\n{"x": 1}\n\n{"cut')
    with stopped_before_publishing():
        load(b='{"x": 1}')
    load()
    load()
    assert rows(sales_refresh.build_raw_load_report(warehouse)) == [
        ("customers", "a", 2, 1, 1),
        ("customers", "b", 1, 0, 0),
    ]
    assert rows(warehouse.read("quarantine.raw_customers"), "file_name", "line_no") == [
        ("a", 4)
    ]


def test_late_arriving_customer_backfills_fact_sales(warehouse, tmp_path):
    sale = {"customer_id": 1, "product_id": 2, "transaction_id": 3, "quantity": 4}
    batches = [
        {"products": {"product_id": 2}, "transactions": sale, "customers": {}},
        {"customers": {"customer_id": 1}},
        {"transactions": sale},
    ]
    fact_snapshots = []
    for batch_index, batch in enumerate(batches):
        for feed, record in batch.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / f"{batch_index}.json").write_text(json.dumps(record))
        sales.start_sales_merge_stream(warehouse, str(tmp_path)).awaitTermination()
        fact_df = warehouse.read(sales_refresh.FACT_SALES)
        fact_snapshots.append(rows(fact_df, "quantity_sold", "transaction_count"))
    assert fact_snapshots == [[], [(4, 1)], [(8, 1)]]


def test_streaming_ledger_matches_batch_ledger(warehouse, deliver, small_slices):
    products = table("stock_products")
    for batch_df in split_into_two_batches("stock_moves"):
        moves = deliver("stock_moves", batch_df)
        stock.start_stock_ledger_stream(warehouse, products, moves).awaitTermination()
    expected_df = stock_ledger_quarantine(products, table("stock_moves"))
    assert rows(warehouse.read(stock.LEDGER)) == rows(expected_df)


def test_out_of_order_and_duplicate_moves_are_flagged_late(warehouse, deliver):
    products = make_df("product_id bigint, quantity bigint", (1, 10), (2, 10))

    def process_moves(*moves):
        batch_df = make_df(
            "stock_moves",
            *((seq, NOW, product_id, "OUT", 1, "a") for seq, product_id in moves),
        )
        stream_df = deliver("stock_moves", batch_df)
        stock.start_stock_ledger_stream(
            warehouse, products, stream_df
        ).awaitTermination()

    process_moves((5, 1))
    process_moves((3, 2), (4, 1), (5, 1), (6, 1), (6, 1))
    ledger_df = warehouse.read(stock.LEDGER)
    assert rows(ledger_df, "seq", "error_code", "new_quantity", "movement_type") == [
        (3, None, 9, "OUT"),
        (4, "LATE", 9, "OUT"),
        (5, None, 9, "OUT"),
        (5, "LATE", 9, "OUT"),
        (6, None, 8, "OUT"),
        (6, "LATE", 9, "OUT"),
    ]


def test_batch_published_before_crash_is_not_reapplied(warehouse, deliver, monkeypatch):
    products = make_df("product_id bigint, quantity bigint", (1, 10))
    moves = deliver("stock_moves", make_df("stock_moves", (1, NOW, 1, "OUT", 4, "a")))
    original_create_text = FileSystem.create_text

    def publish_then_fail(*args):
        original_create_text(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(FileSystem, "create_text", publish_then_fail)
        stock.start_stock_ledger_stream(warehouse, products, moves).awaitTermination()
    assert not list(Path(warehouse.root).glob("_streams/*/commits/0"))
    stock.start_stock_ledger_stream(warehouse, products, moves).awaitTermination()
    assert column(warehouse.read(stock.LEDGER), "new_quantity") == [6]


def test_late_move_is_aggregated_into_its_event_time_hour(warehouse, deliver):
    products = make_df("product_id bigint, category_id bigint", (1, None))
    old_ts = NOW - timedelta(days=60)
    batches = [
        [(1, old_ts, 1, "IN", 5), (2, NOW, 1, "OUT", None)],
        [
            (3, old_ts + timedelta(minutes=59), 1, "OUT", 2),
            (4, NOW, 9, "IN", 1),
            (5, NOW, 1, "in", 1),
        ],
    ]
    for moves in batches:
        stream_df = deliver("stock_moves", make_df("stock_moves", *moves))
        stock.start_stock_flow_stream(warehouse, products, stream_df).awaitTermination()
    assert rows(warehouse.read(stock.HOURLY_FLOWS)) == [
        (old_ts, None, 2, 5, 2),
        (NOW, None, 1, 0, 0),
    ]


def test_streaming_alerts_match_batch_alerts(warehouse, deliver):
    products = table("stock_products")
    dimensions = (subjects(table("code_lists")), table("students"))
    for moves, exams in zip(
        split_into_two_batches("stock_moves"), split_into_two_batches("exam_requests")
    ):
        moves = deliver("stock_moves", moves)
        exams = deliver("exam_requests", exams)
        alerts.start_alert_stream(
            warehouse, products, moves, *dimensions, exams
        ).awaitTermination()
    expected_df = alerts.build_alert_feed(
        stock_ledger_quarantine(products, table("stock_moves")),
        results.graded_submissions(
            *dimensions, results.filter_submissions(table("exam_requests"))
        ),
    )
    assert set(column(expected_df, "kind")) == {"FAIL", "LOW_STOCK"}
    assert rows(warehouse.read(alerts.ALERT_FEED)) == rows(expected_df)


def test_streaming_daily_sales_match_batch_report(warehouse, deliver):
    customers = staging.stage_customers(table("raw_customers"))
    products = staging.stage_products(table("raw_products"))
    start_stream = partial(
        sales.daily_sales_stream, warehouse, customers=customers, products=products
    )
    for batch_df in split_into_ranges(table("raw_transactions"), "landed_at", 2):
        start_stream(deliver("raw_transactions", batch_df)).awaitTermination()

    typed_df = staging.cast_lines(table("raw_transactions"), staging.TRANSACTIONS)
    fact_df = marts.fact_sales(typed_df.filter("reason IS NULL"), customers, products)
    assert rows(warehouse.read(sales.DAILY_SALES)) == rows(marts.daily_sales(fact_df))
    rejected_df = typed_df.filter(staging.is_rejected())
    assert warehouse.read(sales.DAILY_SALES_QUARANTINE).count() == rejected_df.count()


def test_deduplicates_transactions_across_restarts(spark, warehouse, deliver):
    def process_transactions(landed_at, *records):
        raw_rows = (
            ("f", line_no, landed_at, json.dumps(record))
            for line_no, record in enumerate(records)
        )
        stream_df = deliver("raw_transactions", make_df("raw_transactions", *raw_rows))
        with setting(spark, "spark.sql.streaming.stateStore.providerClass", None):
            query = sales.start_transaction_dedup_stream(warehouse, stream_df)
        query.awaitTermination()
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics

    first_landed_at = datetime(2020, 1, 1)
    transaction = {"quantity": 2, "unit_price": 1.5, "transaction_date": "2020-01-01"}
    reformatted_duplicate = {
        "transaction_date": "2020-01-01T10:00:00",
        "unit_price": "1.50",
        "quantity": "2",
    }
    process_transactions(
        first_landed_at, transaction, transaction, {"quantity": "many"}
    )
    with stopped_before_publishing():
        process_transactions(NOW, reformatted_duplicate, {})
    process_transactions(NOW + timedelta(days=1), {}, transaction)
    staged_df = warehouse.read(sales.UNIQUE_TRANSACTIONS)
    assert rows(
        staged_df, "transaction_date", "transaction_total", "first_landed_at"
    ) == [
        (None, None, NOW),
        (date(2020, 1, 1), 3, first_landed_at),
    ]
    assert column(warehouse.read(sales.DEDUP_QUARANTINE), "bad_key") == ["quantity"]
