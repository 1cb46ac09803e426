from datetime import timedelta
from decimal import Decimal

import pytest

from ledgerloom.inventory import analysis, ledger
from ledgerloom.operators.refusals import Refused
from tests.support import NOW, column, make_df, rows


def log(*moves):
    return make_df(
        "stock_moves",
        *((seq, NOW, *move, "tester") for seq, move in enumerate(moves, 1))
    )


def make_stock_df(*quantities):
    return make_df("product_id bigint, quantity bigint", *enumerate(quantities, 1))


def outcomes(products, moves):
    entries = ledger.stock_ledger_quarantine(products, moves)
    return [row[1:] for row in rows(entries, "seq", "new_quantity", "error_code")]


@pytest.fixture
def categories(spark):
    records = enumerate(["Devices", "Clothing", "Food", "Seating"], 1)
    return make_df("category_id bigint, category_name string", *records)


@pytest.fixture
def products(spark):
    return make_df(
        "stock_products",
        (1, "Notebook", 1, NOW, 50, 1200),
        (2, "Shirt", 2, NOW, 200, 25),
        (3, "Pears", 3, NOW, 500, 1.5),
        (4, "Stool", 4, NOW, 20, 150),
        (5, "Phone", 1, NOW, 100, 800),
    )


def test_rejected_move_leaves_balance_unchanged(spark):
    moves = log((1, "OUT", 4), (1, "OUT", 9), (1, "IN", 3), (1, "OUT", 8))
    assert outcomes(make_stock_df(10), moves) == [
        (6, None),
        (6, "-20002"),
        (9, None),
        (1, None),
    ]
    assert rows(ledger.find_failed_products(make_stock_df(10), moves)) == [
        (1, 2, "-20002")
    ]
    with pytest.raises(Refused) as exc_info:
        ledger.stock_ledger(make_stock_df(10), moves)
    assert (exc_info.value.position, exc_info.value.error_code) == (2, "-20002")


def test_move_validation_edge_cases(spark):
    expected = {
        (1, "OUT", 10): (0, None),
        (2, "in", 1): (10, "-20001"),
        (2, None, None): (10, "-20001"),
        (2, "OUT", -5): (15, None),
        (3, "IN", None): (None, None),
        (3, "OUT", 99): (None, None),
        (4, "IN", 3): (-4, "-20002"),
        (4, "OUT", 2**63 - 1): (-4, "-20002"),
        (9, "ADJ", 1): (None, "NOT_FOUND"),
        (None, "IN", 1): (None, "NOT_FOUND"),
    }
    assert outcomes(make_stock_df(10, 10, 10, -4), log(*expected)) == list(
        expected.values()
    )


def test_quantity_at_threshold_is_low_stock_but_triggers_no_alert(spark):
    statuses = column(
        ledger.stock_status(make_stock_df(20, 21, None)), "stock_status", "product_id"
    )
    assert statuses == ["Low Stock", "In Stock", "In Stock"]
    entries = ledger.stock_ledger_quarantine(
        make_stock_df(21), log((1, "OUT", 1), (1, "OUT", 1))
    )
    assert column(ledger.low_stock_alerts(entries), "new_quantity") == [19]


def test_strict_and_quarantine_ledgers_accept_decimal_quantities(spark):
    moves = make_df(
        "seq int, product_id int, movement_type string, quantity decimal(8,2)",
        (1, 1, "OUT", "0.75"),
        (2, 1, "IN", "0.05"),
    )
    for build_ledger in (ledger.stock_ledger, ledger.stock_ledger_quarantine):
        balances = column(build_ledger(make_stock_df(1), moves), "new_quantity", "seq")
        assert balances == [Decimal("0.25"), Decimal("0.30")]


def test_reorder_quantity_keeps_product_just_above_low_stock_threshold(spark):
    moves = log((1, "OUT", 70), (2, "OUT", 9), (3, "IN", 1))
    entries = ledger.stock_ledger_quarantine(make_stock_df(100, 33, 0), moves)
    assert rows(analysis.reorder_list(entries, NOW + timedelta(days=1))) == [
        (1, 30, 70, 0, 15)
    ]
    assert rows(analysis.reorder_list(entries, NOW + timedelta(days=91))) == []


def test_out_of_stock_product_with_rejected_withdrawals_is_reordered(spark):
    entries = ledger.stock_ledger_quarantine(
        make_stock_df(0, 20), log((1, "OUT", 6), (2, "out", 6))
    )
    assert rows(analysis.reorder_list(entries, NOW + timedelta(days=1))) == [
        (1, 0, 0, 6, 23)
    ]


def test_stock_level_lookup_by_product_id(spark):
    products = make_stock_df(20, 21, None)
    requested_ids = make_df("product_id bigint", (1,), (1,), (2,), (3,), (9,), (None,))
    assert rows(ledger.stock_level_lookup(products, requested_ids)) == [
        (None, None, None, "NOT_FOUND"),
        (1, 20, "Low Stock", None),
        (2, 21, "In Stock", None),
        (3, None, "In Stock", None),
        (9, None, None, "NOT_FOUND"),
    ]
    assert rows(ledger.stock_status(products, product_id=1)) == [(1, 20, "Low Stock")]
    with pytest.raises(Refused, match="NOT_FOUND"):
        ledger.stock_status(products, product_id=9)


def test_stock_ageing_consumes_units_in_fifo_order(spark):
    products = make_df(
        "stock_products", (1, "a", 1, None, 10, 2), (2, "b", 1, None, 3, None)
    )
    moves = log(
        (1, "IN", 5), (1, "OUT", 12), (1, "OUT", -4), (1, "OUT", 99), (2, "OUT", 1)
    )
    entries = ledger.stock_ledger_quarantine(products, moves)
    assert rows(analysis.stock_ageing(products, entries, NOW + timedelta(days=2))) == [
        (1, 1, 1, NOW, 5, 3, 2, 6),
        (1, 2, 3, NOW, 4, 4, 2, 8),
        (2, 1, None, None, 3, 2, None, None),
    ]


def test_move_with_null_seq_raises(spark):
    moves = make_df("stock_moves", (None, NOW, 1, "IN", 5))
    with pytest.raises(Exception, match="has no seq"):
        outcomes(make_stock_df(10), moves)
