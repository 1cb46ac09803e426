import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.audit.anomalies import score_changes
from ledgerloom.audit.repeats import find_repeated_calls
from ledgerloom.inventory import ledger
from ledgerloom.operators.ordering import MIN_SLICE_ROWS_SETTING, Ordering
from ledgerloom.operators.sizing import TASK_ROWS_SETTING
from tests.support import (
    NOW,
    column,
    make_df,
    get_executed_plan,
    rows,
    setting,
    written_plans,
)


def move(seq, offset_seconds, quantity=5, actor="clerk"):
    return seq, NOW + timedelta(seconds=offset_seconds), 1, "OUT", quantity, actor


def test_only_identical_calls_within_time_window_are_repeats(spark):
    moves = make_df(
        "stock_moves",
        move(1, 0),
        move(2, 1, quantity=None),
        move(3, 2, actor="porter"),
        move(4, 600),
        move(5, 1201),
        move(6, -30, quantity=None),
    )
    actual = rows(find_repeated_calls(moves), "seq", "earlier_seq", "seconds_apart")
    assert actual == [(4, 1, 600), (6, 2, -31)]


def test_repeat_is_detected_despite_out_of_order_timestamp(spark):
    moves = make_df("stock_moves", move(1, 0), move(2, -14 * 86400), move(3, 30))
    assert rows(find_repeated_calls(moves), "seq", "earlier_seq", "seconds_apart") == [
        (3, 1, 30)
    ]


def test_repeats_match_brute_force_for_random_timestamps(small_slices):
    offsets = random.Random(0).choices(range(-20_000, 20_000, 100), k=200)
    pairs = (
        (b, a)
        for b in range(200)
        for a in range(b)
        if abs(offsets[a] - offsets[b]) <= 600
    )
    moves = make_df("stock_moves", *(move(*call) for call in enumerate(offsets)))
    assert rows(find_repeated_calls(moves), "seq", "earlier_seq") == list(
        dict(pairs).items()
    )


def test_each_duplicate_call_links_to_its_predecessor(small_slices):
    moves = make_df("stock_moves", *(move(seq, seq) for seq in range(200)))
    assert rows(find_repeated_calls(moves), "earlier_seq", "seq") == [
        (n, n + 1) for n in range(199)
    ]


@pytest.mark.parametrize("busy_moves", [0, 1000])
def test_sorting_large_audit_trail_keeps_partition_size_bounded(spark, busy_moves):
    products = make_df(
        "stock_products", *((n, None, None, None, 0) for n in range(1000))
    )
    product_ids = [0 if seq < busy_moves else seq % 1000 for seq in range(4000)]
    moves = make_df(
        "stock_moves",
        *((seq, NOW, n, "IN", 1, "clerk") for seq, n in enumerate(product_ids)),
    )
    with setting(spark, TASK_ROWS_SETTING, "125"), setting(
        spark, MIN_SLICE_ROWS_SETTING, "2"
    ):
        entries = ledger.stock_ledger_quarantine(products, moves)
        postings = ledger.number_postings(entries, moves)
        numbered_moves = Ordering.fit(moves, ["seq"], "product_id").number(
            moves, "place"
        )
        for df in (entries, postings, numbered_moves):
            with_partition_id = df.withColumn("task", spark_partition_id()).toPandas()
            assert with_partition_id["task"].value_counts().max() < 400
        assert column(postings, "posting_no", "seq") == list(range(1, 4001))
        assert rows(entries, "seq", "new_quantity") == rows(
            numbered_moves, "seq", "place"
        )


def test_score_changes_avoids_sort_merge_join(spark):
    changes = make_df(
        "trail string, record_id long, old_value int, new_value int, change_date timestamp_ntz",
        *(("stock", n % 3, 0, 5, NOW) for n in range(30)),
        ("stock", 1, 0, 50_000, NOW),
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), written_plans() as plans:
        scored = score_changes(changes)
        assert "SortMergeJoin" not in "".join([*plans, get_executed_plan(scored)])
    assert column(scored, "new_value", "score")[-1] == 50_000
