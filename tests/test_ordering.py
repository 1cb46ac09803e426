import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr

from ledgerloom.operators.ordering import (
    SLICE,
    Ordering,
    assign_keys,
    split_into_ranges,
    next_non_null,
    nulls_last,
    previous_non_null,
    running_total,
)
from ledgerloom.operators.updates import apply_updates
from tests.support import NOW, column, make_df, rows

pytestmark = pytest.mark.usefixtures("small_slices")


@pytest.mark.parametrize("hot_key", [7, None])
def test_scan_matches_sequential_loop_per_group(hot_key):
    rng = random.Random(0)
    records = [
        (rng.choice([hot_key, rng.randrange(40)]), seq, rng.choice([None] * 30 + [seq]))
        for seq in range(900)
    ]
    groups = defaultdict(list)
    for key, seq, value in records:
        groups[key].append((seq, value))
    expected = []
    for key, seq, _ in records:
        before = [v for s, v in groups[key] if s < seq and v is not None]
        after = [v for s, v in groups[key] if s > seq and v is not None]
        total = sum(v or 0 for s, v in groups[key] if s <= seq)
        expected.append(
            (seq, total, before[-1] if before else None, after[0] if after else None)
        )

    df = make_df(
        "key int, seq bigint, value bigint", *rng.sample(records, len(records))
    )
    ordering = Ordering.fit(df, ["seq"], "key")
    value = col("value")
    scanned_df = ordering.scan(
        df,
        total=running_total(value),
        before=previous_non_null(value),
        after=next_non_null(value),
    )
    assert ordering.cut_keys.count(hot_key) > 5
    assert rows(scanned_df, "seq", "total", "before", "after") == expected


def test_slice_sizes_are_bounded_for_skewed_data(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id * id AS seq"
    )
    ordering = Ordering.fit(df, ["seq"], "key")
    sizes = column(ordering.sliced(df).groupBy("key", SLICE).count(), "count")
    assert set(ordering.cut_keys) == {0}
    assert max(sizes) < 60_000 / 12


def test_hot_key_is_repartitioned_by_slice_even_if_input_is_partitioned_by_key(spark):
    df = (
        spark.range(3000).selectExpr("0 * id AS key", "id AS seq").repartition(4, "key")
    )
    numbered_df = Ordering.fit(df, ["seq"], "key").number(df, "n")
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "REPARTITION_BY_COL" in line and SLICE in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_keys_are_consecutive_under_any_partitioning(partitions):
    seqs = [-(2**63), *range(-50, 5000, 13), 2**63 - 2, 2**63 - 1]
    df = make_df("seq bigint", *zip(seqs)).repartition(partitions)
    numbered_df = assign_keys(df, "id", ["seq"], start=41)
    assert rows(numbered_df) == list(zip(seqs, range(41, 41 + len(seqs))))


@pytest.mark.parametrize("compute_once", [False, True])
def test_skipped_rows_do_not_consume_keys(spark, compute_once):
    source_df = spark.range(500)
    numbered_df = assign_keys(
        source_df.filter("id < 100 OR id >= 300"),
        "n",
        ["id"],
        where=expr("nullif(id % 3, 2) = 0"),
        like=source_df,
        compute_once=compute_once,
    )
    ids = [*range(100), *range(300, 500)]
    expected_keys = {n: key for key, n in enumerate((n for n in ids if n % 3 == 0), 1)}
    assert rows(numbered_df) == [(n, expected_keys.get(n)) for n in ids]


def test_compute_once_avoids_recomputing_input(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    source_df = spark.range(500).selectExpr("id", "id * 2 AS twice")
    instrumented_df = source_df.mapInArrow(count_rows, source_df.schema)
    numbered_df = assign_keys(
        instrumented_df, "n", ["id"], like=source_df, compute_once=True
    )
    assert rows(numbered_df) == [(n, 2 * n, n + 1) for n in range(500)]
    assert row_counter.value == 500


def test_order_by_text_and_microseconds():
    names = ["", " ", "B", "a", 'quo"te\\', "é", "ｚ", "😀", None]
    records = [
        (name, NOW + timedelta(microseconds=offset))
        for name in names
        for offset in range(20)
    ]
    df = make_df("name string, at timestamp_ntz", *reversed(records))
    numbered_df = assign_keys(df, "n", [*nulls_last("name"), "at"])
    assert [row[1:] for row in rows(numbered_df, "n", "name", "at")] == records


def test_consecutive_ranges_cover_every_row_once_and_in_order(spark):
    parts = [column(part, "id") for part in split_into_ranges(spark.range(90), "id", 3)]
    assert [n for part in parts for n in part] == list(range(90))
    assert all(25 <= len(part) <= 35 for part in parts)


def test_apply_updates_keeps_latest_value_and_tracks_changes():
    target_df = make_df("id int, size int", (1, 10), (2, 20), (3, 30))
    updates_df = make_df(
        "seq int, id int, size int",
        (4, 1, 12),
        (1, 1, None),
        (3, 9, 1),
        (5, 2, None),
        (6, None, 1),
    )
    updated_df, changes_df = apply_updates(target_df, updates_df, "id", "size")
    assert rows(updated_df) == [(1, 12), (2, None), (3, 30)]
    assert Counter(rows(changes_df, "seq", "old_value", "new_value")) == Counter(
        [(1, 10, None), (4, None, 12), (5, 20, None)]
    )
