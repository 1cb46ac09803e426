"""Tests for the sales pipeline. All sales, customers and malformed lines are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.plans import sales_deliveries, sales_refresh
from ledgerloom.plans.sales_refresh import DIM_CUSTOMERS, FACT_SALES, LOAD_LOG
from ledgerloom.sales import marts, staging
from ledgerloom.sales.staging import FEEDS, TRANSACTIONS
from ledgerloom.sources.files import read_lines, read_numbered_lines
from ledgerloom.sources.named_tables import register_in_catalog
from tests.support import (
    NOW,
    column,
    make_df,
    force_many_files,
    rows,
    setting,
    stopped_before_publishing,
)

SALES = [
    (100, 1, 10, 12, 500, "2024-01-01"),
    (100, 1, 10, 8, 500, "2024-01-01"),
    (101, 2, 10, 10, 500, "2024-01-01"),
    (102, 3, 20, 400, 2.5, "2024-01-02"),
    (103, 4, 20, 1, 1.005, "2024-01-02"),
    (104, 4, 99, 1, 10, "2024-01-03"),
    (105, None, 20, 1, 2.5, "2024-01-03"),
]
DOCUMENTS = {
    "customers": [
        {"customer_id": customer_id, "country": country}
        for customer_id, country in enumerate(["IN", "US", "US", "DE", "DE"], 1)
    ],
    "transactions": [dict(zip(TRANSACTIONS.fields, sale)) for sale in SALES],
    "products": [
        {"product_id": 10, "category": "Furniture", "case": {"units": 12}},
        {"product_id": 20, "category": "Office"},
    ],
}


def make_raw_feed_df(documents, file_name="a.json", landed_at=NOW):
    numbered = enumerate(documents, 1)
    return make_df(
        "raw_customers",
        *((file_name, n, landed_at, json.dumps(d)) for n, d in numbered),
    )


@pytest.fixture
def source(tmp_path):
    for feed, documents in DOCUMENTS.items():
        (tmp_path / "feeds" / feed).mkdir(parents=True)
        text = "\n".join(
            [*map(json.dumps, documents), "", '{"cut off', '{"product_id": "x"']
        )
        (tmp_path / "feeds" / feed / "week 1+%.json").write_text(text)
    return tmp_path / "feeds"


def test_refresh_builds_all_layers_and_views(spark, source, warehouse):
    (source / "transactions" / "bad.json").write_text('{"quantity": "3 pcs"}')
    load_log_df = sales_refresh.refresh_sales(spark, str(source), warehouse.root, NOW)

    assert rows(load_log_df, "table_name", "row_count") == [
        ("customers", 5),
        ("dim_customers", 5),
        ("fact_sales", 4),
        ("products", 2),
        ("transactions", 7),
    ]
    assert ("null_customer_id", "transactions", 1) in rows(
        warehouse.read("staging.checks")
    )
    assert column(warehouse.read("quarantine.transactions"), "bad_key") == ["quantity"]
    assert warehouse.read("quarantine.raw_transactions").count() == 2
    lifetime_cols = (
        "customer_id",
        "lifetime_transactions",
        "lifetime_value",
        "last_purchase_date",
    )
    assert rows(warehouse.read(DIM_CUSTOMERS), *lifetime_cols)[3:] == [
        (4, 2, Decimal("11.01"), date(2024, 1, 3)),
        (5, 0, None, None),
    ]
    assert spark.table("vw_daily_sales").collect() == [
        (date(2024, 1, 2), Decimal("1001.01"), 2, 401, Decimal("500.51")),
        (date(2024, 1, 1), 15000, 2, 30, 7500),
    ]
    top_products_df = spark.sql(
        "SELECT product_id, total_quantity, total_sales FROM vw_top_products"
    )
    assert top_products_df.collect() == [(10, 30, 15000), (20, 401, Decimal("1001.01"))]
    assert spark.sql(
        "SELECT segment, segment_total_value FROM vw_customer_segments"
    ).collect() == [
        ("VIP", 10000),
        ("Gold", 5000),
        ("Silver", 1000),
        ("Bronze", Decimal("11.01")),
    ]


def test_refresh_after_interrupted_run_replaces_tables_and_appends_to_log(
    spark, source, warehouse
):
    sales_refresh.refresh_sales(
        spark, str(source), warehouse.root, datetime(2024, 3, 4)
    )
    (source / "products" / "late.json").write_text('{"product_id": 99}')
    with stopped_before_publishing():
        sales_refresh.refresh_sales(spark, str(source), warehouse.root, NOW)
    assert warehouse.read(FACT_SALES).count() == 4

    sales_refresh.refresh_sales(spark, str(source), warehouse.root, NOW)
    history = sales_refresh.get_load_history(warehouse.read(LOAD_LOG)).collect()
    assert warehouse.read(FACT_SALES).count() == 5
    assert [row.row_change for row in history] == [0, 1, 0, 1, 0] + [None] * 5


def test_new_session_reads_latest_refresh_from_catalog(spark, source, warehouse):
    def refresh_and_query():
        load_log_df = sales_refresh.refresh_sales(
            spark, str(source), warehouse.root, NOW
        )
        assert load_log_df.count() == warehouse.read(LOAD_LOG).count() == 5
        return (
            spark.newSession().sql("SELECT * FROM production.vw_top_products").collect()
        )

    expected = [
        (1, 10, "Furniture", 30, 15000),
        (2, 20, "Office", 401, Decimal("1001.01")),
    ]
    assert refresh_and_query() == expected
    (source / "products" / "late.json").write_text('{"product_id": 99}')
    assert refresh_and_query() == [*expected, (3, 99, None, 1, 10)]
    summary = rows(sales_refresh.catalog_summary(spark.newSession()))
    assert ("raw", "products", "TABLE", 3, None) in summary
    assert ("production", "vw_daily_sales", "VIEW", 3, Decimal("16011.01")) in summary


def test_catalog_registration_does_not_overwrite_unrelated_table(
    spark, warehouse, tmp_path
):
    spark.sql(f"CREATE SCHEMA theirs LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("theirs.numbers")
    with warehouse.run() as run:
        run.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="is taken"):
        register_in_catalog(warehouse, {"theirs.numbers": "numbers"}, {})
    assert spark.table("theirs.numbers").count() == 3


def test_rejected_lines_and_skipped_files_can_be_located(spark, source, warehouse):
    feed_dir = source / "transactions"
    lines = {700: "{", 1999: '{"quantity": "x"}', 5: ""}
    (feed_dir / "large.json").write_text(
        "\n".join(lines.get(n, "{}") for n in range(1, 2001))
    )
    (feed_dir / "week 2").mkdir()
    for name in ("_b.json", "week 2/.c.json", "_SUCCESS"):
        (feed_dir / name).write_text("{}")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        sales_refresh.refresh_sales(
            spark, str(source), warehouse.root, NOW, schema_prefix=None
        )

    location_cols = "file_name", "line_no"
    assert rows(warehouse.read("quarantine.transactions"), *location_cols) == [
        ("large.json", 1999)
    ]
    assert rows(warehouse.read("quarantine.raw_transactions"), *location_cols) == [
        ("large.json", 700),
        ("week 1+%.json", 9),
        ("week 1+%.json", 10),
    ]
    skipped = column(warehouse.read(sales_refresh.SKIPPED_FILES), "path")
    assert skipped == [f"file:{feed_dir}/_b.json", f"file:{feed_dir}/week 2/.c.json"]


def test_documents_may_span_or_share_lines(spark, tmp_path, warehouse, small_slices):
    files = {
        "customers/a": '{\n "n": "}\\"é",\r\n\n "m": [1, {"k": null}]\n} 7 "x y"\n{"a":1,"a":2}[]',
        "products/cut": '{"ok": true}\n{"a": [\n{"b": 1}',
        "transactions/odd": 'junk {} }\n{"a": {"b": 1}}',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    report_df = sales_refresh.load_json_documents(spark, str(tmp_path), warehouse.root)
    assert rows(report_df.drop("feed")) == [
        ("a", 1, None, 3, 3),
        ("a", 2, None, 1, 0),
        ("a", 3, None, 1, 3),
        ("a", 4, "MALFORMED", None, None),
        ("a", 5, None, 0, 0),
        ("cut", 1, None, 1, 0),
        ("cut", 2, "UNBALANCED", None, None),
        ("odd", 1, "MALFORMED", None, None),
        ("odd", 2, None, 0, 0),
        ("odd", 3, "UNBALANCED", None, None),
    ]
    rejected_df = warehouse.read("quarantine.documents_customers")
    assert rows(rejected_df, "line_no", "raw_data") == [(6, '{"a":1,"a":2}')]


def test_small_delivery_rewrites_only_affected_fact_files(spark, warehouse):
    def make_sale(day, customer_id=1):
        return dict(
            zip(TRANSACTIONS.fields, (day, customer_id, 10, 1, 1, f"2024-01-{day:02}"))
        )

    initial = DOCUMENTS | {
        "transactions": [*map(make_sale, range(1, 31)), make_sale(3, customer_id=77)]
    }
    incremental = {
        "customers": [{"customer_id": 77}],
        "products": [],
        "transactions": [make_sale(9), make_sale(31)],
    }
    files = []
    for name, delivery in (("a", initial), ("b", incremental)):
        with force_many_files(spark):
            raw_feeds = {
                feed: make_raw_feed_df(documents, name)
                for feed, documents in delivery.items()
            }
            sales_deliveries.merge_delivery(warehouse, raw_feeds, NOW)
        files.append(set(warehouse.read(FACT_SALES).inputFiles()))
    assert (len(files[0]), len(files[0] - files[1])) == (8, 1)
    assert column(warehouse.read(FACT_SALES), "quantity_sold") == [1] * 31 + [2]


def test_raw_load_counts_every_line_and_preserves_unknown_keys(
    spark, source, warehouse
):
    report_df = sales_refresh.load_json_raw(spark, str(source), warehouse.root)
    assert rows(report_df) == [
        (feed, "week 1+%.json", len(DOCUMENTS[feed]), 2, 1)
        for feed in sorted(DOCUMENTS)
    ]
    raw_df = warehouse.read("raw.products")
    units_df = raw_df.selectExpr("variant_get(document, '$.case.units', 'int')")
    assert rows(units_df) == [(None,), (12,)]
    assert warehouse.read("raw.preview").count() == 5 + 5 + 2


def test_read_lines_supports_input_partitioned_by_file_name(spark, tmp_path):
    lines_df = make_raw_feed_df(DOCUMENTS["customers"], "_week 2:+%é.json").select(
        "file_name", "raw_data"
    )
    lines_df.repartition(3).write.partitionBy("file_name").text(str(tmp_path / "feed"))
    assert rows(
        read_lines(spark, str(tmp_path / "feed")), "file_name", "raw_data"
    ) == rows(lines_df)


def test_lines_are_numbered_across_file_splits(spark, tmp_path, small_slices):
    (tmp_path / "large.json").write_text("\n".join(map(str, range(1, 3001))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(numbered_df, "line_no", "raw_data") == [
        (n, str(n)) for n in range(1, 3001)
    ]


def test_duplicate_customer_row_doubles_sums_but_not_counts(spark):
    transactions_df = staging.stage_transactions(
        make_raw_feed_df(DOCUMENTS["transactions"])
    )
    customers_df = staging.stage_customers(
        make_raw_feed_df(DOCUMENTS["customers"][:1] * 2)
    )
    products_df = staging.stage_products(make_raw_feed_df(DOCUMENTS["products"]))
    fact_df = marts.fact_sales(transactions_df, customers_df, products_df)
    assert rows(fact_df, "quantity_sold", "total_sales", "transaction_count") == [
        (40, 20000, 1)
    ]


def test_merge_handles_late_arriving_rows_and_ignores_duplicate_deliveries(warehouse):
    initial = {
        feed: make_raw_feed_df(documents[1:]) for feed, documents in DOCUMENTS.items()
    }
    late = {
        feed: make_raw_feed_df(documents[:1], "b.json")
        for feed, documents in DOCUMENTS.items()
    }
    for delivery in (initial, late, late):
        sales_deliveries.merge_delivery(warehouse, delivery, NOW)

    staged = {
        feed.name: staging.stage(make_raw_feed_df(DOCUMENTS[feed.name]), feed)
        for feed in FEEDS
    }
    assert rows(warehouse.read(FACT_SALES)) == rows(marts.fact_sales(**staged))
    assert warehouse.read("staging.transactions").count() == len(SALES)


def test_incremental_merge_after_full_refresh(spark, source, warehouse):
    sales_refresh.refresh_sales(spark, str(source), warehouse.root, NOW)
    (source / "products" / "late.json").write_text('{"product_id": 99}')
    delivery = {feed: read_lines(spark, str(source / feed)) for feed in DOCUMENTS}
    sales_deliveries.merge_delivery(warehouse, delivery, NOW)
    assert column(warehouse.read(FACT_SALES), "quantity_sold") == [1, 1, 10, 20, 400]


def test_upsert_keeps_latest_customer_version_with_out_of_order_deliveries(warehouse):
    first_version = {"customer_id": 1, "name": "Old", "country": "IN"}
    old_df = make_raw_feed_df([first_version, {}], "a", datetime(2023, 1, 1))
    new_df = make_raw_feed_df(
        [{"customer_id": 1, "name": "Draft"}, {"customer_id": 1, "name": "New"}], "b"
    )
    for delivery_df in (new_df, old_df, old_df):
        sales_deliveries.upsert_customers(warehouse, delivery_df)
    current_df = warehouse.read(sales_deliveries.CURRENT_CUSTOMERS)
    assert rows(current_df, "name", "country", "first_landed_at", "last_landed_at") == [
        ("New", None, datetime(2023, 1, 1), NOW)
    ]
    rejected_df = warehouse.read("quarantine.current_customers")
    assert rows(rejected_df, "reason", "raw_data") == [("NULL_KEY", "{}")]
