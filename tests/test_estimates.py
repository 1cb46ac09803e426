"""Check that approximate aggregations stay within their error bounds of the exact results."""

from collections import defaultdict

from ledgerloom.inventory.analysis import estimate_frequent_products
from ledgerloom.sales import estimates, expected_sql, queries
from ledgerloom.sources.tables import read_table
from tests.support import column, database, make_df, rows


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    sales_sql = (
        f"SELECT transaction_date, customer_id FROM ({expected_sql.STAGE_TRANSACTIONS})"
    )
    transactions = [
        row
        for row in database(dataset_dir).sql(sales_sql).fetchall()
        if None not in row
    ]
    first_day = min(transactions)[0]
    customers_by_period = defaultdict(set)
    for day, customer_id in transactions:
        for period in (("day", day), ("month", day.replace(day=1)), ("all", first_day)):
            customers_by_period[period].add(customer_id)

    actual = rows(queries.unique_customers_approx(spark, str(dataset_dir)))
    assert [row[:2] for row in actual] == sorted(customers_by_period)
    for grain, period_start, estimate in actual:
        exact_count = len(customers_by_period[grain, period_start])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    dataset_dir = data_dir / "sf0.1"
    lifetime_values_sql = f"""SELECT country, list(lifetime_value) FROM ({expected_sql.DIM_CUSTOMERS})
        WHERE lifetime_transactions > 0 AND lifetime_value IS NOT NULL GROUP BY ALL"""
    values = dict(database(dataset_dir).sql(lifetime_values_sql).fetchall())

    actual = rows(queries.lifetime_value_quantiles_approx(spark, str(dataset_dir)))
    assert len(actual) == 5 * len(values)
    for country, percentile, count, estimate in actual:
        assert count == len(values[country])
        assert estimate in values[country]
        assert (
            sum(value <= estimate for value in values[country])
            >= (percentile - 0.5) / 100 * count
        )
        assert (
            sum(value < estimate for value in values[country])
            <= (percentile + 0.5) / 100 * count
        )


def test_percentiles_preserve_decimal_precision(spark):
    summary = make_df(
        "country string, lifetime_transactions int, lifetime_value decimal(38,2)",
        (None, 1, "123456789012345678901234.56"),
    )
    actual = column(estimates.lifetime_value_quantiles(summary), "approx_value")
    assert actual == column(summary, "lifetime_value") * 5


def assert_finds_heavy_hitters(moves):
    exact_counts = dict(
        rows(moves.dropna(subset="product_id").groupBy("product_id").count())
    )
    total = sum(exact_counts.values())
    actual = rows(estimate_frequent_products(moves))
    assert {product for product, n in exact_counts.items() if n >= total / 1000} <= {
        r[0] for r in actual
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[product] >= total / 2000
        assert abs(estimate - exact_counts[product]) <= total / 2000


def test_finds_heavy_hitters_in_sample_data(spark, data_dir):
    assert_finds_heavy_hitters(
        read_table(spark, str(data_dir / "sf0.1"), "stock_moves")
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 997 = 1 THEN -2 WHEN id % 601 = 2 THEN -3
                  WHEN id % 1500 = 4 THEN -4 WHEN id % 11 > 0 THEN id END AS product_id"""
    assert_finds_heavy_hitters(
        spark.range(0, 400_000, 1, 12).selectExpr(product_id_expr)
    )
