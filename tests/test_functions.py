from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from ledgerloom.functions.amounts import rounded_mean
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("spark")


def assert_formats(sql_type, expression, expected):
    df = make_df(f"x {sql_type}", *zip(expected))
    assert [row[0] for row in df.select(expression).collect()] == list(
        expected.values()
    )


def test_rounded_mean_avoids_double_rounding():
    cases = {
        ("100.00", 20001): Decimal("0.00"),
        ("100.00", 20000): Decimal("0.01"),
        ("-1001.01", 2): Decimal("-500.51"),
        ("1000000000000000000000000000.01", 2): Decimal(
            "500000000000000000000000000.01"
        ),
        ("5.00", 0): None,
        (None, 3): None,
    }
    df = make_df("total decimal(38,2), n bigint", *cases)
    means = df.select(rounded_mean(col("total"), col("n"))).collect()
    assert [row[0] for row in means] == list(cases.values())
