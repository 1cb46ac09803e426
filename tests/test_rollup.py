"""Tests that the rollup computes subtotals and exact customer counts with bounded task sizes."""

import random
import re
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id, trunc

from ledgerloom.operators.sizing import TASK_ROWS_SETTING
from ledgerloom.sales.analysis import rollup
from tests.support import make_df, get_executed_plan, rows, setting

FACT_SCHEMA = """sales_date date, category string, country string, customer_id bigint,
    quantity_sold bigint, total_sales decimal(38,2)"""


def test_subtotals_match_builtin_cube_with_nulls_in_every_column(spark):
    days = [date(2024, 1, 5), date(2024, 1, 9), date(2024, 2, 1)]
    choices = (days, ["Toys", "toys"], ["DE", "US"], range(20), [1, -2], ["0.10", 7])
    rng = random.Random(0)
    fact_df = make_df(
        FACT_SCHEMA,
        *([rng.choice([*values, None]) for values in choices] for _ in range(150))
    )
    dimensions = ("sales_month", "category", "country")
    cube_df = (
        fact_df.withColumn("sales_month", trunc("sales_date", "month"))
        .cube(*dimensions)
        .agg(
            grouping_id().alias("level"),
            F.sum("quantity_sold").alias("units"),
            F.sum("total_sales").alias("sales"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    with setting(spark, TASK_ROWS_SETTING, "100"):
        assert rows(rollup(fact_df)) == rows(
            cube_df, "level", *dimensions, "units", "sales", "customers"
        )
    assert rows(rollup(make_df(FACT_SCHEMA))) == []


def test_partition_count_scales_with_customer_count(spark):
    def get_partition_counts(num_customers: int) -> list[str]:
        fact_df = make_df(
            FACT_SCHEMA,
            *((date(2024, 1, 5), "Toys", "DE", n, 1, 1) for n in range(num_customers))
        )
        return re.findall(
            r"hashpartitioning\([^)]*customer_id[^)]* (\d+)\)",
            get_executed_plan(rollup(fact_df)),
        )

    with setting(spark, TASK_ROWS_SETTING, "80"):
        assert (get_partition_counts(100), get_partition_counts(400)) == (
            ["10"],
            ["40"],
        )
