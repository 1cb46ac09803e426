"""Detect likely duplicate requests.

The jobs apply every request, so a retry duplicates a payment, stock movement or exam record. A
retry has a new `seq` and can only be identified by its payload and timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from ledgerloom.operators.ordering import Ordering, next_non_null


def find_repeated_calls(log: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find requests that match an earlier one within `within_seconds` on all but `seq` and `ts`.

    `earlier_seq` is the latest preceding match. `seconds_apart` can be negative due to clock skew.

    Requests are bucketed by time so that any two in a bucket are within the threshold, then
    replicated to both adjacent buckets. In each bucket, a row is paired only with the next
    non-replica row by `seq`, since any later request has that row as a more recent match. This
    avoids a quadratic number of pairs for bursts of duplicates.
    """
    elapsed_micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', ts)"
    match_key = to_json(struct(*log.drop("seq", "ts").columns, "span"))
    bucketed = (
        log.withColumn("away", explode(array(*map(lit, (-1, 0, 1)))))
        .withColumn(
            "span", expr(f"{elapsed_micros} DIV {(within_seconds + 1) * 10**6} + away")
        )
        .select("seq", "ts", "actor", "away", match_key.alias("contents"))
    )
    candidate_pairs = Ordering.fit(bucketed, ["seq"], "contents").scan(
        bucketed, later=next_non_null(when(col("away") == 0, struct("seq", "ts")))
    )
    return (
        candidate_pairs.selectExpr(
            "later.*",
            "actor",
            "seq AS earlier",
            "timestampdiff(SECOND, ts, later.ts) AS apart",
        )
        .filter(f"abs(apart) <= {within_seconds}")
        .groupBy("seq", "ts", "actor")
        .agg(
            F.max("earlier").alias("earlier_seq"),
            max_by("apart", "earlier").alias("seconds_apart"),
        )
    )
