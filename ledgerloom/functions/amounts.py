"""Exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import nullifzero, when

MONEY_TYPE = "decimal(38,2)"

_CENT = Decimal("0.01")


def money_sum(amount: Column | str) -> Column:
    """Sum amounts with two decimal places and cast the total to maximum decimal precision."""
    return F.sum(amount).cast(MONEY_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide a scale-2 `total` by `count`, rounding once to cents, half away from zero.

    Returns null if `count` is zero or null.

    Spark first rounds a high-precision quotient to six decimal places, so double rounding would
    turn 0.0049998 into 0.01. To avoid this, the remainder that does not divide into whole cents is
    split off and used only to decide the rounding adjustment.
    """
    divisor = nullifzero(count).cast("decimal(19,0)")
    modulus = divisor * _CENT
    remainder = total % modulus
    adjustment = (
        when(remainder * 2 >= modulus, _CENT)
        .when(remainder * -2 >= modulus, -_CENT)
        .otherwise(0)
    )
    return (((total - remainder) / divisor).cast(MONEY_TYPE) + adjustment).cast(
        MONEY_TYPE
    )
