"""Date and timestamp expressions that are independent of time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

# Fixed run timestamp that the predefined queries write to rows, so results are deterministic.
REPORTING_TIME = datetime(2024, 3, 5)


def wall_clock(moment: datetime | None = None) -> Column:
    """Return `moment` as a `timestamp_ntz` literal, defaulting to the current time."""
    return lit((moment or datetime.now()).isoformat()).cast("timestamp_ntz")


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(col(date_col).cast("date"), "month")
