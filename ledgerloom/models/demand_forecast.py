"""Daily demand forecast: each category's recent level times a shared day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    get,
    greatest,
    lit,
    pmod,
    zeroifnull,
)

from ledgerloom.sources.scratch import materialize

_BASELINE_DAYS = 28
_DAYS_PER_WEEK = 7


def forecast_demand(
    sales_fact: DataFrame, start_date: date, days: int = 28, half_life_days: float = 42
) -> DataFrame:
    """Return forecast, baseline and actual units per category for `days` days from `start_date`.

    Only sales before `start_date` are used for training. The baseline is their daily mean over the
    last 28 days.
    """
    daily_sales = materialize(
        sales_fact.dropna(subset=["category", "sales_date"])
        .groupBy("category", datediff("sales_date", lit(start_date)).alias("day"))
        .agg(zeroifnull(F.sum("quantity_sold")).alias("units"))
    )
    history = daily_sales.filter("day < 0")
    decay = 0.5 ** (1 / half_life_days)
    seasonality, exposure = _compute_weekly_seasonality(history, decay)
    levels = history.groupBy("category").agg(
        (F.sum(col("units") * F.pow(lit(decay), -col("day"))) / exposure).alias(
            "level"
        ),
        expr(
            f"sum(IF(day >= -{_BASELINE_DAYS}, units, 0)) / {_BASELINE_DAYS} AS baseline_units"
        ),
    )
    expected_units = col("level") * get(lit(seasonality), col("day") % _DAYS_PER_WEEK)
    return (
        levels.selectExpr("*", f"explode(sequence(0, {days - 1})) AS day")
        .join(daily_sales, ["category", "day"], "left")
        .select(
            "category",
            date_add(lit(start_date), "day").alias("forecast_date"),
            zeroifnull("units").alias("actual_units"),
            F.round(greatest(expected_units, lit(0.0)), 6).alias("forecast_units"),
            "baseline_units",
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of its baseline."""
    return forecast.selectExpr(
        "count(*) AS row_count",
        "sqrt(avg(pow(forecast_units - actual_units, 2))) AS forecast_rmse",
        "sqrt(avg(pow(baseline_units - actual_units, 2))) AS baseline_rmse",
    )


def _compute_weekly_seasonality(
    history: DataFrame, decay: float
) -> tuple[list[float], float]:
    """Return mean units per day of the week, and their decay-weighted sum over all days of history.

    Days without sales have no rows, so day counts come from the calendar rather than the table.
    """
    weekday_totals = (
        history.groupBy(pmod("day", lit(_DAYS_PER_WEEK)).alias("weekday"))
        .agg(F.sum("units").alias("units"), F.min("day").alias("first_day"))
        .collect()
    )
    units = {row.weekday: max(row.units, 0) for row in weekday_totals}
    if not any(units.values()):
        return [0.0] * _DAYS_PER_WEEK, 1.0
    history_days = -min(row.first_day for row in weekday_totals)
    seasonality, exposure = [], 0.0
    for weekday in range(_DAYS_PER_WEEK):
        lags = range(_DAYS_PER_WEEK - weekday, history_days + 1, _DAYS_PER_WEEK)
        seasonality.append(
            units.get(weekday, 0) / len(lags)
            if lags
            else sum(units.values()) / history_days
        )
        exposure += seasonality[-1] * sum(decay**lag for lag in lags)
    return seasonality, exposure
