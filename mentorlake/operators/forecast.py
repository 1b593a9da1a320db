"""Demand of each mentor in the coming months, for capacity planning.

Most mentors start few sessions a month, so a single month says little about them. Each mentor's mean
over the last months is therefore drawn towards the mean of all mentors: the more, the more of the
differences between mentors chance alone explains (credibility weighting).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.operators.models import SESSION_STARTED

#: Months before the forecast that it learns from, and those that tell the market's present level.
HISTORY, RECENT, AHEAD = 6, 3, 3


def _months(events: DataFrame, first: dt.date) -> DataFrame:
    """(mentor_id, at, demand): distinct starts by month; `at` counts months from `first`."""
    time = F.col("event_timestamp")
    at = (F.year(time) - first.year) * 12 + F.month(time) - first.month
    starts = events.where((F.col("event_type") == SESSION_STARTED) & time.isNotNull() & F.col("mentor_id").isNotNull())
    window = starts.select("mentor_id", "event_id", at.alias("at")).where(F.col("at").between(-HISTORY, AHEAD - 1))
    return window.groupBy("mentor_id", "at").agg(F.count_distinct("event_id").alias("demand"))


def forecast_demand(events: DataFrame, mentors: DataFrame, from_month: dt.date) -> DataFrame:
    """Per listed mentor and each of the three months from `from_month`: mentor_id, month, last_month,
    actual and forecast. Events from that month on only fill `actual`."""
    first = from_month.replace(day=1)
    demand = lambda low, high: F.coalesce(F.sum(F.when(F.col("at").between(low, high), F.col("demand"))), F.lit(0)).cast("bigint")
    known = _months(events, first).groupBy("mentor_id").agg(
        demand(-HISTORY, -1).alias("past"),
        demand(-RECENT, -1).alias("recent"),
        demand(-1, -1).alias("last_month"),
        F.array(*(demand(k, k) for k in range(AHEAD))).alias("actuals"),
    )
    none = {"past": 0, "recent": 0, "last_month": 0}
    rows = mentors.where(F.col("mentor_id").isNotNull()).select("mentor_id").distinct().join(known, "mentor_id", "left").fillna(none)
    total = rows.agg(F.avg("past"), F.var_pop("past"), F.sum("past"), F.sum("recent")).first()
    mean, variance, past, recent = (float(x or 0) for x in total)
    weight = max(0.0, 1 - mean / variance) if variance else 0.0  # chance alone gives a variance equal to the mean
    level = (recent / RECENT) / (past / HISTORY) if past else 0.0
    expected = (F.col("past") * weight + mean * (1 - weight)) * (level / HISTORY)
    months = F.posexplode(F.array(*(F.add_months(F.lit(first), k) for k in range(AHEAD)))).alias("k", "month")
    ahead = rows.select("mentor_id", "last_month", "actuals", expected.alias("forecast"), months)
    return ahead.select("mentor_id", "month", "last_month", F.coalesce(F.get("actuals", F.col("k")), F.lit(0)).alias("actual"), "forecast")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: absolute errors of the forecast and of repeating last month, summed over all rows."""
    error = lambda column: F.coalesce(F.sum(F.abs(F.col(column) - F.col("actual"))), F.lit(0)).cast("double")
    return forecast.agg(error("forecast").alias("forecast_error"), error("last_month").alias("last_month_error"))
