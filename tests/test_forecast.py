"""The demand forecast: blind to the months it predicts, and better than repeating last month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mentorlake.operators.forecast import forecast_demand, forecast_errors
from mentorlake.plans.model import Model
from tests.conftest import data_dir

EVENTS = "event_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string"
SEPTEMBER = dt.date(2025, 9, 1)


def test_later_events_change_no_forecast_and_errors_stay_below_last_month(spark):
    m = Model(spark, data_dir("sf0.01"))
    whole = forecast_demand(m.raw_events, m.dim_mentors, SEPTEMBER)
    early = forecast_demand(m.raw_events.where("event_timestamp < '2025-09-01'"), m.dim_mentors, SEPTEMBER)
    kept = ["mentor_id", "month", "last_month", "forecast"]
    assert sorted(whole.select(kept).collect()) == sorted(early.select(kept).collect())
    assert whole.count() == 3 * m.dim_mentors.select("mentor_id").distinct().count()
    assert whole.where("forecast IS NULL OR forecast < 0 OR isnan(forecast)").count() == 0
    errors = forecast_errors(whole).first()
    assert errors["forecast_error"] <= 0.95 * errors["last_month_error"]


def test_demand_counts_distinct_starts(spark):
    at = lambda month, day=5: dt.datetime(2025, month, day)
    rows = [("a", "M-1", at(8), "session_started")] * 2 + [("b", "M-1", at(9), "session_started"), ("c", "M-1", at(11), "session_started")]
    rows += [("d", "M-1", at(12), "session_started"), ("e", "m-1", at(9), "session_started"), ("f", "M-1", None, "session_started"), ("g", "M-1", at(8), "session_ended")]
    mentors = spark.createDataFrame([("M-1",), ("M-1",), ("M-2",), (None,)], "mentor_id string")
    found = forecast_demand(spark.createDataFrame(rows, EVENTS), mentors, SEPTEMBER).orderBy("mentor_id", "month").collect()
    assert [(r["mentor_id"], r["month"].month, r["last_month"], r["actual"]) for r in found] == [
        ("M-1", 9, 1, 1), ("M-1", 10, 1, 0), ("M-1", 11, 1, 1), ("M-2", 9, 0, 0), ("M-2", 10, 0, 0), ("M-2", 11, 0, 0)
    ]
    empty = forecast_demand(spark.createDataFrame([], EVENTS), mentors, SEPTEMBER)
    assert empty.agg(F.sum("forecast")).first()[0] == 0
