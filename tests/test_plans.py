"""Physical plans stay JVM-side, avoid all-pairs joins, and push work to the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from mentorlake.operators.sessions import build_sessions
from mentorlake.plans import analyses, checks, retention, star
from tests.conftest import data_dir

JOBS = [
    star.build_fct_sessions,
    star.sessions_first_end_only,
    star.sessions_fifo,
    retention.rebooking_same_mentor,
    retention.rebooking_any_mentor,
    checks.quality_gate,
    checks.check_orphan_bookings,
    checks.check_event_mentors,
    analyses.booking_to_session_conversion,
    analyses.session_gap_distribution,
    analyses.mentor_overlapping_sessions,
    analyses.heavy_users,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_all_pairs_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, forbidden


def test_rebooking_limits_each_key_before_the_shuffle(spark):
    plan = _plan(retention.rebooking_any_mentor(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] or plan.count("WindowGroupLimit") >= 2


def test_event_scans_prune_columns_and_push_filters(spark):
    plan = _plan(star.sessions_first_end_only(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "booking_events" in line]
    assert scans
    for line in scans:
        assert "properties" not in line and "platform" not in line
        assert "PushedFilters: [" in line and "event_type" in line


def test_a_days_starts_and_ends_are_sorted_once(spark):
    columns = "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string"
    raw = spark.createDataFrame([("e1", "1", "M-1", dt.datetime(2024, 5, 1, 10), "session_started")], columns)
    for sessions in (build_sessions(raw), build_sessions(raw, first_end_only=True)):
        windows = [line for line in _plan(sessions).splitlines() if " Sort [" in line or " Window [" in line]
        # a sort for the days of each pair, and one for the events of a day that serves both windows over them
        assert sum(above.count(" Window [") > 0 and " Sort [" in below for above, below in zip(windows, windows[1:])) == 2
