"""Streaming jobs over a landing folder: resume without loss or duplicates, exact counts."""

from __future__ import annotations

import datetime as dt
import tempfile

from mentorlake.operators.ingest import clean_events
from mentorlake.operators.sessions import build_sessions
from mentorlake.streaming.jobs import (
    StreamPaths,
    final_hourly_windows,
    run_booking_facts,
    run_hourly_counts,
    run_orphan_monitor,
    run_sessions,
    stored_rebooking,
)
from tests.compare import multiset

UTC = dt.timezone.utc
SCHEMA = (
    "event_id string, user_id string, mentor_id string, timestamp string, event_type string, "
    "platform string, properties string, ingested_at timestamp"
)

# Made-up deliveries in two landing files; the second holds a late start and a row that
# arrives more than three days after its event time.
FIRST = [
    ("s1", "1", "M-1", "2024-05-01 10:00:00", "session_started", "web", None, dt.datetime(2024, 5, 1, 10, tzinfo=UTC)),
    ("e1", "1", "M-1", "2024-05-01 12:00:00", "session_ended", "web", None, dt.datetime(2024, 5, 1, 12, tzinfo=UTC)),
    ("b1", "1", "M-1", "2024-05-01 09:00:00", "booking_requested", "web", None, dt.datetime(2024, 5, 1, 9, tzinfo=UTC)),
]
SECOND = [
    ("s2", "1", "M-1", "2024-05-01 11:00:00", "session_started", "ios", None, dt.datetime(2024, 5, 2, 8, tzinfo=UTC)),
    ("b1", "1", "M-1", "2024-05-01 09:00:00", "booking_requested", "web", None, dt.datetime(2024, 5, 2, 9, tzinfo=UTC)),
    ("x1", None, None, "2024-05-01 10:30:00", "page_view", "web", None, dt.datetime(2024, 5, 6, 9, tzinfo=UTC)),
    ("y1", None, None, "2024-05-09 10:30:00", "page_view", "web", None, dt.datetime(2024, 5, 9, 11, tzinfo=UTC)),
]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_streams_resume_and_match_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    paths = StreamPaths(f"{root}/out")
    _land(spark, landing, FIRST)
    run_booking_facts(spark, landing, paths, 1)
    run_sessions(spark, landing, paths, max_files=1)
    run_hourly_counts(spark, landing, paths, max_files=1)
    _land(spark, landing, SECOND)
    facts = run_booking_facts(spark, landing, paths, 1)
    sessions = run_sessions(spark, landing, paths, max_files=1)
    counts = run_hourly_counts(spark, landing, paths, max_files=1)

    everything = clean_events(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    assert facts.count() == 2  # the redelivered booking counts twice, as in the batch fact
    assert multiset(sessions.collect()) == multiset(build_sessions(everything).collect())
    got = {(r["window_start"].hour, r["window_start"].day, r["event_type"]): (r["events"], r["too_late"]) for r in counts.collect()}
    assert got[(10, 1, "page_view")] == (0, 1)
    assert got[(9, 1, "booking_requested")] == (2, 0)
    final = {(r["window_start"].day, r["window_start"].hour) for r in final_hourly_windows(spark, paths).collect()}
    assert (1, 10) in final and (9, 10) not in final


def test_streams_start_without_bookings_or_sessions(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, paths = f"{root}/landing", StreamPaths(f"{root}/out")
    users = spark.createDataFrame([("1",)], "user_id string")
    mentors = spark.createDataFrame([("M-1", "Gold", 200)], "mentor_id string, tier string, hourly_rate long")
    _land(spark, landing, [SECOND[2]])  # a page view
    assert run_booking_facts(spark, landing, paths).count() == 0
    assert run_orphan_monitor(spark, landing, paths, users).count() == 0
    assert run_sessions(spark, landing, paths, mentors=mentors).count() == 0
    assert stored_rebooking(spark, paths).count() == 0
    _land(spark, landing, FIRST)
    assert run_orphan_monitor(spark, landing, paths, users).count() == 1
    assert run_sessions(spark, landing, paths, mentors=mentors).count() == 1
