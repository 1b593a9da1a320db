"""Daily folds of streamed sessions: one version of each pair, whatever the batches and stops."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from mentorlake.operators.ingest import clean_events
from mentorlake.operators.sessions import build_sessions
from mentorlake.streaming import compaction
from mentorlake.streaming.jobs import StreamPaths
from mentorlake.streaming.source import EVENT_LOG_SCHEMA
from tests.compare import multiset

UTC = dt.timezone.utc


def arrived(event_id, user, mentor, time, kind, day, hour=12):
    return (event_id, user, mentor, time, kind, "web", None, dt.datetime(2024, 5, day, hour, tzinfo=UTC))


# Made-up log: an end and a start come late, one pair has a null mentor, one has ends only.
DAYS = {
    1: [arrived("a1", "1", "M-1", "2024-05-01 10:00:00", "session_started", 1), arrived("c1", '"3"', None, "2024-05-01 10:00:00", "session_started", 1)],
    2: [arrived("a2", "1", "M-1", "2024-05-01 12:00:00", "session_ended", 2, 1), arrived("b1", "2", "M-1", "2024-05-02 09:00:00", "session_started", 2, 23)],
    3: [arrived("p1", "1", "M-1", "2024-05-03 09:00:00", "page_view", 3), arrived("d1", "4", "M-1", "2024-05-03 09:00:00", "session_ended", 3)],
    4: [arrived("a3", "1", "M-1", "2024-05-01 11:00:00", "session_started", 4), arrived("c2", "3", None, None, "session_ended", 4)],
}


def land(spark, landing, rows):
    spark.createDataFrame(rows, EVENT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def assert_current(spark, table, days):
    raw = clean_events(spark.createDataFrame([row for day in days for row in DAYS[day]], EVENT_LOG_SCHEMA))
    sessions = build_sessions(raw)
    assert multiset(table.select(*sessions.columns).collect()) == multiset(sessions.collect())


def test_days_folded_within_one_run(spark):
    root = tempfile.mkdtemp(prefix="fold-")
    for rows in DAYS.values():
        land(spark, f"{root}/in", rows)
    assert_current(spark, compaction.run_daily_sessions(spark, f"{root}/in", StreamPaths(f"{root}/out"), max_files=1), DAYS)
