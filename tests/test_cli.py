"""The command line runs the stages and turns a failed orphan gate into exit status 1."""

from __future__ import annotations

import datetime as dt
import tempfile

from mentorlake.__main__ import main
from mentorlake.sources.store import TableStore

UTC = dt.timezone.utc
EVENTS = "event_id string, user_id string, mentor_id string, timestamp string, event_type string, platform string, properties string, ingested_at timestamp"


def _inputs(spark, booking_users):
    # made-up marketplace input: two known users, bookings by the given user ids
    folder = tempfile.mkdtemp(prefix="cli-input-")
    at = dt.datetime(2024, 5, 1, tzinfo=UTC)
    rows = [("s1", "1", "M-1", "2024-05-01 10:00:00", "session_started", "web", None, at)]
    rows += [(f"b{i}", u, "M-1", "2024-05-01 09:00:00", "booking_requested", "web", None, at) for i, u in enumerate(booking_users)]
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{folder}/booking_events.parquet")
    spark.createDataFrame(
        [(1, 10, "2024-01-01", "active"), (2, 10, "2024-01-02", "active")],
        "user_id bigint, company_id bigint, signup_date string, status string",
    ).write.parquet(f"{folder}/user_export.parquet")
    spark.createDataFrame(
        [("M-1", "Gold", 200, None, None, None, None)],
        "mentor_id string, tier string, hourly_rate bigint, expertise string, display_name string, active_since string, notes string",
    ).write.parquet(f"{folder}/mentor_tiers.parquet")
    return folder


def test_run_exits_1_when_gate_fails(spark):
    folder = _inputs(spark, ["1", "99"])
    out = tempfile.mkdtemp(prefix="cli-out-")
    assert main(["run", "--input", folder, "--output", out]) == 1
    store = TableStore(spark, out)
    assert all(store.state(t) == "complete" for t in ("raw_users", "raw_booking_events", "raw_mentors", "dim_users", "dim_mentors", "fct_sessions", "fct_booking_events"))
    assert main(["validate", "--output", out]) == 1
    assert main(["test", "--output", out]) == 1


def test_stages_pass_when_gate_holds(spark):
    folder = _inputs(spark, ["1", "2"])
    out = tempfile.mkdtemp(prefix="cli-out-")
    assert main(["ingest", "--input", folder, "--output", out]) == 0
    assert main(["transform", "--output", out]) == 0
    assert main(["validate", "--output", out]) == 0
    assert main(["test", "--output", out]) == 0
    assert main(["analyze", "--output", out]) == 0
