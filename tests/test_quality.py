"""Membership checks follow SQL NOT IN null rules; the gate fails strictly above 5 %."""

from __future__ import annotations

import pytest

from mentorlake.operators.quality import (
    ParentKeys,
    flag_not_in,
    negative_durations,
    not_in,
    orphan_bookings,
    quality_report,
    unknown_event_mentor_count,
)
from mentorlake.operators.rebooking import SAME_MENTOR, rebooking_by_tier
from mentorlake.functions import pct


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


@pytest.mark.parametrize(
    "parent,expected",
    [
        (["a"], ["z"]),  # a null child key is never a violation
        (["a", None], []),  # one null parent key hides every violation
        ([], ["a", "z", None]),  # an empty parent makes every row a violation
    ],
)
def test_not_in_null_rules(spark, parent, expected):
    child = _keys(spark, ["a", "z", None])
    rows = not_in(child, "k", ParentKeys.of(_keys(spark, parent), "k")).collect()
    assert sorted(rows, key=lambda r: (r[0] is None, r[0])) == [(v,) for v in expected]
    flagged = flag_not_in(child, "k", ParentKeys.of(_keys(spark, parent), "k"), "bad").where("bad").collect()
    assert sorted(r[0] is None and "~" or r[0] for r in flagged) == sorted(v is None and "~" or v for v in expected)


def _bookings(spark, users):
    return spark.createDataFrame(
        [(f"e{i}", u, "M-1", None, "booking_requested") for i, u in enumerate(users)],
        "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string",
    )


def test_gate_threshold(spark):
    known = _keys(spark, ["u"]).withColumnRenamed("k", "user_id")
    at_five = orphan_bookings(_bookings(spark, ["x"] + ["u"] * 19), known).first()
    assert tuple(at_five) == (20, 1, 5.0, "PASS")
    above = orphan_bookings(_bookings(spark, ["x"] + ["u"] * 18), known).first()
    assert above["status"] == "FAIL" and above["orphans"] == 1
    empty = orphan_bookings(_bookings(spark, []), known).first()
    assert tuple(empty) == (0, 0, 0.0, "PASS")


def test_event_mentor_count_rules(spark):
    events = spark.createDataFrame(
        [("M-1",), ("m-1",), ("M-1 ",), (None,)], "mentor_id string"
    )
    sheet = spark.createDataFrame([("M-1",)], "mentor_id string")
    assert tuple(unknown_event_mentor_count(events, sheet).first()) == (2, "WARNING")
    with_null = spark.createDataFrame([("M-1",), (None,)], "mentor_id string")
    assert tuple(unknown_event_mentor_count(events, with_null).first()) == (0, "PASS")
    empty = spark.createDataFrame([], "mentor_id string")
    assert tuple(unknown_event_mentor_count(events, empty).first()) == (4, "WARNING")


def test_null_tier_is_its_own_group_sorted_last(spark):
    sessions = spark.createDataFrame(
        [("s1", "u1", "M-1", None), ("s2", "u2", "M-3", None)],
        "session_id string, user_id string, mentor_id string, started_at timestamp_ntz",
    )
    mentors = spark.createDataFrame([("M-1", "Gold"), ("M-3", None)], "mentor_id string, tier string")
    rows = [tuple(r) for r in rebooking_by_tier(sessions, mentors, SAME_MENTOR).collect()]
    assert rows == [("Gold", 1, 0, 0.0), (None, 1, 0, 0.0)]


def test_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 6), (5, 40), (0, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [12.5, 16.7, 12.5, None, 66.7]
    got2 = [r[0] for r in df.select(pct("n", "d", 2)).collect()]
    assert got2 == [12.5, 16.67, 12.5, None, 66.67]


def test_negative_durations_are_listed_and_warn(spark):
    sessions = spark.createDataFrame(
        [("s1", "u", "M-1", None, None, -1), ("s2", "u", "M-1", None, None, 0), ("s3", "u", "M-1", None, None, None)],
        "session_id string, user_id string, mentor_id string, started_at timestamp_ntz, ended_at timestamp_ntz, duration_minutes long",
    )
    assert [row["session_id"] for row in negative_durations(sessions).collect()] == ["s1"]
    users = _keys(spark, ["u"]).withColumnRenamed("k", "user_id")
    mentors = _keys(spark, ["M-1"]).withColumnRenamed("k", "mentor_id")
    report = {row[0]: row.asDict() for row in quality_report(sessions, _bookings(spark, ["u"]), users, mentors).collect()}
    assert report["negative_durations"]["status"] == "WARNING"
    assert report["session_mentors"]["status"] == "PASS"
