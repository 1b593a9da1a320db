"""Session pairing on hand-built event logs, checked against hand-derived answers and
against brute-force pairings written directly from the rules."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mentorlake.operators.ingest import clean_events
from mentorlake.operators.quality import negative_durations, orphan_bookings, unknown_session_mentors
from mentorlake.operators.rebooking import ANY_MENTOR, SAME_MENTOR, rebooking_by_tier
from mentorlake.operators.sessions import build_sessions, fifo_sessions, unmatched_ends
from mentorlake.operators.models import booking_facts
from tests.compare import multiset

# An edge-case log made up for the test: missing ends, ends shared across a next start,
# two ends for one start, ends equal to a start, tied starts, null users and an unknown
# mentor.
EDGE_LOG = """
e01,1001,M-1,2023-07-01 10:00:00,session_started
e02,1001,M-1,2023-07-01 10:45:00,session_ended
e03,1001,M-1,2023-07-31 10:00:00,session_started
e04,1002,M-2,2023-07-01 10:00:58,session_started
e05,1002,M-2,2023-07-31 10:00:59,session_started
e06,1002,M-2,2023-07-31 10:01:01,session_ended
e07,1003,M-4,2023-07-02 09:00:00,session_started
e08,1003,M-4,2023-07-02 09:30:00,session_ended
e09,1003,M-4,2023-07-02 09:50:00,session_ended
e10,1004,M-2,2023-07-03 09:00:00,session_started
e11,1004,M-2,2023-07-03 10:00:00,session_ended
e12,1004,M-2,2023-07-03 10:00:00,session_started
e13,1005,M-1,2023-07-04 09:00:00,session_started
e14,1005,M-2,2023-07-10 09:00:00,session_started
e15,1006,M-99,2023-07-05 09:00:00,session_started
e16,1006,M-4,2023-07-06 09:00:00,session_started
e17,1007,M-1,2023-07-07 08:00:00,session_ended
e18,1007,M-1,2023-07-07 09:00:01,session_started
e19,1007,M-1,2023-07-07 09:00:59,session_ended
e20,1008,M-1,2023-07-08 09:00:00,session_started
e21,1008,M-1,2023-07-08 09:00:00,session_started
e22,1008,M-1,2023-07-08 09:20:00,session_ended
e23,,M-1,2023-07-09 09:00:00,session_started
e24,,M-1,2023-07-09 09:10:00,session_ended
e25,1001,M-1,2023-06-30 08:00:00,booking_requested
e26,1001,M-1,2023-06-30 09:00:00,booking_confirmed
e27,9999,M-2,2023-06-30 10:00:00,booking_requested
e28,,M-2,2023-06-30 11:00:00,booking_cancelled
e29,1002,M-2,2023-06-30 12:00:00,page_view
"""

EXPECTED_SESSIONS = {  # session_id, ended_at event or None, duration
    ("e01", "e02", 45), ("e03", None, 30), ("e04", None, 30), ("e05", "e06", 1),
    ("e07", "e08", 30), ("e07", "e09", 50), ("e10", None, 30), ("e12", None, 30),
    ("e13", None, 30), ("e14", None, 30), ("e15", None, 30), ("e16", None, 30),
    ("e18", "e19", 0), ("e20", None, 30), ("e21", "e22", 20), ("e23", None, 30),
}

SCHEMA = "event_id string, user_id string, mentor_id string, timestamp string, event_type string"


def edge_events(spark):
    rows = []
    for i, line in enumerate(EDGE_LOG.strip().splitlines()):
        eid, uid, mid, ts, et = line.split(",")
        # user ids alternate between JSON number text and quoted JSON string text
        uid = None if uid == "" else (uid if i % 2 == 0 else f'"{uid}"')
        rows.append((eid, uid, mid, ts, et))
    return clean_events(spark.createDataFrame(rows, SCHEMA))


def edge_mentors(spark):
    return spark.createDataFrame(
        [("M-1", "Gold", 200), ("M-2", "Silver", 100), ("M-4", "Bronze", 50)],
        "mentor_id string, tier string, hourly_rate bigint",
    )


def test_edge_sessions(spark):
    ev = edge_events(spark)
    times = {r["event_id"]: r["event_timestamp"] for r in ev.collect()}
    got = build_sessions(ev).collect()
    assert len(got) == 16
    end_of = {v: k for k, v in times.items()}
    seen = {(r["session_id"], end_of.get(r["ended_at"]) if r["ended_at"] else None, r["duration_minutes"]) for r in got}
    # e08 and e09 share no time with another end, so the reverse lookup is exact
    assert seen == EXPECTED_SESSIONS


def test_edge_rebooking(spark):
    ev = edge_events(spark)
    sessions = build_sessions(ev)
    same = [tuple(r) for r in rebooking_by_tier(sessions, edge_mentors(spark), SAME_MENTOR).collect()]
    assert same == [("Bronze", 2, 1, 50.0), ("Gold", 4, 2, 50.0), ("Silver", 3, 1, 33.3)]
    anym = [tuple(r) for r in rebooking_by_tier(sessions, edge_mentors(spark), ANY_MENTOR).collect()]
    assert anym == [("Bronze", 2, 1, 50.0), ("Gold", 4, 3, 75.0), ("Silver", 2, 1, 50.0)]


def test_edge_checks(spark):
    ev = edge_events(spark)
    sessions = build_sessions(ev)
    assert negative_durations(sessions).count() == 0
    unknown = [tuple(r) for r in unknown_session_mentors(sessions, edge_mentors(spark)).collect()]
    assert unknown == [("e15", "M-99")]
    users = spark.createDataFrame([(str(u),) for u in range(1001, 1009)], "user_id string")
    row = orphan_bookings(booking_facts(ev), users).first()
    assert tuple(row) == (4, 1, 25.0, "FAIL")
    assert {r["event_id"] for r in unmatched_ends(ev).collect()} == {"e11", "e17", "e24"}


def _interval_rule(events):
    """Brute force of the pairing rule, straight from its definition."""
    starts = [e for e in events if e[4] == "session_started"]
    ends = [e for e in events if e[4] == "session_ended"]
    out = collections.Counter()
    by_pair = collections.defaultdict(list)
    for s in starts:
        by_pair[(s[1], s[2])].append(s)
    for pair, ss in by_pair.items():
        ss_sorted = sorted(ss, key=lambda s: (s[3] is None, s[3] or dt.datetime.min, s[0]))
        for i, s in enumerate(ss_sorted):
            nxt = ss_sorted[i + 1][3] if i + 1 < len(ss_sorted) else None
            matched = [
                e for e in ends
                if None not in (pair[0], pair[1], s[3], e[3])
                and (e[1], e[2]) == pair and s[3] < e[3] and (nxt is None or e[3] < nxt)
            ]
            if not matched:
                out[(s[0], s[1], s[2], s[3], None, 30)] += 1
            for e in matched:
                mins = int((e[3].replace(second=0, microsecond=0) - s[3].replace(second=0, microsecond=0)).total_seconds() // 60)
                out[(s[0], s[1], s[2], s[3], e[3], mins)] += 1
    return out


def _fifo_rule(events):
    """Brute force of first-in-first-out pairing with an explicit queue per pair."""
    starts = [e for e in events if e[4] == "session_started"]
    keyed = collections.defaultdict(list)
    for e in events:
        if e[4] in ("session_started", "session_ended") and None not in (e[1], e[2], e[3]):
            keyed[(e[1], e[2])].append(e)
    closed = {}
    for rows in keyed.values():
        queue = []
        rows.sort(key=lambda e: (e[3], 0 if e[4] == "session_started" else 1, e[0]))
        for e in rows:
            if e[4] == "session_started":
                queue.append(e)
            elif queue and queue[0][3] < e[3]:
                closed[id(queue.pop(0))] = e[3]
    out = collections.Counter()
    for s in starts:
        end = closed.get(id(s))
        mins = 30 if end is None else int(
            (end.replace(second=0, microsecond=0) - s[3].replace(second=0, microsecond=0)).total_seconds() // 60
        )
        out[(s[0], s[1], s[2], s[3], end, mins)] += 1
    return out


def random_log(seed: int, n: int = 300):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        user = rnd.choice(["u1", "u2", "u3", None])
        mentor = rnd.choice(["m1", "m2", None]) if rnd.random() < 0.2 else rnd.choice(["m1", "m2"])
        ts = None if rnd.random() < 0.03 else base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6, 7), seconds=rnd.choice([0, 0, 30, 59]))
        kind = rnd.choice(["session_started", "session_ended", "session_ended", "page_view"])
        eid = f"e{i:04d}"
        rows.append((eid, user, mentor, ts, kind))
        if rnd.random() < 0.05:  # repeated delivery of the same event
            rows.append((eid, user, mentor, ts, kind))
        if rnd.random() < 0.05 and kind == "session_started":  # same start under a second id
            rows.append((f"e{i:04d}x", user, mentor, ts, kind))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_sweep_equals_rule(spark, seed):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string")
    got = multiset(build_sessions(df.repartition(3)).collect())
    assert got == multiset([k for k, c in _interval_rule(rows).items() for _ in range(c)])


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_fifo_equals_queue(spark, seed):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string")
    got = multiset(fifo_sessions(df).collect())
    assert got == multiset([k for k, c in _fifo_rule(rows).items() for _ in range(c)])


def test_first_end_only_keeps_one_row_per_start(spark):
    rows = random_log(8)
    df = spark.createDataFrame(rows, "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string")
    first = build_sessions(df, first_end_only=True)
    starts = sum(1 for r in rows if r[4] == "session_started")
    assert first.count() == starts
    full = multiset(build_sessions(df).collect())
    assert not (multiset(first.collect()) - full)
    assert first.where(F.col("duration_minutes") < 0).count() == 0


@pytest.mark.parametrize("seed", [9, 10])
def test_results_do_not_depend_on_row_order_or_partitioning(spark, seed):
    rows = random_log(seed)
    schema = "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string"
    df = spark.createDataFrame(rows, schema)
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(5, "event_id")
    mentors = spark.createDataFrame([("m1", "Gold"), ("m2", None)], "mentor_id string, tier string")
    for variant in (SAME_MENTOR, ANY_MENTOR):
        a = [tuple(r) for r in rebooking_by_tier(build_sessions(df), mentors, variant).collect()]
        b = [tuple(r) for r in rebooking_by_tier(build_sessions(shuffled), mentors, variant).collect()]
        assert a == b
    assert multiset(fifo_sessions(df).collect()) == multiset(fifo_sessions(shuffled).collect())


def test_hot_pair_spread_over_days(spark):
    # made-up log where one (user, mentor) pair holds about a third of all rows over 20 days
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        hot = rnd.random() < 0.34
        user, mentor = ("demo", "m1") if hot else (rnd.choice(["u1", "u2", "u3"]), rnd.choice(["m1", "m2"]))
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20, 3))
        kind = rnd.choice(["session_started", "session_ended"])
        rows.append((f"h{i:04d}", user, mentor, ts, kind))
    df = spark.createDataFrame(rows, "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string")
    assert multiset(build_sessions(df).collect()) == multiset([k for k, c in _interval_rule(rows).items() for _ in range(c)])
    assert multiset(fifo_sessions(df).collect()) == multiset([k for k, c in _fifo_rule(rows).items() for _ in range(c)])
