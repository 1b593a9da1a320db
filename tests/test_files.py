"""File readers: JSON event logs in both layouts and CSV users exports in any column order."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from mentorlake.operators.ingest import clean_events, clean_users, load_mentors
from mentorlake.sources.files import read_events_json, read_mentors_csv, read_users_csv, sniff_json_layout

# Made-up events for the test; user ids mix JSON numbers, strings and nulls.
EVENTS = [
    {"event_id": "e1", "user_id": 1001, "mentor_id": "M-1", "timestamp": "2024-03-05 10:00:07", "event_type": "session_started"},
    {"event_id": "e2", "user_id": "1002", "mentor_id": "M-2", "timestamp": "2024-03-05T10:00:07Z", "event_type": "session_ended"},
    {"event_id": "e3", "user_id": None, "mentor_id": None, "timestamp": None, "event_type": "page_view"},
    {"event_id": "e4", "user_id": '10"03', "mentor_id": "m-1 ", "timestamp": "2024-03-05 10:00:07.123456", "event_type": "Session Started"},
]


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return folder


def test_both_layouts_read_alike(spark):
    base = tempfile.mkdtemp(prefix="events-")
    array_dir = _write(os.path.join(base, "array"), "a.json", "\n  " + json.dumps(EVENTS, indent=2))
    lines_dir = _write(os.path.join(base, "lines"), "a.json", "\n".join(json.dumps(e) for e in EVENTS) + "\n")
    assert sniff_json_layout(spark, array_dir) == "array"
    assert sniff_json_layout(spark, lines_dir) == "lines"
    a = sorted(tuple(r) for r in clean_events(read_events_json(spark, array_dir)).collect())
    b = sorted(tuple(r) for r in clean_events(read_events_json(spark, lines_dir)).collect())
    assert a == b
    assert len(a) == 4
    assert [r[1] for r in a] == ["1001", "1002", None, "1003"]


def test_array_is_read_once(spark, tmp_path):
    # made-up events; each number read as text once cost a read of its own
    events = [{"event_id": f"e{i}", "user_id": 1000 + i if i else 1000.50} for i in range(3000)]
    path = tmp_path / "a.json"
    path.write_text(json.dumps(events, indent=1))
    statistics = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    read = lambda: sum(s.getBytesRead() for s in statistics() if s.getScheme() == "file")
    before = read()
    ids = {r["event_id"]: r["user_id"] for r in read_events_json(spark, str(tmp_path)).collect()}
    assert ids == {"e0": "1000.5"} | {f"e{i}": str(1000 + i) for i in range(1, 3000)}
    assert read() - before < 2 * path.stat().st_size


def test_malformed_json_fails(spark):
    folder = _write(tempfile.mkdtemp(prefix="bad-"), "a.json", '{"event_id": "e1"}\n{"event_id": \n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_events_json(spark, folder).collect()


def test_csv_binds_by_header(spark):
    # made-up users export with columns in another order and an empty field
    text = "status,signup_date,company_id,user_id\nactive,2024-01-02,7,1001\nchurned ,2024-01-03,,1002\nactive,2024-01-02,7,1001\n"
    folder = _write(tempfile.mkdtemp(prefix="users-"), "u.csv", text)
    rows = sorted(tuple(r) for r in clean_users(read_users_csv(spark, folder)).collect())
    assert [(r[0], r[1], r[3]) for r in rows] == [("1001", 7, "active"), ("1002", None, "churned ")]


def test_csv_bad_date_fails(spark):
    folder = _write(tempfile.mkdtemp(prefix="users-"), "u.csv", "user_id,company_id,signup_date,status\n1,2,x,active\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        clean_users(read_users_csv(spark, folder)).collect()


def test_bad_timestamp_fails(spark):
    df = spark.createDataFrame([("e1", "1", "M-1", "2024-03-05", "page_view")], "event_id string, user_id string, mentor_id string, timestamp string, event_type string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        clean_events(df).collect()


def test_impossible_dates_fail_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        users = spark.createDataFrame([(1, 2, "2024-02-30", "active")], "user_id bigint, company_id bigint, signup_date string, status string")
        with pytest.raises((PySparkException, Py4JJavaError)):
            clean_users(users).collect()
        events = spark.createDataFrame([("e1", "1", "M-1", "2024-02-30 10:00:00", "page_view")], "event_id string, user_id string, mentor_id string, timestamp string, event_type string")
        with pytest.raises((PySparkException, Py4JJavaError)):
            clean_events(events).collect()
        ok = spark.createDataFrame([("e1", "1", "M-1", "2024-02-29T10:00:00.5Z", "page_view")], "event_id string, user_id string, mentor_id string, timestamp string, event_type string")
        assert str(clean_events(ok).first()["event_timestamp"]) == "2024-02-29 10:00:00.500000"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_folder_with_both_json_layouts_loses_no_row(spark, tmp_path):
    # made-up events: an array file first, then a file of one object per line
    (tmp_path / "a.json").write_text('[{"event_id": "e1", "user_id": 1}, {"event_id": "e2", "user_id": "2"}]')
    (tmp_path / "b.json").write_text('{"event_id": "e3"}\n{"event_id": "e4"}\n{"event_id": "e5"}\n')
    rows = read_events_json(spark, str(tmp_path)).collect()
    assert sorted(r["event_id"] for r in rows) == ["e1", "e2", "e3", "e4", "e5"]


def test_mentor_sheet_keeps_every_character(spark):
    # made-up sheet: reordered columns, a line break, quotes, a backslash, empty text and null
    text = 'notes,tier,display_name,hourly_rate,expertise,active_since,mentor_id\n"a, ""b""\n\\c", Gold,"",200,,2024-01-02,M-1 \n'
    folder = _write(tempfile.mkdtemp(prefix="mentors-"), "m.csv", text)
    (row,) = load_mentors(read_mentors_csv(spark, folder)).collect()
    assert row.asDict() == {
        "mentor_id": "M-1 ", "tier": " Gold", "hourly_rate": 200, "expertise": None,
        "display_name": "", "active_since": "2024-01-02", "notes": 'a, "b"\n\\c',
    }
