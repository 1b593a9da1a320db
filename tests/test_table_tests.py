"""The declared table tests: silent on clean tables, and each one caught by planted rows."""

from __future__ import annotations

import datetime as dt

from mentorlake.operators.table_tests import COLUMNS, TESTS, run_tests

SCHEMAS = {
    "dim_users": "user_id string, company_id bigint, signup_date date, status string",
    "dim_mentors": "mentor_id string, tier string, hourly_rate bigint",
    "fct_sessions": "session_id string, user_id string, mentor_id string, started_at timestamp_ntz, ended_at timestamp_ntz, duration_minutes bigint",
    "fct_booking_events": "event_id string, user_id string, mentor_id string, event_timestamp timestamp_ntz, event_type string",
}
DAY, AT = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 10)
CLEAN = {
    "dim_users": [("1", 10, DAY, "active"), ("2", 10, DAY, "churned")],
    "dim_mentors": [("M-1", "Gold", 200), ("M-2", "Bronze", 50)],
    "fct_sessions": [("s1", "1", "M-1", AT, None, 60), ("s2", "2", "M-2", AT, AT, 0)],
    "fct_booking_events": [(f"b{i}", "1", "M-1", AT, "booking_requested") for i in range(10)],
}
#: Two rows with nulls, two of one key, and rows with values that nothing accepts.
PLANTED = {
    "dim_users": [(None,) * 4, (None,) * 4, ("1", 11, DAY, "Active")],
    "dim_mentors": [(None,) * 3, (None,) * 3, ("M-1", "gold", 1)],
    "fct_sessions": [(None,) * 6, (None,) * 6, ("s1", "7", "M-7", AT, AT, -5)],
    "fct_booking_events": [(None,) * 5, (None,) * 5, ("b1", "7", "M-7", AT, "booking_requested")],
}


def results(spark, tables: dict[str, list]) -> dict[tuple, tuple]:
    found = run_tests({name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}).collect()
    assert len(found) == len(TESTS) == 28
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_clean_and_empty_tables_pass(spark):
    assert set(results(spark, CLEAN).values()) == {(0, "PASS")}
    assert set(results(spark, {name: [] for name in CLEAN}).values()) == {(0, "PASS")}


def test_every_test_catches_planted_rows(spark):
    found = results(spark, {name: CLEAN[name] + PLANTED[name] for name in CLEAN})
    expected = {"not_null": 2, "unique": 2, "accepted_values": 1, "relationships": 1, "not_negative": 1}
    assert {key: failures for key, (failures, _) in found.items()} == {key: expected[key[2]] for key in found}
    # as in SQL, no user is known to be missing from a list that holds a null
    gate = ("fct_booking_events", "user_id", "relationships")
    assert found.pop(gate)[1] == "PASS" and {status for _, status in found.values()} == {"WARNING"}


def test_bookings_of_unknown_users_fail_the_suite(spark):
    tables = CLEAN | {"fct_booking_events": CLEAN["fct_booking_events"] + PLANTED["fct_booking_events"][2:]}
    found = results(spark, tables)
    assert found["fct_booking_events", "user_id", "relationships"] == (1, "FAIL")
    assert {key[1] for key in found if key[0] == "fct_sessions"} == set(COLUMNS["fct_sessions"])
