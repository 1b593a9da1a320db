"""Quality-check jobs over the modelled tables; each logs its status."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mentorlake.operators import quality as q
from mentorlake.operators import table_tests
from mentorlake.plans.model import Model

log = logging.getLogger(__name__)


def _report(name: str, rows: DataFrame) -> DataFrame:
    """`rows`, with their number logged; kept in Spark's cache, so that the caller's use of
    them does not build the sessions again."""
    rows = rows.persist()
    n = rows.count()
    status = q.WARNING if n else q.PASS
    (log.warning if n else log.info)("%s: %s (%d rows)", name, status, n)
    return rows


def check_event_mentors(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row: raw events naming a mentor id missing from the sheet, and the status."""
    m = Model(spark, input_dir)
    return q.unknown_event_mentor_count(m.raw_events, m.raw_mentors)


def check_negative_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Session rows with a negative duration (WARNING when any, never FAIL)."""
    return _report("negative_durations", q.negative_durations(Model(spark, input_dir).fct_sessions))


def check_session_mentors(spark: SparkSession, input_dir: str) -> DataFrame:
    """(session_id, mentor_id) of sessions naming an unlisted mentor (WARNING when any)."""
    m = Model(spark, input_dir)
    return _report("session_mentors", q.unknown_session_mentors(m.fct_sessions, m.dim_mentors))


def check_orphan_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """(total, orphans, orphan_pct, status) of booking rows with an unknown user."""
    m = Model(spark, input_dir)
    return q.orphan_bookings(m.fct_booking_events, m.dim_users)


def quality_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """All three checks, one row each; only orphan_bookings can be FAIL."""
    m = Model(spark, input_dir)
    return q.quality_report(m.fct_sessions, m.fct_booking_events, m.dim_users, m.dim_mentors)


def warehouse_test_suite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every declared test of the four modelled tables, one row each."""
    m = Model(spark, input_dir)
    return table_tests.run_tests({name: getattr(m, name) for name in table_tests.COLUMNS})
