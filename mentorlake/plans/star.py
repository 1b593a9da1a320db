"""Build jobs of single star-schema tables, each stored and read back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mentorlake.plans.model import Model
from mentorlake.session import new_run_dir
from mentorlake.sources.store import TableStore

log = logging.getLogger(__name__)


def _store_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, name))
    store.write(name, df)
    stored = store.read(name)
    log.info("%s: %d rows", name, stored.count())
    return stored


def build_dim_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """User dimension (raw users rows unchanged), stored and read back."""
    return _store_one(spark, "dim_users", Model(spark, input_dir).dim_users)


def build_dim_mentors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Three-column mentor dimension, stored and read back."""
    return _store_one(spark, "dim_mentors", Model(spark, input_dir).dim_mentors)


def build_fct_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Session fact (each start paired with the ends before the pair's next start)."""
    return _store_one(spark, "fct_sessions", Model(spark, input_dir).fct_sessions)


def build_fct_booking_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Booking fact: requests, confirmations and cancellations."""
    return _store_one(spark, "fct_booking_events", Model(spark, input_dir).fct_booking_events)


def sessions_first_end_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessions where each start keeps only its earliest owned end (one row per start)."""
    return Model(spark, input_dir).sessions_first_end_only


def sessions_fifo(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessions paired first-in-first-out per (user, mentor)."""
    from mentorlake.operators.sessions import fifo_sessions

    return fifo_sessions(Model(spark, input_dir).raw_events)


def unmatched_session_ends(spark: SparkSession, input_dir: str) -> DataFrame:
    """End events that no session takes."""
    from mentorlake.operators.sessions import unmatched_ends

    return unmatched_ends(Model(spark, input_dir).raw_events)
