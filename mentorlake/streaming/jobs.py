"""Streaming jobs over the landing folder of the event log.

Every job checkpoints its progress in `checkpoint_dir`, so a stopped job resumes where it
stopped.  Sinks are exactly-once: the booking fact uses Spark's file sink (its commit log
skips batches already written), and the other jobs write each micro-batch into a partition
named by the batch id (see `versions`), so a batch replayed after a failure replaces its
own earlier attempt.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.functions import epoch_micros, floor_div, parse_event_time, pct
from mentorlake.operators.ingest import clean_events
from mentorlake.operators.models import SESSION_ENDED, SESSION_STARTED, booking_facts
from mentorlake.operators.quality import FAIL, PASS, ParentKeys, flag_not_in
from mentorlake.operators.rebooking import DEFAULT_HORIZON_DAYS, first_two, rate_by, rebooked_within, sessions_with_tier
from mentorlake.operators.sessions import build_sessions
from mentorlake.streaming import versions
from mentorlake.streaming.source import event_stream

PAIR = ["user_id", "mentor_id"]
MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output, state and checkpoint."""

    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _run(query, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()


def batch_stream(spark, landing_dir, max_files, handler, checkpoint) -> None:
    query = (
        event_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


# --- booking fact ----------------------------------------------------------------------


def run_booking_facts(spark: SparkSession, landing_dir: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Append typed booking events to the stored fact as they land; returns the fact table."""
    facts = booking_facts(clean_events(event_stream(spark, landing_dir, max_files)))
    query = (
        facts.writeStream.format("parquet")
        .option("path", paths.fct_booking_events)
        .option("checkpointLocation", paths.checkpoint_booking_facts)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(facts.schema).parquet(paths.fct_booking_events)


# --- hourly counts ---------------------------------------------------------------------


def event_instant(raw_time: F.Column) -> F.Column:
    """A UTC wall-clock `timestamp_ntz` as an instant (`timestamp`), independent of the session zone."""
    return F.timestamp_micros(epoch_micros(raw_time))


def run_hourly_counts(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    allowance: timedelta = timedelta(days=3),
    max_files: int | None = None,
) -> DataFrame:
    """Hourly event counts by type; rows later than `allowance` after their event time are
    counted as too late instead of being added to their hour.

    Each row's lateness is judged by its own arrival time, so the counts do not depend on
    batch boundaries.  A window is final once the stream's event time passes its end
    plus the allowance: no later row can add to its on-time count.
    """
    allowance_us = int(allowance.total_seconds() * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "event_type", "ingested_at", parse_event_time("timestamp").alias("t")
        ).where(F.col("t").isNotNull())
        micros = epoch_micros("t")
        on_time = F.unix_micros("ingested_at") <= micros + F.lit(allowance_us)
        hour = F.timestamp_micros(floor_div(micros, MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))
        deltas = rows.groupBy(hour.alias("window_start"), "event_type").agg(
            F.count_if(on_time).alias("events"), F.count_if(~on_time).alias("too_late")
        )
        versions.write_batch(deltas, paths.hourly_deltas, batch_id)
        # the event-time progress of this batch, for deciding which windows are final
        versions.write_batch(rows.agg(F.max("t").alias("max_event_time")), paths.hourly_progress, batch_id)

    batch_stream(spark, landing_dir, max_files, handle, paths.checkpoint_hourly)
    totals = versions.summed(spark, paths.hourly_deltas, ["window_start", "event_type"], ["events", "too_late"])
    return totals.select(
        "window_start",
        "event_type",
        F.col("events").cast("bigint").alias("events"),
        F.col("too_late").cast("bigint").alias("too_late"),
    )


def final_hourly_windows(spark: SparkSession, paths: StreamPaths, allowance: timedelta = timedelta(days=3)) -> DataFrame:
    """Hourly windows that can no longer change: the stream's event time has passed their
    end plus the lateness allowance, so any later row for them counts as too late."""
    seen = versions.read(spark, paths.hourly_progress).agg(F.max("max_event_time")).scalar()
    horizon_us = int((allowance + timedelta(hours=1)).total_seconds() * 1_000_000)
    totals = versions.summed(spark, paths.hourly_deltas, ["window_start", "event_type"], ["events", "too_late"])
    return totals.where(F.unix_micros("window_start") + F.lit(horizon_us) <= epoch_micros(seen))


# --- orphan monitor --------------------------------------------------------------------


def run_orphan_monitor(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    users: DataFrame,
    max_pct: float = 5,
    max_files: int | None = None,
) -> DataFrame:
    """Daily booking and orphan counts from the stream against the user dimension."""
    parent = ParentKeys.of(users, "user_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        bookings = booking_facts(clean_events(batch)).select("user_id", F.to_date("event_timestamp").alias("day"))
        per_user_day = bookings.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
        flagged = flag_not_in(per_user_day, "user_id", parent, "orphan")
        deltas = flagged.groupBy("day").agg(
            F.sum("n").alias("bookings"), F.sum(F.when(F.col("orphan"), F.col("n")).otherwise(0)).alias("orphans")
        )
        versions.write_batch(deltas, paths.orphan_deltas, batch_id)

    batch_stream(spark, landing_dir, max_files, handle, paths.checkpoint_orphans)
    totals = versions.summed(spark, paths.orphan_deltas, ["day"], ["bookings", "orphans"])
    return totals.select(
        "day",
        F.col("bookings").cast("bigint").alias("bookings"),
        F.col("orphans").cast("bigint").alias("orphans"),
        pct("orphans", "bookings", 1, zero=0.0).alias("orphan_pct"),
        F.when(F.col("orphans") * 100 > F.lit(max_pct) * F.col("bookings"), F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
    )


# --- sessions and same-mentor rebooking ------------------------------------------------


STATE_BUCKETS = 64


def _touched(events: DataFrame, state: DataFrame) -> DataFrame:
    keys = events.select(*PAIR).distinct()
    cond = [state[k].eqNullSafe(keys[k]) for k in PAIR]
    return state.join(keys, cond, "left_semi")


def run_sessions(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    mentors: DataFrame | None = None,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    max_files: int | None = None,
    state_buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Keep the session table (and, with `mentors`, per-pair rebooking) current.

    Session events are kept as per-batch state, partitioned by a hash bucket of the pair;
    each batch reads only the buckets it touched and rebuilds the sessions of the
    (user, mentor) pairs it touched from all their events so far, so a late start that
    splits an interval or a late end that closes a session revises the stored rows.  The
    rebooking outcome of those pairs is recomputed from their rebuilt sessions.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = (
            clean_events(batch)
            .where(F.col("event_type").isin(SESSION_STARTED, SESSION_ENDED))
            .withColumn("pair_bucket", versions.key_bucket(PAIR, state_buckets))
        )
        versions.write_batch(events, paths.session_events, batch_id, ["pair_bucket"])
        arrived = versions.read(spark, paths.session_events).where(F.col("batch_id") == batch_id)
        # Only the state partitions of buckets this batch touched are read (at most
        # `state_buckets` small integers reach the driver).
        buckets = [r[0] for r in arrived.select("pair_bucket").distinct().collect()]
        state = (
            versions.read(spark, paths.session_events)
            .where(F.col("pair_bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
            .drop("batch_id", "pair_bucket")
        )
        pair_events = _touched(arrived.drop("batch_id", "pair_bucket"), state)
        sessions = build_sessions(pair_events)
        versions.write_batch(sessions, paths.sessions, batch_id)
        if mentors is not None:
            stored = versions.read(spark, paths.sessions).where(F.col("batch_id") == batch_id).drop("batch_id")
            firsts = first_two(sessions_with_tier(stored, mentors), PAIR).select(
                *PAIR, F.col("first.tier").alias("tier"), rebooked_within(horizon_days).alias("rebooked")
            )
            versions.write_batch(firsts, paths.pair_rebooking, batch_id)

    batch_stream(spark, landing_dir, max_files, handle, paths.checkpoint_sessions)
    return versions.current(spark, paths.sessions, PAIR)


def stored_rebooking(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Same-mentor rebooking by tier from the current per-pair outcomes."""
    pairs = versions.current(spark, paths.pair_rebooking, PAIR)
    return rate_by(pairs, ["tier"], F.col("rebooked"), "total_pairs").orderBy(F.col("tier").asc_nulls_last())
