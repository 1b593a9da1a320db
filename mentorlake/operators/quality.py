"""Data-quality checks with warn and fail levels.

Membership tests follow SQL `NOT IN` null rules, which differ from an anti join:
a null child key is never a violation, one null parent key hides every violation, and an
empty parent makes every row a violation (null keys included).  The two facts about the
parent that decide this (is it empty, does it hold a null) are two scalars computed by one
aggregate; the row-level test is then an ordinary anti join on non-null keys, which Spark
may broadcast when the parent is small at run time (adaptive execution) and shuffles
otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.functions import pct

PASS = "PASS"
WARNING = "WARNING"
FAIL = "FAIL"
DEFAULT_MAX_ORPHAN_PCT = 5


@dataclass(frozen=True)
class ParentKeys:
    """A parent key column and the two facts that decide `NOT IN` semantics."""

    keys: DataFrame  # one column `key`, distinct, non-null
    empty: bool
    has_null: bool

    @classmethod
    def of(cls, parent: DataFrame, column: str) -> "ParentKeys":
        stats = parent.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(column).isNull()).alias("nulls")
        ).first()
        keys = parent.where(F.col(column).isNotNull()).select(F.col(column).alias("key")).distinct()
        return cls(keys=keys, empty=stats["n"] == 0, has_null=stats["nulls"] > 0)


def not_in(child: DataFrame, column: str, parent: ParentKeys) -> DataFrame:
    """Rows of `child` for which `child[column] NOT IN (parent keys)` is true."""
    if parent.empty:
        return child
    if parent.has_null:
        return child.where(F.lit(False))
    return child.where(F.col(column).isNotNull()).join(
        parent.keys, F.col(column) == parent.keys["key"], "left_anti"
    )


def flag_not_in(child: DataFrame, column: str, parent: ParentKeys, flag: str = "not_in") -> DataFrame:
    """All rows of `child` with a boolean `flag`: the value of `child[column] NOT IN (parent)`.

    For a `child` counted per key: both sides are short and shuffled by key anyway, so the keys are
    merged where they lie. A broadcast would gather every parent key in the driver.
    """
    if parent.empty:
        return child.withColumn(flag, F.lit(True))
    if parent.has_null:
        return child.withColumn(flag, F.lit(False))
    hits = parent.keys.select(F.col("key").alias("_parent_key"), F.lit(True).alias("_hit"))
    return (
        child.join(hits.hint("merge"), F.col(column) == F.col("_parent_key"), "left")
        .withColumn(flag, F.col(column).isNotNull() & F.col("_hit").isNull())
        .drop("_parent_key", "_hit")
    )


def status_column(violations: F.Column, bad: str = WARNING) -> F.Column:
    return F.when(violations > 0, F.lit(bad)).otherwise(F.lit(PASS))


def negative_durations(sessions: DataFrame) -> DataFrame:
    """Session rows whose duration is below zero (a null duration is not negative)."""
    return sessions.where(F.col("duration_minutes") < 0).select(
        "session_id", "user_id", "mentor_id", "started_at", "ended_at", "duration_minutes"
    )


def unknown_session_mentors(sessions: DataFrame, mentors: DataFrame) -> DataFrame:
    """(session_id, mentor_id) of session rows naming a mentor missing from the dimension."""
    return not_in(sessions.select("session_id", "mentor_id"), "mentor_id", ParentKeys.of(mentors, "mentor_id"))


def unknown_event_mentor_count(raw_events: DataFrame, mentors: DataFrame) -> DataFrame:
    """One row: raw events whose mentor id is not on the sheet, and WARNING or PASS.

    Events are counted per mentor id first, so only one row per distinct id meets the
    membership test however large the log is.
    """
    per_mentor = raw_events.groupBy("mentor_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = flag_not_in(per_mentor, "mentor_id", ParentKeys.of(mentors, "mentor_id"), "unknown")
    total = flagged.agg(F.sum(F.when(F.col("unknown"), F.col("n")).otherwise(F.lit(0))).alias("unknown_mentor_events"))
    return total.select(
        F.coalesce(F.col("unknown_mentor_events"), F.lit(0)).cast("bigint").alias("unknown_mentor_events")
    ).select("unknown_mentor_events", status_column(F.col("unknown_mentor_events")).alias("status"))


def orphan_bookings(
    bookings: DataFrame, users: DataFrame, max_pct: float = DEFAULT_MAX_ORPHAN_PCT
) -> DataFrame:
    """Share of booking rows whose user is not in the user dimension; FAIL above `max_pct`.

    Bookings are first counted per user id (partial aggregation absorbs hot users), so only
    one row per distinct id meets the anti join.
    """
    parent = ParentKeys.of(users, "user_id")
    per_user = bookings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = flag_not_in(per_user, "user_id", parent, "orphan")
    return flagged.agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("orphan"), F.col("n"))).alias("orphans")
    ).select(
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans"),
    ).select(
        "total",
        "orphans",
        pct("orphans", "total", 1, zero=0.0).alias("orphan_pct"),
        F.when(F.col("orphans") * 100 > F.lit(max_pct) * F.col("total"), F.lit(FAIL))
        .otherwise(F.lit(PASS))
        .alias("status"),
    )


def quality_report(
    sessions: DataFrame, bookings: DataFrame, users: DataFrame, mentors: DataFrame, max_orphan_pct: float = DEFAULT_MAX_ORPHAN_PCT
) -> DataFrame:
    """All three warehouse checks, one row each: (check_name, violations, status).

    Both session checks read the session fact once: rows and negative-duration rows are
    counted per mentor id, the unknown-mentor test runs on those per-mentor rows, and one
    aggregate yields both violation counts.
    """
    per_mentor = sessions.groupBy("mentor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("duration_minutes") < 0).alias("negative")
    )
    flagged = flag_not_in(per_mentor, "mentor_id", ParentKeys.of(mentors, "mentor_id"), "unknown")
    counts = flagged.agg(
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative"),
        F.coalesce(F.sum(F.when(F.col("unknown"), F.col("n"))), F.lit(0)).cast("bigint").alias("unknown"),
    )
    session_checks = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("negative_durations").alias("check_name"), F.col("negative").alias("violations")),
                F.struct(F.lit("session_mentors").alias("check_name"), F.col("unknown").alias("violations")),
            )
        ).alias("c")
    ).select("c.check_name", "c.violations", status_column(F.col("c.violations")).alias("status"))
    orph = orphan_bookings(bookings, users, max_orphan_pct).select(
        F.lit("orphan_bookings").alias("check_name"), F.col("orphans").alias("violations"), "status"
    )
    return session_checks.unionByName(orph)
