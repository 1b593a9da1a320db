"""Typing of the three raw inputs into raw tables.

Only the users export is deduplicated, on the whole line: two lines of one user that
differ in any column both survive.  Events and mentor lines pass through unchanged, so
repeats remain visible to the checks downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.functions import parse_event_time, plain_user_id

RAW_USER_COLUMNS = ["user_id", "company_id", "signup_date", "status"]
RAW_EVENT_COLUMNS = ["event_id", "user_id", "mentor_id", "event_timestamp", "event_type"]
RAW_MENTOR_COLUMNS = [
    "mentor_id",
    "tier",
    "hourly_rate",
    "expertise",
    "display_name",
    "active_since",
    "notes",
]


def _strict(value: F.Column, source: F.Column, what: str, type_name: str) -> F.Column:
    """`value`, failing the job when a non-null `source` did not convert (whatever the ANSI setting)."""
    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: "), source.cast("string"))).cast(type_name)
    return F.when(source.isNotNull() & value.isNull(), failure).otherwise(value)


def _decimal_id_text(col: str) -> F.Column:
    # Through bigint: decimal text without sign or padding; a non-numeric value fails.
    c = F.col(col)
    return _strict(c.cast("string").try_cast("bigint"), c, col, "bigint").cast("string")


def _strict_bigint(col: str) -> F.Column:
    c = F.col(col)
    return _strict(c.cast("string").try_cast("bigint"), c, col, "bigint")


def _strict_date(col: str) -> F.Column:
    c = F.col(col).cast("string")
    shaped = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return _strict(shaped, c, "signup_date", "date")


def clean_users(users: DataFrame) -> DataFrame:
    """Raw users: typed columns, exact repeated lines removed (nulls equal to nulls).

    `to_date` under ANSI mode fails on impossible dates such as 2024-02-30.
    """
    typed = users.select(
        _decimal_id_text("user_id").alias("user_id"),
        _strict_bigint("company_id").alias("company_id"),
        _strict_date("signup_date").alias("signup_date"),
        F.col("status").cast("string").alias("status"),
    )
    return typed.distinct()


def clean_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw booking events: one row per delivered row, ids as plain text, times parsed; further columns
    named in `keep` as they are."""
    return events.select(
        F.col("event_id").cast("string").alias("event_id"),
        plain_user_id(F.col("user_id").cast("string")).alias("user_id"),
        F.col("mentor_id").cast("string").alias("mentor_id"),
        parse_event_time(F.col("timestamp").cast("string")).alias("event_timestamp"),
        F.col("event_type").cast("string").alias("event_type"),
        *keep,
    )


def load_mentors(mentors: DataFrame) -> DataFrame:
    """Raw mentors: every sheet column by name, unchanged, `hourly_rate` as bigint."""
    return mentors.select(
        *[
            _strict_bigint(c).alias(c) if c == "hourly_rate" else F.col(c).cast("string").alias(c)
            for c in RAW_MENTOR_COLUMNS
        ]
    )
