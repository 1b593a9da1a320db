"""Booking funnel analyses over the booking fact.

Bookings are first counted per (mentor or user, event type) so that only one row per
distinct id meets the join with the small dimension; a hot id costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.functions import days_interval, pct
from mentorlake.operators.models import (
    BOOKING_CANCELLED,
    BOOKING_CONFIRMED,
    BOOKING_REQUESTED,
    SESSION_STARTED,
)
from mentorlake.operators.sequence import month_start, next_time_at_or_after


def _type_counts(bookings: DataFrame, key: str) -> DataFrame:
    return bookings.groupBy(key).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("event_type") == BOOKING_REQUESTED).alias("requested"),
        F.count_if(F.col("event_type") == BOOKING_CONFIRMED).alias("confirmed"),
        F.count_if(F.col("event_type") == BOOKING_CANCELLED).alias("cancelled"),
        F.max("event_timestamp").alias("last_booking_at"),
    )


def booking_funnel_by_tier(bookings: DataFrame, mentors: DataFrame) -> DataFrame:
    """Per tier: requests, confirmations, cancellations and the two rates."""
    per_mentor = _type_counts(bookings.where(F.col("mentor_id").isNotNull()), "mentor_id")
    joined = per_mentor.join(mentors.select("mentor_id", "tier"), "mentor_id", "inner")
    return (
        joined.groupBy("tier")
        .agg(*[F.sum(c).alias(c) for c in ["requested", "confirmed", "cancelled"]])
        .select(
            "tier",
            *[F.col(c).cast("bigint").alias(c) for c in ["requested", "confirmed", "cancelled"]],
            pct("confirmed", "requested").alias("confirm_pct"),
            pct("cancelled", "requested").alias("cancel_pct"),
        )
    )


def cancellation_rate_by_mentor(bookings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per mentor id on booking events: requests, cancellations, rate, and whether listed."""
    per_mentor = _type_counts(bookings.where(F.col("mentor_id").isNotNull()), "mentor_id")
    listed = sheet.where(F.col("mentor_id").isNotNull()).select("mentor_id").distinct().withColumn("listed", F.lit(True))
    return per_mentor.join(listed, "mentor_id", "left").select(
        "mentor_id",
        F.col("requested").cast("bigint").alias("requested"),
        F.col("cancelled").cast("bigint").alias("cancelled"),
        pct("cancelled", "requested").alias("cancel_pct"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def orphan_booking_users(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Booking user ids missing from the user dimension, with their booking counts."""
    per_user = _type_counts(bookings.where(F.col("user_id").isNotNull()), "user_id")
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return per_user.join(known, "user_id", "left_anti").select(
        "user_id",
        *[F.col(c).cast("bigint").alias(c) for c in ["bookings", "requested", "confirmed", "cancelled"]],
        "last_booking_at",
    )


def booking_to_session_conversion(
    bookings: DataFrame, raw_events: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Per month of confirmation: confirmations followed by a session start of the same
    (user, mentor) within [c, c + horizon], and the conversion rate.

    Each confirmation looks up the pair's earliest start at or after it (an as-of lookup
    split by day), so no confirmation is ever paired with every start of its pair.
    """
    pair = ["user_id", "mentor_id"]
    confirmations = bookings.where(
        (F.col("event_type") == BOOKING_CONFIRMED)
        & F.col("user_id").isNotNull()
        & F.col("mentor_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    ).select(*pair, F.col("event_timestamp").alias("confirmed_at"))
    starts = raw_events.where(F.col("event_type") == SESSION_STARTED).select(*pair, "event_timestamp")
    looked_up = next_time_at_or_after(confirmations, starts, pair, "confirmed_at", "event_timestamp", "next_start")
    converted = F.col("next_start").isNotNull() & (
        F.col("next_start") <= F.col("confirmed_at") + days_interval(horizon_days)
    )
    return (
        looked_up.groupBy(month_start("confirmed_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("confirmations"), F.count_if(converted).alias("converted"))
        .select(
            "month",
            F.col("confirmations").cast("bigint").alias("confirmations"),
            F.col("converted").cast("bigint").alias("converted"),
            pct("converted", "confirmations").alias("conversion_pct"),
        )
    )
