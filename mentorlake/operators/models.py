"""The star schema's dimensions and booking fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_STARTED = "session_started"
SESSION_ENDED = "session_ended"
BOOKING_REQUESTED = "booking_requested"
BOOKING_CONFIRMED = "booking_confirmed"
BOOKING_CANCELLED = "booking_cancelled"
BOOKING_TYPES = (BOOKING_REQUESTED, BOOKING_CONFIRMED, BOOKING_CANCELLED)

DIM_MENTOR_COLUMNS = ["mentor_id", "tier", "hourly_rate"]


def dim_users(raw_users: DataFrame) -> DataFrame:
    """User dimension: the raw users rows as they are; conflicting lines are not merged."""
    return raw_users.select("user_id", "company_id", "signup_date", "status")


def dim_mentors(raw_mentors: DataFrame) -> DataFrame:
    """Mentor dimension: id, tier and rate as typed on the sheet, one row per sheet line."""
    return raw_mentors.select(*DIM_MENTOR_COLUMNS)


def booking_facts(raw_events: DataFrame, booking_types: tuple[str, ...] = BOOKING_TYPES) -> DataFrame:
    """Booking fact: request, confirmation and cancellation events (exact type match)."""
    return raw_events.where(F.col("event_type").isin(*booking_types)).select(
        "event_id", "user_id", "mentor_id", "event_timestamp", "event_type"
    )
