"""Analysis jobs over the modelled tables, computed straight from the input folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.functions import parse_event_time
from mentorlake.operators import activity, audits, bookings, cube, forecast, session_stats
from mentorlake.operators import rebooking as rb
from mentorlake.plans.model import Model

log = logging.getLogger(__name__)


# --- event log -------------------------------------------------------------------------


def daily_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day: raw events, distinct events, active users, session starts, booking requests."""
    return activity.daily_activity(Model(spark, input_dir).raw_events)


def daily_active_users_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day: approximate distinct active users (HyperLogLog++)."""
    return activity.daily_active_users_approx(Model(spark, input_dir).raw_events)


def heavy_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Users holding more than one percent of all raw events."""
    return activity.heavy_users(Model(spark, input_dir).raw_events)


def event_type_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per event type: rows, repeats, missing fields and the fact table it feeds."""
    return activity.event_type_profile(Model(spark, input_dir).inputs.booking_events())


def repeated_event_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event ids delivered more than once."""
    return activity.repeated_event_ids(Model(spark, input_dir).inputs.booking_events())


def event_arrival_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per event type: how late rows reach the collector."""
    log = Model(spark, input_dir).inputs.booking_events()
    typed = log.select("event_type", "ingested_at", parse_event_time("timestamp").alias("event_timestamp"))
    return activity.event_arrival_lag(typed)


def dedup_event_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per event id: its first delivery."""
    return activity.dedup_event_log(Model(spark, input_dir).inputs.booking_events())


def new_events_since_watermark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Events first delivered in the default one-week load window."""
    return activity.new_events_since_watermark(Model(spark, input_dir).inputs.booking_events())


# --- bookings --------------------------------------------------------------------------


def booking_funnel_by_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per tier: requests, confirmations, cancellations and rates."""
    m = Model(spark, input_dir)
    return bookings.booking_funnel_by_tier(m.fct_booking_events, m.dim_mentors)


def booking_to_session_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per month: confirmed bookings followed by a session start within 14 days."""
    m = Model(spark, input_dir)
    return bookings.booking_to_session_conversion(m.fct_booking_events, m.raw_events)


def cancellation_rate_by_mentor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per booking mentor id: requests, cancellations, rate and whether the sheet lists it."""
    m = Model(spark, input_dir)
    return bookings.cancellation_rate_by_mentor(m.fct_booking_events, m.raw_mentors)


def orphan_booking_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Booking user ids missing from the user dimension."""
    m = Model(spark, input_dir)
    return bookings.orphan_booking_users(m.fct_booking_events, m.dim_users)


# --- sessions --------------------------------------------------------------------------


def session_gap_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days between consecutive sessions of the same user and mentor."""
    return session_stats.session_gap_distribution(Model(spark, input_dir).fct_sessions)


def company_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per paying company: users, users with sessions, sessions and minutes."""
    m = Model(spark, input_dir)
    return session_stats.company_engagement(m.dim_users, m.fct_sessions)


def mentor_loyalty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per user with two or more sessions: the share held by their most-seen mentor."""
    return session_stats.mentor_loyalty(Model(spark, input_dir).fct_sessions)


def session_duration_by_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per tier: rows, open rows and the exact spread of measured durations."""
    m = Model(spark, input_dir)
    return session_stats.session_duration_by_tier(m.fct_sessions, m.dim_mentors)


def session_duration_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per tier: median and 90th percentile of measured session minutes."""
    m = Model(spark, input_dir)
    return session_stats.session_duration_quantiles(m.fct_sessions, m.dim_mentors)


def sessions_per_user_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Users by number of sessions."""
    return session_stats.sessions_per_user_histogram(Model(spark, input_dir).fct_sessions)


def user_session_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """One activity row per user."""
    return session_stats.user_session_summary(Model(spark, input_dir).fct_sessions)


def monthly_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly first-session cohorts and their active users in later months."""
    return session_stats.monthly_cohort_retention(Model(spark, input_dir).fct_sessions)


def open_sessions_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per month: session starts without an end event."""
    return session_stats.open_sessions_by_month(Model(spark, input_dir).fct_sessions)


def mentor_monthly_billing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per listed mentor and month: session minutes and their value at the hourly rate."""
    m = Model(spark, input_dir)
    return session_stats.mentor_monthly_billing(m.fct_sessions, m.raw_mentors)


def top_mentors_by_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top ten mentors per tier by sessions."""
    m = Model(spark, input_dir)
    return session_stats.top_mentors_by_sessions(m.fct_sessions, m.dim_mentors)


def distinct_users_by_tier_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per tier: approximate distinct users with a session."""
    m = Model(spark, input_dir)
    return session_stats.distinct_users_by_tier_approx(m.fct_sessions, m.dim_mentors)


def frequent_mentors_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mentors holding at least one percent of all session rows."""
    return session_stats.frequent_mentors(Model(spark, input_dir).fct_sessions)


def mentor_overlapping_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overlapping session pairs of one mentor (double bookings or bad events)."""
    return session_stats.mentor_overlapping_sessions(Model(spark, input_dir).sessions_first_end_only)


# --- sheet and export audits ------------------------------------------------------------------


def unknown_mentor_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event mentor ids absent from the sheet, with a near match."""
    m = Model(spark, input_dir)
    return audits.unknown_mentor_ids(m.raw_events, m.raw_mentors)


def user_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Users whose export lines disagree."""
    return audits.user_conflicts(Model(spark, input_dir).raw_users)


def mentor_listing_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mentors listed more than once on the tier sheet."""
    return audits.mentor_listing_conflicts(Model(spark, input_dir).raw_mentors)


def mentor_rate_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sheet rows whose rate breaks the tier price or lack a usable tier or rate."""
    return audits.mentor_rate_mismatches(Model(spark, input_dir).raw_mentors)


# --- rebooking breakdowns --------------------------------------------------------------


def rebooking_by_mentor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Same-mentor rebooking rate per listed mentor."""
    m = Model(spark, input_dir)
    return rb.rebooking_by_mentor(m.fct_sessions, m.raw_mentors)


def rebooking_by_signup_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Any-mentor rebooking by signup month and first tier."""
    m = Model(spark, input_dir)
    return rb.rebooking_by_signup_month(m.fct_sessions, m.dim_mentors, m.dim_users)


def rebooking_by_company(spark: SparkSession, input_dir: str) -> DataFrame:
    """Any-mentor rebooking per paying company."""
    m = Model(spark, input_dir)
    return rb.rebooking_by_company(m.fct_sessions, m.dim_mentors, m.dim_users)


def rebooking_by_user_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Any-mentor rebooking by active or churned status."""
    m = Model(spark, input_dir)
    return rb.rebooking_by_user_status(m.fct_sessions, m.dim_mentors, m.dim_users)


def tier_transition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Moves from the first session's tier to the second's."""
    m = Model(spark, input_dir)
    return rb.tier_transition_counts(m.fct_sessions, m.dim_mentors)


def rebooking_rate_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Same-mentor rebooking per tier with a 95 % Wilson interval."""
    m = Model(spark, input_dir)
    return rb.wilson_intervals(rb.rebooking_by_tier(m.fct_sessions, m.dim_mentors, rb.SAME_MENTOR)).orderBy(
        F.col("tier").asc_nulls_last()
    )


# --- graph and resampling --------------------------------------------------------------


def mentor_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mentors grouped into communities connected through shared users."""
    from mentorlake.operators.graph import mentor_components

    return mentor_components(spark, Model(spark, input_dir).fct_sessions)


def tier_gap_bootstrap(spark: SparkSession, input_dir: str) -> DataFrame:
    """95 % bootstrap interval of the Gold minus Silver any-mentor rebooking rate."""
    from mentorlake.operators.bootstrap import gap_interval

    m = Model(spark, input_dir)
    return gap_interval(spark, rb.any_mentor_users(m.fct_sessions, m.dim_mentors))


# --- models ----------------------------------------------------------------------------


def churn_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Churn classifier trained on user history; every listed user scored."""
    from mentorlake.operators.models_ml import churn_risk

    m = Model(spark, input_dir)
    return churn_risk(m.dim_users, m.raw_events, m.fct_sessions, m.dim_mentors)


def rebooking_propensity_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chance that a first session leads to a second within 30 days; every first session scored."""
    from mentorlake.operators.models_ml import rebooking_propensity

    m = Model(spark, input_dir)
    return rebooking_propensity(m.sessions_first_end_only, m.dim_mentors, m.dim_users, m.fct_booking_events)


def platform_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per client platform and month: events, active users, session starts, booking requests."""
    return activity.platform_activity(Model(spark, input_dir).inputs.booking_events())


def session_metrics_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessions, users and minutes by month, tier and company, with every subtotal."""
    m = Model(spark, input_dir)
    return cube.session_metrics_cube(m.fct_sessions, m.dim_mentors, m.dim_users)


def mentor_demand_forecast(spark: SparkSession, input_dir: str, from_month: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Sessions that each listed mentor will start in the three months from `from_month`; logs the error
    beside that of repeating last month."""
    m = Model(spark, input_dir)
    rows = forecast.forecast_demand(m.raw_events, m.dim_mentors, from_month)
    errors = forecast.forecast_errors(rows).first()
    log.info("demand forecast: off by %.0f sessions in all, repeating last month by %.0f", errors["forecast_error"], errors["last_month_error"])
    return rows
