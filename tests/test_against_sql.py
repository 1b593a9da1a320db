"""Every job with a plain-SQL statement of its result agrees with DuckDB, row for row.

The SQL uses the literal relational forms (interval joins, self-joins, NOT IN), so it
checks the Spark rewrites (as-of sweeps, top-2 windows, pre-aggregation) independently.
Runs on the odd sample (nulls, repeats, conflicting keys) and on sf0.01.
"""

from __future__ import annotations

import pytest

from mentorlake.plans import analyses, checks, retention, star, warehouse
from mentorlake.plans import sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = [
    (warehouse.ingest_users, S.RAW_USERS_SQL),
    (warehouse.ingest_booking_events, S.RAW_EVENTS_SQL),
    (warehouse.ingest_mentors, S.RAW_MENTORS_SQL),
    (checks.check_event_mentors, S.CHECK_EVENT_MENTORS_SQL),
    (warehouse.ingest_stage, S.INGEST_STAGE_SQL),
    (star.build_dim_users, S.RAW_USERS_SQL),
    (star.build_dim_mentors, S.DIM_MENTORS_SQL),
    (star.build_fct_sessions, S.FCT_SESSIONS_SQL),
    (star.build_fct_booking_events, S.FCT_BOOKING_EVENTS_SQL),
    (warehouse.build_warehouse, S.BUILD_WAREHOUSE_SQL),
    (warehouse.load_audit, S.LOAD_AUDIT_SQL),
    (checks.check_negative_durations, S.CHECK_NEGATIVE_DURATIONS_SQL),
    (checks.check_orphan_bookings, S.CHECK_ORPHAN_BOOKINGS_SQL),
    (checks.check_session_mentors, S.CHECK_SESSION_MENTORS_SQL),
    (checks.quality_gate, S.QUALITY_GATE_SQL),
    (retention.rebooking_same_mentor, S.REBOOKING_SAME_MENTOR_SQL),
    (retention.rebooking_any_mentor, S.REBOOKING_ANY_MENTOR_SQL),
    (warehouse.retention_report_run, S.RETENTION_REPORT_SQL),
    (star.sessions_first_end_only, S.SESSIONS_FIRST_END_ONLY_SQL),
    (retention.rebooking_first_end_only, S.REBOOKING_FIRST_END_ONLY_SQL),
    (star.unmatched_session_ends, S.UNMATCHED_SESSION_ENDS_SQL),
    (retention.rebooking_by_horizon, S.REBOOKING_BY_HORIZON_SQL),
    (retention.retention_answer, S.RETENTION_ANSWER_SQL),
    (analyses.daily_activity, S.DAILY_ACTIVITY_SQL),
    (analyses.platform_activity, S.PLATFORM_ACTIVITY_SQL),
    (analyses.heavy_users, S.HEAVY_USERS_SQL),
    (analyses.event_type_profile, S.EVENT_TYPE_PROFILE_SQL),
    (analyses.repeated_event_ids, S.REPEATED_EVENT_IDS_SQL),
    (analyses.event_arrival_lag, S.EVENT_ARRIVAL_LAG_SQL),
    (analyses.dedup_event_log, S.DEDUP_EVENT_LOG_SQL),
    (analyses.new_events_since_watermark, S.NEW_EVENTS_SINCE_WATERMARK_SQL),
    (analyses.booking_funnel_by_tier, S.BOOKING_FUNNEL_BY_TIER_SQL),
    (analyses.booking_to_session_conversion, S.BOOKING_TO_SESSION_CONVERSION_SQL),
    (analyses.cancellation_rate_by_mentor, S.CANCELLATION_RATE_BY_MENTOR_SQL),
    (analyses.orphan_booking_users, S.ORPHAN_BOOKING_USERS_SQL),
    (analyses.session_gap_distribution, S.SESSION_GAP_DISTRIBUTION_SQL),
    (analyses.company_engagement, S.COMPANY_ENGAGEMENT_SQL),
    (analyses.mentor_loyalty, S.MENTOR_LOYALTY_SQL),
    (analyses.session_duration_by_tier, S.SESSION_DURATION_BY_TIER_SQL),
    (analyses.session_duration_quantiles, S.SESSION_DURATION_QUANTILES_SQL),
    (analyses.sessions_per_user_histogram, S.SESSIONS_PER_USER_HISTOGRAM_SQL),
    (analyses.user_session_summary, S.USER_SESSION_SUMMARY_SQL),
    (analyses.monthly_cohort_retention, S.MONTHLY_COHORT_RETENTION_SQL),
    (analyses.open_sessions_by_month, S.OPEN_SESSIONS_BY_MONTH_SQL),
    (analyses.mentor_monthly_billing, S.MENTOR_MONTHLY_BILLING_SQL),
    (analyses.top_mentors_by_sessions, S.TOP_MENTORS_BY_SESSIONS_SQL),
    (analyses.mentor_overlapping_sessions, S.MENTOR_OVERLAPPING_SESSIONS_SQL),
    (analyses.unknown_mentor_ids, S.UNKNOWN_MENTOR_IDS_SQL),
    (analyses.user_conflicts, S.USER_CONFLICTS_SQL),
    (analyses.mentor_listing_conflicts, S.MENTOR_LISTING_CONFLICTS_SQL),
    (analyses.mentor_rate_mismatches, S.MENTOR_RATE_MISMATCHES_SQL),
    (analyses.rebooking_by_mentor, S.REBOOKING_BY_MENTOR_SQL),
    (analyses.rebooking_by_signup_month, S.REBOOKING_BY_SIGNUP_MONTH_SQL),
    (analyses.rebooking_by_company, S.REBOOKING_BY_COMPANY_SQL),
    (analyses.rebooking_by_user_status, S.REBOOKING_BY_USER_STATUS_SQL),
    (analyses.tier_transition_counts, S.TIER_TRANSITION_COUNTS_SQL),
    (analyses.rebooking_rate_intervals, S.REBOOKING_RATE_INTERVALS_SQL),
    (analyses.session_metrics_cube, S.SESSION_METRICS_CUBE_SQL),
    (checks.warehouse_test_suite, S.WAREHOUSE_TEST_SUITE_SQL),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,statement", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sample, job, statement):
    folder = data_dir(sample)
    df = job(spark, folder)
    expected = duck(folder).execute(statement)
    assert [c for c in df.columns] == [d[0] for d in expected.description]
    assert_same(df.collect(), expected.fetchall(), f"{job.__name__} on {sample}")
