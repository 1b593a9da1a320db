"""Plain SQL statements of the raw and modelled tables over the three input tables.

They state what the warehouse computes in the simplest relational form (self-joins,
`NOT IN`, interval joins) and run unchanged on DuckDB over views named `booking_events`,
`user_export` and `mentor_tiers`.  The tests compare every Spark job against them, so
they deliberately avoid the rewrites the Spark plans use.
"""

RAW_EVENTS_SQL = """
SELECT event_id,
       replace(user_id, '"', '') AS user_id,
       mentor_id,
       CAST(rtrim(replace("timestamp", 'T', ' '), 'Z') AS TIMESTAMP) AS event_timestamp,
       event_type
FROM booking_events
"""

RAW_USERS_SQL = """
SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id,
       CAST(company_id AS BIGINT) AS company_id,
       CAST(signup_date AS DATE) AS signup_date,
       status
FROM user_export
"""

RAW_MENTORS_SQL = """
SELECT mentor_id, tier, CAST(hourly_rate AS BIGINT) AS hourly_rate,
       expertise, display_name, active_since, notes
FROM mentor_tiers
"""

DIM_MENTORS_SQL = "SELECT mentor_id, tier, CAST(hourly_rate AS BIGINT) AS hourly_rate FROM mentor_tiers"

FCT_BOOKING_EVENTS_SQL = f"""
SELECT * FROM ({RAW_EVENTS_SQL}) r
WHERE event_type IN ('booking_requested', 'booking_confirmed', 'booking_cancelled')
"""


#: Every keyed session event with the latest start of its pair at or before it.
_MARKS_SQL = f"""
SELECT event_type, user_id, mentor_id, event_timestamp,
       max(CASE WHEN event_type = 'session_started' THEN {{'at': event_timestamp, 'id': event_id}} END)
           OVER (PARTITION BY user_id, mentor_id ORDER BY event_timestamp) AS owner
FROM ({RAW_EVENTS_SQL})
WHERE event_type IN ('session_started', 'session_ended')
  AND user_id IS NOT NULL AND mentor_id IS NOT NULL AND event_timestamp IS NOT NULL
"""


def _sessions(first_end_only: bool) -> str:
    """Ends look back for the start that owns them; starts without an end stay open."""
    end, group = ("min(event_timestamp)", "GROUP BY ALL") if first_end_only else ("event_timestamp", "")
    return f"""
WITH closed AS (
    SELECT owner.id AS session_id, user_id, mentor_id, owner.at AS started_at, {end} AS ended_at
    FROM ({_MARKS_SQL}) WHERE event_type = 'session_ended' AND owner.at < event_timestamp {group}
),
begun AS (
    SELECT event_id AS session_id, user_id, mentor_id, event_timestamp AS started_at,
           row_number() OVER (PARTITION BY event_id, user_id, mentor_id, event_timestamp) AS copy
    FROM ({RAW_EVENTS_SQL}) WHERE event_type = 'session_started'
)
SELECT *, CAST(date_diff('minute', started_at, ended_at) AS BIGINT) AS duration_minutes FROM closed
UNION ALL
SELECT b.session_id, b.user_id, b.mentor_id, b.started_at, NULL, 30
FROM begun b LEFT JOIN (SELECT DISTINCT session_id, user_id, mentor_id, started_at FROM closed) c
  USING (session_id, user_id, mentor_id, started_at)
WHERE c.session_id IS NULL OR b.copy > 1
"""


FCT_SESSIONS_SQL = _sessions(first_end_only=False)
SESSIONS_FIRST_END_ONLY_SQL = _sessions(first_end_only=True)


def _pct(n: str, d: str, digits: int = 1, zero: str = "NULL") -> str:
    """`n × 100 / d` rounded half up to `digits` decimals, in exact integer arithmetic."""
    scale = 10**digits
    return (
        f"CASE WHEN ({d}) = 0 THEN CAST({zero} AS DOUBLE) "
        f"ELSE CAST(((2 * 100 * {scale} * ({n}) + ({d})) // (2 * ({d}))) AS DOUBLE) / {scale} END"
    )


RAW_TABLE_CTES = f"""
raw AS ({RAW_EVENTS_SQL}),
users AS ({RAW_USERS_SQL}),
mentors AS ({DIM_MENTORS_SQL}),
sessions AS ({FCT_SESSIONS_SQL}),
bookings AS ({FCT_BOOKING_EVENTS_SQL})
"""

CHECK_EVENT_MENTORS_SQL = f"""
WITH raw AS ({RAW_EVENTS_SQL})
SELECT CAST(count(*) AS BIGINT) AS unknown_mentor_events,
       CASE WHEN count(*) > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM raw WHERE mentor_id NOT IN (SELECT mentor_id FROM mentor_tiers)
"""

INGEST_STAGE_SQL = f"""
SELECT 'users_input' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_export
UNION ALL SELECT 'raw_users', count(*) FROM ({RAW_USERS_SQL})
UNION ALL SELECT 'raw_booking_events', count(*) FROM booking_events
UNION ALL SELECT 'raw_mentors', count(*) FROM mentor_tiers
"""

BUILD_WAREHOUSE_SQL = f"""
SELECT 'dim_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({RAW_USERS_SQL})
UNION ALL SELECT 'dim_mentors', count(*) FROM mentor_tiers
UNION ALL SELECT 'fct_sessions', count(*) FROM ({FCT_SESSIONS_SQL})
UNION ALL SELECT 'fct_booking_events', count(*) FROM ({FCT_BOOKING_EVENTS_SQL})
"""

LOAD_AUDIT_SQL = f"""
{INGEST_STAGE_SQL}
UNION ALL {BUILD_WAREHOUSE_SQL}
"""

WAREHOUSE_TABLE_COUNTS_SQL = f"""
SELECT * FROM ({LOAD_AUDIT_SQL}) WHERE table_name <> 'users_input'
"""

CHECK_NEGATIVE_DURATIONS_SQL = f"SELECT * FROM ({FCT_SESSIONS_SQL}) WHERE duration_minutes < 0"

CHECK_SESSION_MENTORS_SQL = f"""
SELECT session_id, mentor_id FROM ({FCT_SESSIONS_SQL})
WHERE mentor_id NOT IN (SELECT mentor_id FROM mentor_tiers)
"""

CHECK_ORPHAN_BOOKINGS_SQL = f"""
WITH users AS ({RAW_USERS_SQL}),
counts AS (
    SELECT CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS BIGINT) AS orphans
    FROM ({FCT_BOOKING_EVENTS_SQL})
)
SELECT total, orphans, {_pct('orphans', 'total', 1, '0.0')} AS orphan_pct,
       CASE WHEN orphans * 100 > 5 * total THEN 'FAIL' ELSE 'PASS' END AS status
FROM counts
"""

QUALITY_GATE_SQL = f"""
SELECT 'negative_durations' AS check_name, CAST(count(*) AS BIGINT) AS violations,
       CASE WHEN count(*) > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM ({CHECK_NEGATIVE_DURATIONS_SQL})
UNION ALL
SELECT 'orphan_bookings', orphans, status FROM ({CHECK_ORPHAN_BOOKINGS_SQL})
UNION ALL
SELECT 'session_mentors', count(*), CASE WHEN count(*) > 0 THEN 'WARNING' ELSE 'PASS' END
FROM ({CHECK_SESSION_MENTORS_SQL})
"""


#: Session rows of known users with their mentor's tier.
_TIERED_SQL = f"SELECT s.*, m.tier FROM ({{sessions}}) s JOIN ({DIM_MENTORS_SQL}) m USING (mentor_id) WHERE user_id IS NOT NULL"


def _rebooking(keys: str, sessions_sql: str, horizon: int = 30, total: str = "total_pairs") -> str:
    """One pass per key: its first session reads the time of the session after it."""
    return f"""
SELECT tier, CAST(count(*) AS BIGINT) AS {total},
       CAST(count_if(following <= started_at + INTERVAL {horizon} DAY) AS BIGINT) AS rebooked,
       {_pct(f'count_if(following <= started_at + INTERVAL {horizon} DAY)', 'count(*)')} AS rebooking_rate_pct
FROM (
    SELECT tier, started_at, row_number() OVER visits AS visit, lead(started_at) OVER visits AS following
    FROM ({_TIERED_SQL.format(sessions=sessions_sql)})
    WINDOW visits AS (PARTITION BY {keys} ORDER BY started_at NULLS LAST, session_id, tier NULLS LAST)
)
WHERE visit = 1 GROUP BY tier
"""


REBOOKING_SAME_MENTOR_SQL = _rebooking("user_id, mentor_id", FCT_SESSIONS_SQL)
REBOOKING_ANY_MENTOR_SQL = _rebooking("user_id", FCT_SESSIONS_SQL, total="total_users")


def _both_variants(sessions_sql: str) -> str:
    return f"""
SELECT 'same_mentor' AS variant, tier, total_pairs AS total, rebooked, rebooking_rate_pct
FROM ({_rebooking("user_id, mentor_id", sessions_sql)})
UNION ALL
SELECT 'any_mentor', tier, total_users, rebooked, rebooking_rate_pct
FROM ({_rebooking("user_id", sessions_sql, total="total_users")})
"""


RETENTION_REPORT_SQL = _both_variants(FCT_SESSIONS_SQL)
REBOOKING_FIRST_END_ONLY_SQL = _both_variants(SESSIONS_FIRST_END_ONLY_SQL)

REBOOKING_BY_HORIZON_SQL = "\nUNION ALL\n".join(
    f"SELECT variant, CAST({h} AS INTEGER) AS horizon_days, tier, total, rebooked, rebooking_rate_pct FROM ("
    f"SELECT 'same_mentor' AS variant, tier, total_pairs AS total, rebooked, rebooking_rate_pct "
    f"FROM ({_rebooking('user_id, mentor_id', FCT_SESSIONS_SQL, h)}) "
    f"UNION ALL SELECT 'any_mentor', tier, total_users, rebooked, rebooking_rate_pct "
    f"FROM ({_rebooking('user_id', FCT_SESSIONS_SQL, h, 'total_users')}))"
    for h in (7, 14, 30, 60, 90)
)

UNMATCHED_SESSION_ENDS_SQL = f"""
SELECT * FROM ({RAW_EVENTS_SQL})
WHERE event_type = 'session_ended'
  AND (user_id, mentor_id, event_timestamp) NOT IN (
      SELECT (user_id, mentor_id, event_timestamp) FROM ({_MARKS_SQL})
      WHERE event_type = 'session_ended' AND owner.at < event_timestamp)
"""

DAILY_ACTIVITY_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE event_type = 'session_started') AS BIGINT) AS sessions_started,
       CAST(count(*) FILTER (WHERE event_type = 'booking_requested') AS BIGINT) AS bookings_requested
FROM ({RAW_EVENTS_SQL}) WHERE event_timestamp IS NOT NULL
GROUP BY 1
"""

HEAVY_USERS_SQL = f"""
WITH raw AS ({RAW_EVENTS_SQL}),
n AS (SELECT count(*) AS n FROM raw),
per_user AS (
    SELECT user_id, count(*) AS events, count(DISTINCT event_type) AS event_types
    FROM raw WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, CAST(events AS BIGINT) AS events, {_pct('events', 'n', 2)} AS share_pct,
       CAST(event_types AS BIGINT) AS event_types
FROM per_user, n WHERE events * 100 > n
"""

EVENT_TYPE_PROFILE_SQL = """
SELECT event_type,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_users,
       CAST(count(*) FILTER (WHERE mentor_id IS NULL) AS BIGINT) AS null_mentors,
       CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_times,
       CASE WHEN event_type IN ('session_started', 'session_ended') THEN 'fct_sessions'
            WHEN event_type IN ('booking_requested', 'booking_confirmed', 'booking_cancelled')
                 THEN 'fct_booking_events'
            ELSE 'none' END AS feeds
FROM booking_events GROUP BY event_type
"""

REPEATED_EVENT_IDS_SQL = """
SELECT event_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS deliveries,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT {'u': user_id, 'm': mentor_id, 't': "timestamp", 'e': event_type,
                       'p': platform, 'q': properties}) = 1 AS same_content
FROM booking_events GROUP BY event_id HAVING count(*) > 1
"""

EVENT_ARRIVAL_LAG_SQL = """
WITH lags AS (
    SELECT event_type,
           epoch_us(ingested_at)
             - epoch_us(CAST(rtrim(replace("timestamp", 'T', ' '), 'Z') AS TIMESTAMP)) AS lag
    FROM booking_events WHERE "timestamp" IS NOT NULL
)
SELECT event_type,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS early,
       CAST(count(*) FILTER (WHERE lag > 3600000000) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE lag > 86400000000) AS BIGINT) AS late_1d,
       CAST(floor(max(lag) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY event_type
"""

DEDUP_EVENT_LOG_SQL = """
SELECT event_id, user_id, mentor_id, "timestamp", event_type, platform, properties, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM booking_events)
WHERE rn = 1
"""

NEW_EVENTS_SINCE_WATERMARK_SQL = f"""
SELECT * FROM ({DEDUP_EVENT_LOG_SQL})
WHERE ingested_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ingested_at <= TIMESTAMPTZ '2025-06-08 00:00:00+00'
"""

BOOKING_FUNNEL_BY_TIER_SQL = f"""
WITH counts AS (
    SELECT m.tier,
           count(*) FILTER (WHERE b.event_type = 'booking_requested') AS requested,
           count(*) FILTER (WHERE b.event_type = 'booking_confirmed') AS confirmed,
           count(*) FILTER (WHERE b.event_type = 'booking_cancelled') AS cancelled
    FROM ({FCT_BOOKING_EVENTS_SQL}) b JOIN ({DIM_MENTORS_SQL}) m ON b.mentor_id = m.mentor_id
    GROUP BY m.tier
)
SELECT tier, CAST(requested AS BIGINT) AS requested, CAST(confirmed AS BIGINT) AS confirmed,
       CAST(cancelled AS BIGINT) AS cancelled,
       {_pct('confirmed', 'requested')} AS confirm_pct, {_pct('cancelled', 'requested')} AS cancel_pct
FROM counts
"""

BOOKING_TO_SESSION_CONVERSION_SQL = f"""
WITH raw AS ({RAW_EVENTS_SQL}),
c AS (
    SELECT user_id, mentor_id, event_timestamp AS confirmed_at FROM raw
    WHERE event_type = 'booking_confirmed'
      AND user_id IS NOT NULL AND mentor_id IS NOT NULL AND event_timestamp IS NOT NULL
),
flagged AS (
    SELECT date_trunc('month', confirmed_at)::DATE AS month,
           EXISTS (SELECT 1 FROM raw s WHERE s.event_type = 'session_started'
                   AND s.user_id = c.user_id AND s.mentor_id = c.mentor_id
                   AND s.event_timestamp >= c.confirmed_at AND s.event_timestamp <= c.confirmed_at + INTERVAL 14 DAY) AS ok
    FROM c
),
counts AS (SELECT month, count(*) AS confirmations, count(*) FILTER (WHERE ok) AS converted FROM flagged GROUP BY month)
SELECT month, CAST(confirmations AS BIGINT) AS confirmations, CAST(converted AS BIGINT) AS converted,
       {_pct('converted', 'confirmations')} AS conversion_pct
FROM counts
"""

CANCELLATION_RATE_BY_MENTOR_SQL = f"""
WITH counts AS (
    SELECT mentor_id,
           count(*) FILTER (WHERE event_type = 'booking_requested') AS requested,
           count(*) FILTER (WHERE event_type = 'booking_cancelled') AS cancelled
    FROM ({FCT_BOOKING_EVENTS_SQL}) WHERE mentor_id IS NOT NULL GROUP BY mentor_id
)
SELECT mentor_id, CAST(requested AS BIGINT) AS requested, CAST(cancelled AS BIGINT) AS cancelled,
       {_pct('cancelled', 'requested')} AS cancel_pct,
       mentor_id IN (SELECT mentor_id FROM mentor_tiers WHERE mentor_id IS NOT NULL) AS listed
FROM counts
"""

ORPHAN_BOOKING_USERS_SQL = f"""
SELECT user_id,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE event_type = 'booking_requested') AS BIGINT) AS requested,
       CAST(count(*) FILTER (WHERE event_type = 'booking_confirmed') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE event_type = 'booking_cancelled') AS BIGINT) AS cancelled,
       max(event_timestamp) AS last_booking_at
FROM ({FCT_BOOKING_EVENTS_SQL}) b
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({RAW_USERS_SQL}) u WHERE u.user_id = b.user_id)
GROUP BY user_id
"""

SESSION_GAP_DISTRIBUTION_SQL = f"""
WITH s AS (
    SELECT user_id, mentor_id, started_at,
           lag(started_at) OVER (PARTITION BY user_id, mentor_id ORDER BY started_at, session_id) AS prev
    FROM ({FCT_SESSIONS_SQL})
    WHERE user_id IS NOT NULL AND mentor_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT CAST((epoch_us(started_at) - epoch_us(prev)) // 86400000000 AS BIGINT) AS gap_days,
       CAST(count(*) AS BIGINT) AS gaps,
       CAST(count(DISTINCT (user_id, mentor_id)) AS BIGINT) AS pairs
FROM s WHERE prev IS NOT NULL GROUP BY 1
"""

COMPANY_ENGAGEMENT_SQL = f"""
WITH u AS (SELECT user_id, min(company_id) AS company_id FROM ({RAW_USERS_SQL}) GROUP BY user_id),
s AS ({FCT_SESSIONS_SQL})
SELECT u.company_id,
       CAST(count(DISTINCT u.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS users_with_sessions,
       CAST(count(DISTINCT s.session_id) AS BIGINT) AS sessions,
       CAST(coalesce(sum(s.duration_minutes), 0) AS BIGINT) AS minutes
FROM u LEFT JOIN s ON s.user_id = u.user_id
GROUP BY u.company_id
"""

MENTOR_LOYALTY_SQL = f"""
WITH s AS (SELECT * FROM ({FCT_SESSIONS_SQL}) WHERE user_id IS NOT NULL AND mentor_id IS NOT NULL),
per_pair AS (SELECT user_id, mentor_id, count(DISTINCT session_id) AS n FROM s GROUP BY ALL),
per_user AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(DISTINCT mentor_id) AS mentors
             FROM s GROUP BY user_id HAVING count(DISTINCT session_id) >= 2),
top AS (SELECT user_id, mentor_id AS top_mentor, n AS top_sessions,
               row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mentor_id) AS rn FROM per_pair)
SELECT p.user_id, CAST(p.sessions AS BIGINT) AS sessions, CAST(p.mentors AS BIGINT) AS mentors,
       t.top_mentor, CAST(t.top_sessions AS BIGINT) AS top_sessions,
       {_pct('t.top_sessions', 'p.sessions')} AS loyalty_pct
FROM per_user p JOIN top t ON t.user_id = p.user_id AND t.rn = 1
"""

_JOINED_SESSIONS = f"""
SELECT s.*, m.tier FROM ({FCT_SESSIONS_SQL}) s JOIN ({DIM_MENTORS_SQL}) m ON s.mentor_id = m.mentor_id
"""

SESSION_DURATION_BY_TIER_SQL = f"""
SELECT tier,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ended_at IS NULL) AS BIGINT) AS open_rows,
       CAST(count(*) FILTER (WHERE ended_at IS NOT NULL) AS BIGINT) AS measured,
       CAST(min(duration_minutes) FILTER (WHERE ended_at IS NOT NULL) AS BIGINT) AS min_minutes,
       CAST(max(duration_minutes) FILTER (WHERE ended_at IS NOT NULL) AS BIGINT) AS max_minutes,
       CAST(sum(duration_minutes) FILTER (WHERE ended_at IS NOT NULL) AS BIGINT) AS total_minutes,
       avg(duration_minutes) FILTER (WHERE ended_at IS NOT NULL) AS avg_minutes
FROM ({_JOINED_SESSIONS}) GROUP BY tier
"""

SESSION_DURATION_QUANTILES_SQL = f"""
WITH j AS ({_JOINED_SESSIONS}),
m AS (SELECT tier, duration_minutes AS v,
             count(*) OVER (PARTITION BY tier ORDER BY duration_minutes) AS cum,
             count(*) OVER (PARTITION BY tier) AS measured
      FROM j WHERE ended_at IS NOT NULL),
q AS (SELECT tier, max(measured) AS measured,
             min(v) FILTER (WHERE cum * 100 >= measured * 50) AS p50,
             min(v) FILTER (WHERE cum * 100 >= measured * 90) AS p90
      FROM m GROUP BY tier)
SELECT t.tier, CAST(coalesce(q.measured, 0) AS BIGINT) AS measured,
       CAST(q.p50 AS DOUBLE) AS p50_minutes, CAST(q.p90 AS DOUBLE) AS p90_minutes
FROM (SELECT DISTINCT tier FROM j) t LEFT JOIN q ON t.tier IS NOT DISTINCT FROM q.tier
"""

SESSIONS_PER_USER_HISTOGRAM_SQL = f"""
WITH per_user AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions FROM ({FCT_SESSIONS_SQL})
    WHERE user_id IS NOT NULL GROUP BY user_id
),
n AS (SELECT count(*) AS n FROM per_user),
h AS (SELECT sessions, count(*) AS users FROM per_user GROUP BY sessions)
SELECT CAST(sessions AS BIGINT) AS sessions, CAST(users AS BIGINT) AS users,
       {_pct('users', 'n', 2)} AS share_pct
FROM h, n
"""

USER_SESSION_SUMMARY_SQL = f"""
SELECT user_id, min(started_at) AS first_session_at, max(started_at) AS last_session_at,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT mentor_id) AS BIGINT) AS mentors,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes
FROM ({FCT_SESSIONS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT user_id, date_trunc('month', started_at)::DATE AS month FROM ({FCT_SESSIONS_SQL})
           WHERE user_id IS NOT NULL AND started_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM s GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, s.month) AS INTEGER) AS months_since,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS active_users,
       CAST(any_value(z.cohort_size) AS BIGINT) AS cohort_size
FROM s JOIN c ON s.user_id = c.user_id JOIN sizes z ON z.cohort_month = c.cohort_month
GROUP BY 1, 2
"""

OPEN_SESSIONS_BY_MONTH_SQL = f"""
WITH per_start AS (
    SELECT session_id, date_trunc('month', started_at)::DATE AS month,
           count(*) AS rows, count(ended_at) AS with_end
    FROM ({FCT_SESSIONS_SQL}) GROUP BY 1, 2
),
agg AS (
    SELECT month, count(DISTINCT session_id) AS starts,
           count(DISTINCT session_id) FILTER (WHERE with_end = 0) AS open_starts,
           count(DISTINCT session_id) FILTER (WHERE rows > 1) AS multi_end_starts
    FROM per_start GROUP BY month
)
SELECT month, CAST(starts AS BIGINT) AS starts, CAST(open_starts AS BIGINT) AS open_starts,
       {_pct('open_starts', 'starts')} AS open_pct, CAST(multi_end_starts AS BIGINT) AS multi_end_starts
FROM agg
"""

MENTOR_MONTHLY_BILLING_SQL = f"""
WITH rates AS (
    SELECT mentor_id,
           CASE WHEN count(DISTINCT hourly_rate) = 1 THEN max(hourly_rate) END AS hourly_rate
    FROM mentor_tiers GROUP BY mentor_id
),
s AS (
    SELECT mentor_id, date_trunc('month', started_at)::DATE AS month,
           count(DISTINCT session_id) AS sessions, sum(duration_minutes) AS minutes
    FROM ({FCT_SESSIONS_SQL})
    WHERE started_at IS NOT NULL AND mentor_id IN (SELECT mentor_id FROM mentor_tiers)
    GROUP BY 1, 2
)
SELECT s.mentor_id, s.month, CAST(s.sessions AS BIGINT) AS sessions, CAST(s.minutes AS BIGINT) AS minutes,
       CAST(r.hourly_rate AS BIGINT) AS hourly_rate,
       CAST(s.minutes * r.hourly_rate AS DOUBLE) / 60 AS amount
FROM s JOIN rates r ON r.mentor_id = s.mentor_id
"""

TOP_MENTORS_BY_SESSIONS_SQL = f"""
WITH per AS (
    SELECT m.tier, s.mentor_id, count(DISTINCT s.session_id) AS sessions
    FROM ({FCT_SESSIONS_SQL}) s JOIN (SELECT DISTINCT mentor_id, tier FROM mentor_tiers) m
      ON s.mentor_id = m.mentor_id
    GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tier ORDER BY sessions DESC, mentor_id) AS rank FROM per)
SELECT tier, CAST(rank AS INTEGER) AS rank, mentor_id, CAST(sessions AS BIGINT) AS sessions
FROM ranked WHERE rank <= 10
"""

MENTOR_OVERLAPPING_SESSIONS_SQL = f"""
WITH s AS (SELECT * FROM ({SESSIONS_FIRST_END_ONLY_SQL})
           WHERE mentor_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT a.mentor_id, a.session_id AS session_a, b.session_id AS session_b,
       a.user_id AS user_a, b.user_id AS user_b,
       CAST((epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, b.started_at)))
            // 1000000 AS BIGINT) AS overlap_seconds
FROM s a JOIN s b ON a.mentor_id = b.mentor_id AND a.session_id < b.session_id
WHERE a.started_at < b.ended_at AND b.started_at < a.ended_at
"""

UNKNOWN_MENTOR_IDS_SQL = f"""
WITH e AS (
    SELECT mentor_id, count(*) AS events, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
    FROM ({RAW_EVENTS_SQL}) WHERE mentor_id IS NOT NULL GROUP BY mentor_id
),
listed AS (SELECT DISTINCT mentor_id FROM mentor_tiers WHERE mentor_id IS NOT NULL)
SELECT e.mentor_id, CAST(e.events AS BIGINT) AS events, e.first_seen, e.last_seen,
       (SELECT min(l.mentor_id) FROM listed l
        WHERE lower(regexp_replace(l.mentor_id, '^\\s+|\\s+$', '', 'g'))
            = lower(regexp_replace(e.mentor_id, '^\\s+|\\s+$', '', 'g'))) AS near_match
FROM e WHERE e.mentor_id NOT IN (SELECT mentor_id FROM listed)
"""

USER_CONFLICTS_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS versions,
       list_sort(coalesce(list(DISTINCT status) FILTER (WHERE status IS NOT NULL), [])) AS statuses,
       list_sort(coalesce(list(DISTINCT company_id) FILTER (WHERE company_id IS NOT NULL), [])) AS companies,
       list_sort(coalesce(list(DISTINCT signup_date) FILTER (WHERE signup_date IS NOT NULL), [])) AS signup_dates
FROM ({RAW_USERS_SQL}) GROUP BY user_id HAVING count(*) > 1
"""

MENTOR_LISTING_CONFLICTS_SQL = """
WITH g AS (
    SELECT mentor_id, count(*) AS listings,
           list_sort(coalesce(list(DISTINCT tier) FILTER (WHERE tier IS NOT NULL), [])) AS tiers,
           list_sort(coalesce(list(DISTINCT CAST(hourly_rate AS BIGINT)) FILTER (WHERE hourly_rate IS NOT NULL), []))
               AS rates
    FROM mentor_tiers GROUP BY mentor_id HAVING count(*) > 1
)
SELECT mentor_id, CAST(listings AS BIGINT) AS listings, tiers, rates,
       len(tiers) > 1 OR len(rates) > 1 AS conflicting
FROM g
"""

MENTOR_RATE_MISMATCHES_SQL = """
SELECT * FROM (
    SELECT mentor_id, tier, CAST(hourly_rate AS BIGINT) AS hourly_rate,
           CASE WHEN tier IS NULL OR tier NOT IN ('Gold', 'Silver', 'Bronze') THEN 'unknown_tier'
                WHEN hourly_rate IS NULL THEN 'missing_rate'
                WHEN hourly_rate <> CASE tier WHEN 'Gold' THEN 200 WHEN 'Silver' THEN 100 ELSE 50 END
                     THEN 'off_price' END AS problem
    FROM mentor_tiers
) WHERE problem IS NOT NULL
"""

REBOOKING_BY_MENTOR_SQL = f"""
SELECT mentor_id, CAST(count(*) AS BIGINT) AS total_pairs,
       CAST(count_if(following <= started_at + INTERVAL 30 DAY) AS BIGINT) AS rebooked,
       {_pct('count_if(following <= started_at + INTERVAL 30 DAY)', 'count(*)')} AS rebooking_rate_pct
FROM (
    SELECT mentor_id, started_at, row_number() OVER visits AS visit, lead(started_at) OVER visits AS following
    FROM ({FCT_SESSIONS_SQL})
    WHERE user_id IS NOT NULL AND mentor_id IN (SELECT mentor_id FROM mentor_tiers)
    WINDOW visits AS (PARTITION BY user_id, mentor_id ORDER BY started_at NULLS LAST, session_id)
)
WHERE visit = 1 GROUP BY mentor_id
"""

#: Each user's first session with what the next one, if any, looks like.
_ANY_MENTOR_USERS = f"""
SELECT user_id, tier, mentor_id AS first_mentor, next.tier AS second_tier, next.mentor_id AS second_mentor,
       next IS NOT NULL AS has_second, coalesce(next.at <= started_at + INTERVAL 30 DAY, false) AS rebooked
FROM (
    SELECT *, row_number() OVER visits AS visit,
           lead({{'tier': tier, 'mentor_id': mentor_id, 'at': started_at}}) OVER visits AS next
    FROM ({_TIERED_SQL.format(sessions=FCT_SESSIONS_SQL)})
    WINDOW visits AS (PARTITION BY user_id ORDER BY started_at NULLS LAST, session_id, tier NULLS LAST)
)
WHERE visit = 1
"""


def _any_mentor_rates(group_sql: str, group_cols: str, joins: str) -> str:
    return f"""
WITH a AS ({_ANY_MENTOR_USERS}),
g AS (SELECT {group_sql}, count(*) AS total_users, count(*) FILTER (WHERE a.rebooked) AS rebooked
      FROM a {joins} GROUP BY ALL)
SELECT {group_cols}, CAST(total_users AS BIGINT) AS total_users, CAST(rebooked AS BIGINT) AS rebooked,
       {_pct('rebooked', 'total_users')} AS rebooking_rate_pct
FROM g
"""


REBOOKING_BY_SIGNUP_MONTH_SQL = _any_mentor_rates(
    "u.signup_month, a.tier",
    "signup_month, tier",
    f"LEFT JOIN (SELECT user_id, date_trunc('month', min(signup_date))::DATE AS signup_month "
    f"FROM ({RAW_USERS_SQL}) GROUP BY user_id) u ON u.user_id = a.user_id",
)

REBOOKING_BY_USER_STATUS_SQL = _any_mentor_rates(
    "coalesce(u.status, 'unknown') AS status, a.tier",
    "status, tier",
    f"""LEFT JOIN (
        SELECT user_id,
               CASE count(DISTINCT lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')))
                    WHEN 0 THEN 'unknown'
                    WHEN 1 THEN min(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')))
                    ELSE 'conflicting' END AS status
        FROM ({RAW_USERS_SQL}) GROUP BY user_id) u ON u.user_id = a.user_id""",
)

REBOOKING_BY_COMPANY_SQL = f"""
WITH a AS ({_ANY_MENTOR_USERS}),
u AS (SELECT user_id, min(company_id) AS company_id FROM ({RAW_USERS_SQL}) GROUP BY user_id),
per_user AS (
    SELECT x.user_id, count(DISTINCT x.session_id) AS sessions
    FROM ({FCT_SESSIONS_SQL}) x JOIN ({DIM_MENTORS_SQL}) m ON x.mentor_id = m.mentor_id
    WHERE x.user_id IS NOT NULL GROUP BY x.user_id
),
g AS (
    SELECT u.company_id, count(*) AS total_users, count(*) FILTER (WHERE a.rebooked) AS rebooked,
           coalesce(sum(p.sessions), 0) AS sessions
    FROM a LEFT JOIN u ON u.user_id = a.user_id LEFT JOIN per_user p ON p.user_id = a.user_id
    GROUP BY u.company_id
)
SELECT company_id, CAST(total_users AS BIGINT) AS total_users, CAST(rebooked AS BIGINT) AS rebooked,
       {_pct('rebooked', 'total_users')} AS rebooking_rate_pct, CAST(sessions AS BIGINT) AS sessions
FROM g
"""

TIER_TRANSITION_COUNTS_SQL = f"""
WITH a AS ({_ANY_MENTOR_USERS})
SELECT tier AS first_tier, second_tier,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE first_mentor = second_mentor) AS BIGINT) AS same_mentor,
       CAST(count(*) FILTER (WHERE rebooked) AS BIGINT) AS within_30_days
FROM a WHERE has_second GROUP BY 1, 2
"""

REBOOKING_RATE_INTERVALS_SQL = f"""
WITH r AS ({REBOOKING_SAME_MENTOR_SQL}),
p AS (SELECT tier, total_pairs, rebooked, CAST(total_pairs AS DOUBLE) AS n,
             CAST(rebooked AS DOUBLE) / total_pairs AS p, 1.959964 AS z FROM r)
SELECT tier, total_pairs, rebooked, 100 * p AS rate_pct,
       100 * ((p + z * z / (2 * n)) / (1 + z * z / n)
              - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)) AS lower_pct,
       100 * ((p + z * z / (2 * n)) / (1 + z * z / n)
              + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)) AS upper_pct
FROM p
"""

ARCHIVE_EVENTS_BY_DAY_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM ({RAW_EVENTS_SQL}) GROUP BY 1
"""

RETENTION_ANSWER_SQL = f"""
WITH r AS ({RETENTION_REPORT_SQL}),
w AS (
    SELECT variant,
           max(rebooking_rate_pct) FILTER (WHERE tier = 'Gold') AS gold_rate_pct,
           max(rebooking_rate_pct) FILTER (WHERE tier = 'Silver') AS silver_rate_pct,
           max(rebooking_rate_pct) FILTER (WHERE tier = 'Bronze') AS bronze_rate_pct,
           max(rebooked / total) FILTER (WHERE tier = 'Gold') AS gold,
           max(rebooked / total) FILTER (WHERE tier = 'Silver') AS silver,
           max(rebooked / total) FILTER (WHERE tier = 'Bronze') AS bronze
    FROM r GROUP BY variant
)
SELECT variant, gold_rate_pct, silver_rate_pct, bronze_rate_pct,
       CASE WHEN silver > 0 THEN round(gold / silver, 2) END AS gold_over_silver,
       gold > silver AND gold > bronze AS gold_retains_best
FROM w
"""

PLATFORM_ACTIVITY_SQL = """
SELECT platform,
       date_trunc('month', CAST(rtrim(replace("timestamp", 'T', ' '), 'Z') AS TIMESTAMP))::DATE AS month,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT replace(user_id, '"', '')) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE event_type = 'session_started') AS BIGINT) AS sessions_started,
       CAST(count(*) FILTER (WHERE event_type = 'booking_requested') AS BIGINT) AS bookings_requested
FROM booking_events GROUP BY 1, 2
"""

SESSION_METRICS_CUBE_SQL = f"""
WITH tiers AS (
    SELECT mentor_id, CASE WHEN count(DISTINCT tier) = 1 THEN min(tier) END AS tier FROM ({DIM_MENTORS_SQL}) GROUP BY 1
),
companies AS (SELECT user_id, min(company_id) AS company_id FROM ({RAW_USERS_SQL}) GROUP BY 1),
s AS (
    SELECT f.*, CAST(date_trunc('month', started_at) AS DATE) AS month, tier, company_id
    FROM ({FCT_SESSIONS_SQL}) f LEFT JOIN tiers USING (mentor_id) LEFT JOIN companies USING (user_id)
    WHERE started_at IS NOT NULL
)
SELECT grouping(month) = 0 AS by_month, grouping(tier) = 0 AS by_tier, grouping(company_id) = 0 AS by_company,
       month, tier, company_id, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM s GROUP BY CUBE (month, tier, company_id)
"""

_MODEL_SQL = {
    "dim_users": RAW_USERS_SQL, "dim_mentors": DIM_MENTORS_SQL, "fct_sessions": FCT_SESSIONS_SQL, "fct_booking_events": FCT_BOOKING_EVENTS_SQL,
}


def _test(table: str, column: str, test: str, fails: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test, (SELECT count(*) FROM {table} t WHERE {fails}) AS failures"


def _table_tests() -> str:
    """One query for each test, over all four tables."""
    columns = {
        "dim_users": "user_id company_id signup_date status",
        "dim_mentors": "mentor_id tier hourly_rate",
        "fct_sessions": "session_id user_id mentor_id started_at duration_minutes",
        "fct_booking_events": "event_id user_id mentor_id event_timestamp event_type",
    }
    tests = [_test(t, c, "not_null", f"{c} IS NULL") for t, names in columns.items() for c in names.split()]
    for table, names in columns.items():
        key = names.split()[0]
        tests.append(_test(table, key, "unique", f"{key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)"))
    tests.append(_test("dim_users", "status", "accepted_values", "status NOT IN ('active', 'churned')"))
    tests.append(_test("dim_mentors", "tier", "accepted_values", "tier NOT IN ('Gold', 'Silver', 'Bronze')"))
    for table in ("fct_sessions", "fct_booking_events"):
        for column, parent in (("user_id", "dim_users"), ("mentor_id", "dim_mentors")):
            known = f"SELECT {column} FROM {parent} WHERE {column} IS NOT NULL"
            tests.append(_test(table, column, "relationships", f"{column} IS NOT NULL AND {column} NOT IN ({known})"))
    tests.append(_test("fct_sessions", "duration_minutes", "not_negative", "duration_minutes < 0"))
    return " UNION ALL ".join(tests)


WAREHOUSE_TEST_SUITE_SQL = f"""
WITH {", ".join(f"{name} AS ({statement})" for name, statement in _MODEL_SQL.items())},
gate AS ({CHECK_ORPHAN_BOOKINGS_SQL})
SELECT table_name, column_name, test, failures,
       CASE WHEN table_name = 'fct_booking_events' AND column_name = 'user_id' AND test = 'relationships' THEN (SELECT status FROM gate)
            WHEN failures = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM ({_table_tests()})
"""
