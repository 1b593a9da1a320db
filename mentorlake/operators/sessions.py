"""Mentoring sessions rebuilt from start and end events.

Pairing rule (the warehouse's definition): per (user_id, mentor_id), starts are ordered
by time (nulls last) and event id; a start at time t owns every end of the pair with
t < end < n, n being the next start's time (unbounded when there is none or it is null).
An end therefore belongs to the latest start strictly before it, unless some start of
the pair lies exactly at the end's time, in which case no start owns it.  A start with
no end gets a null `ended_at` and the default duration; a start with several ends gives
one row per end.

The plan is an as-of sweep rather than the literal interval join, which compares every
start with every end of a pair.  The time axis of each pair is cut into buckets (days):

1. a small aggregate summarises every (pair, bucket) and a window over those summaries finds
   the few sessions that run past midnight; the start of such a session joins the day of
   its end, and the first such end joins the day of its start;
2. one shuffle on (pair, bucket) sorts starts and ends once; a running
   `max(struct(time, id))` hands each end the latest start at or before it, and each start
   looks ahead to the next start or owned end, whichever comes first.

A task sorts short rows once, so its memory stays small, and a hot user or mentor pair is
spread over its days instead of landing in one task.  Starts without a user, mentor or time
never own an end and skip the sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorlake.functions import minute_boundaries
from mentorlake.operators.models import SESSION_ENDED, SESSION_STARTED

SESSION_COLUMNS = ["session_id", "user_id", "mentor_id", "started_at", "ended_at", "duration_minutes"]
DEFAULT_MINUTES = 30

_PAIR = ["user_id", "mentor_id"]

def _keyed(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("user_id").isNotNull() & F.col("mentor_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNull() | F.col("mentor_id").isNull() | F.col("event_timestamp").isNull())


def _open_unkeyed(raw_events: DataFrame, start_type: str) -> DataFrame:
    """Starts without a user, mentor or time, as sessions without an end."""
    return _unkeyed(raw_events.where(F.col("event_type") == start_type)).select(
        F.col("event_id").alias("session_id"),
        *_PAIR,
        F.col("event_timestamp").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"),
    )


def _sweep(raw_events: DataFrame, start_type: str, end_type: str) -> DataFrame:
    """Keyed starts and ends with what each finds in the order of its pair.

    Columns: pair, `t`, `kind` (0 start, 1 end), `id`, `latest` (of an end: the latest start at or
    before it), `owned` (of an end: whether that start owns it) and `first_end` (of a start: the first
    end it owns).
    """
    marks = _keyed(raw_events.where(F.col("event_type").isin(start_type, end_type))).select(
        *_PAIR,
        F.to_date("event_timestamp").alias("bucket"),
        F.col("event_timestamp").alias("t"),
        F.when(F.col("event_type") == start_type, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
        F.col("event_id").alias("id"),
    )
    is_start = F.col("kind") == 0
    start = F.when(is_start, F.struct("t", "id"))

    per_bucket = marks.groupBy(*_PAIR, "bucket").agg(
        F.max(start).alias("last_s"),
        F.min(F.when(is_start, F.col("t"))).alias("first_st"),
        F.min(F.when(~is_start, F.col("t"))).alias("first_et"),
    )
    days = Window.partitionBy(*_PAIR).orderBy("bucket")
    # An end before the day's first start may belong to a start of an earlier day.
    leading_end = F.when(F.col("first_st").isNull() | (F.col("first_et") < F.col("first_st")), F.col("first_et"))
    carried = per_bucket.select(
        *_PAIR,
        "bucket",
        F.col("last_s").isNotNull().alias("has_start"),
        leading_end.alias("leading_end"),
        F.max("last_s").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.lead(F.struct("bucket", leading_end.alias("t"))).over(days).alias("next_day"),
    )
    rows = carried.select(
        *_PAIR,
        F.explode(
            F.array(
                F.when(F.col("leading_end").isNotNull() & F.col("earlier").isNotNull(),
                       F.struct("bucket", F.col("earlier.t").alias("t"), F.lit(0).alias("kind"), F.col("earlier.id").alias("id"))),
                F.when(F.col("has_start") & F.col("next_day.t").isNotNull(),
                       F.struct("bucket", F.col("next_day.t").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("id"))),
            )
        ).alias("row"),
    ).where("row IS NOT NULL").select(*_PAIR, "row.*", F.lit(True).alias("carried"))

    order = Window.partitionBy(*_PAIR, "bucket").orderBy("t", "kind", "id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = (F.col("kind") == 1) & F.col("latest").isNotNull() & (F.col("latest.t") < F.col("t"))
    swept = marks.withColumn("carried", F.lit(False)).unionByName(rows).withColumn("latest", F.max(start).over(upto))
    # After a start comes the next start or the first end that it owns; other ends are skipped.
    turn = F.when(is_start | owned, F.struct(F.when(~is_start, F.col("t")).alias("end")))
    ahead = F.expr(f"lead(turn) IGNORE NULLS OVER (PARTITION BY {', '.join(_PAIR)}, bucket ORDER BY t, kind, id)")
    seen = swept.select("*", owned.alias("owned"), turn.alias("turn")).withColumn("ahead", ahead)
    return seen.where(~F.col("carried")).select(*_PAIR, "t", "kind", "id", "latest", "owned", F.when(is_start, F.col("ahead.end")).alias("first_end"))


def build_sessions(
    raw_events: DataFrame,
    default_minutes: int = DEFAULT_MINUTES,
    first_end_only: bool = False,
    start_type: str = SESSION_STARTED,
    end_type: str = SESSION_ENDED,
) -> DataFrame:
    """The session fact: one row per (start, owned end), or one open row per start.

    An end gives a row when a start owns it; a start gives an open row with the default duration
    when it owns no end.  With `first_end_only` each start gives one row with the first end it owns.
    Identical start rows (one event delivered twice) are ordered ties: the earlier copy has an empty
    interval and stays open, the last owns the ends.  Starts with a null key or time stay open.
    """
    swept = _sweep(raw_events, start_type, end_type)
    is_start = F.col("kind") == 0
    if first_end_only:
        keyed = swept.where(is_start).select(
            F.col("id").alias("session_id"), *_PAIR, F.col("t").alias("started_at"), F.col("first_end").alias("ended_at")
        )
    else:
        keyed = swept.where(F.col("owned") | (is_start & F.col("first_end").isNull())).select(
            F.when(is_start, F.col("id")).otherwise(F.col("latest.id")).alias("session_id"),
            *_PAIR,
            F.when(is_start, F.col("t")).otherwise(F.col("latest.t")).alias("started_at"),
            F.when(~is_start, F.col("t")).alias("ended_at"),
        )
    out = keyed.unionByName(_open_unkeyed(raw_events, start_type))
    return out.select(
        "session_id",
        *_PAIR,
        "started_at",
        "ended_at",
        F.coalesce(minute_boundaries("started_at", "ended_at"), F.lit(default_minutes))
        .cast("bigint")
        .alias("duration_minutes"),
    )


def unmatched_ends(raw_events: DataFrame, start_type: str = SESSION_STARTED, end_type: str = SESSION_ENDED) -> DataFrame:
    """End events that no start owns, with their five raw columns.

    An end is unowned when its key or time is null, when no start of its pair lies before
    it, or when a start of its pair lies exactly at its time.
    """
    keyed_ends = _sweep(raw_events, start_type, end_type).where((F.col("kind") == 1) & ~F.col("owned")).select(
        F.col("id").alias("event_id"), *_PAIR, F.col("t").alias("event_timestamp"), F.lit(end_type).alias("event_type")
    )
    unkeyed = _unkeyed(raw_events.where(F.col("event_type") == end_type)).select("event_id", *_PAIR, "event_timestamp", "event_type")
    return keyed_ends.unionByName(unkeyed)


def fifo_sessions(
    raw_events: DataFrame,
    default_minutes: int = DEFAULT_MINUTES,
    start_type: str = SESSION_STARTED,
    end_type: str = SESSION_ENDED,
) -> DataFrame:
    """Sessions paired first-in-first-out: each end closes the oldest open start before it.

    Walking a pair's starts and ends in time order, let A_j be the number of starts
    strictly before end j and P_j the number of starts closed after it.  Then
    P_j = min(P_{j-1} + 1, A_j), whose closed form P_j = j + min(0, min_{i<=j}(A_i - i))
    is a running minimum: end j closes start number P_j exactly when P_j > P_{j-1}.

    The running counts and minimum decompose over day buckets: a sweep within each
    (pair, day) gives local counts and a local minimum, a window over the pair's per-day
    summaries (one row per day) carries the earlier days' totals in, and an equi-join on
    (pair, start rank) pairs each closing end with its start.  A hot pair is spread over
    its days.
    """
    ev = raw_events.select("event_id", "user_id", "mentor_id", "event_timestamp", "event_type")
    # k = 1 for a start, 0 for an end: ends sort first at equal time, so a running count
    # of starts at an end counts only strictly earlier starts.
    marks = _keyed(ev.where(F.col("event_type").isin(start_type, end_type))).select(
        *_PAIR,
        F.to_date("event_timestamp").alias("bucket"),
        F.col("event_timestamp").alias("t"),
        F.when(F.col("event_type") == start_type, F.lit(1)).otherwise(F.lit(0)).alias("k"),
        F.col("event_id").alias("id"),
    )
    order = Window.partitionBy(*_PAIR, "bucket").orderBy("t", "k", "id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    counted = marks.select(
        "*",
        F.sum("k").over(upto).alias("a_loc"),
        F.sum(1 - F.col("k")).over(upto).alias("j_loc"),
    )
    slack = F.when(F.col("k") == 0, F.col("a_loc") - F.col("j_loc"))
    local = counted.select(
        "*", F.min(slack).over(upto).alias("m_now_loc"), F.min(slack).over(before).alias("m_before_loc")
    )

    summary = local.groupBy(*_PAIR, "bucket").agg(
        F.sum("k").alias("n_s"), F.sum(1 - F.col("k")).alias("n_e"), F.min(slack).alias("m_loc")
    )
    by_day = Window.partitionBy(*_PAIR).orderBy("bucket")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    totals = summary.select(
        *_PAIR,
        "bucket",
        "m_loc",
        F.coalesce(F.sum("n_s").over(earlier), F.lit(0)).alias("s_before"),
        F.coalesce(F.sum("n_e").over(earlier), F.lit(0)).alias("e_before"),
    )
    carry = totals.select(
        *_PAIR,
        "bucket",
        "s_before",
        "e_before",
        F.min(F.col("s_before") - F.col("e_before") + F.col("m_loc")).over(earlier).alias("m_carry"),
    )
    joined = local.join(carry, [*_PAIR, "bucket"])

    offset = F.col("s_before") - F.col("e_before")
    j = F.col("e_before") + F.col("j_loc")
    m_now = F.least(F.col("m_carry"), offset + F.col("m_now_loc"))
    m_before = F.least(F.col("m_carry"), offset + F.col("m_before_loc"))
    closes = (
        joined.where(F.col("k") == 0)
        .select(
            *_PAIR,
            F.col("t").alias("ended_at"),
            (j + F.least(F.lit(0), m_now)).alias("p_now"),
            (j - 1 + F.least(F.lit(0), F.coalesce(m_before, F.lit(0)))).alias("p_before"),
        )
        .where(F.col("p_now") > F.col("p_before"))
        .select(*_PAIR, F.col("p_now").alias("rank"), "ended_at")
    )
    ranked_starts = joined.where(F.col("k") == 1).select(
        *_PAIR,
        F.col("id").alias("session_id"),
        F.col("t").alias("started_at"),
        (F.col("s_before") + F.col("a_loc")).alias("rank"),
    )
    keyed_rows = ranked_starts.join(closes, [*_PAIR, "rank"], "left").select(
        "session_id", *_PAIR, "started_at", "ended_at"
    )
    return keyed_rows.unionByName(_open_unkeyed(ev, start_type)).select(
        "session_id",
        *_PAIR,
        "started_at",
        "ended_at",
        F.coalesce(minute_boundaries("started_at", "ended_at"), F.lit(default_minutes))
        .cast("bigint")
        .alias("duration_minutes"),
    )
