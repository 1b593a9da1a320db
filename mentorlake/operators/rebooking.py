"""Rebooking: did a key's second session start within a horizon of its first?

The key is (user_id, mentor_id) for same-mentor rebooking and user_id for any-mentor
rebooking.  Sessions are joined to the mentor dimension first, so sessions of unlisted
mentors drop out before ranking and a mentor listed twice gives each session once per
listing.  Rows are ranked by start time (nulls last), session id, then tier (nulls last).

Only ranks 1 and 2 matter.  `row_number() <= 2` lets Spark insert a partial top-2 limit
before the shuffle, so a hot key (a shared demo login holding a tenth of all events)
ships at most two rows per map task instead of its whole history.  The two rows are then
folded into one row per key by an aggregate that reuses the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorlake.functions import days_interval, pct

SAME_MENTOR = "same_mentor"
ANY_MENTOR = "any_mentor"
VARIANT_KEYS = {SAME_MENTOR: ["user_id", "mentor_id"], ANY_MENTOR: ["user_id"]}
DEFAULT_HORIZON_DAYS = 30


def sessions_with_tier(sessions: DataFrame, mentors: DataFrame) -> DataFrame:
    """Session rows joined to listed mentors on exact id (one row per listing)."""
    return sessions.join(mentors.select("mentor_id", "tier"), "mentor_id", "inner")


def first_two(rows: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key with its first and second row (`first`, `second` structs).

    `rows` needs `started_at`, `session_id`, `tier` and the `carry` columns.  Keys with a
    null user are left out.
    """
    fields = ["started_at", "session_id", "tier", *[c for c in carry if c not in ("started_at", "session_id", "tier")]]
    order = Window.partitionBy(*keys).orderBy(
        F.col("started_at").asc_nulls_last(), F.col("session_id").asc(), F.col("tier").asc_nulls_last()
    )
    ranked = (
        rows.where(F.col("user_id").isNotNull())
        .select(*keys, *[c for c in fields if c not in keys], F.row_number().over(order).alias("rn"))
        .where(F.col("rn") <= 2)
    )
    row = F.struct(*[F.col(c) for c in fields])
    ranks = ranked.select(
        *keys, F.when(F.col("rn") == 1, row).alias("first"), F.when(F.col("rn") == 2, row).alias("second")
    )
    return ranks.groupBy(*keys).agg(F.max("first").alias("first"), F.max("second").alias("second"))


def rebooked_within(days: int) -> F.Column:
    """True when the second start lies at most `days` × 24 h after the first (inclusive)."""
    return F.coalesce(
        F.col("second.started_at").isNotNull()
        & F.col("first.started_at").isNotNull()
        & (F.col("second.started_at") <= F.col("first.started_at") + days_interval(days)),
        F.lit(False),
    )


def rate_by(pairs: DataFrame, group: Sequence[str], flag: F.Column, total_name: str) -> DataFrame:
    """Totals, rebooked counts and the rounded rate per group."""
    return (
        pairs.groupBy(*group)
        .agg(F.count(F.lit(1)).alias(total_name), F.count_if(flag).alias("rebooked"))
        .select(
            *group,
            F.col(total_name).cast("bigint").alias(total_name),
            F.col("rebooked").cast("bigint").alias("rebooked"),
            pct("rebooked", total_name).alias("rebooking_rate_pct"),
        )
    )


def rebooking_by_tier(
    sessions: DataFrame,
    mentors: DataFrame,
    variant: str = SAME_MENTOR,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Rebooking rate by the tier of each key's first session, ordered by tier (nulls last)."""
    keys = VARIANT_KEYS[variant]
    total_name = "total_pairs" if variant == SAME_MENTOR else "total_users"
    firsts = first_two(sessions_with_tier(sessions, mentors), keys)
    out = rate_by(
        firsts.select(F.col("first.tier").alias("tier"), "first", "second"),
        ["tier"],
        rebooked_within(horizon_days),
        total_name,
    )
    return out.orderBy(F.col("tier").asc_nulls_last())


def rebooking_by_variant(sessions: DataFrame, mentors: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Both variants as one table: (variant, tier, total, rebooked, rebooking_rate_pct)."""
    parts = []
    for variant in (SAME_MENTOR, ANY_MENTOR):
        total_name = "total_pairs" if variant == SAME_MENTOR else "total_users"
        parts.append(
            rebooking_by_tier(sessions, mentors, variant, horizon_days).select(
                F.lit(variant).alias("variant"),
                "tier",
                F.col(total_name).alias("total"),
                "rebooked",
                "rebooking_rate_pct",
            )
        )
    return parts[0].unionByName(parts[1]).orderBy("variant", F.col("tier").asc_nulls_last())


def rebooking_by_horizons(
    sessions: DataFrame, mentors: DataFrame, horizons: Sequence[int] = (7, 14, 30, 60, 90)
) -> DataFrame:
    """Both variants for several horizons from one ranking per variant."""
    parts = []
    joined = sessions_with_tier(sessions, mentors)
    for variant in (SAME_MENTOR, ANY_MENTOR):
        firsts = first_two(joined, VARIANT_KEYS[variant]).select(
            F.col("first.tier").alias("tier"), "first", "second"
        )
        per_h = firsts.select(
            "tier",
            F.explode(
                F.array(*[F.struct(F.lit(h).alias("h"), rebooked_within(h).alias("ok")) for h in horizons])
            ).alias("x"),
        )
        agg = per_h.groupBy(F.col("x.h").alias("horizon_days"), "tier").agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col("x.ok")).alias("rebooked")
        )
        parts.append(
            agg.select(
                F.lit(variant).alias("variant"),
                F.col("horizon_days").cast("int").alias("horizon_days"),
                "tier",
                F.col("total").cast("bigint").alias("total"),
                F.col("rebooked").cast("bigint").alias("rebooked"),
                pct("rebooked", "total").alias("rebooking_rate_pct"),
            )
        )
    return parts[0].unionByName(parts[1]).orderBy("variant", "horizon_days", F.col("tier").asc_nulls_last())


def any_mentor_users(sessions: DataFrame, mentors: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """One row per user: first-session tier, both first rows and the rebooked flag."""
    firsts = first_two(sessions_with_tier(sessions, mentors), VARIANT_KEYS[ANY_MENTOR], carry=["mentor_id"])
    return firsts.select(
        "user_id", F.col("first.tier").alias("tier"), "first", "second", rebooked_within(horizon_days).alias("rebooked")
    )


def _rates(users: DataFrame, group: Sequence[str]) -> DataFrame:
    return rate_by(users, group, F.col("rebooked"), "total_users")


def rebooking_by_mentor(sessions: DataFrame, sheet: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Same-mentor rebooking per listed mentor (each session row counted once)."""
    listed = sheet.where(F.col("mentor_id").isNotNull()).select("mentor_id").distinct()
    rows = sessions.join(listed, "mentor_id", "left_semi").withColumn("tier", F.lit(None).cast("string"))
    firsts = first_two(rows, VARIANT_KEYS[SAME_MENTOR])
    return rate_by(firsts, ["mentor_id"], rebooked_within(horizon_days), "total_pairs")


def _user_attribute(users: DataFrame, value: F.Column, name: str) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(value.alias(name))


def rebooking_by_signup_month(sessions: DataFrame, mentors: DataFrame, users: DataFrame) -> DataFrame:
    """Any-mentor rebooking by signup month (earliest listed signup date) and first tier."""
    months = _user_attribute(users, F.trunc(F.min("signup_date"), "month"), "signup_month")
    joined = any_mentor_users(sessions, mentors).join(months, "user_id", "left")
    return _rates(joined, ["signup_month", "tier"])


def rebooking_by_company(sessions: DataFrame, mentors: DataFrame, users: DataFrame) -> DataFrame:
    """Any-mentor rebooking per paying company (smallest listed company id), with sessions."""
    companies = _user_attribute(users, F.min("company_id"), "company_id")
    per_user_sessions = (
        sessions_with_tier(sessions, mentors)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    joined = (
        any_mentor_users(sessions, mentors)
        .join(companies, "user_id", "left")
        .join(per_user_sessions, "user_id", "left")
    )
    return (
        joined.groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            F.count_if(F.col("rebooked")).alias("rebooked"),
            F.sum("sessions").alias("sessions"),
        )
        .select(
            "company_id",
            F.col("total_users").cast("bigint").alias("total_users"),
            F.col("rebooked").cast("bigint").alias("rebooked"),
            pct("rebooked", "total_users").alias("rebooking_rate_pct"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        )
    )


def rebooking_by_user_status(sessions: DataFrame, mentors: DataFrame, users: DataFrame) -> DataFrame:
    """Any-mentor rebooking split by the user's export status (trimmed, lower-cased)."""
    clean = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    statuses = _user_attribute(users, F.collect_set(clean), "_statuses")
    joined = any_mentor_users(sessions, mentors).join(statuses, "user_id", "left")
    status = (
        F.when(F.coalesce(F.size("_statuses"), F.lit(0)) <= 0, F.lit("unknown"))
        .when(F.size("_statuses") == 1, F.col("_statuses")[0])
        .otherwise(F.lit("conflicting"))
    )
    return _rates(joined.withColumn("status", status), ["status", "tier"])


def tier_transition_counts(sessions: DataFrame, mentors: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Users with a second session: moves from first to second tier, same mentor, within horizon."""
    users = any_mentor_users(sessions, mentors, horizon_days).where(F.col("second").isNotNull())
    return users.groupBy(F.col("first.tier").alias("first_tier"), F.col("second.tier").alias("second_tier")).agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("first.mentor_id") == F.col("second.mentor_id")).cast("bigint").alias("same_mentor"),
        F.count_if(F.col("rebooked")).cast("bigint").alias("within_30_days"),
    )


WILSON_Z = 1.959964


def wilson_intervals(rates: DataFrame, total: str = "total_pairs", z: float = WILSON_Z) -> DataFrame:
    """95 % Wilson score interval of each row's rebooking rate, in percent, unrounded."""
    n = F.col(total).cast("double")
    k = F.col("rebooked").cast("double")
    p = k / n
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    centre = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / denom
    return rates.select(
        "tier",
        F.col(total).cast("bigint").alias(total),
        F.col("rebooked").cast("bigint").alias("rebooked"),
        (p * 100).alias("rate_pct"),
        ((centre - half) * 100).alias("lower_pct"),
        ((centre + half) * 100).alias("upper_pct"),
    )


def retention_answer(by_variant: DataFrame) -> DataFrame:
    """One row per variant: Gold, Silver and Bronze rates, Gold over Silver, and whether
    Gold retains best (the headline answer of the retention analysis). Comparisons use the
    unrounded rates."""
    tiers = ("Gold", "Silver", "Bronze")
    wide = by_variant.groupBy("variant").agg(
        *[F.max(F.when(F.col("tier") == t, F.col("rebooking_rate_pct"))).alias(f"{t.lower()}_rate_pct") for t in tiers],
        *[F.max(F.when(F.col("tier") == t, F.col("rebooked") / F.col("total"))).alias(t.lower()) for t in tiers],
    )
    return wide.select(
        "variant",
        *[f"{t.lower()}_rate_pct" for t in tiers],
        F.when(F.col("silver") > 0, F.round(F.col("gold") / F.col("silver"), 2)).cast("double").alias("gold_over_silver"),
        ((F.col("gold") > F.col("silver")) & (F.col("gold") > F.col("bronze"))).alias("gold_retains_best"),
    )
