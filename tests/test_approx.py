"""Approximate jobs stay within their error allowances of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentorlake.plans import analyses
from mentorlake.plans.model import Model
from tests.conftest import data_dir


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_daily_active_users_within_5_pct(spark, sample):
    m = Model(spark, data_dir(sample))
    exact = {
        r["day"]: r["n"]
        for r in m.raw_events.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("day"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    approx = {r["day"]: r["active_users_approx"] for r in analyses.daily_active_users_approx(spark, data_dir(sample)).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_users_by_tier_within_5_pct(spark, sample):
    m = Model(spark, data_dir(sample))
    joined = m.fct_sessions.join(m.dim_mentors.select("mentor_id", "tier"), "mentor_id")
    exact = {r["tier"]: r["n"] for r in joined.groupBy("tier").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["tier"]: r["users_approx"] for r in analyses.distinct_users_by_tier_approx(spark, data_dir(sample)).collect()}
    assert set(approx) == set(exact)
    for tier, n in exact.items():
        assert abs(approx[tier] - n) <= 0.05 * n, tier


def test_frequent_mentors_bounds(spark):
    sessions = Model(spark, data_dir("sf0.01")).fct_sessions.where(F.col("mentor_id").isNotNull())
    n = sessions.count()
    exact = {r["mentor_id"]: r["c"] for r in sessions.groupBy("mentor_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["mentor_id"]: r["rows_approx"] for r in analyses.frequent_mentors_approx(spark, data_dir("sf0.01")).collect()}
    for mentor, c in exact.items():
        if c * 100 >= n:
            assert mentor in got
        if c * 200 < n:
            assert mentor not in got
    for mentor, est in got.items():
        assert abs(est - exact[mentor]) <= n / 1000


def test_quantiles_are_exact_by_definition(spark):
    m = Model(spark, data_dir("odd"))
    joined = m.fct_sessions.where(F.col("ended_at").isNotNull()).join(m.dim_mentors.select("mentor_id", "tier"), "mentor_id")
    values = {}
    for r in joined.select("tier", "duration_minutes").collect():
        values.setdefault(r["tier"], []).append(r["duration_minutes"])
    got = {r["tier"]: r for r in analyses.session_duration_quantiles(spark, data_dir("odd")).collect()}
    for tier, vs in values.items():
        vs.sort()
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            exact = next(v for v in vs if sum(1 for w in vs if w <= v) >= q * len(vs))
            assert got[tier][col] == exact
        assert got[tier]["measured"] == len(vs)
