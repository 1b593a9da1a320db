"""Mentor communities against a union-find, and the tier-gap bootstrap's invariants."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from mentorlake.operators.bootstrap import gap_interval
from mentorlake.operators.graph import mentor_components
from mentorlake.operators.rebooking import ANY_MENTOR, any_mentor_users, rebooking_by_tier
from mentorlake.plans.model import Model
from tests.conftest import data_dir


def _union_find_components(edges, mentors):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in mentors:
        find(("m", m))
    for u, m in edges:
        ru, rm = find(("u", u)), find(("m", m))
        if ru != rm:
            parent[ru] = rm
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for nodes in groups.values():
        ms = sorted(n[1] for n in nodes if n[0] == "m")
        us = [n for n in nodes if n[0] == "u"]
        for m in ms:
            out[m] = (ms[0], len(ms), len(us))
    return out


def test_communities_match_union_find(spark):
    sessions = Model(spark, data_dir("odd")).fct_sessions.cache()
    edges = {(r[0], r[1]) for r in sessions.where(F.col("user_id").isNotNull() & F.col("mentor_id").isNotNull()).select("user_id", "mentor_id").collect()}
    mentors = {r[0] for r in sessions.where(F.col("mentor_id").isNotNull()).select("mentor_id").distinct().collect()}
    expected = _union_find_components(edges, mentors)
    got = {r["mentor_id"]: (r["community"], r["community_mentors"], r["community_users"]) for r in mentor_components(spark, sessions).collect()}
    assert got == expected


def test_communities_on_a_made_up_chain(spark):
    # a made-up graph with two components: M-3 - u1 - M-1 - u2 - M-2, and M-9 alone with u9
    rows = [("s1", "u1", "M-3"), ("s2", "u1", "M-1"), ("s3", "u2", "M-1"), ("s4", "u2", "M-2"), ("s5", "u9", "M-9"), ("s6", None, "M-7")]
    sessions = spark.createDataFrame(rows, "session_id string, user_id string, mentor_id string")
    got = {r["mentor_id"]: (r["community"], r["community_mentors"], r["community_users"]) for r in mentor_components(spark, sessions).collect()}
    assert got == {
        "M-1": ("M-1", 3, 2), "M-2": ("M-1", 3, 2), "M-3": ("M-1", 3, 2),
        "M-9": ("M-9", 1, 1), "M-7": ("M-7", 1, 0),
    }


def test_bootstrap_interval(spark):
    m = Model(spark, data_dir("sf0.01"))
    users = any_mentor_users(m.fct_sessions, m.dim_mentors).cache()
    row = gap_interval(spark, users, replicates=500, seed=7).first()
    rates = {r["tier"]: r for r in rebooking_by_tier(m.fct_sessions, m.dim_mentors, ANY_MENTOR).collect()}
    assert row["users_a"] == rates["Gold"]["total_users"]
    assert abs(row["rate_a_pct"] - 100.0 * rates["Gold"]["rebooked"] / rates["Gold"]["total_users"]) < 1e-9
    assert row["lower_pct"] <= row["gap_pct"] <= row["upper_pct"]
    again = gap_interval(spark, users, replicates=500, seed=7).first()
    assert again == row
