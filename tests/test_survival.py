"""Rebooking over time against a direct Kaplan-Meier estimate, and rates that differ only unrounded."""

from __future__ import annotations

import random

import pytest

from mentorlake.operators.rebooking import retention_answer
from mentorlake.operators.survival import DAY, HOUR, rebooking_survival
from mentorlake.plans.retention import rebooking_same_mentor, rebooking_survival_by_tier
from tests.conftest import data_dir


def direct_estimate(pairs: list[tuple], day: int) -> tuple:
    stay = 1.0
    for time in sorted({t for t, rebooked in pairs if rebooked and t <= day * DAY}):
        stay *= 1 - sum(r for t, r in pairs if t == time) / sum(t >= time for t, _ in pairs)
    return sum(t >= day * DAY for t, _ in pairs), sum(r and t <= day * DAY for t, r in pairs), pytest.approx(100 * (1 - stay), abs=1e-9)


def test_survival_matches_a_direct_estimate(spark):
    rng = random.Random(8)
    times = [0, 1, HOUR, DAY - 1, DAY, DAY + 1, 30 * DAY, 90 * DAY, 90 * DAY + 1, 400 * DAY]
    pairs = {tier: [(rng.choice([*times, rng.randrange(100 * DAY)]), rng.random() < 0.5) for _ in range(200)] for tier in ("Gold", None)}
    pairs["Silver"] = [(2 * DAY, True), (DAY, False)]  # nobody is left after the second day
    rows = [(tier, *pair) for tier, some in pairs.items() for pair in some]
    found = rebooking_survival(spark.createDataFrame(rows, "tier string, time bigint, rebooked boolean")).collect()
    assert len(found) == 3 * 91
    for row in found:
        assert tuple(row[2:]) == direct_estimate(pairs[row["tier"]], row["day"]), row


def test_day_30_counts_what_the_rebooking_rate_counts(spark):
    folder = data_dir("sf0.01")
    after_30 = {r["tier"]: r["rebooked"] for r in rebooking_survival_by_tier(spark, folder).where("day = 30").collect()}
    assert after_30 == {r["tier"]: r["rebooked"] for r in rebooking_same_mentor(spark, folder).collect()}


def test_the_answer_compares_unrounded_rates(spark):
    rows = [("same_mentor", "Gold", 10_000, 5004, 50.0), ("same_mentor", "Silver", 10_000, 4996, 50.0), ("same_mentor", "Bronze", 10, 1, 10.0)]
    rates = spark.createDataFrame(rows, "variant string, tier string, total bigint, rebooked bigint, rebooking_rate_pct double")
    assert retention_answer(rates).first()["gold_retains_best"] is True
