"""Bootstrap interval for the gap between two tiers' any-mentor rebooking rates.

Resampling users with replacement is done as a Poisson bootstrap: every user carries an
independent Poisson(1) weight per replicate.  Users of one (tier, rebooked) cell are
exchangeable, so the sum of their weights in a replicate is Poisson(cell size); each
replicate therefore needs only the four cell counts, which Spark computes over all users.
Replicates are drawn from a seeded generator, so the interval is reproducible.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tier_cells(users: DataFrame, tiers: tuple[str, str]) -> dict[tuple[str, bool], int]:
    """Users per (tier, rebooked) cell of the two tiers (a handful of counts)."""
    rows = (
        users.where(F.col("tier").isin(*tiers))
        .groupBy("tier", "rebooked")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return {(r["tier"], bool(r["rebooked"])): int(r["n"]) for r in rows}


def gap_interval(
    spark: SparkSession,
    users: DataFrame,
    tiers: tuple[str, str] = ("Gold", "Silver"),
    replicates: int = 2000,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """(tier_a, tier_b, rate_a_pct, rate_b_pct, gap_pct, lower_pct, upper_pct, replicates, users_a, users_b)."""
    cells = tier_cells(users, tiers)
    a, b = tiers
    n = {t: cells.get((t, True), 0) + cells.get((t, False), 0) for t in tiers}
    k = {t: cells.get((t, True), 0) for t in tiers}
    rng = np.random.default_rng(seed)

    def draw(t):
        hit = rng.poisson(k[t], replicates)
        miss = rng.poisson(n[t] - k[t], replicates)
        total = hit + miss
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(total > 0, hit / np.maximum(total, 1), np.nan)

    gaps = (draw(a) - draw(b)) * 100
    gaps = gaps[~np.isnan(gaps)]
    rate = {t: (100.0 * k[t] / n[t]) if n[t] else None for t in tiers}
    gap = rate[a] - rate[b] if None not in rate.values() else None
    tail = (1 - level) / 2
    lower, upper = (float(np.quantile(gaps, tail)), float(np.quantile(gaps, 1 - tail))) if gaps.size else (None, None)
    return spark.createDataFrame(
        [(a, b, rate[a], rate[b], gap, lower, upper, int(gaps.size), n[a], n[b])],
        "tier_a string, tier_b string, rate_a_pct double, rate_b_pct double, gap_pct double, "
        "lower_pct double, upper_pct double, replicates int, users_a bigint, users_b bigint",
    )
