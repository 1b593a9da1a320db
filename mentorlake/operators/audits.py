"""Audits of the hand-kept mentor sheet and the users export against the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard hourly price of each tier, as the tier sheet defines it.
TIER_PRICES = {"Gold": 200, "Silver": 100, "Bronze": 50}


def loose_id(col: Column | str) -> Column:
    """An id with surrounding white space removed and letters lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_mentor_ids(raw_events: DataFrame, sheet: DataFrame) -> DataFrame:
    """Event mentor ids absent from the sheet, with counts, time span and a near match."""
    per_id = (
        raw_events.where(F.col("mentor_id").isNotNull())
        .groupBy("mentor_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    listed = sheet.where(F.col("mentor_id").isNotNull()).select("mentor_id").distinct()
    unknown = per_id.join(listed, "mentor_id", "left_anti")
    near = listed.groupBy(loose_id("mentor_id").alias("_loose")).agg(F.min("mentor_id").alias("near_match"))
    return unknown.join(near, loose_id("mentor_id") == F.col("_loose"), "left").select(
        "mentor_id", F.col("events").cast("bigint").alias("events"), "first_seen", "last_seen", "near_match"
    )


def user_conflicts(raw_users: DataFrame) -> DataFrame:
    """Users held by more than one raw row, with their distinct statuses, companies and dates."""
    return (
        raw_users.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            F.array_sort(F.collect_set("company_id")).alias("companies"),
            F.array_sort(F.collect_set("signup_date")).alias("signup_dates"),
        )
        .where(F.col("versions") > 1)
        .select("user_id", F.col("versions").cast("bigint").alias("versions"), "statuses", "companies", "signup_dates")
    )


def mentor_listing_conflicts(sheet: DataFrame) -> DataFrame:
    """Mentors listed on several sheet rows, with the tiers and rates their rows give."""
    return (
        sheet.groupBy("mentor_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.array_sort(F.collect_set("tier")).alias("tiers"),
            F.array_sort(F.collect_set(F.col("hourly_rate").cast("bigint"))).alias("rates"),
        )
        .where(F.col("listings") > 1)
        .select(
            "mentor_id",
            F.col("listings").cast("bigint").alias("listings"),
            "tiers",
            "rates",
            ((F.size("tiers") > 1) | (F.size("rates") > 1)).alias("conflicting"),
        )
    )


def mentor_rate_mismatches(sheet: DataFrame, prices: dict[str, int] = TIER_PRICES) -> DataFrame:
    """Sheet rows whose rate breaks the tier's standard price, or lack a usable tier or rate."""
    price = F.lit(None).cast("bigint")
    for tier, value in prices.items():
        price = F.when(F.col("tier") == tier, F.lit(value).cast("bigint")).otherwise(price)
    problem = (
        F.when(F.col("tier").isNull() | ~F.col("tier").isin(*prices), F.lit("unknown_tier"))
        .when(F.col("hourly_rate").isNull(), F.lit("missing_rate"))
        .when(F.col("hourly_rate").cast("bigint") != price, F.lit("off_price"))
    )
    return (
        sheet.select("mentor_id", "tier", F.col("hourly_rate").cast("bigint").alias("hourly_rate"), problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
