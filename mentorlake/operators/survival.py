"""How the share of rebooked pairs grows with time, fair to pairs whose time is not yet over.

A pair that first met last week has had a week to rebook. Counting it as lost after 30 days would make
recent months look worse than they are. The Kaplan-Meier estimate lets each pair count for as long as
it has been watched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorlake.functions import epoch_micros
from mentorlake.operators.rebooking import VARIANT_KEYS, first_two, sessions_with_tier

LAST_DAY = 90
DAY, HOUR = 86_400_000_000, 3_600_000_000  # in microseconds


def watched_pairs(sessions: DataFrame, mentors: DataFrame, until: dt.datetime | None) -> DataFrame:
    """(tier, time, rebooked) of each pair: microseconds from its first start to the second, or to `until`."""
    pairs = first_two(sessions_with_tier(sessions, mentors), VARIANT_KEYS["same_mentor"]).where(F.col("first.started_at").isNotNull())
    again = F.col("second.started_at")
    end = F.coalesce(again, F.lit(until).cast("timestamp_ntz"))
    time = F.greatest(epoch_micros(end) - epoch_micros(F.col("first.started_at")), F.lit(0))
    return pairs.select(F.col("first.tier").alias("tier"), time.alias("time"), again.isNotNull().alias("rebooked"))


def rebooking_survival(pairs: DataFrame, last_day: int = LAST_DAY) -> DataFrame:
    """Per tier and day from 0 to `last_day`: watched, rebooked and rebooked_pct.

    Times are exact. How many pairs are still watched at a given time is known from hourly counts, of which
    there are few, and the order within the hour; so no tier's pairs have to be sorted in one task.
    """
    capped = F.least("time", F.lit((last_day + 1) * DAY))  # later times matter only for who is watched
    times = pairs.groupBy("tier", capped.alias("time")).agg(F.count(F.lit(1)).alias("left"), F.count_if("rebooked").alias("rebooked"))
    times = times.withColumn("hour", F.floor(F.col("time") / HOUR))
    later = Window.partitionBy("tier").orderBy(F.desc("hour"))
    hours = times.groupBy("tier", "hour").agg(F.sum("left").alias("left")).withColumn("watched", F.sum("left").over(later))
    hours = hours.select(F.col("tier").alias("_tier"), F.col("hour").alias("_hour"), "watched")
    earlier = Window.partitionBy("tier", "hour").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    placed = times.join(hours, F.col("tier").eqNullSafe(F.col("_tier")) & (F.col("hour") == F.col("_hour")))
    watched = F.col("watched") - F.coalesce(F.sum("left").over(earlier), F.lit(0))
    stay = F.when(F.col("rebooked") == F.col("at_risk"), float("-inf")).otherwise(F.log1p(-F.col("rebooked") / F.col("at_risk")))
    steps = placed.withColumn("at_risk", watched).withColumn("log_stay", stay)

    # a time counts as rebooked from the day that it does not exceed, and as watched up to the day it reaches
    by = lambda day, *columns: steps.groupBy("tier", day.cast("int").alias("day")).agg(*columns)
    rebooked = by(F.ceil(F.col("time") / DAY), F.sum("rebooked").alias("rebooked"), F.sum("log_stay").alias("log_stay"), F.lit(0).alias("left"))
    left = by(F.floor(F.col("time") / DAY) + 1, F.lit(0).alias("rebooked"), F.lit(0.0).alias("log_stay"), F.sum("left").alias("left"))
    all_days = pairs.groupBy("tier").agg(F.count(F.lit(1)).alias("pairs")).select("tier", "pairs", F.explode(F.sequence(F.lit(0), F.lit(last_day))).alias("day"))
    grid = all_days.select("tier", "day", F.lit(0).alias("rebooked"), F.lit(0.0).alias("log_stay"), F.lit(0).alias("left"), "pairs")
    changes = grid.unionByName(rebooked, allowMissingColumns=True).unionByName(left, allowMissingColumns=True)
    daily = changes.groupBy("tier", "day").agg(*(F.sum(c).alias(c) for c in ("rebooked", "log_stay", "left")), F.max("pairs").alias("pairs"))
    so_far = Window.partitionBy("tier").orderBy("day")
    total = lambda column: F.sum(column).over(so_far)
    return daily.select(
        "tier",
        "day",
        (F.col("pairs") - total("left")).cast("bigint").alias("watched"),
        total("rebooked").cast("bigint").alias("rebooked"),
        (100 * (1 - F.exp(total("log_stay")))).alias("rebooked_pct"),
    ).where(F.col("day") <= last_day)
