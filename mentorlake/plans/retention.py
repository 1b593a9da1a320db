"""Rebooking (retention) analyses by mentor tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.operators import survival
from mentorlake.operators.rebooking import (
    ANY_MENTOR,
    SAME_MENTOR,
    rebooking_by_horizons,
    rebooking_by_tier,
    rebooking_by_variant,
)
from mentorlake.plans.model import Model


def rebooking_same_mentor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per tier, the share of (user, mentor) pairs rebooked within 30 days."""
    m = Model(spark, input_dir)
    return rebooking_by_tier(m.fct_sessions, m.dim_mentors, SAME_MENTOR)


def rebooking_any_mentor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per first-session tier, the share of users with any second session within 30 days."""
    m = Model(spark, input_dir)
    return rebooking_by_tier(m.fct_sessions, m.dim_mentors, ANY_MENTOR)


def rebooking_first_end_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Both rebooking rates on sessions that keep only each start's earliest end."""
    m = Model(spark, input_dir)
    return rebooking_by_variant(m.sessions_first_end_only, m.dim_mentors)


def rebooking_by_horizon(spark: SparkSession, input_dir: str) -> DataFrame:
    """Both rebooking rates for horizons of 7, 14, 30, 60 and 90 days."""
    m = Model(spark, input_dir)
    return rebooking_by_horizons(m.fct_sessions, m.dim_mentors)


def retention_answer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per variant: the three tier rates, Gold over Silver, and whether Gold retains best."""
    from mentorlake.operators.rebooking import retention_answer as answer

    m = Model(spark, input_dir)
    return answer(rebooking_by_variant(m.fct_sessions, m.dim_mentors))


def rebooking_survival_by_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per tier and day, the share of pairs rebooked by then, open pairs counted as long as watched."""
    m = Model(spark, input_dir)
    until = m.raw_events.agg(F.max("event_timestamp")).first()[0]
    return survival.rebooking_survival(survival.watched_pairs(m.fct_sessions, m.dim_mentors, until))
