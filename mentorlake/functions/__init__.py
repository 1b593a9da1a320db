"""Column expressions shared by the operators (all JVM-side built-ins)."""

from mentorlake.functions.columns import (
    EPOCH_NTZ,
    days_interval,
    epoch_micros,
    floor_div,
    instant_micros,
    minute_boundaries,
    parse_event_time,
    pct,
    plain_user_id,
    whole_days_between,
)

__all__ = [
    "EPOCH_NTZ",
    "days_interval",
    "epoch_micros",
    "floor_div",
    "instant_micros",
    "minute_boundaries",
    "parse_event_time",
    "pct",
    "plain_user_id",
    "whole_days_between",
]
