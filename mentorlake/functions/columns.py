"""Scalar column helpers.

Everything here is a composition of built-in Spark SQL functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times arrive as text: date, a space or `T`, time, an optional fraction of up to
# six digits and an optional trailing `Z` (UTC).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

EPOCH_NTZ = "1970-01-01 00:00:00"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def plain_user_id(col: Column | str) -> Column:
    """A user id given as a JSON scalar (`1001` or `"1001"`) as plain text.

    Every double-quote character is removed; nothing is trimmed and null stays null.
    """
    return F.replace(F.col(col) if isinstance(col, str) else col, F.lit('"'), F.lit(""))


def parse_event_time(col: Column | str) -> Column:
    """Event time text as a UTC wall-clock `timestamp_ntz`, microseconds kept.

    A null stays null; a non-null text outside the accepted grammar fails the job
    (a silent null would hide a broken collector).
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike(EVENT_TIME_PATTERN), F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable event timestamp: "), c)).cast("timestamp_ntz"),
    ).otherwise(parsed)


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a `timestamp_ntz`, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), c)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of minute boundaries crossed from `start` to `end`.

    Both sides are truncated to the minute and then differenced, so 10:00:59 to
    10:01:01 is 1 and 09:00:01 to 09:00:59 is 0.
    """
    s = F.floor(epoch_micros(start) / F.lit(MICROS_PER_MINUTE))
    e = F.floor(epoch_micros(end) / F.lit(MICROS_PER_MINUTE))
    return (e - s).cast("bigint")


def days_interval(days: int) -> Column:
    """An exact day-time interval of `days` × 24 hours."""
    return F.make_dt_interval(F.lit(days))


def whole_days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole 24-hour days from `earlier` to `later`, rounded down."""
    d = epoch_micros(later) - epoch_micros(earlier)
    return F.floor(d / F.lit(MICROS_PER_DAY)).cast("bigint")


def pct(numerator: Column | str, denominator: Column | str, digits: int = 1, zero: float | None = None) -> Column:
    """`numerator × 100 / denominator` rounded half up to `digits` decimals, as a double.

    The rounding is done in exact integer arithmetic on the two counts, so a value such
    as 12.25 rounds to 12.3 whatever its binary form.  A zero denominator gives `zero`
    (null by default).
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("bigint")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("bigint")
    scale = 10**digits
    # floor((n * 100 * scale) / d + 1/2) == (2 * n * 100 * scale + d) div (2 * d)
    # decimal(20,0) operands keep 18 exact decimals in the quotient, far more than the
    # 1 / (2d) that separates a non-integer quotient from the next integer.
    scaled = F.floor(
        (F.lit(2 * 100 * scale) * n + d).cast("decimal(20,0)") / (F.lit(2) * d).cast("decimal(20,0)")
    )
    value = (scaled.cast("double") / F.lit(float(scale))).cast("double")
    return F.when(d == 0, F.lit(zero).cast("double")).otherwise(value)


def floor_div(col: Column | str, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, exact for any long."""
    c = F.col(col) if isinstance(col, str) else col
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def instant_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a zoned timestamp (an instant)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)
