"""Epoch arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log times are local wall time in UTC+8.
LOCAL_OFFSET_SECONDS = 8 * 3600

UNIT_DIVISORS = {"s": 1, "seconds": 1, "ms": 1000, "milliseconds": 1000,
                 "us": 1000000, "microseconds": 1000000}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, d: int) -> Column:
    """Integer division rounding toward negative infinity, exact for every bigint."""
    c = _col(c)
    if d == 1:
        return c.cast("bigint")
    # c - pmod(c, d) is a multiple of d, so the integral division is exact.
    return F.call_function("div", c - F.pmod(c, F.lit(d)), F.lit(d)).cast("bigint")


def to_epoch_seconds(c, unit: str) -> Column:
    """Whole epoch seconds from a bigint epoch value in ``unit``, rounding down."""
    try:
        divisor = UNIT_DIVISORS[unit]
    except KeyError as exc:
        raise ValueError(f"unknown time unit {unit!r}") from exc
    return floor_div(c, divisor)


def local_day(seconds, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Calendar date of an epoch-seconds value in a fixed-offset zone."""
    days = floor_div(_col(seconds) + F.lit(offset_seconds), 86400)
    return F.date_from_unix_date(days.cast("int"))


def local_wall_time(seconds, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Wall-clock time (timestamp without zone) of an epoch-seconds value."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds) + F.lit(offset_seconds), epoch)


def floor_to(seconds, width: int) -> Column:
    """Start of the ``width``-second bucket holding an epoch-seconds value."""
    return floor_div(seconds, width) * F.lit(width)
