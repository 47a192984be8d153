"""Parse timeframe strings such as ``1m``, ``4h`` or ``1M`` and compute their UTC time buckets.

Buckets are computed from the Unix epoch, so they are independent of the session time zone.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numbers import floor_to

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MILLISECOND = 1_000

_SECONDS_PER_DAY = 86_400
# Seconds per timeframe unit. Months vary in length, so the maximum of 31 days is used.
_UNIT_SECONDS = {
    "s": 1,
    "m": 60,
    "h": 3_600,
    "d": _SECONDS_PER_DAY,
    "w": 7 * _SECONDS_PER_DAY,
    "M": 31 * _SECONDS_PER_DAY,
}
_TIMEFRAME_PATTERN = "([1-9][0-9]{0,3})([smhdwM])"
# The epoch fell on a Thursday, and weeks start on Monday.
_FIRST_MONDAY_MICROS = 4 * _SECONDS_PER_DAY * MICROS_PER_SECOND


def _parse_timeframe(timeframe: str) -> tuple[int, str]:
    match = re.fullmatch(_TIMEFRAME_PATTERN, timeframe)
    if not match:
        raise ValueError(
            f"{timeframe!r} is not a timeframe; expected a count and one of {', '.join(_UNIT_SECONDS)}"
        )
    return int(match[1]), match[2]


def seconds_of(timeframe: str) -> int:
    """Return the duration of one candle in seconds."""
    count, unit = _parse_timeframe(timeframe)
    return count * _UNIT_SECONDS[unit]


def common_timeframe(timeframes: Iterable[str]) -> str:
    """Return a timeframe of at most one hour that evenly divides all ``timeframes``."""
    return f"{math.gcd(_UNIT_SECONDS['h'], *map(seconds_of, timeframes))}s"


def candle_seconds(column: str) -> str:
    """Build SQL for the candle duration in seconds of each timeframe in ``column``, or null if it is invalid."""
    unit_cases = " ".join(
        f"WHEN '{unit}' THEN {seconds}L" for unit, seconds in _UNIT_SECONDS.items()
    )
    count = f"try_cast(substr({column}, 1, length({column}) - 1) AS smallint)"
    return (
        f"IF({count} > 0, {count} * CASE substr({column}, -1) {unit_cases} END, NULL)"
    )


def bucket_start(timestamp: Column, timeframe: str) -> Column:
    """Return the open time of the candle that contains ``timestamp``."""
    count, unit = _parse_timeframe(timeframe)
    if unit == "M":
        return _month_start(floor_to(_month_number(timestamp), count))
    origin = _FIRST_MONDAY_MICROS if unit == "w" else 0
    return F.timestamp_micros(
        floor_to(
            F.unix_micros(timestamp) - origin, seconds_of(timeframe) * MICROS_PER_SECOND
        )
        + origin
    )


def bucket_close(open_time: Column, timeframe: str) -> Column:
    """Return the close time of the candle that opens at ``open_time``, which is one millisecond before the bucket ends."""
    count, unit = _parse_timeframe(timeframe)
    if unit == "M":
        return add_micros(
            _month_start(_month_number(open_time) + count), -MICROS_PER_MILLISECOND
        )
    return add_micros(
        open_time, seconds_of(timeframe) * MICROS_PER_SECOND - MICROS_PER_MILLISECOND
    )


def add_micros(timestamp: Column, micros: int) -> Column:
    """Add a fixed number of microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _month_number(timestamp: Column) -> Column:
    date = utc_date(timestamp)
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def _month_start(months_since_epoch: Column) -> Column:
    date = F.add_months(F.date_from_unix_date(F.lit(0)), months_since_epoch)
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)
