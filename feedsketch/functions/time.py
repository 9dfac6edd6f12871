"""Time buckets.

Buckets are epoch-aligned: a timestamp falls in the bucket starting at the
largest multiple of the length not after it.  Arithmetic is on integer
microseconds, so boundaries are exact and do not depend on the session
time zone; days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60,
          "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400,
          "days": 86400}

DAY_MICROS = 86_400 * 1_000_000


def bucket_seconds(length) -> int:
    """Seconds in ``length``: a number of seconds or text such as ``"100 seconds"``."""
    if isinstance(length, (int, float)):
        return int(length)
    number, _, unit = str(length).strip().lower().partition(" ")
    return int(float(number) * _UNITS[unit or "s"])


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def floor_time(ts: Column | str, length=1) -> Column:
    """Start of the epoch-aligned bucket of ``length`` seconds holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(bucket_seconds(length) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def hour_of(ts: Column | str) -> Column:
    return floor_time(ts, 3600)


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)
