"""Time arithmetic on epoch microseconds.

All buckets are epoch-aligned and left-closed. Working in integer microseconds keeps
bucket edges exact and independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "us": 1,
    "ms": 1_000,
    "s": MICROS_PER_SECOND,
    "sec": MICROS_PER_SECOND,
    "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "hours": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY,
    "day": MICROS_PER_DAY,
    "days": MICROS_PER_DAY,
}


def interval_micros(every: int | str) -> int:
    """Return a bar width in microseconds from an int or a text such as '100ms' or '1 hour'."""
    if isinstance(every, int):
        if every <= 0:
            raise ValueError("bar width must be positive")
        return every
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", every)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read bar width {every!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]




def bucket_start(us: Column, width_us: int) -> Column:
    """Start (epoch microseconds) of the left-closed bucket holding ``us``."""
    return us - F.pmod(us, F.lit(width_us))


def bucket_end_label(us: Column, width_us: int) -> Column:
    """Smallest bucket label at or after ``us``: the first label that can see this row as-of."""
    return us + F.pmod(F.lit(width_us) - F.pmod(us, F.lit(width_us)), F.lit(width_us))


def micros_date(us: Column) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
