"""Report ticks: epoch-aligned windows of a timestamp, independent of the session zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def period_micros(period: str | int | float) -> int:
    """Length of a period such as ``'10 seconds'`` or ``'1 day'`` (a number means seconds)."""
    if isinstance(period, (int, float)):
        micros = int(round(period * 1_000_000))
    else:
        m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", period.lower())
        if not m or m.group(2) not in _UNITS:
            raise ValueError(f"cannot read period {period!r}")
        micros = int(round(float(m.group(1)) * _UNITS[m.group(2)]))
    if micros <= 0:
        raise ValueError(f"period must be positive, got {period!r}")
    return micros


def tick_start(ts: Column | str, period: str | int | float) -> Column:
    """Start of the epoch-aligned window of length ``period`` holding ``ts`` (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    p = F.lit(period_micros(period))
    return F.timestamp_micros(us - F.pmod(us, p))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
