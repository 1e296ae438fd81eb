"""Scalar column expressions shared by every bar job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY = "Buy"

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def to_micros(width) -> int:
    """Length of a fixed interval in microseconds.

    Accepts a ``timedelta``, a number of seconds, or text such as ``"1 minute"``,
    ``"5 minutes"``, ``"4 seconds"`` or ``"1 hour"``.
    """
    if isinstance(width, dt.timedelta):
        return int(round(width.total_seconds() * 1_000_000))
    if isinstance(width, (int, float)):
        return int(round(width * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", str(width).lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported interval: {width!r}")
    micros = int(round(float(m.group(1)) * _UNITS[m.group(2)]))
    if micros <= 0:
        raise ValueError(f"interval must be positive: {width!r}")
    return micros


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_buy(side="side") -> Column:
    """A trade is a buy only when its side is exactly ``Buy``; anything else,
    null included, is a sell. Never null."""
    return col_of(side).eqNullSafe(F.lit(BUY))


def window_end(ts="timestamp", width="1 minute") -> Column:
    """End of the epoch-aligned interval ``[end - width, end)`` holding ``ts``.

    A time exactly on a boundary starts the next interval. Null stays null.
    Computed on integer microseconds, so it does not depend on the session
    time zone and floors correctly before 1970.
    """
    w = to_micros(width)
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)) + F.lit(w))


def window_end_closed_right(ts="window_end", width="1 hour") -> Column:
    """End of the epoch-aligned interval ``(end - width, end]`` holding ``ts``;
    used to roll bars, which are labelled by their end, up to a wider bar."""
    w = to_micros(width)
    us = F.unix_micros(col_of(ts)) - F.lit(1)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)) + F.lit(w))


def plus(ts, width) -> Column:
    """``ts`` shifted by a fixed interval."""
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(to_micros(width)))


def micros_between(later, earlier) -> Column:
    return F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))


def utc_wall_time(ts) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``. Counted from
    the epoch, so an hour that the session's zone repeats stays unambiguous."""
    seconds = F.unix_micros(col_of(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since


def cut_to_millis(ts) -> Column:
    return F.date_trunc("millisecond", col_of(ts))
