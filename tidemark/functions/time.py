"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
_DAY_US = 86_400_000_000


def epoch_ms(value: str | _dt.datetime | _dt.date) -> int:
    """Epoch milliseconds of a UTC instant given as ISO text, a datetime or a date (its midnight)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() * 1000)


def instant(value: str | _dt.datetime | _dt.date | int) -> Column:
    """A timestamp literal for a UTC instant; an int is taken as epoch milliseconds."""
    ms = value if isinstance(value, int) else epoch_ms(value)
    return F.timestamp_millis(F.lit(ms))


def from_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond."""
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_ceil_date(ts: Column | str) -> Column:
    """The first UTC midnight at or after a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.ceil(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def midnight(d: Column | str) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    d = F.col(d) if isinstance(d, str) else d
    return F.timestamp_millis(F.unix_date(d).cast("long") * F.lit(DAY_MS))


def midnight_ms(d: Column | str) -> Column:
    """Midnight UTC of a date, in epoch milliseconds."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d).cast("long") * F.lit(DAY_MS)


def week_of(ms: Column | str, start_ms: int) -> Column:
    """1-based week number of an epoch-millisecond time, weeks counted from ``start_ms``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return (F.lit(1) + F.floor((ms - F.lit(start_ms)) / F.lit(WEEK_MS))).cast("long")
