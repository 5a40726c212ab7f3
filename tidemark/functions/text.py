"""Canonical text of values, and content keys built from it.

Everything here is a JVM-side column expression, independent of the session time zone, so a key
computed on one cluster equals the key computed on another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, whatever the session time zone.

    Fractions of a second are dropped, as in the canonical form of a trip time.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    secs = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_SECOND))
    days = F.floor(secs / F.lit(_SECONDS_PER_DAY))
    sod = secs - days * F.lit(_SECONDS_PER_DAY)
    hh = F.floor(sod / F.lit(3600))
    mm = F.floor((sod % F.lit(3600)) / F.lit(60))
    ss = sod % F.lit(60)
    text = F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        _two(hh),
        F.lit(":"),
        _two(mm),
        F.lit(":"),
        _two(ss),
    )
    return F.when(ts.isNotNull(), text)


# Java prints doubles outside [1e-3, 1e7) in scientific notation, e.g. "1.0E7" or "1.25E-4".
_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def double_text(x: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, always with a fractional digit.

    ``2.0``, ``12.5``, ``-3.25``, ``10000000.0`` and ``0.0001``: the scientific form that Spark's
    cast produces for very large or very small magnitudes is expanded to plain decimals.
    """
    x = F.col(x) if isinstance(x, str) else x
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    # A mantissa of "d.0" has no significant fraction.
    frac = F.when(frac == F.lit("0"), F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    digits = F.concat(lead, frac)
    n_frac = F.length(frac)
    positive = F.when(
        n_frac <= exp,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp - n_frac), F.lit(".0")),
    ).otherwise(
        F.concat(sign, digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(10_000)))
    )
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(s.rlike(_SCI), expanded).otherwise(s)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of a value of a given type: UTC times, shortest doubles, plain integers."""
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def joined_key(texts: Sequence[Column], sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the texts joined by ``sep``; NULL texts are skipped."""
    return F.sha2(F.concat_ws(sep, *texts), 256)


def null_safe_key(texts: Sequence[Column], sep: str = "|") -> Column:
    """Lower-case hex SHA-256 that keeps NULL positions apart.

    A NULL becomes the field ``N``; any other value becomes ``<length>:<text>``. Because every
    field is length-prefixed, two rows share a key exactly when all their values are equal.
    """
    fields = [
        F.when(t.isNull(), F.lit("N")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t))
        for t in texts
    ]
    return F.sha2(F.concat_ws(sep, *fields), 256)
