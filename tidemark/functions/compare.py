"""Null-safe comparison of field lists.

A change to or from NULL is a change, and NULL equals NULL; every comparison in the package goes
through these helpers so that no branch silently treats NULL as "unknown".
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def same(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """True when every pair is equal, NULL equal to NULL. Never NULL itself."""
    pairs = [_col(a).eqNullSafe(_col(b)) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x & y, pairs, F.lit(True))


def differs(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """True when any pair differs, NULL equal to NULL. Never NULL itself."""
    return ~same(left, right)


def n_differ(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """How many pairs differ, NULL equal to NULL, as an int."""
    flags = [F.when(_col(a).eqNullSafe(_col(b)), 0).otherwise(1) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x + y, flags, F.lit(0)).cast("int")


def fields(struct: str, names: Sequence[str]) -> list[Column]:
    """The named fields of a struct column, in the given order."""
    return [F.col(struct).getField(n) for n in names]
