"""Clustering a table on several columns at once (Z-order).

Each clustering column is mapped to an order-preserving 16-bit code: a hex key by its first four
hex digits, a time or number by its position between the column's minimum and maximum. The codes
are bit-interleaved into one Z-value; range partitioning on it and sorting within each file
gives files whose min/max statistics are narrow on every clustering column at the same time, so
a lookup by key and a read as of one instant each skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 16
_MAX = (1 << BITS) - 1


def hex_code(c: Column) -> Column:
    """The first four hex digits of a hex string as a 16-bit number (NULL and junk: 0)."""
    return F.coalesce(F.conv(F.substring(F.lower(c), 1, 4), 16, 10).try_cast("long"), F.lit(0)).cast("long")


def scaled_code(c: Column, lo: float, hi: float) -> Column:
    """A number's position between ``lo`` and ``hi`` as a 16-bit number (NULL: 0)."""
    span = max(hi - lo, 1.0)
    v = F.floor((c.cast("double") - F.lit(lo)) / F.lit(span) * F.lit(_MAX))
    return F.coalesce(F.least(F.greatest(v, F.lit(0)), F.lit(_MAX)), F.lit(0)).cast("long")


def interleave(codes: Sequence[Column]) -> Column:
    """Bit-interleave 16-bit codes into one Z-value (the first code takes the highest bit)."""
    k = len(codes)
    z = F.lit(0).cast("long")
    for bit in range(BITS):
        for j, code in enumerate(codes):
            b = F.shiftright(code, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(b, bit * k + (k - 1 - j)))
    return z


def _numeric(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    return c.cast("double")


def z_value(df: DataFrame, cols: Sequence[str]) -> Column:
    """The Z-value of each row over ``cols``; numeric and time ranges come from one aggregate."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in cols if not isinstance(types[c], T.StringType)]
    bounds = {}
    if numeric:
        row = df.agg(*[x for c in numeric for x in (F.min(_numeric(F.col(c), types[c])), F.max(_numeric(F.col(c), types[c])))]).first()
        for i, c in enumerate(numeric):
            lo, hi = row[2 * i], row[2 * i + 1]
            bounds[c] = (float(lo or 0), float(hi or 0))
    codes = []
    for c in cols:
        if isinstance(types[c], T.StringType):
            codes.append(hex_code(F.col(c)))
        else:
            lo, hi = bounds[c]
            codes.append(scaled_code(_numeric(F.col(c), types[c]), lo, hi))
    return interleave(codes)


def zorder(df: DataFrame, cols: Sequence[str], n_files: int) -> DataFrame:
    """``df`` arranged into ``n_files`` partitions clustered jointly on ``cols``.

    Rows are range-partitioned on the Z-value (sampled bounds, so equal-sized files) and sorted
    within each partition; writing the result gives one file per partition.
    """
    return (
        df.withColumn("__z", z_value(df, cols))
        .repartitionByRange(n_files, "__z")
        .sortWithinPartitions("__z")
        .drop("__z")
    )
