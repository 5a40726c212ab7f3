"""Previous and next row per key, without putting a whole key into one task.

A plain ``lag``/``lead`` window partitioned by key sends every row of a key to one task, so a key
holding a large share of the rows becomes one huge straggler. Here each key is cut into ordered
buckets (for example one per day of event time) and the window runs per (key, bucket). Only the
first and last row of each bucket need a neighbour from another bucket; those come from a
one-row-per-bucket summary whose window is per key, and a key has at most as many summary rows
as it has buckets. The rows themselves are shuffled once, on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: str,
    *,
    prev: str | None = None,
    next: str | None = None,
) -> DataFrame:
    """Add ``prev`` and/or ``next``: a struct of the ``carry`` columns of the neighbouring row.

    ``order`` must order the rows of a key totally, and the ``bucket`` column must be
    non-decreasing along that order (typically ``floor(time / width)`` where time is the first
    order column). Key columns must not be NULL. The neighbour struct is NULL for the first (or
    last) row of a key. When ``df`` is already partitioned on (key, bucket), no row moves again: only one
    summary of each bucket is sent to its key, and sent back where it has a neighbour in another bucket.
    """
    key = list(key)
    order = list(order)
    payload = F.struct(*[F.col(c) for c in carry])
    d = df.dropna(subset=[*key, bucket]).withColumn("__payload", payload)
    within = Window.partitionBy(*key, bucket).orderBy(*[F.col(c) for c in order])
    if prev:
        d = d.withColumn("__lag", F.lag("__payload").over(within))
    if next:
        d = d.withColumn("__lead", F.lead("__payload").over(within))

    ordered = F.struct(*[F.col(c) for c in order], F.col("__payload").alias("p"))
    summary = d.groupBy(*key, bucket).agg(
        F.max(ordered).alias("__last"), F.min(ordered).alias("__first")
    )
    across = Window.partitionBy(*key).orderBy(bucket)
    picks = []
    if prev:
        summary = summary.withColumn("__from_prev", F.lag("__last").over(across).getField("p"))
        picks.append("__from_prev")
    if next:
        summary = summary.withColumn("__from_next", F.lead("__first").over(across).getField("p"))
        picks.append("__from_next")
    elsewhere = summary.select(*key, bucket, *picks).dropna("all", subset=picks)
    out = d.join(elsewhere, [*key, bucket], "left")
    if prev:
        out = out.withColumn(prev, F.coalesce(F.col("__lag"), F.col("__from_prev")))
    if next:
        out = out.withColumn(next, F.coalesce(F.col("__lead"), F.col("__from_next")))
    drop = [c for c in ("__lag", "__lead", "__from_prev", "__from_next", "__payload") if c in out.columns]
    return out.drop(*drop)


def time_bucket(ms: Column, width_ms: int) -> Column:
    """Bucket number of an epoch-millisecond time: ``floor(ms / width_ms)``."""
    return F.floor(ms / F.lit(width_ms))
