"""As-of joins: for each row the state of its key at the row's own time.

Rows and events of a key are put in one order and cut by day, as in ``ordered``: within a day the newest event
so far is carried forward, and a summary with one row per day brings in the one from earlier days. A key
with very many rows is therefore shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS
from tidemark.operators.ordered import time_bucket


def newest_at(rows: DataFrame, events: DataFrame, key: str, at_ms: Column, value: Column, name: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """``rows`` with the column ``name``: ``value`` of the key's newest event at or before ``at_ms``, else NULL.

    ``events`` have ``<key>, ts_ms, seq``; of events at one time the largest ``seq`` is the newest. ``value`` should
    be a struct, so that an event without a value differs from no event. Rows without a key get NULL.
    """
    columns = rows.columns
    held = rows.where(F.col(key).isNotNull()).select(key, at_ms.alias("__t"), F.lit(None).cast("long").alias("__seq"), F.struct(*columns).alias("__row"))
    told = events.select(key, F.col("ts_ms").alias("__t"), F.col("seq").alias("__seq"), value.alias("__value"))
    both = held.unionByName(told, allowMissingColumns=True).withColumn("__b", time_bucket(F.col("__t"), bucket_ms))
    # At one time events come first, so that a row sees them.
    order = Window.partitionBy(key, "__b").orderBy("__t", F.col("__row").isNotNull(), "__seq")
    both = both.withColumn("__same_day", F.last("__value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))

    newest = F.max(F.when(F.col("__value").isNotNull(), F.struct("__t", "__seq", "__value"))).alias("__newest")
    days = both.groupBy(key, "__b").agg(newest)
    earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "__b", F.last("__newest", ignorenulls=True).over(earlier).getField("__value").alias("__earlier"))
    found = both.where(F.col("__row").isNotNull()).join(days, [key, "__b"])
    found = found.select("__row.*", F.coalesce("__same_day", "__earlier").alias(name))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
