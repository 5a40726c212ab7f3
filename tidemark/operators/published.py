"""What a history said after each landing batch: versions on two time axes.

A version is valid for a span of event time, and it stood in the published history for a span of batches. Late
events change what had been published. Instead of building the history once for each batch, the changes of
a key are cut by day of event time, and a day is built anew only for the batches that brought changes for it.
Neighbouring days meet in a summary with a row for each day and batch of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.time import DAY_MS, from_ms
from tidemark.operators.ordered import time_bucket
from tidemark.spec import TRIPS, HistorySpec


def _next(batches: str, after: Column | str) -> Column:
    """The first batch of a sorted array after a given one, or NULL."""
    return F.get(F.filter(F.col(batches), lambda b: b > (F.col(after) if isinstance(after, str) else after)), F.lit(0))


def published_versions(events: DataFrame, spec: HistorySpec = TRIPS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Every version ever published, with ``from_batch`` and ``to_batch``.

    ``events`` are usable changes (``normalize.changes``); the history after batch ``b`` is the full history of those
    with ``batch_id`` up to ``b``. A version that is withdrawn and comes back has a row for each run of batches.
    ``to_batch`` is the first batch without it, NULL while it stands.
    """
    key, day = spec.key, [spec.key, "day"]
    changes = events.select(key, "ts_ms", "seq", "batch_id", "img", time_bucket(F.col("ts_ms"), bucket_ms).alias("day"))
    # A day's content as of each batch that brought something for it; it stands until the next such batch.
    changes = changes.withColumn("batches", F.array_sort(F.collect_set("batch_id").over(Window.partitionBy(*day))))
    seen_by = F.explode(F.filter("batches", lambda b: b >= F.col("batch_id"))).alias("since")
    states = (
        changes.select("*", seen_by)
        .groupBy(*day, "since", "ts_ms")
        .agg(F.max(F.struct("seq", "img")).getField("img").alias("img"), F.first(_next("batches", "since")).alias("until"))
    )
    within = Window.partitionBy(*day, "since").orderBy("ts_ms")
    tracked = F.struct(*[F.col("img").getField(c).alias(c) for c in spec.tracked])
    states = states.select("*", tracked.alias("now")).withColumn("before", F.lag("now").over(within))

    def changed(a: str, b: str) -> Column:
        return differs([F.col(a).getField(c) for c in spec.tracked], [F.col(b).getField(c) for c in spec.tracked])

    # A day's first change opens a version or not depending on the days before, which differ by batch.
    is_first = F.col("before").isNull()
    opening = states.where(is_first | changed("now", "before")).withColumn("is_first", is_first)
    opening = opening.withColumn("next_start", F.lead("ts_ms").over(within))
    days = states.groupBy(*day, "since", "until").agg(
        F.min(F.struct("ts_ms", "now")).alias("first"),
        F.max(F.struct("ts_ms", "now")).alias("last"),
        F.min(F.when(~is_first & changed("now", "before"), F.col("ts_ms"))).alias("second_start"),
    )

    # The days of a key side by side, as of each batch that brought something for the key.
    known = events.groupBy(key).agg(F.array_sort(F.collect_set("batch_id")).alias("key_batches"))
    stands = F.filter("key_batches", lambda b: (b >= F.col("since")) & (F.col("until").isNull() | (b < F.col("until"))))
    lined_up = days.join(known, key).select("*", F.explode(stands).alias("batch"))
    across = Window.partitionBy(key, "batch").orderBy("day")
    lined_up = lined_up.withColumn("earlier", F.lag("last.now").over(across)).withColumn("later", F.col("first.now"))
    lined_up = lined_up.withColumn("first_opens", F.col("earlier").isNull() | changed("later", "earlier"))
    start = F.when(F.col("first_opens"), F.col("first.ts_ms")).otherwise(F.col("second_start"))
    following = across.rowsBetween(1, Window.unboundedFollowing)
    edges = lined_up.withColumn("start", start).select(
        *day, "since", "first_opens", F.first("start", ignorenulls=True).over(following).alias("later_start"), "batch", _next("key_batches", "batch").alias("batch_end")
    )

    image = [F.col("img").getField(c).alias(c) for c in spec.image]
    inner = opening.where(~F.col("is_first") & F.col("next_start").isNotNull())
    inner = inner.select(*image, "ts_ms", F.col("next_start").alias("end_ms"), F.col("since").alias("from_batch"), F.col("until").alias("to_batch"))
    outer = opening.where(F.col("is_first") | F.col("next_start").isNull()).join(edges, [*day, "since"])
    outer = outer.where(~F.col("is_first") | F.col("first_opens")).select(
        *image, "ts_ms", F.coalesce("next_start", "later_start").alias("end_ms"), F.col("batch").alias("from_batch"), F.col("batch_end").alias("to_batch")
    )

    # Runs that touch are one. A version has at most a row for each batch.
    row = [*spec.image, "ts_ms", "end_ms"]
    in_order = Window.partitionBy(*row).orderBy("from_batch")
    pieces = inner.unionByName(outer).withColumn("starts", ~F.lag("to_batch").over(in_order).eqNullSafe(F.col("from_batch")))
    runs = pieces.withColumn("run", F.count_if("starts").over(in_order)).groupBy(*row, "run").agg(
        F.min("from_batch").alias("from_batch"), F.max(F.struct("from_batch", "to_batch")).getField("to_batch").alias("to_batch")
    )
    return runs.select(*spec.image, from_ms("ts_ms").alias("valid_from"), from_ms("end_ms").alias("valid_to"), "from_batch", "to_batch")
