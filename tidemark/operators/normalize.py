"""From the raw change log (bronze) to usable events and the flat change table (silver).

The log is dirty: events can be delivered twice (same ``seq``), op codes can be NULL or unknown,
images can be missing and keys can be NULL. These helpers decide, in one place, which rows the
versioning operators may use and why the others are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import from_ms
from tidemark.spec import ALL_OPS, CHANGE_OPS, TRIPS, HistorySpec


def event_key(spec: HistorySpec = TRIPS) -> Column:
    """An event's key: the after image's, else the before image's. May be NULL."""
    return F.coalesce(F.col("after").getField(spec.key), F.col("before").getField(spec.key))


def usable_change(spec: HistorySpec = TRIPS) -> Column:
    """A create or update (op exactly 'c' or 'u') with an after image and an after-image key."""
    return (
        F.col("op").isin(*CHANGE_OPS)
        & F.col("after").isNotNull()
        & F.col("after").getField(spec.key).isNotNull()
    )


def usable_delete(spec: HistorySpec = TRIPS) -> Column:
    """A delete (op exactly 'd') with a before image and a before-image key."""
    return (
        (F.col("op") == F.lit("d"))
        & F.col("before").isNotNull()
        & F.col("before").getField(spec.key).isNotNull()
    )


def one_per_seq(log: DataFrame) -> DataFrame:
    """One row per capture sequence number; redelivered copies are identical rows."""
    return log.dropDuplicates(["seq"])


def changes(log: DataFrame, spec: HistorySpec = TRIPS, *, deletes: bool = False) -> DataFrame:
    """Usable events as ``key, ts_ms, seq, batch_id, op, img``.

    ``img`` is the after image (NULL for a delete). With ``deletes`` usable deletes are included,
    keyed by their before image. Redelivered copies are NOT removed here: the versioning
    operators collapse them together with same-instant events in one aggregation.
    """
    if not deletes:
        # Only the after image is referenced, so the scan never reads the before image.
        return log.where(usable_change(spec)).select(
            F.col("after").getField(spec.key).alias(spec.key), "ts_ms", "seq", "batch_id", "op", F.col("after").alias("img")
        )
    return log.where(usable_change(spec) | usable_delete(spec)).select(
        F.when(F.col("op") == F.lit("d"), F.col("before").getField(spec.key))
        .otherwise(F.col("after").getField(spec.key))
        .alias(spec.key),
        "ts_ms",
        "seq",
        "batch_id",
        "op",
        F.when(F.col("op") == F.lit("d"), F.lit(None)).otherwise(F.col("after")).alias("img"),
    )


def flatten(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Silver: one row per distinct usable create or update, after-image fields at top level.

    Fields are taken by name (never by position), values are passed through unchanged, and
    ``event_ts`` is ``ts_ms`` as an exact millisecond timestamp. Deletes, NULL and unknown ops and
    rows without an after-image key are not output; ``quarantine`` reports them.
    """
    rows = one_per_seq(log.where(usable_change(spec)))
    return rows.select(
        *[F.col("after").getField(c).alias(c) for c in spec.silver_order],
        from_ms("ts_ms").alias("event_ts"),
        "seq",
        "batch_id",
    )


# Rules a log row must pass before flattening may use it, in the order they are tested.
QUARANTINE_REASONS = ("op_null", "op_unknown", "image_missing", "key_missing", "redelivered")


def first_broken_rule(spec: HistorySpec = TRIPS) -> Column:
    """The first of op_null, op_unknown, image_missing, key_missing a row breaks, or NULL."""
    is_change = F.col("op").isin(*CHANGE_OPS)
    image = F.when(is_change, F.col("after")).otherwise(F.col("before"))
    return (
        F.when(F.col("op").isNull(), F.lit("op_null"))
        .when(~F.col("op").isin(*ALL_OPS), F.lit("op_unknown"))
        .when(image.isNull(), F.lit("image_missing"))
        .when(image.getField(spec.key).isNull(), F.lit("key_missing"))
    )


def quarantine(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Every log row that flattening must not use, with the first rule it breaks.

    Output ``seq, batch_id, op, reason``. Of ``n`` copies of one ``seq`` that pass the other
    rules, ``n - 1`` are flagged ``redelivered``; copies that break an earlier rule are each
    reported under it. Copies are grouped by ``seq`` with a map-side partial count.
    """
    grouped = (
        log.select("seq", "batch_id", "op", first_broken_rule(spec).alias("reason"))
        .groupBy("seq", "batch_id", "op", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flagged = grouped.select(
        "seq",
        "batch_id",
        "op",
        F.coalesce(F.col("reason"), F.lit("redelivered")).alias("reason"),
        F.when(F.col("reason").isNull(), F.col("n") - 1).otherwise(F.col("n")).alias("copies"),
    ).where(F.col("copies") > 0)
    return flagged.select(
        "seq", "batch_id", "op", "reason", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_")
    ).drop("_")
