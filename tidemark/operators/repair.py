"""Putting damaged records right: histories whose versions do not tile time, and change logs with gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.time import DAY_MS, from_ms
from tidemark.operators.normalize import event_key, usable_delete
from tidemark.operators.ordered import time_bucket, with_neighbours
from tidemark.spec import TRIPS, HistorySpec


def _rank(spec: HistorySpec) -> list[Column]:
    """What decides between versions that start together: the latest end, an open one being last, then the
    larger values. NULL is the smallest value."""
    carried = [F.col(c) for c in reversed(spec.carried)]
    return [F.col("valid_to").isNull().alias("open"), F.col("valid_to"), *[F.col(c) for c in spec.tracked], *carried]


def repaired_history(history: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """The history with one version per start and change, each ending where the next begins.

    Every row is taken to say that its key took on its values at ``valid_from``. Of a key's rows with one start
    the one that ``_rank`` puts last stays, and a row that changes no tracked field is dropped. ``repaired`` is
    false if the input has the very same row. No key is lost, and a repaired history stays as it is.
    """
    key, columns = spec.key, list(spec.history_columns)
    chosen = history.groupBy(key, "valid_from").agg(F.max(F.struct(*_rank(spec))).alias("row"))
    rows = chosen.select(key, "valid_from", *[F.col("row").getField(c).alias(c) for c in spec.non_key])
    rows = rows.withColumn("__b", time_bucket(F.unix_millis("valid_from"), DAY_MS))
    before = with_neighbours(rows, [key], ["valid_from"], list(spec.tracked), "__b", prev="__before")
    changed = F.col("__before").isNull() | differs(list(spec.tracked), [F.col("__before").getField(c) for c in spec.tracked])
    after = with_neighbours(before.where(changed).drop("__before"), [key], ["valid_from"], ["valid_from"], "__b", next="__after")
    end = F.col("__after").getField("valid_from")
    tiled = after.select(*spec.image, "valid_from", end.alias("valid_to"), end.isNull().alias("is_current"))
    given = history.select(*[F.col(c).alias(f"__{c}") for c in columns], F.lit(False).alias("__repaired")).distinct()
    same_row = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return tiled.join(given, same_row, "left").select(*columns, F.coalesce("__repaired", F.lit(True)).alias("repaired"))


def lost_events(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """The change events missing from a log, one for each gap between two neighbouring events of a key.

    Each event tells the state it found and the state it left. Where an event did not find what the one before it
    left, a change between them was lost; several lost in a row show as one. Output ``<key>, op, before,
    after``, the neighbours' ``prev_seq`` and ``next_seq`` and their times ``earliest_ts`` and ``latest_ts``. An event
    without the images that its op needs counts as lost itself.
    """
    key = spec.key
    has = {side: F.col(side).isNotNull() for side in ("before", "after")}
    changes = (((F.col("op") == "c") & has["after"]) | ((F.col("op") == "u") & has["before"] & has["after"])) & F.col(f"after.{key}").isNotNull()
    is_delete = F.col("op") == "d"
    usable = log.where(changes | usable_delete(spec)).select(
        F.when(is_delete, F.col(f"before.{key}")).otherwise(event_key(spec)).alias(key),
        "ts_ms",
        "seq",
        F.when(F.col("op") != "c", F.col("before")).alias("found"),
        F.when(~is_delete, F.col("after")).alias("left"),
    )
    events = usable.dropDuplicates(["seq"]).withColumn("__b", time_bucket(F.col("ts_ms"), DAY_MS))
    pairs = with_neighbours(events, [key], ["ts_ms", "seq"], ["left", "ts_ms", "seq"], "__b", prev="__prev")
    pairs = pairs.where(F.col("__prev").isNotNull()).select(key, F.col("__prev.left").alias("before"), F.col("found").alias("after"), "ts_ms", "seq", "__prev")
    fields = [[F.col(side).getField(c) for c in spec.non_key] for side in ("before", "after")]
    broken = (has["before"] != has["after"]) | (has["before"] & has["after"] & differs(*fields))
    op = F.when(~has["before"], "c").when(~has["after"], "d").otherwise("u")
    return pairs.where(broken).select(
        key,
        op.alias("op"),
        "before",
        "after",
        F.col("__prev.seq").alias("prev_seq"),
        F.col("seq").alias("next_seq"),
        from_ms(F.col("__prev.ts_ms")).alias("earliest_ts"),
        from_ms("ts_ms").alias("latest_ts"),
    )
