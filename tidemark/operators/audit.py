"""Audits and monitors of the change feed and of histories.

All of them are grouped aggregations (combined map-side), filters, or neighbour lookups through
``ordered.with_neighbours``, so none of them gathers a key, a batch or a table into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import differs, n_differ, same
from tidemark.functions.text import double_text
from tidemark.functions.time import DAY_MS, from_ms, utc_ceil_date, utc_date, week_of
from tidemark.operators.history import as_of, current_rows, valid_at
from tidemark.operators.normalize import event_key, one_per_seq
from tidemark.operators.ordered import time_bucket, with_neighbours
from tidemark.spec import TRIPS, HistorySpec

# Landing batch b normally holds the events of week b, weeks counted from this instant.
FEED_START_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def batch_profile(log: DataFrame, spec: HistorySpec = TRIPS, start_ms: int = FEED_START_MS) -> DataFrame:
    """Per landing batch and op (as stored; NULL its own group): rows, events, trips, late, bounds.

    ``events`` counts distinct ``seq``; ``trips`` distinct keys (after image, else before; NULL not
    counted); ``late`` distinct ``seq`` whose event week is below the batch. Copies of one ``seq``
    are identical, so a first aggregation per (batch, op, seq) counts copies and a second one per
    (batch, op) needs only one distinct count, for the keys.
    """
    late = week_of("ts_ms", start_ms) < F.col("batch_id")
    per_event = log.groupBy("batch_id", "op", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(event_key(spec), ignorenulls=True).alias("k"),
        F.max(late).alias("late"),
        F.min("ts_ms").alias("ts_ms"),
    )
    return per_event.groupBy("batch_id", "op").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("k").cast("long").alias("trips"),
        F.count_if("late").cast("long").alias("late"),
        from_ms(F.min("ts_ms")).alias("min_ts"),
        from_ms(F.max("ts_ms")).alias("max_ts"),
    )


def late_events(log: DataFrame, spec: HistorySpec = TRIPS, start_ms: int = FEED_START_MS) -> DataFrame:
    """Events (one per ``seq``) that landed in a later batch than their event week."""
    week = week_of("ts_ms", start_ms)
    rows = one_per_seq(log.where(F.col("batch_id") > week))
    return rows.select(
        "seq",
        event_key(spec).alias(spec.key),
        "op",
        week.alias("week"),
        "batch_id",
        (F.col("batch_id") - week).cast("long").alias("batches_late"),
        from_ms("ts_ms").alias("event_ts"),
    )


def _text(c: Column, dtype) -> Column:
    return double_text(c) if dtype.simpleString() == "double" else c.cast("string")


def _real_updates(log: DataFrame) -> DataFrame:
    return log.where((F.col("op") == F.lit("u")) & F.col("before").isNotNull() & F.col("after").isNotNull())


def field_changes(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """One row per tracked field an update changed: ``seq, key, field, old_value, new_value, event_ts``.

    Values are text (doubles in shortest form, other values as stored, NULL kept NULL).
    """
    types = dict(zip(spec.image, spec.image_types))
    per_field = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                _text(F.col("before").getField(c), types[c]).alias("old_value"),
                _text(F.col("after").getField(c), types[c]).alias("new_value"),
                differs([F.col("before").getField(c)], [F.col("after").getField(c)]).alias("changed"),
            )
            for c in spec.tracked
        ]
    )
    rows = one_per_seq(_real_updates(log))
    return (
        rows.select("seq", F.col("after").getField(spec.key).alias(spec.key), "ts_ms", F.explode(per_field).alias("f"))
        .where("f.changed")
        .select("seq", spec.key, "f.field", "f.old_value", "f.new_value", from_ms("ts_ms").alias("event_ts"))
    )


def field_change_counts(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Per landing batch and tracked field: updates that changed it, set it to NULL, or from NULL.

    Every field gets a row for every batch that has updates, zero counts included.
    """
    rows = one_per_seq(_real_updates(log))
    per_field = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                differs([F.col("before").getField(c)], [F.col("after").getField(c)]).alias("changed"),
                F.col("after").getField(c).isNull().alias("to_null"),
                F.col("before").getField(c).isNull().alias("from_null"),
            )
            for c in spec.tracked
        ]
    )
    f = rows.select("batch_id", F.explode(per_field).alias("f"))
    return f.groupBy("batch_id", F.col("f.field").alias("field")).agg(
        F.count_if("f.changed").cast("long").alias("changed"),
        F.count_if(F.col("f.changed") & F.col("f.to_null")).cast("long").alias("to_null"),
        F.count_if(F.col("f.changed") & F.col("f.from_null")).cast("long").alias("from_null"),
    )


def chain_breaks(log: DataFrame, spec: HistorySpec = TRIPS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Events whose before image differs from the same key's previous after image.

    Per key (after image, else before; NULL keys ignored), all events in (``ts_ms``, ``seq``)
    order. An event is checked when it has a before image and its predecessor an after image.
    Output ``key, seq, prev_seq, n_fields`` (how many of the non-key fields differ).
    """
    key = spec.key
    ev = one_per_seq(log).select(
        event_key(spec).alias(key), "seq", "ts_ms", "before", "after", time_bucket(F.col("ts_ms"), bucket_ms).alias("__b")
    ).where(F.col(key).isNotNull())
    ev = ev.repartition(key, "__b")
    n = with_neighbours(ev, [key], ["ts_ms", "seq"], ["seq", "after"], "__b", prev="__prev")
    prev_after = F.col("__prev").getField("after")
    checked = n.where(F.col("before").isNotNull() & prev_after.isNotNull())
    nf = n_differ([F.col("before").getField(c) for c in spec.non_key], [prev_after.getField(c) for c in spec.non_key])
    return checked.select(key, "seq", F.col("__prev").getField("seq").alias("prev_seq"), nf.alias("n_fields")).where(
        F.col("n_fields") > 0
    )


def busiest_keys(log: DataFrame, n: int = 10, spec: HistorySpec = TRIPS) -> DataFrame:
    """The ``n`` keys with the most events (distinct ``seq``), ties to the smaller key.

    Output ``rank, key, events, first_ts, last_ts``. The ranking keeps at most ``n`` rows per
    partition before the single final sort, so it is a top-k, not a global sort.
    """
    key = spec.key
    per_event = log.select(event_key(spec).alias(key), "seq", "ts_ms").where(F.col(key).isNotNull())
    per_key = (
        per_event.groupBy(key, "seq")
        .agg(F.min("ts_ms").alias("ts_ms"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("events"), F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi"))
    )
    w = Window.orderBy(F.col("events").desc(), F.col(key).asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("rank", key, "events", from_ms("lo").alias("first_ts"), from_ms("hi").alias("last_ts"))


def approx_keys_per_batch(log: DataFrame, spec: HistorySpec = TRIPS, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per landing batch (HyperLogLog++), for cheap monitoring."""
    return log.groupBy("batch_id").agg(
        F.approx_count_distinct(event_key(spec), rsd=rsd).cast("double").alias("approx_trips")
    )


def deleted_still_current(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Keys whose newest event is a delete but which have creates or updates, so stay current.

    Output ``key, deleted_at, last_change_at``. One aggregation per key, combined map-side.
    """
    from tidemark.operators.normalize import changes

    ev = changes(log, spec, deletes=True)
    is_change = F.col("op") != F.lit("d")
    g = ev.groupBy(spec.key).agg(
        F.max(F.struct("ts_ms", "seq", "op")).alias("newest"),
        F.max(F.when(is_change, F.col("ts_ms"))).alias("last_change"),
    )
    return g.where((F.col("newest.op") == F.lit("d")) & F.col("last_change").isNotNull()).select(
        spec.key, from_ms(F.col("newest.ts_ms")).alias("deleted_at"), from_ms("last_change").alias("last_change_at")
    )


def latest_state(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Each key's newest event (creates, updates and deletes); keys last deleted are absent.

    Output the after image's fields and ``event_ts``.
    """
    from tidemark.operators.normalize import changes

    ev = changes(log, spec, deletes=True)
    g = ev.groupBy(spec.key).agg(F.max(F.struct("ts_ms", "seq", "op", "img")).alias("x"))
    return g.where(F.col("x.op") != F.lit("d")).select(
        *[F.col("x.img").getField(c).alias(c) for c in spec.image], from_ms(F.col("x.ts_ms")).alias("event_ts")
    )


def handover_breaks(history: DataFrame, log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Keys whose first logged update does not start from any legacy current row.

    Current rows count once per distinct row. A key is reported when it has a first update
    (smallest ``ts_ms``, then ``seq``) and a current row, but no current row equals that update's
    before image in the tracked fields. Output ``key, seq, n_current``.
    """
    key = spec.key
    ups = log.where(
        (F.col("op") == F.lit("u")) & F.col("before").isNotNull() & F.col("after").isNotNull() & F.col("after").getField(key).isNotNull()
    )
    first = ups.groupBy(F.col("after").getField(key).alias(key)).agg(F.min(F.struct("ts_ms", "seq", "before")).alias("u"))
    cur = current_rows(history).distinct().select(key, *[F.col(c).alias("__c_" + c) for c in spec.tracked])
    j = first.join(cur, key, "inner")
    match = same([F.col("u.before").getField(c) for c in spec.tracked], ["__c_" + c for c in spec.tracked])
    g = j.groupBy(key).agg(
        F.first(F.col("u.seq")).alias("seq"), F.count(F.lit(1)).cast("long").alias("n_current"), F.max(match).alias("m")
    )
    return g.where(~F.col("m")).select(key, "seq", "n_current")


def reconcile(snapshot: DataFrame, history: DataFrame, ts: Column, spec: HistorySpec = TRIPS) -> DataFrame:
    """Compare an extract with the history valid at the extract's instant, per key.

    Both sides count exact repeats once. Output ``key, status, n_history`` for keys missing on a
    side (``history_only``, ``snapshot_only``), with several distinct history rows
    (``ambiguous``), or whose single rows differ in a tracked field (``differs``).
    """
    key = spec.key
    h = as_of(history, ts).distinct()
    s = snapshot.distinct()
    tracked = [F.struct(*[F.col(c) for c in spec.tracked]).alias("t")]
    both = h.select(key, *tracked, F.lit(1).alias("is_h")).unionByName(s.select(key, *tracked, F.lit(0).alias("is_h")))
    g = both.groupBy(key).agg(
        F.sum("is_h").cast("long").alias("n_history"),
        F.sum(1 - F.col("is_h")).alias("n_snap"),
        F.max(F.when(F.col("is_h") == 1, F.col("t"))).alias("ht"),
        F.max(F.when(F.col("is_h") == 0, F.col("t"))).alias("st"),
    )
    agree = same([F.col("ht").getField(c) for c in spec.tracked], [F.col("st").getField(c) for c in spec.tracked])
    status = (
        F.when(F.col("n_snap") == 0, F.lit("history_only"))
        .when(F.col("n_history") == 0, F.lit("snapshot_only"))
        .when(F.col("n_history") > 1, F.lit("ambiguous"))
        .when(~agree, F.lit("differs"))
    )
    return g.select(key, status.alias("status"), "n_history").where(F.col("status").isNotNull())


def interval_problems(history: DataFrame, spec: HistorySpec = TRIPS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Versions that break the tiling rule: ``key, valid_from, problem``.

    Per key, distinct rows ordered by ``valid_from``, then ``valid_to`` (NULL last). Problems:
    ``empty``, ``inverted``, ``open_not_last``, ``gap`` and ``overlap`` (against the next row) and
    ``flag_mismatch`` (``is_current`` NULL or not equal to ``valid_to IS NULL``).
    """
    key = spec.key
    rows = history.distinct()
    rows = rows.select(
        "*",
        F.col("valid_to").isNull().alias("__open"),
        F.xxhash64(*history.columns).alias("__h"),
        time_bucket(F.unix_millis("valid_from"), bucket_ms).alias("__b"),
    ).repartition(key, "__b")
    n = with_neighbours(rows, [key], ["valid_from", "__open", "valid_to", "__h"], ["valid_from"], "__b", next="__next")
    nxt = F.col("__next").getField("valid_from")
    has_next = F.col("__next").isNotNull()
    vt, vf = F.col("valid_to"), F.col("valid_from")
    checks = [
        ("empty", vt == vf),
        ("inverted", vt < vf),
        ("open_not_last", vt.isNull() & has_next),
        ("gap", has_next & (vt < nxt)),
        ("overlap", has_next & (vt > nxt)),
        ("flag_mismatch", F.col("is_current").isNull() | (F.col("is_current") != vt.isNull())),
    ]
    problems = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        n.select(key, "valid_from", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def daily_counts(history: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Per day: versions valid at its midnight (``live_trips``) and versions opened that day.

    A version is live at the midnights from the first one at or after ``valid_from`` up to, not
    including, the first one at or after ``valid_to``. Each version contributes +1 and -1 at those
    two days and a running sum over the (small) calendar gives the live count, so no version is
    expanded into one row per day.
    """
    start = utc_ceil_date("valid_from")
    end = utc_ceil_date("valid_to")
    lo = F.lit(first_day)
    deltas = history.select(
        F.explode(
            F.array(
                F.struct(F.when(start.isNotNull(), F.greatest(start, lo)).alias("day"), F.lit(1).alias("d"), F.lit(0).alias("o")),
                F.struct(F.when(end.isNotNull(), F.greatest(end, lo)).alias("day"), F.lit(-1).alias("d"), F.lit(0).alias("o")),
                F.struct(utc_date("valid_from").alias("day"), F.lit(0).alias("d"), F.lit(1).alias("o")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("day").isNotNull() & (F.col("day") <= F.lit(last_day)))
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"), F.sum("o").alias("o"))
    spark = history.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    cal = days.join(per_day, "day", "left").na.fill(0, ["d", "o"])
    # The calendar has one row per day, so this running sum is small whatever the history size.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.select(
        "day",
        F.sum("d").over(w).cast("long").alias("live_trips"),
        F.col("o").cast("long").alias("opened"),
    )


def diff_between(history: DataFrame, t0: Column, t1: Column, spec: HistorySpec = TRIPS) -> DataFrame:
    """Keys that appeared, or whose tracked values differ, between two instants.

    ``op`` 'c' when a key has a version at ``t1`` only, 'u' when both and a tracked field
    differs. Output ``key, op, from_valid_from, to_valid_from``. Both instants are read in one
    pass and paired with one aggregation per key.
    """
    key = spec.key
    t = F.struct(*[F.col(c) for c in spec.tracked], F.col("valid_from"))
    rows = history.where(valid_at(t0) | valid_at(t1))
    g = rows.groupBy(key).agg(
        F.max(F.when(valid_at(t0), t)).alias("a"),
        F.max(F.when(valid_at(t1), t)).alias("b"),
    )
    op = F.when(F.col("b").isNotNull() & F.col("a").isNull(), F.lit("c")).when(
        F.col("b").isNotNull()
        & differs([F.col("a").getField(c) for c in spec.tracked], [F.col("b").getField(c) for c in spec.tracked]),
        F.lit("u"),
    )
    return g.select(key, op.alias("op"), F.col("a.valid_from").alias("from_valid_from"), F.col("b.valid_from").alias("to_valid_from")).where(
        F.col("op").isNotNull()
    )


def version_summary(history: DataFrame, spec: HistorySpec = TRIPS, value: str = "fare_amount") -> DataFrame:
    """Per key: version count, first and latest version start, and the latest version's value."""
    return history.groupBy(spec.key).agg(
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.max_by(F.col(value), F.col("valid_from")).alias(f"current_{value}"),
    )


def missing_versions(full: DataFrame, other: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Version starts of ``full`` (with ``seq``) that ``other`` has no equal (key, start) for."""
    return full.select(spec.key, "valid_from", "seq").join(
        other.select(spec.key, "valid_from").distinct(), [spec.key, "valid_from"], "left_anti"
    )
