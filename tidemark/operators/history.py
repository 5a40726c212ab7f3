"""Type-2 (versioned) history: building, merging, refreshing and reading it.

A history row is one version of one key: the row-image fields plus ``valid_from``, ``valid_to``
(exclusive; NULL while open) and ``is_current``. Two ways to maintain it:

* ``build_versions`` keeps every real change as a version (the full history). It is exact for any
  arrival order and replay, so ``refresh`` can rebuild just the keys a batch touches.
* ``merge_latest`` applies only the newest change per key to an existing history, one batch at a
  time, as a classic slowly-changing-dimension merge does. ``batch_fold`` computes what a run of
  such merges over numbered batches leaves behind.

Deletes are dropped by the change flattening, so a deleted key stays current, except in
``build_versions(..., deletes=True)``, where a delete closes the open version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import differs, same
from tidemark.functions.time import DAY_MS, from_ms
from tidemark.operators.ordered import time_bucket, with_neighbours
from tidemark.spec import TRIPS, HistorySpec

_T = "__t_"  # prefix of tracked fields lifted to top level


def _lift_tracked(df: DataFrame, spec: HistorySpec, image: str = "img") -> DataFrame:
    return df.select("*", *[F.col(image).getField(c).alias(_T + c) for c in spec.tracked])


def _history_select(df: DataFrame, spec: HistorySpec, image: str = "img") -> list[Column]:
    return [F.col(image).getField(c).alias(c) for c in spec.image]


def build_versions(
    events: DataFrame,
    spec: HistorySpec = TRIPS,
    *,
    deletes: bool = False,
    bucket_ms: int = DAY_MS,
    keep_seq: bool = False,
) -> DataFrame:
    """The full type-2 history of a set of events.

    ``events`` has ``<key>, ts_ms, seq, op, img`` (``img`` the after image; see
    ``normalize.changes``) and optionally ``rank``, which orders events of one instant before
    ``seq`` does and is never collapsed across (an initial snapshot row has rank 0, log events 1).
    Optional too is ``beside``, a time in whose stretch an event is worked on instead of its own; in the order of
    a key's events it must never fall.
    Per key, events are ordered by ``ts_ms``, rank, ``seq``; of events at one instant only the
    largest ``seq`` is kept. A change opens a version unless its tracked fields equal those of
    the previous event (NULL equal to NULL), which then are the open version's; ``valid_to`` is
    the next version's ``valid_from``. With ``deletes``, a delete closes the open version and
    the next change reopens one.

    The rows are shuffled once, on (key, day of event time), so a key with a huge number of
    events is spread over many tasks (see ``ordered.with_neighbours``); both neighbour passes
    reuse that exchange.
    """
    key = spec.key
    if "rank" not in events.columns:
        events = events.withColumn("rank", F.lit(1))
    beside = F.col("beside" if "beside" in events.columns else "ts_ms")
    events = events.withColumn("__b", time_bucket(beside, bucket_ms))
    collapsed = (
        events.repartition(key, "__b")
        .groupBy(key, "__b", "ts_ms", "rank")
        .agg(F.max(F.struct("seq", "op", "img")).alias("x"))
        .select(key, "__b", "ts_ms", "rank", "x.seq", "x.op", "x.img")
    )
    lifted = _lift_tracked(collapsed, spec)
    tracked = [_T + c for c in spec.tracked]
    order = ["ts_ms", "rank", "seq"]
    with_prev = with_neighbours(lifted, [key], order, [*tracked, "op"], "__b", prev="__prev")
    prev_t = [F.col("__prev").getField(c) for c in tracked]
    is_delete = F.col("op") == F.lit("d")
    if deletes:
        prev_open = F.col("__prev").isNotNull() & (F.col("__prev").getField("op") != F.lit("d"))
        opens = ~is_delete & (~prev_open | differs(tracked, prev_t))
        boundary = opens | (is_delete & prev_open)
    else:
        boundary = F.col("__prev").isNull() | differs(tracked, prev_t)
    marks = with_prev.where(boundary).drop("__prev", *tracked)
    with_next = with_neighbours(marks, [key], order, ["ts_ms"], "__b", next="__next")
    versions = with_next.where(~is_delete) if deletes else with_next
    valid_to = from_ms(F.col("__next").getField("ts_ms"))
    cols = [
        *_history_select(versions, spec),
        from_ms("ts_ms").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    ]
    if keep_seq:
        cols.append(F.col("seq"))
    return versions.select(*cols)


def full_history(log: DataFrame, spec: HistorySpec = TRIPS, *, deletes: bool = False, **kw) -> DataFrame:
    """``build_versions`` over the usable events of a raw change log."""
    from tidemark.operators.normalize import changes

    return build_versions(changes(log, spec, deletes=deletes).drop("batch_id"), spec, deletes=deletes, **kw)


def latest_per_key(events: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """The newest event per key (largest ``ts_ms``, then ``seq``): ``<key>, ts_ms, seq, img``.

    A grouped ``max`` over a (time, seq, image) struct, so it combines map-side and a key with
    very many events costs no more than any other key after the partial aggregation.
    """
    best = F.max(F.struct("ts_ms", "seq", "img")).alias("x")
    return events.groupBy(spec.key).agg(best).select(spec.key, "x.ts_ms", "x.seq", "x.img")


def current_rows(history: DataFrame) -> DataFrame:
    """Rows flagged current (``is_current`` true); repeats and extra current rows are kept."""
    return history.where(F.col("is_current") == F.lit(True))


def closed_rows(history: DataFrame) -> DataFrame:
    """Rows flagged not current (``is_current`` false); NULL flags are excluded."""
    return history.where(F.col("is_current") == F.lit(False))


def valid_at(ts: Column) -> Column:
    """A version is valid at ``ts`` when ``valid_from <= ts < valid_to`` (NULL: still open)."""
    return (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))


def as_of(history: DataFrame, ts: Column) -> DataFrame:
    """The versions valid at an instant; ``is_current`` plays no part."""
    return history.where(valid_at(ts))


def rewind(history: DataFrame, ts: Column) -> DataFrame:
    """The history as it stood at ``ts``: later versions dropped, the ones valid then reopened.

    Rows starting after ``ts`` are dropped; rows with ``valid_from <= ts < valid_to`` get
    ``valid_to`` NULL and ``is_current`` true; every other row is unchanged.
    """
    reopen = F.coalesce((F.col("valid_from") <= ts) & (F.col("valid_to") > ts), F.lit(False))
    cols = []
    for c in history.columns:
        if c == "valid_to":
            cols.append(F.when(reopen, F.lit(None).cast("timestamp")).otherwise(F.col(c)).alias(c))
        elif c == "is_current":
            cols.append(F.when(reopen, F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return history.where(~F.coalesce(F.col("valid_from") > ts, F.lit(False))).select(*cols)


# Labels for an incoming change against the current version.
NEW, CHANGED, UNCHANGED, STALE = "new", "changed", "unchanged", "stale"


def classify(history: DataFrame, latest: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Label each key's newest change against the current version: the merge's branch conditions.

    ``latest`` is one row per key (``latest_per_key``). ``new``: no current row. ``stale``: the
    change is not after the latest current ``valid_from``. ``changed``: a tracked field differs
    from some current row with that latest ``valid_from``. Otherwise ``unchanged``.
    Output ``<key>, label, event_ts, seq``.
    """
    key = spec.key
    cur = current_rows(history).select(key, "valid_from", *[F.col(c).alias(_T + c) for c in spec.tracked])
    x = latest.select(key, "ts_ms", "seq", *[F.col("img").getField(c).alias(c) for c in spec.tracked])
    j = x.join(cur, key, "left")
    d = differs(list(spec.tracked), [_T + c for c in spec.tracked])
    g = j.groupBy(key).agg(
        F.first("ts_ms").alias("ts_ms"),
        F.first("seq").alias("seq"),
        F.max(F.struct(F.col("valid_from"), d.alias("d"))).alias("top"),
    )
    t = from_ms("ts_ms")
    label = (
        F.when(F.col("top.valid_from").isNull(), F.lit(NEW))
        .when(t <= F.col("top.valid_from"), F.lit(STALE))
        .when(F.col("top.d"), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return g.select(key, label.alias("label"), t.alias("event_ts"), "seq")


def merge_latest(history: DataFrame, latest: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """One batch of a type-2 merge: apply each key's newest change to the history.

    ``latest`` is one row per key (``<key>, ts_ms, seq, img``) at instant ``t``. Rows not flagged
    current pass unchanged. A current row is closed at ``t`` (``valid_to = t``, not current) when
    ``t`` is after its ``valid_from`` and a tracked field differs; otherwise it passes unchanged.
    A new version opens at ``t`` when the key had no current row or one of them was closed.
    Keys without a change keep their rows. Closing and reopening come from the same joined row,
    so running the same batch twice changes nothing.

    One shuffle of the current rows and the changes on the key; the non-current rows never move.
    """
    key = spec.key
    cols = list(spec.history_columns)
    not_current = history.where(~F.col("is_current").eqNullSafe(F.lit(True))).select(*cols)
    cur = current_rows(history).select(*cols, F.lit(True).alias("__h"))
    x = latest.select(key, F.col("ts_ms").alias("__ts"), F.col("img").alias("__img"))
    j = cur.join(x, key, "full")
    t = from_ms("__ts")
    closes = (
        F.col("__h").isNotNull()
        & F.col("__img").isNotNull()
        & (t > F.col("valid_from"))
        & differs(list(spec.tracked), [F.col("__img").getField(c) for c in spec.tracked])
    )
    j = j.withColumn("__close", closes)
    kept = j.where(F.col("__h").isNotNull()).select(
        *[c for c in cols if c not in ("valid_to", "is_current")],
        F.when(F.col("__close"), t).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("__close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    opened = (
        j.where(F.col("__img").isNotNull())
        .groupBy(key)
        .agg(
            F.first("__img").alias("__img"),
            F.first("__ts").alias("__ts"),
            F.max(F.col("__h").isNull() | F.col("__close")).alias("__open"),
        )
        .where("__open")
        .select(
            *[F.col("__img").getField(c).alias(c) for c in spec.image],
            from_ms("__ts").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    )
    return not_current.unionByName(kept.select(*cols)).unionByName(opened)


def refresh(
    history: DataFrame,
    all_events: DataFrame,
    touched: DataFrame,
    spec: HistorySpec = TRIPS,
    **kw,
) -> DataFrame:
    """Bring a full history up to date by rebuilding only the keys in ``touched``.

    ``all_events`` are the usable events seen so far (including the new batch) and ``touched`` has
    one column, the key, for the keys the batch has events for. Their history is rebuilt from
    all their events; every other key's rows are kept as they are. Because the rebuild reads
    the whole event set of a touched key, late and repeated events land exactly where a full
    rebuild would put them. The size of ``touched`` is known only at run time, so the semi and
    anti joins are left to adaptive execution, which broadcasts them when they turn out small.
    """
    key = spec.key
    touched = touched.select(key).distinct()
    keep = history.join(touched, key, "left_anti")
    rebuilt = build_versions(all_events.join(touched, key, "left_semi"), spec, **kw)
    return keep.select(*spec.history_columns).unionByName(rebuilt.select(*spec.history_columns))


# Touched keys are remembered as bits of so many numbers, which bounds their size however many keys there are.
_MARKS = 1 << 20


def _mark(key: str) -> tuple[Column, Column]:
    """The number and the bit in it that stand for a key."""
    place = F.xxhash64(key)
    return F.pmod(place, F.lit(_MARKS)).alias("__word"), F.shiftrightunsigned(place, 58).cast("int").alias("__bit")


def marks_of(events: DataFrame, key: str) -> DataFrame:
    """The keys of ``events`` and their earliest times as marks, of which there is a bounded number."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bit"))
    return events.select("ts_ms", *_mark(key)).groupBy("__word").agg(F.bit_or(bit).alias("__bits"), F.min("ts_ms").alias("__first"))


def marked(df: DataFrame, key: str, marks: DataFrame) -> DataFrame:
    """``df`` with ``__since``: a time at or before the key's first event, or NULL for a key surely without one.

    The marks are broadcast, so no row of ``df`` moves. A few keys without an event share a mark with others."""
    rows = df.select("*", *_mark(key)).join(F.broadcast(marks), "__word", "left")
    since = F.when(F.bit_get("__bits", F.col("__bit")) == 1, F.col("__first"))
    return rows.select(*df.columns, since.alias("__since"))


def refresh_recent(
    history: DataFrame,
    all_events: DataFrame,
    new_events: DataFrame,
    spec: HistorySpec = TRIPS,
    **kw,
) -> tuple[DataFrame, DataFrame]:
    """Bring a full history up to date with new events; returns the rows kept as they are and the new ones.

    ``history`` must be the full history of the events before the batch, ``all_events`` the usable events
    seen so far, including ``new_events``. From a key's earliest new event on, its versions are built again
    from its events; the version open until then goes into the build as the event that opened it. So late and
    repeated events land exactly where a full rebuild would put them.

    The touched keys and their earliest times are broadcast as marks of bounded size, so rows that
    stay are never shuffled. Keys that share a mark are built again together, with the same result.
    """
    key, columns = spec.key, spec.history_columns
    marks = marks_of(new_events, key)
    stored = marked(history, key, marks)
    since = from_ms("__since")
    ended = F.coalesce(F.col("valid_to") < since, F.lit(False))
    kept = stored.where(F.col("__since").isNull() | ended)
    entering = stored.where(~ended & (F.col("valid_from") < since))
    image = F.struct(*spec.image).cast(spec.image_type).alias("img")
    opened = entering.select(
        key,
        F.unix_millis("valid_from").alias("ts_ms"),
        F.lit(0).cast("long").alias("seq"),
        F.lit("u").alias("op"),
        image,
        # However old it is, it is worked on together with the first events after it.
        F.col("__since").alias("beside"),
    )
    recent = marked(all_events, key, marks).where(F.col("ts_ms") >= F.col("__since")).withColumn("beside", F.col("ts_ms")).select(*opened.columns)
    return kept.select(*columns), build_versions(recent.unionByName(opened), spec, **kw).select(*columns)


def refresh_from_predecessor(
    history: DataFrame,
    all_events: DataFrame,
    new_events: DataFrame,
    spec: HistorySpec = TRIPS,
    **kw,
) -> DataFrame:
    """``refresh`` that re-processes only the events a batch can affect.

    ``history`` must be the full history of the events before the batch, ``all_events`` every
    event including the batch's, ``new_events`` the batch's events. For each touched key, let
    ``t0`` be the earliest new event time and ``p`` the latest stored event before ``t0``. The
    versions opened after ``p`` are rebuilt from the events at or after ``p`` (``p`` fixes the
    state entering ``t0``); the version open at ``p`` only gets a new end; earlier versions are
    kept. A key with no event before ``t0`` is rebuilt whole. The result equals the full
    history of ``all_events``, but a key with a long past and a few new events costs only its
    recent events, which is what keeps a very hot key cheap to refresh.
    """
    key = spec.key
    cols = list(spec.history_columns)
    first_new = new_events.groupBy(key).agg(F.min("ts_ms").alias("__t0"))
    touched_ev = all_events.join(first_new, key, "inner")
    pred = (
        touched_ev.groupBy(key)
        .agg(F.first("__t0").alias("__t0"), F.max(F.when(F.col("ts_ms") < F.col("__t0"), F.col("ts_ms"))).alias("__p"))
    )
    recent = touched_ev.drop("__t0").join(pred.select(key, "__p"), key, "inner").where(
        F.col("__p").isNull() | (F.col("ts_ms") >= F.col("__p"))
    )
    rebuilt = build_versions(recent.drop("__p"), spec, **kw)
    p_at = pred.select(key, from_ms("__p").alias("__p_ts"))
    tail = rebuilt.join(p_at, key, "inner").where(F.col("__p_ts").isNull() | (F.col("valid_from") > F.col("__p_ts")))
    first_tail = tail.groupBy(key).agg(F.min("valid_from").alias("__next"))
    old = history.join(p_at, key, "inner").join(first_tail, key, "left")
    open_at_p = (F.col("valid_from") <= F.col("__p_ts")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("__p_ts")))
    kept_old = old.where(F.col("__p_ts").isNotNull() & (F.col("valid_from") <= F.col("__p_ts"))).select(
        *[c for c in cols if c not in ("valid_to", "is_current")],
        F.when(open_at_p, F.col("__next")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(open_at_p, F.col("__next").isNull()).otherwise(F.col("is_current")).alias("is_current"),
    )
    untouched = history.join(first_new.select(key), key, "left_anti")
    return untouched.select(*cols).unionByName(kept_old.select(*cols)).unionByName(tail.select(*cols))


def batch_fold(events: DataFrame, spec: HistorySpec = TRIPS, *, keep_seq: bool = False) -> DataFrame:
    """The history a run of ``merge_latest`` leaves, batch after batch, from an empty start.

    For batch ``b`` in order, each key's candidate is its newest change in batches ``1..b``. With
    no current version the candidate opens one; otherwise it opens one when it is later than the
    current ``valid_from`` and differs in a tracked field. ``valid_to`` is the successor's start.

    A key's candidates come from its newest change per batch (a map-side combined aggregation),
    so a key holds at most one element per batch, however many events it has. The fold over
    those elements is one ``aggregate`` expression, evaluated on the executors.
    """
    key = spec.key
    per_batch = (
        events.groupBy(key, "batch_id")
        .agg(F.max(F.struct("ts_ms", "seq", "img")).alias("x"))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("batch_id", "x"))).alias("bs"))
    )
    tracked = list(spec.tracked)

    def differs_img(a: Column, b: Column) -> Column:
        return differs([a.getField(c) for c in tracked], [b.getField(c) for c in tracked])

    elem_type = "struct<ts_ms:bigint,seq:bigint,img:" + spec.image_type.simpleString() + ">"
    init = F.struct(
        F.lit(None).cast(elem_type).alias("cand"),
        F.lit(None).cast(elem_type).alias("cur"),
        F.array().cast(f"array<{elem_type}>").alias("vs"),
    )

    def step(acc: Column, e: Column) -> Column:
        x = e.getField("x")
        cand = F.when(acc.cand.isNull() | (x > acc.cand), x).otherwise(acc.cand)
        opens = acc.cur.isNull() | (
            (cand.getField("ts_ms") > acc.cur.getField("ts_ms"))
            & differs_img(cand.getField("img"), acc.cur.getField("img"))
        )
        return F.struct(
            cand.alias("cand"),
            F.when(opens, cand).otherwise(acc.cur).alias("cur"),
            F.when(opens, F.concat(acc.vs, F.array(cand))).otherwise(acc.vs).alias("vs"),
        )

    folded = per_batch.select(key, F.aggregate("bs", init, step).getField("vs").alias("vs"))
    exploded = folded.select(key, F.posexplode("vs").alias("i", "v"), F.col("vs"))
    nxt = F.try_element_at(F.col("vs"), (F.col("i") + 2).cast("int"))
    valid_to = from_ms(nxt.getField("ts_ms"))
    cols = [
        *[F.col("v.img").getField(c).alias(c) for c in spec.image],
        from_ms(F.col("v.ts_ms")).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    ]
    if keep_seq:
        cols.append(F.col("v.seq").alias("seq"))
    return exploded.select(*cols)


def history_from_snapshots(snapshots: DataFrame, dates: Sequence, spec: HistorySpec = TRIPS) -> DataFrame:
    """A type-2 history from a series of extracts alone: one version per observed change.

    ``snapshots`` has ``snapshot_date`` and the image fields, exact repeats already removed and
    one row per key and date; ``dates`` lists all extract dates. A row is dropped when its
    tracked fields equal the key's previous row's and the key was present in every extract in
    between. ``valid_to`` is the earlier of the next version's start and the midnight of the
    first later extract that lacks the key. A key has at most one row per extract, so the
    per-key window is bounded by the number of extracts.
    """
    from tidemark.functions.time import midnight

    key = spec.key
    dates = sorted(dates)
    idx = F.lit(None).cast("int")
    for i, d in enumerate(dates):
        idx = F.when(F.col("snapshot_date") == F.lit(d), F.lit(i)).otherwise(idx)
    date_of = {i: d for i, d in enumerate(dates)}

    def date_at(i: Column) -> Column:
        out = F.lit(None).cast("date")
        for j, d in date_of.items():
            out = F.when(i == F.lit(j), F.lit(d)).otherwise(out)
        return out

    w = Window.partitionBy(key).orderBy("__i")
    rows = snapshots.withColumn("__i", idx)
    rows = rows.withColumn("__prev_i", F.lag("__i").over(w))
    for c in spec.tracked:
        rows = rows.withColumn(_T + c, F.lag(c).over(w))
    rows = rows.withColumn("__run", F.col("__i") - F.row_number().over(w))
    rows = rows.withColumn("__run_end", F.max("__i").over(Window.partitionBy(key, "__run")) + 1)
    keep = (
        F.col("__prev_i").isNull()
        | (F.col("__prev_i") != F.col("__i") - 1)
        | differs(list(spec.tracked), [_T + c for c in spec.tracked])
    )
    kept = rows.where(keep)
    kept = kept.withColumn("__next_i", F.lead("__i").over(w))
    gone = F.when(F.col("__run_end") < F.lit(len(dates)), date_at(F.col("__run_end")))
    end = F.least(date_at(F.col("__next_i")), gone)
    valid_to = F.when(end.isNotNull(), midnight(end))
    return kept.select(
        *spec.image,
        midnight("snapshot_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def same_tracked(a: str, b: str, spec: HistorySpec = TRIPS) -> Column:
    """Whether two image structs agree on every tracked field, NULL equal to NULL."""
    return same([F.col(a).getField(c) for c in spec.tracked], [F.col(b).getField(c) for c in spec.tracked])
