"""Versioning: full history, batch merge, fold, refresh, point-in-time reads."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import as_tuples, at, event, history, image, log
from tidemark.functions.time import instant
from tidemark.operators import history as H
from tidemark.operators.normalize import changes
from tidemark.spec import TRIPS

COLS = list(TRIPS.history_columns)

# The three-batch scenario: two trips, each edited once per batch.
A0 = image("a", 10.0, 2.0, "10001", "10020")
B0 = image("b", 20.0, 5.0, "10030", "10040")
A1, B1 = image("a", 12.5, 2.0, "10001", "10020"), image("b", 20.0, 5.8, "10030", "10040")
A2, B2 = image("a", 12.5, 2.5, "10001", "10020"), image("b", 21.0, 5.8, "10030", "10040")
A3, B3 = image("a", 12.5, 2.5, "10002", "10020"), image("b", 21.0, 5.8, "10030", "10041")
TRACE = [
    event(1, 1, "u", A0, A1, 1710000000000),
    event(2, 1, "u", B0, B1, 1710005000000),
    event(3, 2, "u", A1, A2, 1710020000000),
    event(4, 2, "u", B1, B2, 1710025000000),
    event(5, 3, "u", A2, A3, 1713000000000),
    event(6, 3, "u", B2, B3, 1713500000000),
]
EXPECTED = [
    A1 + (at(1710000000), at(1710020000), False),
    A2 + (at(1710020000), at(1713000000), False),
    A3 + (at(1713000000), None, True),
    B1 + (at(1710005000), at(1710025000), False),
    B2 + (at(1710025000), at(1713500000), False),
    B3 + (at(1713500000), None, True),
]


def _events(spark, rows):
    return changes(log(spark, rows))


def test_full_history_of_the_three_batch_scenario(spark):
    out = H.build_versions(_events(spark, TRACE).drop("batch_id")).select(*COLS)
    assert as_tuples(out) == sorted(EXPECTED, key=repr)


def test_batch_fold_of_the_three_batch_scenario(spark):
    assert as_tuples(H.batch_fold(_events(spark, TRACE)).select(*COLS)) == sorted(EXPECTED, key=repr)


def test_merging_batch_by_batch_gives_the_scenario_history(spark):
    ev = _events(spark, TRACE)
    hist = history(spark, [])
    for b in (1, 2, 3):
        latest = H.latest_per_key(ev.where(F.col("batch_id") <= b))
        hist = spark.createDataFrame(H.merge_latest(hist, latest).collect(), TRIPS.history_type)
    assert as_tuples(hist) == sorted(EXPECTED, key=repr)


def test_merge_is_idempotent(spark):
    base = history(spark, [image("k") + (at(100), None, True)])
    latest = H.latest_per_key(_events(spark, [event(1, 1, "u", image("k"), image("k", 11.0), 200_000)]))
    once = H.merge_latest(base, latest)
    twice = H.merge_latest(spark.createDataFrame(once.collect(), TRIPS.history_type), latest)
    assert as_tuples(once) == as_tuples(twice)
    assert len(as_tuples(once)) == 2
    assert sum(r[-1] for r in as_tuples(once)) == 1


def test_merge_ignores_carried_changes_stale_events_and_other_keys(spark):
    base = history(spark, [image("k") + (at(100), None, True), image("z") + (at(100), None, True)])
    carried = image("k", pickup=at(5), dropoff=at(6))
    ev = _events(spark, [event(1, 1, "u", image("k"), carried, 200_000), event(2, 1, "u", image("z"), image("z", 9.0), 50_000)])
    assert as_tuples(H.merge_latest(base, H.latest_per_key(ev))) == as_tuples(base)


def test_merge_keeps_fractional_milliseconds_in_any_session_zone(spark):
    from tidemark.sources.tables import session_conf

    base = history(spark, [image("k") + (at(100), None, True)])
    ev = _events(spark, [event(1, 1, "u", image("k"), image("k", 11.0), 200_123)])
    for zone in ("UTC", "Pacific/Chatham"):
        with session_conf(spark, {"spark.sql.session.timeZone": zone}):
            rows = H.merge_latest(base, H.latest_per_key(ev)).select(F.unix_millis("valid_from").alias("f"), F.unix_millis("valid_to").alias("t")).collect()
        assert sorted((r.f, r.t) for r in rows) == [(100_000, 200_123), (200_123, None)]


def test_null_and_tiny_changes_are_changes(spark):
    rows = [
        event(1, 1, "u", image("k"), image("k", None), 200_000),
        event(2, 2, "u", image("k", None), image("k", 10.0), 300_000),
        event(3, 1, "u", image("j"), image("j", 10.0000001), 200_000),
    ]
    out = as_tuples(H.build_versions(_events(spark, rows).drop("batch_id")))
    assert sum(1 for r in out if r[0] == "k") == 2
    assert sum(1 for r in out if r[0] == "j") == 1
    base = history(spark, [image("k") + (at(100), None, True)])
    merged = as_tuples(H.merge_latest(base, H.latest_per_key(_events(spark, rows[:1]))))
    assert len(merged) == 2


def test_two_changes_in_one_batch(spark):
    rows = [event(1, 1, "u", image("k"), image("k", 11.0), 200_000), event(2, 1, "u", image("k", 11.0), image("k", 10.0), 300_000)]
    ev = _events(spark, rows)
    base = history(spark, [image("k") + (at(100), None, True)])
    merged = H.merge_latest(base, H.latest_per_key(ev))
    assert len(as_tuples(merged)) == 1
    seeded = ev.unionByName(spark.createDataFrame([("k", 100_000, 0, 1, "u", image("k"))], ev.schema))
    assert len(as_tuples(H.build_versions(seeded.drop("batch_id")))) == 3


def test_same_instant_keeps_the_larger_seq_without_empty_versions(spark):
    rows = [event(1, 1, "u", image("k"), image("k", 11.0), 200_000), event(2, 1, "u", image("k"), image("k", 12.0), 200_000)]
    out = as_tuples(H.build_versions(_events(spark, rows).drop("batch_id")))
    assert [r[3] for r in out] == [12.0]


def test_deletes_close_only_with_deletes(spark):
    rows = [
        event(1, 1, "c", None, image("k"), 100_000),
        event(2, 1, "d", image("k"), None, 200_000),
        event(3, 2, "c", None, image("k"), 300_000),
        event(4, 2, "x", None, image("k", 99.0), 400_000),
    ]
    plain = as_tuples(H.build_versions(_events(spark, rows).drop("batch_id")))
    assert len(plain) == 1 and plain[0][-1] is True
    ev = changes(log(spark, rows), deletes=True).drop("batch_id")
    closed = as_tuples(H.build_versions(ev, deletes=True).select(*COLS))
    assert [(r[7], r[8]) for r in closed] == [(at(100), at(200)), (at(300), None)]


def test_late_event_lands_in_place_on_refresh(spark):
    rows = [event(1, 1, "u", image("k"), image("k", 11.0), 200_000), event(2, 1, "u", image("k", 11.0), image("k", 12.0), 300_000)]
    late = event(3, 2, "u", image("k"), image("k", 9.0), 50_000)
    ev_before = _events(spark, rows).drop("batch_id")
    before = H.build_versions(ev_before)
    all_ev = _events(spark, rows + [late]).drop("batch_id")
    touched = _events(spark, [late]).select("trip_id")
    refreshed = H.refresh(before, all_ev, touched)
    assert as_tuples(refreshed) == as_tuples(H.build_versions(all_ev).select(*COLS))
    assert min(r[7] for r in as_tuples(refreshed)) == at(50)


def test_refresh_equals_full_rebuild_for_random_splits(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 121):
        key = rnd.choice("abc")
        fare = rnd.choice([10.0, 11.0, None])
        rows.append(event(seq, rnd.randint(1, 4), "u", image(key), image(key, fare), rnd.randint(0, 40) * 1000))
    rows += rows[:5]  # redelivered copies
    ev = _events(spark, rows)
    full = as_tuples(H.build_versions(ev.drop("batch_id")).select(*COLS))
    hist = history(spark, [])
    for b in (1, 2, 3, 4):
        upto = ev.where(F.col("batch_id") <= b).drop("batch_id")
        touched = ev.where(F.col("batch_id") == b).select("trip_id")
        hist = spark.createDataFrame(H.refresh(hist, upto, touched).collect(), TRIPS.history_type)
    assert as_tuples(hist) == full


def test_fold_equals_iterated_merge_for_random_batches(spark):
    rnd = random.Random(11)
    rows = [
        event(seq, rnd.randint(1, 5), "u", image("k"), image(rnd.choice("kj"), rnd.choice([1.0, 2.0])), rnd.randint(0, 30) * 1000)
        for seq in range(1, 80)
    ]
    ev = _events(spark, rows)
    hist = history(spark, [])
    for b in range(1, 6):
        latest = H.latest_per_key(ev.where(F.col("batch_id") <= b))
        hist = spark.createDataFrame(H.merge_latest(hist, latest).collect(), TRIPS.history_type)
    assert as_tuples(H.batch_fold(ev).select(*COLS)) == as_tuples(hist)


def test_as_of_is_half_open_and_rewind_obeys_its_law(spark):
    rows = [image("k") + (at(100), at(200), False), image("k", 11.0) + (at(200), None, True), image("q") + (at(300), None, True)]
    hist = history(spark, rows)
    got = as_tuples(H.as_of(hist, instant(200_000)))
    assert [r[3] for r in got] == [11.0]
    rewound = H.rewind(hist, instant(150_000))
    assert len(as_tuples(rewound)) == 1 and as_tuples(rewound)[0][-2:] == (None, True)
    strip = ["trip_id", "fare_amount", "valid_from"]
    assert as_tuples(H.as_of(rewound, instant(150_000)), strip) == as_tuples(H.as_of(hist, instant(150_000)), strip)


def test_classify_labels(spark):
    hist = history(
        spark,
        [image("n0") + (at(0), at(1), False), image("c") + (at(100), None, True), image("u") + (at(100), None, True), image("s") + (at(500), None, True)],
    )
    ev = _events(
        spark,
        [
            event(1, 1, "c", None, image("n"), 200_000),
            event(2, 1, "u", image("c"), image("c", 11.0), 200_000),
            event(3, 1, "u", image("u"), image("u", dropoff=at(9)), 200_000),
            event(4, 1, "u", image("s"), image("s", 11.0), 200_000),
        ],
    )
    got = {r.trip_id: r.label for r in H.classify(hist, H.latest_per_key(ev)).collect()}
    assert got == {"n": "new", "c": "changed", "u": "unchanged", "s": "stale"}


def test_history_from_snapshots_closes_at_gaps(spark):
    import datetime as dt

    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    schema = "snapshot_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS.image_type.fields)
    rows = [
        (d1,) + image("k"), (d2,) + image("k"), (d3,) + image("k"),
        (d1,) + image("g"), (d3,) + image("g"),
        (d1,) + image("x"), (d2,) + image("x", 11.0),
        (d2,) + image("y"),
    ]
    out = {(r[0], r[7]): r[8] for r in as_tuples(H.history_from_snapshots(spark.createDataFrame(rows, schema), [d1, d2, d3]))}
    assert out[("k", at(1704067200))] is None
    assert out[("g", at(1704067200))] == at(1709251200) and out[("g", at(1714521600))] is None
    assert out[("x", at(1704067200))] == at(1709251200) and out[("x", at(1709251200))] == at(1714521600)
    assert out[("y", at(1709251200))] == at(1714521600)


def test_versions_are_built_in_one_plan_without_checkpoints(spark):
    versions = H.build_versions(_events(spark, TRACE).drop("batch_id"))
    plan = versions._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan or "Join" in plan
    assert "checkpoint" not in plan.lower() and "InMemoryRelation" not in plan


def test_refresh_from_predecessor_equals_full_rebuild(spark):
    rnd = random.Random(19)
    rows = []
    for seq in range(1, 161):
        key = rnd.choice("aab")
        fare = rnd.choice([10.0, 11.0, 12.0])
        rows.append(event(seq, rnd.randint(1, 5), "u", image(key), image(key, fare), rnd.randint(0, 60) * 1000))
    rows += rows[:7]
    ev = _events(spark, rows)
    full = as_tuples(H.build_versions(ev.drop("batch_id")).select(*COLS))
    hist = history(spark, [])
    for b in range(1, 6):
        upto = ev.where(F.col("batch_id") <= b).drop("batch_id")
        new = ev.where(F.col("batch_id") == b).drop("batch_id")
        hist = spark.createDataFrame(H.refresh_from_predecessor(hist, upto, new).collect(), TRIPS.history_type)
    assert as_tuples(hist) == full


def test_refresh_rebuilds_only_from_the_earliest_new_event(spark):
    rnd = random.Random(11)
    rows = [event(seq, rnd.randint(1, 4), "u", None, image(rnd.choice("abcdef"), rnd.choice([10.0, 11.0, None])), rnd.randint(0, 40) * 1000) for seq in range(1, 121)]
    rows += rows[:5]  # redelivered copies
    hist = history(spark, [])
    for b in (1, 2, 3, 4):
        new = _events(spark, [r for r in rows if r[1] == b]).drop("batch_id")
        upto = _events(spark, [r for r in rows if r[1] <= b]).drop("batch_id")
        kept, rebuilt = H.refresh_recent(hist, upto, new)
        hist = spark.createDataFrame(kept.unionByName(rebuilt).collect(), TRIPS.history_type)
        assert as_tuples(hist) == as_tuples(H.build_versions(upto).select(*COLS))
    late = event(500, 5, "u", None, image("a", 99.0), 100_000)
    kept, rebuilt = H.refresh_recent(hist, _events(spark, [*rows, late]).drop("batch_id"), _events(spark, [late]).drop("batch_id"))
    # The version that was open and the new one; all others are kept.
    assert rebuilt.count() == 2 and kept.count() == hist.count() - 1
