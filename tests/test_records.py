"""Published states, as-of values, lost events and repaired histories on small hand-built tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import as_tuples, at, event, history, image, log
from tidemark.operators.asof import newest_at
from tidemark.operators.history import build_versions
from tidemark.operators.normalize import changes
from tidemark.operators.published import published_versions
from tidemark.operators.repair import lost_events, repaired_history


def test_a_late_event_withdraws_a_version_and_brings_another(spark):
    rows = [
        event(1, 1, "c", None, image("a", 1.0), 1000),
        event(2, 1, "u", None, image("a", 2.0), 9000),
        event(3, 3, "u", None, image("a", 2.0), 5000),
    ]
    out = published_versions(changes(log(spark, rows)))
    cols = ["fare_amount", "valid_from", "valid_to", "from_batch", "to_batch"]
    assert as_tuples(out, cols) == sorted(
        [(1.0, at(1), at(9), 1, 3), (2.0, at(9), None, 1, 3), (1.0, at(1), at(5), 3, None), (2.0, at(5), None, 3, None)], key=repr
    )


def test_published_versions_give_the_history_of_every_batch(spark):
    draw = random.Random(6)
    rows = []
    for seq in range(400):
        # One trip has a third of all events; days, instants and batches repeat.
        key = "hot" if draw.random() < 0.33 else f"k{draw.randrange(40)}"
        img = image(key, draw.choice([None, 1.0, 2.0]))
        rows.append(event(seq, draw.choice([1, 2, 4, 5, 9]), "u", img, img, draw.randint(1, 50) * 20_000_000))
    events = changes(log(spark, rows + rows[:20]))
    found = published_versions(events).persist()
    cols = ["trip_id", "fare_amount", "valid_from", "valid_to"]
    for b in (1, 2, 4, 5, 9):
        want = build_versions(events.where(F.col("batch_id") <= b).drop("batch_id"))
        held = found.where((F.col("from_batch") <= b) & (F.col("to_batch").isNull() | (F.col("to_batch") > b)))
        assert as_tuples(held, cols) == as_tuples(want, cols), b
    found.unpersist()


def test_newest_at_equals_a_search_with_a_hot_key(spark):
    draw = random.Random(5)
    keys = ["hot"] * 5 + list("abcdef")
    events = [(draw.choice(keys), draw.randint(0, 40) * 30_000_000, seq, seq if seq % 7 else None) for seq in range(300)]
    asked = [(i, draw.choice([*keys, "unknown", None]), draw.randint(-5, 45) * 30_000_000) for i in range(300)]
    told = spark.createDataFrame(events, "k string, ts_ms long, seq long, v long")
    rows = spark.createDataFrame(asked, "id long, k string, t long")
    found = {r.id: r.state for r in newest_at(rows, told, "k", F.col("t"), F.struct("v"), "state").collect()}
    assert len(found) == 300
    for i, key, t in asked:
        fitting = [(ts, seq, v) for k, ts, seq, v in events if k == key and ts <= t]
        assert (found[i] and (found[i].v,)) == (max(fitting)[2:] if fitting else None)


def test_removed_events_come_back(spark):
    a = [image("a", float(f)) for f in range(6)]
    whole = [
        event(1, 1, "c", None, a[0], 1000),
        event(2, 1, "u", a[0], a[1], 2000),
        event(3, 1, "u", a[1], a[2], 3000),
        event(4, 1, "d", a[2], None, 90_000_000),
        event(5, 1, "c", None, a[3], 190_000_000),
        event(6, 1, "u", a[3], a[4], 190_000_000),
    ]
    assert lost_events(log(spark, whole)).collect() == []
    for lost, op in ((1, "u"), (3, "d"), (4, "c")):
        left = whole[:lost] + whole[lost + 1 :]
        (found,) = lost_events(log(spark, left + left)).collect()
        before, after = whole[lost][3:5]
        assert (found.op, found.before and found.before.fare_amount, found.after and found.after.fare_amount) == (op, before and before[3], after and after[3])
        assert (found.prev_seq, found.next_seq) == (lost, lost + 2)


def version(key, fare, start, end, current, zip_code="10001"):
    return (*image(key, fare, pz=zip_code), at(start), end and at(end), current)


def test_repaired_history_tiles_time_and_stays_as_it_is(spark):
    rows = [
        version("a", 1.0, 1, 5, False),
        version("a", 1.0, 1, 5, False),
        version("a", 2.0, 6, None, True),  # a gap before it
        version("a", 2.0, 200_000, None, True),  # no change
        version("b", 1.0, 1, None, False),  # never current
        version("c", 1.0, 1, 3, None),
        version("c", None, 1, None, None),  # the same start, open
        version("d", 4.0, 1, None, True),
    ]
    once = repaired_history(history(spark, rows))
    cols = ["trip_id", "fare_amount", "valid_from", "valid_to", "is_current", "repaired"]
    assert as_tuples(once, cols) == sorted(
        [
            ("a", 1.0, at(1), at(6), False, True),
            ("a", 2.0, at(6), None, True, False),
            ("b", 1.0, at(1), None, True, True),
            ("c", None, at(1), None, True, True),
            ("d", 4.0, at(1), None, True, False),
        ],
        key=repr,
    )
    again = repaired_history(once.drop("repaired"))
    assert as_tuples(again.drop("repaired")) == as_tuples(once.drop("repaired"))
    assert again.where("repaired").isEmpty()
