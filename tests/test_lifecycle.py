"""Merging batches with deletes: hand-built cases, and random logs against a plain loop over the batches."""

from __future__ import annotations

import random

from builders import as_tuples, at, event, image, log
from tidemark.operators.lifecycle import merge_closing_deleted
from tidemark.operators.normalize import changes
from tidemark.spec import TRIPS

COLS = ["trip_id", "fare_amount", "valid_from", "valid_to", "is_current"]


def _merged(spark, rows):
    return as_tuples(merge_closing_deleted(changes(log(spark, rows), TRIPS, deletes=True)), COLS)


def test_delete_closes_and_create_reopens(spark):
    a = image("a")
    rows = [event(1, 1, "c", None, a, 1000), event(2, 2, "d", a, None, 2000), event(3, 3, "c", None, a, 3000)]
    assert _merged(spark, rows) == [("a", 10.0, at(1), at(2), False), ("a", 10.0, at(3), None, True)]


def test_late_same_instant_and_unchanged_events(spark):
    a, b = image("a"), image("a", 11.0)
    late = [event(5, 1, "c", None, a, 5000), event(1, 2, "d", a, None, 1000)]
    assert _merged(spark, late) == [("a", 10.0, at(5), None, True)]
    same_instant = [event(1, 1, "c", None, a, 1000), event(2, 2, "u", a, b, 1000)]
    assert _merged(spark, same_instant) == [("a", 10.0, at(1), None, True)]
    emptied = [event(1, 1, "c", None, a, 1000), event(2, 2, "d", a, None, 1000)]
    assert _merged(spark, emptied) == [("a", 10.0, at(1), at(1), False)]
    unchanged = [event(1, 1, "c", None, a, 1000), event(2, 2, "u", a, a, 2000)]
    assert _merged(spark, unchanged) == [("a", 10.0, at(1), None, True)]
    assert _merged(spark, [event(1, 1, "d", a, None, 1000), event(2, 1, None, a, b, 2000)]) == []


def _loop(rows):
    """One batch after another, one key after another."""
    newest, versions = {}, {}
    for b in sorted({r[1] for r in rows}):
        for r in sorted((r for r in rows if r[1] == b), key=lambda r: (r[5], r[0])):
            key = (r[4] or r[3])[0]
            if (r[5], r[0]) > newest.get(key, (b"", (-1, -1)))[1]:
                newest[key] = (r, (r[5], r[0]))
        for key, (r, _) in newest.items():
            if r[1] != b:
                continue
            own = versions.setdefault(key, [])
            current = own[-1] if own and own[-1][2] is None else None
            if r[2] == "d":
                if current:
                    current[2] = r[5]
            elif current is None:
                own.append([r[4][3], r[5], None])
            elif r[5] > current[1] and r[4][3] != current[0]:
                current[2] = r[5]
                own.append([r[4][3], r[5], None])
    found = [(k, f, at(s / 1000), None if e is None else at(e / 1000), e is None) for k, own in versions.items() for f, s, e in own]
    return sorted(found, key=repr)


def test_random_logs_equal_a_loop_over_batches(spark):
    rnd = random.Random(3)
    rows = []
    for seq in range(3000):
        img = image(f"k{rnd.randrange(150)}", rnd.choice([None, 1.0, 2.0]))
        op = rnd.choice("cuud")
        rows.append(event(seq, rnd.randint(1, 9), op, img, None if op == "d" else img, rnd.randint(1, 40) * 1000))
    assert _merged(spark, rows + rows[:50]) == _loop(rows)
