"""Flattening and quarantine of a dirty change log."""

from __future__ import annotations

from builders import event, image, log
from tidemark.operators.normalize import flatten, quarantine
from tidemark.spec import TRIPS


def _dirty(spark):
    k = image("k")
    no_key = image(None)
    rows = [
        event(1, 1, "c", None, k, 1000),
        event(1, 1, "c", None, k, 1000),
        event(1, 1, "c", None, k, 1000),
        event(2, 1, None, None, k, 2000),
        event(3, 1, "U", k, k, 3000),
        event(4, 1, "r", None, k, 4000),
        event(5, 2, "u", k, None, 5000),
        event(6, 2, "u", k, no_key, 6000),
        event(6, 2, "u", k, no_key, 6000),
        event(7, 2, "d", None, None, 7000),
        event(8, 2, "d", k, None, 8000),
        event(8, 2, "d", k, None, 8000),
        event(9, 2, "u", k, image("k", 11.0), 9000),
    ]
    return log(spark, rows)


def test_quarantine_reasons(spark):
    got = sorted((r.seq, r.reason) for r in quarantine(_dirty(spark)).collect())
    assert got == [
        (1, "redelivered"),
        (1, "redelivered"),
        (2, "op_null"),
        (3, "op_unknown"),
        (4, "op_unknown"),
        (5, "image_missing"),
        (6, "key_missing"),
        (6, "key_missing"),
        (7, "image_missing"),
        (8, "redelivered"),
    ]


def test_flatten_keeps_one_row_per_usable_change_by_name(spark):
    out = flatten(_dirty(spark))
    assert tuple(out.columns) == TRIPS.silver_columns
    rows = sorted(out.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == [1, 9]
    assert rows[1].fare_amount == 11.0 and rows[1].trip_distance == 2.0
    assert [r.event_ts.timestamp() for r in rows] == [1.0, 9.0]
