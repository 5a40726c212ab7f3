"""Reports over the change log, each with its expected rows for one small hand-built log."""

from __future__ import annotations

import pytest

from builders import as_tuples, at, event, image, log
from tidemark.operators import audit

START = audit.FEED_START_MS
WEEK = 604_800_000


def when(ms: int):
    return at((START + ms) / 1000)


@pytest.fixture(scope="module")
def changes(spark):
    a1, a2, a3 = image("a", 1.0), image("a", 2.0), image("a", None, pz="10002")
    b1, b2 = image("b", 5.0), image("b", 6.0)
    rows = [
        event(1, 1, "c", None, a1, START + 1000),
        event(2, 1, "u", a1, a2, START + 2000),
        event(2, 1, "u", a1, a2, START + 2000),
        # It found a fare of 1 although the event before it left 2.
        event(3, 3, "u", a1, a3, START + WEEK + 1000),
        event(4, 1, "c", None, b1, START + 1000),
        event(5, 2, "d", b2, None, START + WEEK),
        event(6, 2, "u", image(None), image(None), START + WEEK),
    ]
    return log(spark, rows).persist()


def test_chain_breaks(changes):
    assert as_tuples(audit.chain_breaks(changes), ["trip_id", "seq", "prev_seq", "n_fields"]) == [("a", 3, 2, 1), ("b", 5, 4, 1)]


def test_late_events(changes):
    assert as_tuples(audit.late_events(changes), ["seq", "trip_id", "week", "batch_id", "batches_late"]) == [(3, "a", 2, 3, 1)]


def test_field_changes(changes):
    found = as_tuples(audit.field_changes(changes), ["seq", "field", "old_value", "new_value"])
    assert found == sorted([(2, "fare_amount", "1.0", "2.0"), (3, "fare_amount", "1.0", None), (3, "pickup_zip", "10001", "10002")], key=repr)


def test_field_change_counts(changes):
    found = as_tuples(audit.field_change_counts(changes).where("changed > 0"), ["batch_id", "field", "changed", "to_null", "from_null"])
    assert found == [(1, "fare_amount", 1, 0, 0), (3, "fare_amount", 1, 1, 0), (3, "pickup_zip", 1, 0, 0)]


def test_busiest_trips(changes):
    found = as_tuples(audit.busiest_keys(changes, 1), ["rank", "trip_id", "events", "first_ts", "last_ts"])
    assert found == [(1, "a", 3, when(1000), when(WEEK + 1000))]


def test_latest_state_and_deleted_trips(changes):
    assert as_tuples(audit.latest_state(changes), ["trip_id", "fare_amount", "pickup_zip", "event_ts"]) == [("a", None, "10002", when(WEEK + 1000))]
    assert as_tuples(audit.deleted_still_current(changes), ["trip_id", "deleted_at", "last_change_at"]) == [("b", when(WEEK), when(1000))]
