"""Histories stored in buckets: random batches, runs stopped at any write, and buckets left alone."""

from __future__ import annotations

import random

import pytest

from builders import as_tuples, event, image, log
from tidemark.operators import history, normalize
from tidemark.plans import bucketed_history
from tidemark.plans.bucketed_history import BucketedHistory
from tidemark.plans.running_checks import RunningChecks
from tidemark.sources import buckets
from tidemark.sources.tables import Workspace, write_parquet


def made_up_log(draw: random.Random, n: int) -> list:
    rows = []
    for seq in range(n):
        img = image(f"k{min(draw.randrange(30), draw.randrange(30))}", draw.choice([None, 1.0, 2.0]))
        rows.append(event(seq, draw.randint(1, 3), "u", img, img, draw.randint(1, 60) * 40_000_000))
    return rows


def test_runs_stopped_at_any_write_can_be_repeated(spark, monkeypatch):
    rows = made_up_log(random.Random(8), 150)
    stored = BucketedHistory(spark, Workspace(spark, "buckets-test").table("h"), n_buckets=4)
    for batch in (1, 2, 3):
        events = normalize.changes(log(spark, [r for r in rows if r[1] == batch]))
        for stop_at in range(3):
            written = []

            def stopping(df, path, **how):
                if len(written) == stop_at:
                    raise OSError("stopped")
                written.append(path)
                write_parquet(df, path, **how)

            before = as_tuples(stored.read())
            with monkeypatch.context() as m:
                for module in (bucketed_history, buckets):
                    m.setattr(module, "write_parquet", stopping)
                with pytest.raises(OSError):
                    stored.add(events, batch)
            assert as_tuples(stored.read()) == before
        stored.add(events, batch)
        stored.add(events, batch)
        so_far = normalize.changes(log(spark, [r for r in rows if r[1] <= batch])).drop("batch_id")
        assert as_tuples(stored.read()) == as_tuples(history.build_versions(so_far))


def test_untouched_buckets_keep_their_files(spark):
    stored = BucketedHistory(spark, Workspace(spark, "buckets-test").table("h"), n_buckets=8)
    rows = [event(i, 1, "c", None, image(f"k{i}"), 1000) for i in range(40)]
    stored.add(normalize.changes(log(spark, rows)), 1)
    before = stored.store.places()
    assert set(before.values()) == {1} and len(before) > 4
    stored.add(normalize.changes(log(spark, [event(99, 2, "u", None, image("k0", 2.0), 2000)])), 2)
    after = stored.store.places()
    assert sorted(after.values()) == [1] * (len(before) - 1) + [2] and set(after) == set(before)
    touched = next(b for b, run in after.items() if run == 2)
    assert "k0" in {r.trip_id for r in stored.store.read([touched]).collect()}


def test_stored_changes_of_a_trip_lie_side_by_side(spark):
    stored = BucketedHistory(spark, Workspace(spark, "buckets-test").table("h"), n_buckets=1)
    rows = [event(i, 1, "u", None, image(f"k{i % 7}", float(i)), 1000 + i) for i in range(70)]
    stored.add(normalize.changes(log(spark, rows).coalesce(1)), 1)
    keys = [r.trip_id for r in spark.read.parquet(f"{stored.path}/changes/run=1").coalesce(1).collect()]
    assert len(keys) == 70 and sum(a != b for a, b in zip(keys, keys[1:])) == 6


def test_running_checks_equal_a_full_scan_of_every_batch(spark):
    rows = made_up_log(random.Random(9), 120)
    rows += [event(500, 4, "d", image("k1"), None, 1000), event(501, 4, "d", image("k1"), None, 2000)]
    checks = RunningChecks(spark, Workspace(spark, "buckets-test").table("c"), n_buckets=4)
    for batch in (1, 2, 3, 4, 4):
        landed = log(spark, [r for r in rows + rows[:9] if r[1] == batch])
        checks.add(landed, batch)
    before = 0
    for got in checks.report().orderBy("batch_id").collect():
        so_far = [r for r in rows if r[1] <= got.batch_id]
        versions = history.build_versions(normalize.changes(log(spark, so_far)).drop("batch_id")).collect()
        trips = len({v.trip_id for v in versions})
        same = sum(r[2] == "u" for r in so_far)
        assert (got.events, got.no_change, got.trips, got.versions, got.closed) == (len(so_far), same, trips, len(versions), len(versions) - trips)
        assert (got.growth, got.status) == (len(versions) - before, "pass" if len(versions) > before else "fail")
        before = len(versions)
