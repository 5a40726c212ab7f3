"""Tables that are kept on disk and rewritten only in part: copies of extracts, and silver clustered on a key."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import PICKUP, as_tuples, image
from tidemark.sources import buckets, clustered, extract_copy
from tidemark.sources.clustered import ClusteredTable, DataFile, meeting, to_merge
from tidemark.sources.extract_copy import ExtractCopy
from tidemark.sources.tables import Workspace, write_parquet
from tidemark.spec import TRIPS

DAY = dt.timedelta(days=1)


def new_copy(spark, slices=1):
    return ExtractCopy(spark, Workspace(spark, "copy-test").table("c"), TRIPS.image_type, "trip_id", "tpep_pickup_datetime", slices)


def extract(spark, rows):
    return spark.createDataFrame(rows, TRIPS.image_type)


FIRST = [image("a"), image("a"), image("b", None), image("c", pickup=PICKUP + DAY), image("d", pickup=PICKUP + 2 * DAY), image("e", pickup=PICKUP + 3 * DAY)]
# b gets a fare, c moves a day on, e's ZIPs are exchanged, f is new; d stays.
SECOND = [image("a"), image("b", 1.0), image("c", pickup=PICKUP + 4 * DAY), FIRST[4], image("e", pz="10020", dz="10001", pickup=PICKUP + 3 * DAY), image("f")]


def per_day(copy, run):
    return {(r.day - PICKUP.date()).days: (r.trips, r.inserted, r.deleted, r.updated) for r in copy.changes_per_day(run).collect()}


def test_a_refresh_reports_each_day_and_leaves_equal_ranges_alone(spark):
    copy = new_copy(spark)
    copy.refresh(extract(spark, FIRST), 1)
    assert per_day(copy, 1) == {0: (2, 2, 0, 0), 1: (1, 1, 0, 0), 2: (1, 1, 0, 0), 3: (1, 1, 0, 0)}
    copy.refresh(extract(spark, SECOND), 2)
    assert per_day(copy, 2) == {0: (3, 1, 0, 1), 1: (0, 0, 1, 0), 2: (1, 0, 0, 0), 3: (1, 0, 0, 1), 4: (1, 1, 0, 0)}
    assert as_tuples(copy.read()) == as_tuples(extract(spark, SECOND))
    assert [(r.day - PICKUP.date()).days for r in copy.ranges(2).where("skipped").collect()] == [2]
    held = copy.store.places()
    assert sorted(held.values()) == [1, 2, 2, 2]
    copy.refresh(extract(spark, SECOND + SECOND), 3)
    assert copy.store.places() == held and copy.ranges(3).where("not skipped").isEmpty()


def test_a_copy_can_become_empty_and_holds_rows_without_a_day(spark):
    copy = new_copy(spark, slices=3)
    copy.refresh(extract(spark, [image("a", pickup=None), image("b")]), 1)
    assert {(r.day, r.trips) for r in copy.changes_per_day(1).collect()} == {(None, 1), (PICKUP.date(), 1)}
    copy.refresh(extract(spark, []), 2)
    assert copy.read().isEmpty()
    assert {(r.trips, r.deleted) for r in copy.changes_per_day(2).collect()} == {(0, 1)}
    copy.refresh(extract(spark, []), 3)
    assert copy.changes_per_day(3).isEmpty()


@pytest.mark.parametrize("stop_at", range(4))
def test_a_refresh_stopped_at_any_write_can_be_repeated(spark, monkeypatch, stop_at):
    copy = new_copy(spark)
    copy.refresh(extract(spark, FIRST), 1)
    with monkeypatch.context() as m:
        stop_writing_after(m, stop_at, extract_copy, buckets)
        with pytest.raises(OSError):
            copy.refresh(extract(spark, SECOND), 2)
    assert as_tuples(copy.read()) == as_tuples(extract(spark, FIRST).distinct())
    copy.refresh(extract(spark, SECOND), 2)
    assert as_tuples(copy.read()) == as_tuples(extract(spark, SECOND))
    assert per_day(copy, 2)[0] == (3, 1, 0, 1)


def stop_writing_after(m, n, *modules):
    written = []

    def stopping(df, path, **how):
        if len(written) == n:
            raise OSError("stopped")
        written.append(path)
        write_parquet(df, path, **how)

    for module in modules:
        m.setattr(module, "write_parquet", stopping)


def test_sets_are_merged_once_newer_ones_have_twice_their_size():
    assert to_merge([], 5) == 0
    assert to_merge([10], 19) == 1
    assert to_merge([10], 20) == 0
    assert to_merge([90, 10, 12], 8) == 1


def test_only_files_that_meet_are_chosen():
    files = [DataFile(1, 1, n, 1, a, b) for n, a, b in (("w", "a", "k"), ("x", "b", "c"), ("y", "d", "e"), ("z", "m", "n"), ("v", "p", "q"))]
    assert [f.name for f in meeting(files, "q", "r")] == ["w", "x", "y", "v"]
    assert [f.name for f in meeting(files[3:], "r", "s")] == []


ROWS = "key string, value long, batch_id int"


def test_every_row_is_kept_and_the_report_equals_a_count_by_hand(spark, monkeypatch):
    draw = random.Random(4)
    table = ClusteredTable(spark, Workspace(spark, "clustered-test").table("t"), spark.createDataFrame([], ROWS).schema, "key")
    rows, written = [], 0
    for batch in range(1, 8):
        # Batch 3 brings nothing, and one key holds a third of all rows.
        new = [(draw.choice(["hot", *(f"{draw.randrange(400):03}" for _ in range(2))]), draw.randrange(5), batch) for _ in range(0 if batch == 3 else 60)]
        if batch in (2, 5):
            for stop_at in range(2):
                before = as_tuples(table.read())
                with monkeypatch.context() as m:
                    stop_writing_after(m, stop_at, clustered)
                    with pytest.raises(OSError):
                        table.append(spark.createDataFrame(new, ROWS), batch)
                assert as_tuples(table.read()) == before
        table.append(spark.createDataFrame(new, ROWS), batch)
        table.append(spark.createDataFrame(new, ROWS), batch)
        rows += new
        assert as_tuples(table.read()) == sorted(rows, key=repr)
        files, keys = table.files(), {r[0] for r in rows}
        written += sum(f.n_rows for f in files if f.written_by == batch)
        got = table.growth("batch_id").where(f"batch = {batch}").first()
        assert (got.added, got.total, got.files) == (len(new), len(rows), len(files))
        assert got.files_per_key == pytest.approx(sum(f.low <= k <= f.high for k in keys for f in files) / len(keys))
    assert written <= 4 * len(rows)


def test_batches_of_later_keys_never_rewrite_earlier_files(spark):
    table = ClusteredTable(spark, Workspace(spark, "clustered-test").table("t"), spark.createDataFrame([], ROWS).schema, "key")
    for batch in (1, 2, 3):
        table.append(spark.createDataFrame([(f"{batch}{i:02}", i, batch) for i in range(30)], ROWS), batch)
    report = table.growth("batch_id").collect()
    assert [(r.written, r.files_per_key) for r in sorted(report)] == [(30, 1.0)] * 3
