"""The batch job: publish per batch, stop on a failed gate, resume with the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import as_tuples, event, image, log
from test_history import EXPECTED, TRACE
from tidemark.operators.quality import QualityGateError
from tidemark.plans.batch_flow import BatchFlow
from tidemark.sources.changelog import EnvelopeError
from tidemark.sources.tables import Workspace


def test_three_batch_scenario_through_the_job(spark):
    flow = BatchFlow(spark, Workspace(spark, "flow-test"))
    out = flow.run(log(spark, TRACE), [1, 2, 3])
    assert as_tuples(out) == sorted(EXPECTED, key=repr)
    assert [flow.published_rows(b) for b in (1, 2, 3)] == [2, 4, 6]


def test_failed_gate_publishes_nothing_and_a_restart_resumes(spark):
    ws = Workspace(spark, "flow-restart")
    feed = log(spark, TRACE)
    flow = BatchFlow(spark, ws)
    flow.run(feed.where(F.col("batch_id") == 1), [1])
    # Batch 2 arrives with a broken envelope: its after image lacks a field.
    broken = feed.withColumn("after", F.col("after").dropFields("pickup_zip"))
    with pytest.raises(EnvelopeError):
        flow.run_batch(broken, 2)
    assert BatchFlow(spark, ws).last_published() == 1
    resumed = BatchFlow(spark, ws)
    out = resumed.run(feed, [1, 2, 3])
    assert as_tuples(out) == sorted(EXPECTED, key=repr)
    fresh = BatchFlow(spark, Workspace(spark, "flow-fresh")).run(feed, [1, 2, 3])
    assert as_tuples(out) == as_tuples(fresh)


def test_replayed_batch_changes_nothing(spark):
    ws = Workspace(spark, "flow-replay")
    rows = [
        event(1, 1, "c", None, image("k"), 1000),
        event(3, 1, "c", None, image("j"), 1000),
        event(2, 2, "u", image("k"), image("k", 11.0), 2000),
    ]
    flow = BatchFlow(spark, ws)
    once = as_tuples(flow.run(log(spark, rows), [1, 2]))
    again = BatchFlow(spark, ws)
    again.run_batch(log(spark, rows), 2)
    assert as_tuples(again.history(2)) == once


def test_gate_failure_raises_quality_error(spark):
    ws = Workspace(spark, "flow-gate")
    rows = [event(1, 1, "c", None, image("k"), 1000)]
    with pytest.raises(QualityGateError, match="growth"):
        BatchFlow(spark, ws).run(log(spark, rows), [1])
    assert BatchFlow(spark, ws).last_published() == 0


def test_a_batch_stores_only_the_candidates_that_moved(spark):
    ws = Workspace(spark, "flow-candidates")
    rows = [event(seq, 1, "c", None, image(key), 5000) for seq, key in enumerate("abcd", 1)]
    rows += [event(8, 2, "u", None, image("a", 11.0), 6000), event(9, 2, "u", None, image("b", 12.0), 4000)]
    rows += [event(10, 3, "u", None, image("a", 13.0), 5500), event(11, 3, "u", None, image("b", 14.0), 7000)]
    BatchFlow(spark, ws).run(log(spark, rows), [1, 2, 3])
    # The second batch is late for b and the third for a.
    stored = {(r.b, r.trip_id) for r in ws.read("candidates").collect()}
    assert stored == {(1, "a"), (1, "b"), (1, "c"), (1, "d"), (2, "a"), (3, "b")}
