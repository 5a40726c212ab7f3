"""Monthly corrections on named tables: later runs continue the stored history, and a failed check stops."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from builders import as_tuples, at, image
from tidemark.functions.time import epoch_ms
from tidemark.operators.quality import QualityGateError
from tidemark.plans import correction_runs
from tidemark.plans.correction_runs import CorrectionRuns, TableNames
from tidemark.sources import catalog
from tidemark.sources.tables import Workspace
from tidemark.spec import TRIPS

JAN, FEB = epoch_ms("2024-01-10"), epoch_ms("2024-02-10")
RULES = "rule_id long, priority int, pickup_zip string, dropoff_zip string, field string, delta double, ts_ms long"
COLS = ["trip_id", "fare_amount", "pickup_zip", "valid_from", "valid_to", "is_current"]


@pytest.fixture
def names(spark):
    names = TableNames(*[f"correction_test_{t}" for t in ("facts", "log", "silver", "history", "rejected")])
    yield names
    catalog.forget(spark, names.all())


def started(spark, names):
    runs = CorrectionRuns(spark, Workspace(spark, "corrections-test"), names)
    rows = [image("a"), image("a"), image("b", 5.0, pz="7030"), image("c"), image("c", 1.0), image("d", None)]
    runs.reset()
    runs.load_facts(spark.createDataFrame(rows, TRIPS.image_type))
    return runs


def test_a_second_month_continues_the_stored_history(spark, names):
    january = [(1, 2, None, None, " Fare_Amount", 1.0, JAN), (2, 1, "7030", None, "pickup_zip", 1.5, JAN), (3, 1, None, None, "note", 1.0, JAN)]
    february = [(4, 1, "7031", None, "fare_amount", 2.0, FEB), (5, 1, "7030", None, "fare_amount", 9.0, FEB)]
    runs = started(spark, names)
    assert as_tuples(spark.table(names.facts), ["trip_id"]) == [("a",), ("b",), ("d",)]
    assert as_tuples(spark.table(names.rejected)) == [("c", 2)]
    first = [("a", 11.0, "10001", at(JAN / 1000), None, True), ("b", 5.0, "7031", at(JAN / 1000), None, True)]
    assert as_tuples(runs.run(spark.createDataFrame(january, RULES)), COLS) == first

    # Another process finds the tables by name, and does not apply January again.
    later = CorrectionRuns(spark, Workspace(spark, "corrections-test"), names)
    out = as_tuples(later.run(spark.createDataFrame(january + february, RULES)), COLS)
    closed = ("b", 5.0, "7031", at(JAN / 1000), at(FEB / 1000), False)
    assert out == sorted([first[0], closed, ("b", 7.0, "7031", at(FEB / 1000), None, True)], key=repr)
    assert spark.table(names.log).count() == 3 and spark.table(names.silver).count() == 3


def test_a_failed_check_leaves_the_history_as_it_was(spark, names, monkeypatch):
    runs = started(spark, names)
    rules = [(1, 1, None, None, "fare_amount", 1.0, JAN), (2, 1, None, None, "fare_amount", 1.0, FEB)]
    runs.run(spark.createDataFrame(rules[:1], RULES))
    before = as_tuples(spark.table(names.history))
    merge = correction_runs.history.merge_latest
    with monkeypatch.context() as broken:
        # A merge that forgets to close versions leaves two current ones.
        broken.setattr(correction_runs.history, "merge_latest", lambda *a: merge(*a).withColumn("is_current", F.lit(True)))
        with pytest.raises(QualityGateError, match="single_current"):
            runs.run(spark.createDataFrame(rules, RULES))
    assert as_tuples(spark.table(names.history)) == before and runs.last_batch() == 202401
    assert runs.run(spark.createDataFrame(rules, RULES)).count() == 4


def test_tables_that_own_their_files_are_not_dropped(spark):
    owned = f"owned_{uuid.uuid4().hex[:12]}"
    spark.range(1).write.saveAsTable(owned)
    with pytest.raises(ValueError, match=owned):
        catalog.forget(spark, [owned, "no_such_table"])
    assert spark.table(owned).count() == 1
    spark.sql(f"DROP TABLE {owned}")
