"""Each quality check passes on clean data and fails on its seeded defect."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import at, event, history, image, log
from tidemark.operators import quality
from tidemark.operators.normalize import flatten
from tidemark.plans.quality_jobs import publish_if_passed
from tidemark.sources.tables import Workspace
from tidemark.spec import TRIPS


def _report(df):
    return {r.check: (r.status, r.observed) for r in df.collect()}


def _clean(spark):
    return history(spark, [image("k") + (at(100), at(200), False), image("k", 11.0) + (at(200), None, True)])


def test_history_checks_pass_on_a_clean_history(spark):
    assert _report(quality.history_checks(_clean(spark))) == {
        "single_current": ("pass", 0),
        "closed_have_end": ("pass", 0),
        "has_history": ("pass", 1),
        "growth": ("pass", 2),
    }


def test_history_checks_fail_on_seeded_defects(spark):
    rows = [
        image("two") + (at(100), None, True),
        image("two", 11.0) + (at(200), None, True),
        image("none") + (at(100), None, False),
    ]
    got = _report(quality.history_checks(history(spark, rows), previous_rows=5))
    assert got["single_current"] == ("fail", 2)
    assert got["closed_have_end"] == ("fail", 1)
    assert got["growth"] == ("fail", 3)
    keys = sorted((r.trip_id, r.n_current) for r in quality.single_current_keys(history(spark, rows)).collect())
    assert keys == [("none", 0), ("two", 2)]
    viol = quality.violation_rows(history(spark, rows), quality.single_current_keys(history(spark, rows)))
    assert [(r.trip_id, r.fare_amount) for r in viol.collect()] == [("none", 10.0), ("two", 10.0), ("two", 11.0)]


def test_has_history_skips_all_current_and_fails_on_null_flag(spark):
    only_current = history(spark, [image("k") + (at(100), None, True)])
    assert _report(quality.history_checks(only_current))["has_history"] == ("skip", 0)
    null_flag = history(spark, [image("k") + (at(100), at(200), None), image("k", 2.0) + (at(200), None, True)])
    assert _report(quality.history_checks(null_flag))["has_history"] == ("fail", 0)
    assert _report(quality.history_checks(only_current))["growth"] == ("fail", 1)


def test_schema_and_real_change_checks(spark):
    k = image("k")
    lg = log(spark, [event(1, 1, "u", k, k, 1000), event(1, 1, "u", k, k, 1000), event(2, 1, "u", image("n", None), image("n", None), 1000)])
    assert _report(quality.real_changes_check(lg)) == {"real_changes": ("fail", 2)}
    assert _report(quality.envelope_check(lg)) == {"envelope_schema": ("pass", 0)}
    extra = lg.withColumn("after", F.col("after").withField("tip", F.lit(1.0)))
    assert _report(quality.envelope_check(extra)) == {"envelope_schema": ("fail", 1)}
    silver = flatten(lg)
    assert _report(quality.flat_check(silver)) == {"flat_schema": ("pass", 0)}
    assert _report(quality.flat_check(silver.drop("fare_amount").withColumn("x", F.lit(1)))) == {"flat_schema": ("fail", 2)}
    assert sorted(r.seq for r in quality.no_op_updates(lg).collect()) == [1, 2]


def test_history_is_published_only_when_no_check_failed(spark):
    hist = _clean(spark)
    for previous_rows, published in ((2, True), (3, False)):
        ws = Workspace(spark, "publish-test")
        report = publish_if_passed(quality.history_checks(hist, previous_rows=previous_rows), hist, ws)
        assert _report(report)["growth"] == ("pass" if published else "fail", 2)
        assert ws.exists("history") == published


def test_gate_raises_on_failure(spark):
    with pytest.raises(quality.QualityGateError, match="growth"):
        quality.gate(quality.history_checks(history(spark, [image("k") + (at(100), None, True)])))
    assert len(quality.gate(quality.history_checks(_clean(spark)))) == 4
    assert quality.REPORT_TYPE.fieldNames() == ["check", "status", "observed"]
    assert TRIPS.key == "trip_id"
