"""Change capture from correction rules and from extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import image
from tidemark.operators import capture
from tidemark.spec import TRIPS

RULES = "rule_id long, priority int, pickup_zip string, dropoff_zip string, field string, delta double, ts_ms long"


def _rows(spark, imgs):
    df = spark.createDataFrame(imgs, TRIPS.image_type)
    return df.select(capture.image_of(df).alias("img"), "pickup_zip", "dropoff_zip")


def _winners(spark, imgs, rules, how="inner"):
    rows = _rows(spark, imgs)
    usable = capture.usable_rules(spark.createDataFrame(rules, RULES))
    text = {c: F.col(c) for c in capture.RULE_CONDITIONS}
    return capture.first_rule(capture.rule_matches(rows, usable, text, how), ["img"])


def test_first_rule_by_priority_then_rule_id_with_wildcards(spark):
    rules = [
        (1, 2, "10001", None, "fare_amount", 1.0, 10),
        (2, 1, None, "10020", " Fare_Amount", 2.0, 20),
        (3, 1, None, "10020", "trip_distance", 3.0, 30),
        (4, 0, "10001", "10020", "tip_amount", 5.0, 40),
        (5, 0, "10001", "10020", "fare_amount", None, 50),
    ]
    got = {r.img.trip_id: r.rule_id for r in _winners(spark, [image("x"), image("y", dz="99999"), image("z", pz=None, dz=None)], rules).collect()}
    assert got == {"x": 2, "y": 1}


def test_zip_edit_is_numeric_and_drops_leading_zeros(spark):
    rules = [(1, 1, None, None, "pickup_zip", 1.0, 10), (2, 2, None, None, "dropoff_zip", -1.0, 10)]
    w = _winners(spark, [image("x", pz="07030"), image("n", pz=None)], rules)
    out = {r.before.trip_id: (r.before.pickup_zip, r.after.pickup_zip, r.after.dropoff_zip) for r in capture.rule_events(w, "img").collect()}
    assert out["x"] == ("07030", "7031", "10020")
    assert out["n"] == (None, None, "10020")


def test_unmatched_rows_are_kept_once_on_a_left_match(spark):
    rules = [(1, 1, "10001", None, "fare_amount", 1.0, 10)]
    got = sorted((r.img.trip_id, r.rule_id) for r in _winners(spark, [image("x"), image("y", pz="1")], rules, how="left").collect())
    assert got == [("x", 1), ("y", None)]


def _snaps(spark, rows):
    schema = "snapshot_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS.image_type.fields)
    return spark.createDataFrame(rows, schema)


def test_snapshot_changes_between_consecutive_extracts(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    rows = [
        (d1,) + image("gone"), (d1,) + image("same"), (d1,) + image("edit"), (d1,) + image("carried"), (d1,) + image("same"),
        (d2,) + image("same"), (d2,) + image("edit", None), (d2,) + image("carried", pickup=None), (d2,) + image("new"),
        (d3,) + image("same"),
    ]
    out = sorted((str(r.snapshot_date), r.trip_id, r.op, r.ts_ms) for r in capture.snapshot_changes(_snaps(spark, rows), [d1, d2, d3]).collect())
    assert out == [
        ("2024-03-01", "edit", "u", 1709251200000),
        ("2024-03-01", "gone", "d", 1709251200000),
        ("2024-03-01", "new", "c", 1709251200000),
        ("2024-05-01", "carried", "d", 1714521600000),
        ("2024-05-01", "edit", "d", 1714521600000),
        ("2024-05-01", "new", "d", 1714521600000),
    ]


def test_ambiguous_extract_fails(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    rows = [(d1,) + image("k"), (d1,) + image("k", 11.0), (d2,) + image("k")]
    with pytest.raises(Exception, match="twice"):
        capture.snapshot_changes(_snaps(spark, rows), [d1, d2]).collect()
    with pytest.raises(Exception, match="twice"):
        capture.seed_events(_snaps(spark, rows).where("snapshot_date = DATE'2024-01-01'"), 0).collect()
