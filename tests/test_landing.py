"""Landing the change log: fields by name, and batches that are landed again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import as_tuples, event, image, log
from tidemark.plans.batch_flow import BatchFlow
from tidemark.sources import changelog
from tidemark.sources.tables import Workspace, conform
from tidemark.spec import TRIPS

ROWS = [
    event(1, 1, "c", None, image("k", 11.0, 2.0), 1000),
    event(2, 1, "c", None, image("j"), 1000),
    event(3, 3, "u", image("k", 11.0, 2.0), image("k", 12.0, 2.0), 3000),
]


def reordered(df):
    """The same log whose after image has its fields in reverse order."""
    names = df.schema["after"].dataType.fieldNames()[::-1]
    after = F.struct(*[F.col("after")[n].alias(n) for n in names])
    return df.withColumn("after", F.when(F.col("after").isNotNull(), after))


def test_image_fields_are_matched_by_name(spark):
    feed = log(spark, ROWS)
    assert as_tuples(conform(reordered(feed), TRIPS.envelope_type)) == as_tuples(feed)


def test_reordered_images_land_with_their_own_values(spark):
    path = Workspace(spark, "landing").table("log")
    changelog.land_all(reordered(log(spark, ROWS)), path)
    assert as_tuples(changelog.read_log(spark, path)) == as_tuples(log(spark, ROWS))


def test_a_renamed_image_field_stops_landing(spark):
    feed = log(spark, ROWS)
    after = F.struct(*[F.col("after")[n].alias("fare" if n == "fare_amount" else n) for n in TRIPS.image])
    path = Workspace(spark, "landing").table("log")
    for land in (lambda df: changelog.land_all(df, path), lambda df: changelog.land(df, path, 1)):
        with pytest.raises(changelog.EnvelopeError):
            land(feed.withColumn("after", after))


def test_landing_an_emptied_batch_removes_its_rows(spark):
    path = Workspace(spark, "landing").table("log")
    feed = log(spark, ROWS)
    changelog.land_all(feed, path)
    changelog.land(feed.where("batch_id <> 1"), path, 1)
    assert [r["seq"] for r in changelog.read_log(spark, path).collect()] == [3]


def test_batch_numbers_may_have_gaps(spark):
    history = BatchFlow(spark, Workspace(spark, "gaps")).run(log(spark, ROWS), [1, 3])
    assert sorted((r["trip_id"], r["fare_amount"], r["is_current"]) for r in history.collect()) == [
        ("j", 10.0, True), ("k", 11.0, False), ("k", 12.0, True),
    ]
