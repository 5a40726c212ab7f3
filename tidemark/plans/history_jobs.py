"""Jobs that build, merge and read type-2 histories of the trips."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms, instant
from tidemark.operators import audit, history
from tidemark.operators.capture import image_of
from tidemark.operators.lifecycle import merge_closing_deleted
from tidemark.operators.normalize import changes
from tidemark.plans import tables
from tidemark.sources.tables import Workspace, write_parquet
from tidemark.spec import TRIPS

COLS = list(TRIPS.history_columns)

# Instants the history reports read at.
LEGACY_AS_OF = "2023-10-01T00:00:00"
EXTRACT_DAY = _dt.date(2024, 1, 1)
LOG_AS_OF = "2024-04-01T00:00:00"
DIFF_FROM, DIFF_TO = "2024-03-01T00:00:00", "2024-05-01T00:00:00"
REPORT_FIRST_DAY, REPORT_LAST_DAY = _dt.date(2024, 1, 1), _dt.date(2024, 6, 30)
LAST_BATCH = 26


def log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable creates and updates of the change log, as versioning events."""
    return changes(tables.change_log(spark, data_dir))


def full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real change of the log as a version; intermediate and late changes included."""
    return history.build_versions(log_changes(spark, data_dir).drop("batch_id")).select(*COLS)


def meter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meters' change log merged batch by batch; a delete closes the trip's current version."""
    return merge_closing_deleted(changes(tables.meter_log(spark, data_dir), deletes=True))


def full_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full history where a delete closes the trip's open version."""
    ev = changes(tables.change_log(spark, data_dir), deletes=True).drop("batch_id")
    return history.build_versions(ev, deletes=True).select(*COLS)


def refreshed_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The full history of batches 1-25, refreshed with the last batch.

    Only trips with a change in the last batch are rebuilt, and only from the change before
    their earliest new one; the other trips' rows are kept as they were. The result equals
    rebuilding those trips from all their changes.
    """
    ws = workspace or Workspace(spark, "refresh")
    ev = log_changes(spark, data_dir)
    # The history as stored before the last batch: the table a refresh starts from.
    write_parquet(history.build_versions(ev.where(F.col("batch_id") < LAST_BATCH).drop("batch_id")), ws.table("history"))
    before = spark.read.schema(TRIPS.history_type).parquet(ws.table("history"))
    new = ev.where(F.col("batch_id") == LAST_BATCH).drop("batch_id")
    upto = ev.where(F.col("batch_id") <= LAST_BATCH).drop("batch_id")
    return history.refresh_from_predecessor(before, upto, new).select(*COLS)


def classified_batch(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    """Label each trip's newest change in a batch against the legacy history's current version."""
    ev = log_changes(spark, data_dir).where(F.col("batch_id") == batch_id)
    latest = history.latest_per_key(ev)
    return history.classify(tables.legacy_history(spark, data_dir), latest)


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy history with the newest change per trip of the whole log merged in, once."""
    latest = history.latest_per_key(log_changes(spark, data_dir))
    return history.merge_latest(tables.legacy_history(spark, data_dir), latest).select(*COLS)


def legacy_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_rows(tables.legacy_history(spark, data_dir))


def legacy_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.closed_rows(tables.legacy_history(spark, data_dir))


def legacy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.as_of(tables.legacy_history(spark, data_dir), instant(LEGACY_AS_OF))


def legacy_rewound(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rewind(tables.legacy_history(spark, data_dir), instant(LEGACY_AS_OF))


def seeded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A history started from the first extract and extended with every change in the log."""
    snaps = tables.snapshots(spark, data_dir).where(F.col("snapshot_date") == F.lit(EXTRACT_DAY)).distinct()
    seed = snaps.select(
        "trip_id",
        F.lit(epoch_ms(EXTRACT_DAY)).cast("long").alias("ts_ms"),
        F.lit(None).cast("long").alias("seq"),
        F.lit("c").alias("op"),
        image_of(snaps).alias("img"),
        F.lit(0).alias("rank"),
    )
    log = log_changes(spark, data_dir).drop("batch_id").withColumn("rank", F.lit(1))
    return history.build_versions(seed.unionByName(log)).select(*COLS)


def full_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.as_of(full_history(spark, data_dir), instant(LOG_AS_OF))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.version_summary(full_history(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.daily_counts(full_history(spark, data_dir), REPORT_FIRST_DAY, REPORT_LAST_DAY)


def diff_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.diff_between(full_history(spark, data_dir), instant(DIFF_FROM), instant(DIFF_TO))


def deleted_still_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.deleted_still_current(tables.change_log(spark, data_dir))


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A history from the extracts alone: one version per observed change of state."""
    snaps = tables.snapshots(spark, data_dir)
    dates = tables.snapshot_dates(snaps)
    rows = snaps.select("snapshot_date", *TRIPS.image).distinct()
    return history.history_from_snapshots(rows, dates).select(*COLS)


def batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the newest change per trip, batch after batch, leaves (computed directly)."""
    return history.batch_fold(log_changes(spark, data_dir)).select(*COLS)


def lost_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the full history that the batch-by-batch merge never records."""
    ev = log_changes(spark, data_dir)
    full = history.build_versions(ev.drop("batch_id"), keep_seq=True)
    return audit.missing_versions(full, history.batch_fold(ev))


def handover_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.handover_breaks(tables.legacy_history(spark, data_dir), tables.change_log(spark, data_dir))


def extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = tables.snapshots(spark, data_dir).where(F.col("snapshot_date") == F.lit(EXTRACT_DAY)).drop("snapshot_date")
    return audit.reconcile(snaps, tables.legacy_history(spark, data_dir), instant(EXTRACT_DAY))
