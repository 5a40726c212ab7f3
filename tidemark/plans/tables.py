"""The project's tables, read from a data directory by name.

* ``trips``          raw trip records, no key.
* ``trip_changes``   the change log: ``seq, batch_id, op, before, after, ts_ms``.
* ``trip_history``   a legacy type-2 history of the trips.
* ``trip_snapshots`` dated extracts of the source trip table.
* ``corrections``    hand-typed bulk correction rules.
* ``meter_changes``  the change log of the meters, a second source of trips.
* ``trip_receipts``  receipts issued for trips.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import conform, read_table
from tidemark.spec import TRIPS


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(change_feed(spark, data_dir), TRIPS.envelope_type)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with the schema it arrives with, for jobs that check it."""
    return read_table(spark, data_dir, "trip_changes")


def meter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of the meters, a second source of trips."""
    return conform(read_table(spark, data_dir, "meter_changes"), TRIPS.envelope_type)


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_receipts")


def legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "trip_history"), TRIPS.history_type)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_snapshots")


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corrections")


def snapshot_dates(snaps: DataFrame) -> list[_dt.date]:
    """The distinct extract dates, in order: one row per extract."""
    return sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect() if r[0] is not None)
