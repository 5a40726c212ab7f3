"""Jobs over the change log: validation, flattening, landing and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, normalize, quality
from tidemark.operators.keys import content_key
from tidemark.plans import tables
from tidemark.sources import changelog, files
from tidemark.sources.tables import Workspace, write_parquet
from tidemark.spec import TRIP_KEY_COLUMNS, TRIPS


def keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips with their content-hash key first (NULLs skipped, as in the fact load)."""
    return content_key(tables.trips(spark, data_dir), TRIP_KEY_COLUMNS)


def null_safe_keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips with a content key that keeps NULL positions apart."""
    return content_key(tables.trips(spark, data_dir), TRIP_KEY_COLUMNS, null_safe=True)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact-load keys shared by several raw rows, with how many distinct rows share each."""
    from tidemark.operators.keys import key_collisions as collisions

    return collisions(keyed_trips(spark, data_dir), "trip_id", list(TRIP_KEY_COLUMNS))


def load_fact_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load the keyed fact table into a fresh workspace and return it as written.

    A new workspace has no fact, change log, silver or history table, which is what dropping
    them before a reload achieves; the fact table is then written once.
    """
    ws = workspace or Workspace(spark, "fact")
    write_parquet(keyed_trips(spark, data_dir), ws.table("fact_trips"), mode="overwrite")
    return ws.read("fact_trips")


def quarantined(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the log rows that flattening must not use, with their reason, and return them."""
    ws = workspace or Workspace(spark, "quarantine")
    write_parquet(normalize.quarantine(tables.change_log(spark, data_dir)), ws.table("quarantine"), mode="overwrite")
    return ws.read("quarantine").select("seq", "batch_id", "op", "reason")


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.batch_profile(tables.change_log(spark, data_dir)).select(
        "batch_id", "op", "rows", "events", "trips", "late", "min_ts", "max_ts"
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_events(tables.change_log(spark, data_dir))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.field_changes(tables.change_log(spark, data_dir))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.field_change_counts(tables.change_log(spark, data_dir))


def chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.chain_breaks(tables.change_log(spark, data_dir))


def busiest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.busiest_keys(tables.change_log(spark, data_dir), 10)


def approx_trips_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_keys_per_batch(tables.change_log(spark, data_dir))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.latest_state(tables.change_log(spark, data_dir))


def no_op_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.no_op_updates(tables.change_log(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Flatten the whole change log into silver, quarantine unusable rows, and check silver.

    Silver and quarantine are written to the workspace, replacing earlier ones there; silver's
    column set is checked before it is returned, read back from what was written.
    """
    ws = workspace or Workspace(spark, "silver")
    log = tables.change_log(spark, data_dir)
    write_parquet(normalize.quarantine(log), ws.table("quarantine"), mode="overwrite")
    write_parquet(normalize.flatten(log), ws.table("silver"), mode="overwrite")
    out = ws.read("silver").select(*TRIPS.silver_columns)
    quality.gate(quality.flat_check(out))
    return out


def land_all_batches(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Land every batch of the change feed into a partitioned change log and return the log.

    All batches are landed in one pass and the newest one again, as a replayed delivery would be;
    landing replaces a batch's partition, so the log holds each feed row exactly once per copy.
    """
    ws = workspace or Workspace(spark, "bronze")
    feed = tables.change_feed(spark, data_dir)
    changelog.land_all(feed, ws.table("bronze"))
    for b in changelog.batch_ids(feed)[-1:]:
        changelog.land(feed.where(F.col("batch_id") == F.lit(b)), ws.table("bronze"), b)
    return changelog.read_log(spark, ws.table("bronze"))


def change_log_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bytes and ``ts_ms``/``seq`` bounds of every Parquet file of the change log."""
    return files.file_stats(spark, f"{data_dir.rstrip('/')}/trip_changes.parquet", ["ts_ms", "seq"])
