"""The full history of a change log on disk, in buckets of trips that are rewritten only when needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import DAY_MS
from tidemark.operators import history, normalize
from tidemark.plans import tables
from tidemark.sources.buckets import BucketStore, bucket_of, by_bucket
from tidemark.sources.changelog import batch_ids
from tidemark.sources.tables import Workspace, partition_values, write_parquet
from tidemark.spec import TRIPS, HistorySpec

# A run rebuilds little of most trips, so longer stretches of time than a day can share a task.
REBUILT_MS = 28 * DAY_MS


class BucketedHistory:
    """A full type-2 history below ``path`` that changes are added to, run by run.

    The changes seen so far are kept by run and bucket. A run adds its own, reads the changes and the stored
    history of the buckets it touches and rewrites these. A trip with a new change is rebuilt from the earliest new one
    on, so late and repeated ones land where a full rebuild would put them; all other versions are copied.

    A run that was stopped anywhere can be repeated, and a finished one is not done again.
    """

    def __init__(self, spark: SparkSession, path: str, spec: HistorySpec = TRIPS, n_buckets: int = 16):
        self.spark, self.path, self.spec, self.n_buckets = spark, path.rstrip("/"), spec, n_buckets
        self.store = BucketStore(spark, f"{self.path}/history", spec.history_type, together=spec.key)
        event = T.StructType().add(spec.key, T.StringType()).add("ts_ms", T.LongType()).add("seq", T.LongType())
        self.event_type = event.add("op", T.StringType()).add("img", spec.image_type)
        self.stored_type = T.StructType(self.event_type.fields).add("run", T.LongType()).add("bucket", T.IntegerType())

    def add(self, events: DataFrame, run: int) -> None:
        """Add the usable events of ``run`` (see ``normalize.changes``); runs are numbered upwards."""
        if self.store.finished(run):
            return
        key, columns = F.col(self.spec.key), self.event_type.fieldNames()
        bucket = bucket_of(key, self.n_buckets).alias("bucket")
        folder = f"{self.path}/changes/run={run}"
        write_parquet(by_bucket(events.select(*columns, bucket), self.spec.key), folder, mode="overwrite", partition_by=("bucket",))
        stored = self.spark.read.schema(self.stored_type).parquet(f"{self.path}/changes").where(F.col("run") <= run)
        new = stored.where(F.col("run") == run)
        touched = partition_values(self.spark, folder, "bucket")
        if not touched:
            return
        seen = stored.where(F.col("bucket").isin(touched)).select(*columns)
        before = self.store.read(touched, before=run)
        kept, rebuilt = history.refresh_recent(before, seen, new, self.spec, bucket_ms=REBUILT_MS)
        self.store.replace(rebuilt.select("*", bucket), touched, run, copied=kept.select("*", bucket))

    def read(self) -> DataFrame:
        """The history as the last finished run left it."""
        return self.store.read()


def refreshed_by_bucket(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The full history of the trips' change log, stored in buckets and refreshed with each landing batch."""
    ws = workspace or Workspace(spark, "buckets")
    log = tables.change_log(spark, data_dir)
    stored = BucketedHistory(spark, ws.table("trips"))
    for batch in batch_ids(log):
        stored.add(normalize.changes(log.where(F.col("batch_id") == batch)), batch)
    return stored.read()
