"""Checks of the log and the full history after every landing batch, from counts that are kept and updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import normalize, quality
from tidemark.plans import tables
from tidemark.plans.bucketed_history import BucketedHistory
from tidemark.sources.buckets import bucket_of
from tidemark.sources.changelog import batch_ids
from tidemark.sources.tables import Workspace, write_parquet
from tidemark.spec import TRIPS, HistorySpec

COUNTS = "bucket int, events long, no_change long, trips long, versions long, batch_id int"


class RunningChecks:
    """A bucketed history with counts below ``path``: for each batch those of its events, and the trips and
    versions of each bucket that it rewrote. Counting again is limited to these buckets."""

    def __init__(self, spark: SparkSession, path: str, spec: HistorySpec = TRIPS, n_buckets: int = 16):
        self.spark, self.path, self.spec = spark, path.rstrip("/"), spec
        self.history = BucketedHistory(spark, f"{self.path}/trips", spec, n_buckets)

    def add(self, landed: DataFrame, batch: int) -> None:
        """Add a landed batch of the change log. A batch that was stopped can be repeated."""
        self.history.add(normalize.changes(landed, self.spec), batch)
        rewritten = [bucket for bucket, run in self.history.store.places().items() if run == batch]
        bucket = bucket_of(F.col(self.spec.key), self.history.n_buckets).alias("bucket")
        # Every trip has one open version.
        versions = self.history.store.read(rewritten).groupBy(bucket).agg(F.count_if("is_current").alias("trips"), F.count(F.lit(1)).alias("versions"))
        per_event = landed.groupBy("seq").agg(F.max(quality.no_op_update(self.spec)).alias("same"))
        events = per_event.agg(F.count(F.lit(1)).alias("events"), F.count_if("same").alias("no_change"))
        counts = versions.unionByName(events, allowMissingColumns=True).select("bucket", "events", "no_change", "trips", "versions")
        write_parquet(counts.coalesce(1), f"{self.path}/counts/batch_id={batch}", mode="overwrite")

    def report(self) -> DataFrame:
        """A row for each batch: totals up to then, and ``fail`` where the history did not grow."""
        counts = self.spark.read.schema(COUNTS).parquet(f"{self.path}/counts")
        # What a batch added to a bucket is the difference to the bucket's last count.
        earlier = Window.partitionBy("bucket").orderBy("batch_id")
        added = [(F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in ("trips", "versions")]
        steps = counts.select("batch_id", "events", "no_change", *added).groupBy("batch_id")
        columns = ("events", "no_change", "trips", "versions")
        steps = steps.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
        # One row for each batch is left, so the running sum needs no more than one task.
        so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        totals = steps.select("batch_id", *[F.sum(c).over(so_far).alias(c) for c in columns], F.col("versions").alias("growth"))
        status = F.when(F.col("growth") > 0, "pass").otherwise("fail").alias("status")
        return totals.select("batch_id", *columns, (F.col("versions") - F.col("trips")).alias("closed"), "growth", status)


def checked_after_each_batch(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The state of the trips' log and full history after each of its landing batches."""
    checks = RunningChecks(spark, (workspace or Workspace(spark, "checks")).table("running"))
    log = tables.change_log(spark, data_dir)
    for batch in batch_ids(log):
        checks.add(log.where(F.col("batch_id") == batch), batch)
    return checks.report()
