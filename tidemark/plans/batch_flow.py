"""The batch job: land, flatten, merge, check and publish each change batch in order.

Workspace layout (all Parquet):

* ``fact_trips``                   the keyed fact table, written once
* ``bronze/batch_id=b``            the landed change log
* ``silver/batch_id=b``            flattened creates and updates of landed batch ``b``
* ``quarantine/batch_id=b``        log rows that flattening set aside, with their reason
* ``candidates/b=<b>``             changes of batch ``b`` that are their trip's newest over batches ``1..b``
* ``history/b=<b>/kind=closed``    versions closed by batch ``b`` (closed versions never change)
* ``history/b=<b>/kind=current``   the open versions after batch ``b``
* ``published/b=<b>``              written only after batch ``b`` passed its checks

A batch rewrites only the open versions and appends the versions it closed, so the cost of a
batch grows with the number of trips, not with the length of the history. The history after
batch ``b`` is the closed versions up to ``b`` plus the open ones of ``b``. A stopped run is resumed by passing
its workspace path: it continues after the last published batch, and because every step of a
batch replaces exactly that batch's outputs, the result is the same as an uninterrupted run.

Copies of a redelivered event are identical rows and so share their batch; flattening each
landed batch on its own therefore gives the same silver as flattening all landed batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import history, normalize, quality
from tidemark.operators.capture import image_of
from tidemark.operators.layout import zorder
from tidemark.plans import tables
from tidemark.plans.log_jobs import keyed_trips
from tidemark.plans.quality_jobs import batch_checks
from tidemark.sources import changelog
from tidemark.sources.tables import Workspace, replace_partition, write_parquet
from tidemark.spec import TRIPS, HistorySpec

COLS = list(TRIPS.history_columns)


def empty_history(spark: SparkSession, spec: HistorySpec = TRIPS) -> DataFrame:
    return spark.createDataFrame([], spec.history_type)


def silver_changes(silver: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Versioning events from silver rows: key, ``ts_ms``, ``seq``, ``batch_id``, image."""
    return silver.select(
        spec.key,
        F.unix_millis("event_ts").alias("ts_ms"),
        "seq",
        "batch_id",
        F.lit("u").alias("op"),
        image_of(silver, spec).alias("img"),
    )


class BatchFlow:
    """Runs the batch job over a change feed in a workspace; see the module docstring."""

    def __init__(self, spark: SparkSession, workspace: Workspace, spec: HistorySpec = TRIPS, quarantine: bool = True, min_rows: int = 2):
        self.spark = spark
        self.ws = workspace
        self.spec = spec
        self.quarantine = quarantine
        self.min_rows = min_rows
        self._rows: dict[int, int] = {}
        envelope = spec.envelope_type
        self.bronze_type = T.StructType([f for f in envelope.fields if f.name != "batch_id"]).add("batch_id", T.IntegerType())
        silver = normalize.flatten(spark.createDataFrame([], envelope), spec).schema
        self.silver_type = T.StructType([f for f in silver.fields if f.name != "batch_id"]).add("batch_id", T.IntegerType())
        self.history_type = spec.history_type.add("b", T.IntegerType()).add("kind", T.StringType())
        self.candidate_type = T.StructType(
            [
                T.StructField(spec.key, T.StringType()),
                T.StructField("ts_ms", T.LongType()),
                T.StructField("seq", T.LongType()),
                T.StructField("img", spec.image_type),
            ]
        )

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.ws.table(name))

    # -- reading the published state -------------------------------------------------------

    def last_published(self) -> int:
        if not self.ws.exists("published"):
            return 0
        rows = self._read("published", T.StructType().add("rows", T.LongType()).add("b", T.IntegerType())).collect()
        for r in rows:
            self._rows[int(r["b"])] = int(r["rows"])
        return max(self._rows, default=0)

    def published_rows(self, b: int) -> int | None:
        """History rows recorded when batch ``b`` was published."""
        return self._rows.get(b)

    def history(self, b: int) -> DataFrame:
        """The history as it stood after batch ``b``: versions closed up to ``b`` and the open ones."""
        if b == 0:
            return empty_history(self.spark, self.spec)
        h = self._read("history", self.history_type)
        keep = ((F.col("kind") == "closed") & (F.col("b") <= b)) | ((F.col("kind") == "current") & (F.col("b") == b))
        return h.where(keep).select(*COLS)

    # -- one batch ---------------------------------------------------------------------------

    def run_batch(self, feed: DataFrame, b: int) -> list[tuple[str, str, int]]:
        """Land, flatten, merge and check batch ``b``; publish it when the checks pass."""
        spark, ws, spec = self.spark, self.ws, self.spec
        changelog.land(feed.where(F.col("batch_id") == F.lit(b)), ws.table("bronze"), b)
        landed = self._read("bronze", self.bronze_type).where(F.col("batch_id") == F.lit(b))
        if self.quarantine:
            replace_partition(normalize.quarantine(landed), ws.table("quarantine"), "batch_id", b)
        replace_partition(normalize.flatten(landed), ws.table("silver"), "batch_id", b)
        silver_all = self._read("silver", self.silver_type)
        silver_b = silver_all.where(F.col("batch_id") == F.lit(b))

        # Each trip's candidate is its newest change over batches 1..b; only trips whose
        # candidate moved in this batch can change the history.
        changes = silver_changes(silver_b, spec)
        moved = history.latest_per_key(changes, spec)
        if not self._rows:
            self.last_published()
        published = [p for p in self._rows if p < b]
        before = max(published, default=0)
        if before:
            stored = self._read("candidates", T.StructType([*self.candidate_type.fields, T.StructField("b", T.IntegerType())]))
            earlier = history.marked(stored.where(F.col("b").isin(published)), spec.key, history.marks_of(changes, spec.key))
            newest = earlier.where("__since IS NOT NULL").groupBy(spec.key).agg(F.max(F.struct("ts_ms", "seq")).alias("__p"))
            moved = moved.join(newest, spec.key, "left").where(F.col("__p").isNull() | (F.struct("ts_ms", "seq") > F.col("__p"))).drop("__p")
        write_parquet(moved, ws.table(f"candidates/b={b}"), mode="overwrite")
        moved = self._read(f"candidates/b={b}", self.candidate_type)

        # Closed versions are appended under this batch; the open ones replace the previous set. Those of
        # trips that did not move are copied without a shuffle.
        current = self.history(before).where(F.col("is_current")) if before else empty_history(spark, spec)
        current = history.marked(current, spec.key, history.marks_of(moved, spec.key))
        merged = history.merge_latest(current.where("__since IS NOT NULL"), moved, spec)
        merged = merged.select(*COLS).unionByName(current.where("__since IS NULL").select(*COLS))
        out = merged.select(*COLS, F.when(F.col("is_current"), F.lit("current")).otherwise(F.lit("closed")).alias("kind"))
        write_parquet(out, ws.table(f"history/b={b}"), mode="overwrite", partition_by=("kind",))

        hist = self.history(b)
        checks = batch_checks(landed, silver_all, hist, real_changes=False, previous_rows=self.published_rows(before), min_rows=self.min_rows)
        report = quality.gate(checks)
        rows = next(o for c, _, o in report if c == "growth")
        write_parquet(spark.createDataFrame([(rows,)], "rows long"), ws.table(f"published/b={b}"), mode="overwrite")
        self._rows[b] = rows
        return report

    def run(self, feed: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Process, in order, the batches after the last published one; return the history."""
        done = self.last_published()
        for b in sorted(batch_ids):
            if b > done:
                self.run_batch(feed, b)
        return self.history(max([done, *batch_ids]))


def batch_flow(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The whole job over the project's tables; returns the history published after the last batch."""
    ws = workspace or Workspace(spark, "flow")
    if not ws.exists("fact_trips"):
        write_parquet(keyed_trips(spark, data_dir), ws.table("fact_trips"))
    feed = tables.change_feed(spark, data_dir)
    flow = BatchFlow(spark, ws)
    return flow.run(feed, changelog.batch_ids(feed)).select(*COLS)


def first_gold_run(spark: SparkSession, data_dir: str, workspace: Workspace | None = None, n_files: int = 4) -> DataFrame:
    """Create the history if absent, merge batch 1's newest change per trip, check, cluster, write.

    The merged history is refused when a trip has two current rows; otherwise it is written
    clustered on trip and validity start. Returns the written history.
    """
    ws = workspace or Workspace(spark, "gold")
    if not ws.exists("gold/history"):
        write_parquet(empty_history(spark), ws.table("gold/history"))
    current = spark.read.parquet(ws.table("gold/history"))
    ev = normalize.changes(tables.change_log(spark, data_dir)).where(F.col("batch_id") == 1)
    merged = history.merge_latest(current.select(*COLS), history.latest_per_key(ev))
    stage = ws.table("gold/staging")
    write_parquet(merged, stage, mode="overwrite")
    staged = spark.read.parquet(stage)
    too_many = quality.single_current_keys(staged).where(F.col("n_current") > 1).limit(1).count()
    if too_many:
        raise quality.QualityGateError("a trip has two current rows")
    write_parquet(zorder(staged, ("trip_id", "valid_from"), n_files), ws.table("gold/history_v1"))
    return spark.read.parquet(ws.table("gold/history_v1")).select(*COLS)
