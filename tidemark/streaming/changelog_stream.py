"""Structured Streaming jobs that follow a change log as its files arrive.

Each job reads the change-log files with ``readStream`` and handles every micro-batch in
``foreachBatch``. Everything a micro-batch writes is keyed by its epoch id (partition ``epoch=E``)
and replaced when that epoch is replayed, so together with the stream checkpoint a restart
neither loses nor repeats an event. Work per micro-batch is bounded by what it touches:

* ``SilverStream``   appends new creates and updates to silver and unusable rows to quarantine.
  A redelivered copy is recognised against the valid events seen for the same landing batch
  only, since copies of one event are identical rows and so share their batch.
* ``HistoryStream``  keeps the full type-2 history: the trips a micro-batch touches are rebuilt
  from all their stored changes, and only the hash buckets holding them are rewritten.
* ``BatchMergeStream``  merges the newest change per trip, one landing batch per micro-batch.
* ``ProfileStream``  keeps the per-batch, per-op monitor counts, recomputed for the landing
  batches a micro-batch touches from a per-event store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import week_of
from tidemark.operators import normalize
from tidemark.operators.audit import FEED_START_MS
from tidemark.plans.batch_flow import BatchFlow
from tidemark.plans.bucketed_history import BucketedHistory
from tidemark.sources import changelog
from tidemark.sources.tables import Workspace, conform, path_exists, write_parquet
from tidemark.spec import TRIPS, HistorySpec


def _small_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (landing batches, hash buckets)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _in(col: str, values: Sequence) -> F.Column:
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(*known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


class _Stream:
    """A ``foreachBatch`` stream over change-log files with its own checkpoint."""

    name = "stream"

    def __init__(self, spark: SparkSession, source: str, out: str, spec: HistorySpec = TRIPS, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.spec = spec
        self.max_files = max_files_per_trigger

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def run_available(self) -> None:
        """Process every file that has arrived, in as many micro-batches as needed, then stop."""
        reader = self.spark.readStream.schema(self.spec.envelope_type)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        self._run(conform(reader.parquet(self.source), self.spec.envelope_type))

    def _run(self, stream: DataFrame) -> None:
        q = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", self.path(f"_checkpoint/{self.name}"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def _batch(self, df: DataFrame, epoch: int) -> None:
        raise NotImplementedError


class SilverStream(_Stream):
    """Silver and quarantine kept up to date from a change-log stream.

    The sequence numbers of rows that pass the validity rules are kept per landing batch and
    epoch (``seen``); a row whose ``seq`` was seen in an earlier micro-batch is a redelivery.
    """

    name = "silver"
    seen_type = T.StructType().add("seq", T.LongType()).add("batch_id", T.IntegerType()).add("epoch", T.LongType())
    quarantine_type = (
        T.StructType()
        .add("seq", T.LongType())
        .add("op", T.StringType())
        .add("reason", T.StringType())
        .add("batch_id", T.IntegerType())
        .add("epoch", T.LongType())
    )

    def __init__(self, *a, **kw):
        super().__init__(*a, **kw)
        empty = self.spark.createDataFrame([], self.spec.envelope_type)
        flat = normalize.flatten(empty, self.spec).schema
        self.silver_type = T.StructType([f for f in flat.fields if f.name != "batch_id"]).add("batch_id", T.IntegerType()).add(
            "epoch", T.LongType()
        )

    def _seen(self, batches: list, epoch: int) -> DataFrame:
        """Valid sequence numbers that arrived in earlier epochs, for the given landing batches."""
        if not self._exists("seen"):
            return self.spark.createDataFrame([], "seq long")
        s = self.read("seen", self.seen_type)
        return s.where(_in("batch_id", batches) & (F.col("epoch") < epoch)).select("seq").distinct()

    def _batch(self, df: DataFrame, epoch: int) -> None:
        spec = self.spec
        e = F.lit(epoch).cast("long")
        # Dealt by event once: a file may be one task's work, and every step below looks for copies of events.
        rows = df.withColumn("__reason", normalize.first_broken_rule(spec)).drop("before").repartition("seq").persist()
        batches = _small_values(rows, "batch_id")
        seen = self._seen(batches, epoch).withColumn("__seen", F.lit(True))
        passing = rows.where(F.col("__reason").isNull())

        usable = normalize.one_per_seq(passing.where(normalize.usable_change(spec)).drop("__reason"))
        fresh = usable.join(seen, "seq", "left_anti")
        flat = normalize.flatten(fresh, spec).withColumn("epoch", e)
        write_parquet(flat, self.path("silver"), mode="overwrite", partition_by=("batch_id", "epoch"), dynamic=True)

        broken = rows.where(F.col("__reason").isNotNull()).select("seq", "op", F.col("__reason").alias("reason"), "batch_id")
        copies = passing.groupBy("seq", "batch_id", "op").agg(F.count(F.lit(1)).alias("n")).join(seen, "seq", "left")
        extra = F.when(F.col("__seen").isNotNull(), F.col("n")).otherwise(F.col("n") - 1)
        redelivered = copies.select(
            "seq", "op", F.lit("redelivered").alias("reason"), "batch_id", F.explode(F.array_repeat(F.lit(1), extra.cast("int"))).alias("_")
        ).drop("_")
        out = broken.unionByName(redelivered).withColumn("epoch", e)
        write_parquet(out, self.path("quarantine"), mode="overwrite", partition_by=("batch_id", "epoch"), dynamic=True)
        ids = passing.select("seq", "batch_id").distinct().withColumn("epoch", e)
        write_parquet(ids, self.path("seen"), mode="overwrite", partition_by=("batch_id", "epoch"), dynamic=True)
        rows.unpersist()

    def silver(self) -> DataFrame:
        return self.read("silver", self.silver_type).select(*self.spec.silver_columns)

    def quarantined(self) -> DataFrame:
        return self.read("quarantine", self.quarantine_type).select("seq", "batch_id", "op", "reason")


class HistoryStream(_Stream):
    """The full type-2 history kept up to date from a change-log stream.

    Every micro-batch is a run of ``BucketedHistory``: it rewrites the buckets of the trips it touches beside the
    old ones and switches to them when all are complete. A micro-batch that was stopped anywhere is
    done again from the history before it, and one that had finished is passed over.
    """

    name = "history"

    def __init__(self, *a, n_buckets: int = 16, **kw):
        super().__init__(*a, **kw)
        self.stored = BucketedHistory(self.spark, self.path("history"), self.spec, n_buckets)

    def _batch(self, df: DataFrame, epoch: int) -> None:
        self.stored.add(normalize.changes(df, self.spec), epoch)

    def history(self) -> DataFrame:
        return self.stored.read()


class BatchMergeStream(_Stream):
    """A type-2 history that merges the newest change per trip, one landing batch per micro-batch.

    ``source`` is a change log with a folder of notices (``changelog.announce``). The stream reads the notices one by
    one, and each stands for one landed batch, in however many files it came. The batch is merged into the history
    stored by ``BatchFlow``, which also keeps how far it has come, so a batch that is delivered or
    announced again, or that a restart repeats, changes nothing.
    """

    name = "merge"

    def __init__(self, *a, **kw):
        super().__init__(*a, **kw)
        self.flow = BatchFlow(self.spark, Workspace(self.spark, path=self.path("merged")), self.spec, quarantine=False, min_rows=0)

    def run_available(self) -> None:
        notices = self.spark.readStream.schema(changelog.NOTICE).option("maxFilesPerTrigger", "1").parquet(changelog.notices_of(self.source))
        self._run(notices)

    def _batch(self, df: DataFrame, epoch: int) -> None:
        for notice in df.collect():
            if notice.batch_id > self.flow.last_published():
                self.flow.run_batch(changelog.read_log(self.spark, self.source, self.spec), notice.batch_id)

    def history(self) -> DataFrame:
        return self.flow.history(self.flow.last_published())


class ProfileStream(_Stream):
    """Per landing batch and op: rows, events, trips and late events, kept as the stream runs.

    Each micro-batch adds its per-event counts (copies, key, lateness) to a store partitioned by
    landing batch, then recomputes the monitor rows of the landing batches it touched from that
    store, so an event delivered in several micro-batches is counted once.
    """

    name = "profile"
    event_type = (
        T.StructType()
        .add("op", T.StringType())
        .add("seq", T.LongType())
        .add("copies", T.LongType())
        .add("k", T.StringType())
        .add("late", T.BooleanType())
        .add("batch_id", T.IntegerType())
        .add("epoch", T.LongType())
    )
    profile_type = (
        T.StructType()
        .add("op", T.StringType())
        .add("rows", T.LongType())
        .add("events", T.LongType())
        .add("trips", T.LongType())
        .add("late", T.LongType())
        .add("batch_id", T.IntegerType())
    )

    def _batch(self, df: DataFrame, epoch: int) -> None:
        spec = self.spec
        late = week_of("ts_ms", FEED_START_MS) < F.col("batch_id")
        per_event = df.groupBy("batch_id", "op", "seq").agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.first(normalize.event_key(spec), ignorenulls=True).alias("k"),
            F.max(late).alias("late"),
        )
        per_event = per_event.withColumn("epoch", F.lit(epoch).cast("long")).persist()
        write_parquet(per_event, self.path("events"), mode="overwrite", partition_by=("batch_id", "epoch"), dynamic=True)
        batches = _small_values(per_event, "batch_id")
        per_event.unpersist()
        if not batches:
            return
        store = self.read("events", self.event_type).where(_in("batch_id", batches))
        prof = store.groupBy("batch_id", "op").agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count_distinct("seq").cast("long").alias("events"),
            F.count_distinct("k").cast("long").alias("trips"),
            F.count_distinct(F.when(F.col("late"), F.col("seq"))).cast("long").alias("late"),
        )
        staged = self.path(f"_staging/epoch={epoch}")
        write_parquet(prof, staged, mode="overwrite")
        rows = self.spark.read.schema(self.profile_type).parquet(staged)
        write_parquet(rows, self.path("profile"), mode="overwrite", partition_by=("batch_id",), dynamic=True)

    def profile(self) -> DataFrame:
        return self.read("profile", self.profile_type).select("batch_id", "op", "rows", "events", "trips", "late")
