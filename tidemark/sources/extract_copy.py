"""A stored copy of a source table that follows its extracts and rewrites only what changed.

The copy is kept in ranges of rows: one day each, cut into slices by key where days are large. A refresh reads
the extract once for a digest of every range. Ranges whose digest is the stored one are equal, so their rows are
neither compared nor written; only those of the others are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.compare import differs
from tidemark.functions.time import utc_date
from tidemark.sources.buckets import BucketStore
from tidemark.sources.tables import conform, write_parquet

_RANGE = "bucket int, day date, trips long, digest_a long, digest_b long"
_CHANGES = ("inserted", "deleted", "updated")


class ExtractCopy:
    """The rows of a source table below ``path``, one per ``key``.

    ``day_of`` is the timestamp whose UTC date says where a row belongs; rows without one have a range of their
    own. Refreshes are numbered upwards. One that was stopped anywhere can be repeated, a finished one is not done
    again, and readers see the copy as the last finished one left it. ``slices`` must stay the same for a copy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, day_of: str, slices: int = 1):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.day_of, self.slices = key, day_of, slices
        self.store = BucketStore(spark, f"{self.path}/copy", schema)

    def _bucket(self) -> Column:
        day = F.coalesce(F.unix_date(utc_date(self.day_of)), F.lit(-1_000_000))
        return (day * self.slices + F.pmod(F.xxhash64(self.key), F.lit(self.slices))).cast("int")

    def _digests(self, extract: DataFrame) -> DataFrame:
        """One row per range. Only two hashes of each row are shuffled, so that exact repeats count once."""
        # Hashing skips nulls, so where they stand is hashed too.
        values: Sequence[Column] = [x for c in self.schema.fieldNames() for x in (F.col(c).isNull(), F.col(c))]
        hashes = [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in ((1, "a"), (2, "b"))]
        rows = extract.select(self._bucket().alias("bucket"), utc_date(self.day_of).alias("day"), *hashes).distinct()
        return rows.groupBy("bucket", "day").agg(
            F.count(F.lit(1)).alias("trips"), F.bit_xor("a").alias("digest_a"), F.bit_xor("b").alias("digest_b")
        )

    def _row_changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Keys gained, lost and changed per range. A row that moves to another day leaves one and joins another."""
        rest = [c for c in self.schema.fieldNames() if c != self.key]
        sides = [rows.select(self._bucket().alias("bucket"), self.key, F.struct(*rest).alias(name)) for rows, name in ((old, "old"), (new, "new"))]
        both = sides[0].join(sides[1], ["bucket", self.key], "full")
        kinds = (
            F.col("old").isNull(),
            F.col("new").isNull(),
            F.col("old").isNotNull() & F.col("new").isNotNull() & differs([f"old.{c}" for c in rest], [f"new.{c}" for c in rest]),
        )
        return both.groupBy("bucket").agg(*[F.count_if(kind).alias(name) for kind, name in zip(kinds, _CHANGES)])

    def refresh(self, extract: DataFrame, run: int) -> None:
        """Bring the copy to hold exactly the rows of ``extract``, whose exact repeats count once."""
        if self.store.finished(run):
            return
        rows = conform(extract, self.schema)
        write_parquet(self._digests(rows), f"{self.path}/digests/run={run}", mode="overwrite")
        new = self.spark.read.schema(_RANGE).parquet(f"{self.path}/digests/run={run}")
        earlier = self.store.last_run(before=run)
        old = self.spark.createDataFrame([], _RANGE)
        if earlier is not None:
            old = self.spark.read.schema(_RANGE).parquet(f"{self.path}/digests/run={earlier}")
        named = old.select("bucket", *[F.col(c).alias(f"old_{c}") for c in old.columns[1:]])
        same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ("trips", "digest_a", "digest_b")])
        ranges = new.join(named, "bucket", "full").select(
            "bucket", F.coalesce("day", "old_day").alias("day"), F.coalesce("trips", F.lit(0)).alias("trips"), same.alias("skipped")
        )
        changed = ranges.where("not skipped").select("bucket")
        touched = [r.bucket for r in changed.collect()]
        arrived = rows.withColumn("bucket", self._bucket()).join(changed, "bucket", "left_semi").distinct()
        counts = self._row_changes(self.store.read(touched, before=run), arrived.select(*self.schema.fieldNames()))
        report = ranges.join(counts, "bucket", "left").na.fill(0, list(_CHANGES))
        write_parquet(report, f"{self.path}/ranges/run={run}", mode="overwrite")
        self.store.replace(arrived, touched, run)

    def read(self) -> DataFrame:
        return self.store.read()

    def ranges(self, run: int) -> DataFrame:
        """What a refresh did with each range: ``bucket, day, trips`` (after it), ``skipped`` (found equal, so left
        as it was), ``inserted, deleted, updated``."""
        return self.spark.read.parquet(f"{self.path}/ranges/run={run}")

    def changes_per_day(self, run: int) -> DataFrame:
        """``day, trips, inserted, deleted, updated`` of every day with rows before or after a refresh."""
        return self.ranges(run).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("trips", *_CHANGES)])
