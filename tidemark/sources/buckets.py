"""Tables stored in hash buckets, of which each run rewrites only some.

A run writes the new contents of its buckets to a folder of its own and then one small file that says, for
every bucket, which run's folder holds it. Without that file the run has not happened: readers see the
buckets as they were, and the run can be repeated. No file is ever changed or deleted, so those who read an
earlier state can finish.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import partition_values, path_exists, write_parquet

_PLACES = T.StructType().add("bucket", T.IntegerType()).add("held_by", T.LongType())

_FOLDERS = T.StructType().add("run", T.LongType()).add("bucket", T.IntegerType())


def bucket_of(key: Column, n_buckets: int) -> Column:
    """The bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def by_bucket(df: DataFrame, together: str | None = None) -> DataFrame:
    """``df`` arranged for writing by its column ``bucket``: few files for each, and a large bucket shared by tasks.

    Rows equal in ``together`` lie side by side in a file, where what they have in common takes little room."""
    arranged = df.hint("rebalance", "bucket")
    return arranged.sortWithinPartitions("bucket", together) if together else arranged


class BucketStore:
    """Rows with the columns of ``schema``, kept in numbered buckets below ``path``, those equal in ``together`` side by side."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, together: str | None = None):
        self.spark, self.path, self.schema, self.together = spark, path.rstrip("/"), schema, together
        self._known: dict[int, dict[int, int]] = {}  # the places after the run that was looked up last

    def places(self, before: int | None = None) -> dict[int, int]:
        """For every bucket with rows the run whose folder holds it, as the last finished run left them.

        With ``before``, only runs with a smaller number count."""
        last = self.last_run(before)
        if last is None:
            return {}
        if last not in self._known:
            held = self.spark.read.schema(_PLACES).parquet(f"{self.path}/places/run={last}").collect()
            self._known = {last: {r.bucket: r.held_by for r in held if r.bucket is not None}}
        return self._known[last]

    def last_run(self, before: int | None = None) -> int | None:
        """The last finished run, or the last with a smaller number than ``before``."""
        runs = [r for r in partition_values(self.spark, f"{self.path}/places", "run") if (before is None or r < before) and self.finished(r)]
        return runs[-1] if runs else None

    def finished(self, run: int) -> bool:
        return path_exists(self.spark, f"{self.path}/places/run={run}/_SUCCESS")

    def read(self, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the given buckets, or of all; the files of other buckets are not even listed."""
        places = self.places(before)
        wanted = places if buckets is None else [b for b in buckets if b in places]
        paths = [f"{self.path}/rows/run={places[b]}/bucket={b}" for b in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, *_FOLDERS.fields])
        return self.spark.read.schema(stored).option("basePath", f"{self.path}/rows").parquet(*paths).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, buckets: Iterable[int], run: int, copied: DataFrame | None = None) -> None:
        """Make ``rows``, which have a column ``bucket``, the whole content of ``buckets``; others stay.

        ``copied`` are more rows for them that were read from this store: they are written by the tasks that
        read them. Runs are numbered upwards. Repeating a run replaces what it wrote before."""
        folder = f"{self.path}/rows/run={run}"
        arranged = by_bucket(rows, self.together)
        if copied is not None:
            arranged = arranged.unionByName(copied)
        write_parquet(arranged, folder, mode="overwrite", partition_by=("bucket",))
        kept = {b: held for b, held in self.places(before=run).items() if b not in set(buckets)}
        places = kept | {b: run for b in partition_values(self.spark, folder, "bucket")}
        # A row without a bucket stands for an empty table.
        entries = self.spark.createDataFrame(sorted(places.items()) or [(None, run)], "bucket int, held_by long")
        write_parquet(entries.coalesce(1), f"{self.path}/places/run={run}", mode="overwrite")
        self._known = {run: places}
