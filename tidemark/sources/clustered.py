"""A table that grows batch by batch while the files that can hold one key stay few.

Each batch is written as a set of files with separate ranges of the key. Every further set is one more file to
open for a key, so once the sets since an older one have grown to twice its size, they and it become one set again.
Only files whose ranges meet are rewritten for that; a row is rewritten about as often as the table triples.

The files of each state are listed in a small table written last. Readers follow the newest list, so they see new
files once all are complete; those they replace are never changed or deleted.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import partition_values, path_exists, write_parquet

# Sets of this many files keep the sets few beside the files: a key is in one file of a set at most.
LEAST_FILES, ROWS_PER_FILE = 6, 2_000_000


@dataclass
class DataFile:
    """A file: the set it belongs to, the batch that wrote it, its name, rows and range of the key."""

    member_of: int
    written_by: int
    name: str
    n_rows: int
    low: str
    high: str


_LIST = "member_of long, written_by long, name string, n_rows long, low string, high string"


def to_merge(sizes: list[int], arrived: int) -> int:
    """How many of the sets, given oldest first, stay as they are when ``arrived`` rows come; the rest become one."""
    for i, size in enumerate(sizes):
        if 2 * size <= sum(sizes[i + 1 :]) + arrived:
            return i
    return len(sizes)


def meeting(files: list[DataFile], low: str, high: str) -> list[DataFile]:
    """The files whose range meets that of another, or the range from ``low`` to ``high``."""
    ranges = sorted([(f.low, f.high, i) for i, f in enumerate(files)] + [(low, high, -1)])
    found, reach, widest = set(), None, -1
    for a, b, i in ranges:
        if reach is not None and a <= reach:
            found |= {i, widest}
        if reach is None or b > reach:
            reach, widest = b, i
    return [f for i, f in enumerate(files) if i in found]


class ClusteredTable:
    """Rows with the columns of ``schema`` below ``path``, clustered on the text column ``key``, which is never null.

    Batches are numbered upwards. A batch that was stopped anywhere can be appended again; a finished one is not.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def _finished(self, batch: int) -> bool:
        return path_exists(self.spark, f"{self.path}/files/batch={batch}/_SUCCESS")

    def files(self, before: int | None = None) -> list[DataFile]:
        """The table's files after the last finished batch, or the last with a smaller number than ``before``."""
        done = [b for b in partition_values(self.spark, f"{self.path}/files", "batch") if (before is None or b < before) and self._finished(b)]
        if not done:
            return []
        return [DataFile(*r) for r in self.spark.read.schema(_LIST).parquet(f"{self.path}/files/batch={done[-1]}").collect()]

    def _rows(self, files: list[DataFile]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{f.written_by}/{f.name}" for f in files])

    def read(self) -> DataFrame:
        return self._rows(self.files())

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a batch."""
        if self._finished(batch):
            return
        files, key = self.files(before=batch), F.col(self.key)
        arrived, low, high = rows.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
        if arrived:
            files = self._add(rows, batch, files, arrived, low, high)
        listed = self.spark.createDataFrame([astuple(f) for f in files], _LIST)
        write_parquet(listed.coalesce(1), f"{self.path}/files/batch={batch}", mode="overwrite")

    def _add(self, rows: DataFrame, batch: int, files: list[DataFile], arrived: int, low: str, high: str) -> list[DataFile]:
        sets = sorted({f.member_of for f in files})
        stay = set(sets[: to_merge([sum(f.n_rows for f in files if f.member_of == s) for s in sets], arrived)])
        merged = [f for f in files if f.member_of not in stay]
        rewritten = meeting(merged, low, high)
        n_rows = arrived + sum(f.n_rows for f in rewritten)
        whole = rows.select(*self.schema.fieldNames()).unionByName(self._rows(rewritten))
        folder = f"{self.path}/rows/{batch}"
        n_files = max(LEAST_FILES, -(-n_rows // ROWS_PER_FILE))
        write_parquet(whole.repartitionByRange(n_files, self.key).sortWithinPartitions(self.key), folder, mode="overwrite")
        stats = self.spark.read.schema(self.schema).parquet(folder).groupBy(F.col("_metadata.file_name").alias("name"))
        made = stats.agg(F.count(F.lit(1)), F.min(self.key), F.max(self.key)).collect()
        others = [f for f in merged if f not in rewritten]
        for f in others:
            f.member_of = batch
        return [f for f in files if f.member_of in stay] + others + [DataFile(batch, batch, *r) for r in made]

    def growth(self, batch_col: str) -> DataFrame:
        """One row per batch: ``added`` and ``total`` rows, ``files``, rows ``written`` for it, and ``files_per_key``, the
        mean number of files whose range includes a key. ``batch_col`` is the column that holds a row's batch."""
        listed = self.spark.read.schema(f"{_LIST}, batch int").parquet(f"{self.path}/files")
        held = listed.groupBy("batch").agg(
            F.sum("n_rows").alias("total"),
            F.count(F.lit(1)).alias("files"),
            F.sum(F.when(F.col("written_by") == F.col("batch"), F.col("n_rows")).otherwise(0)).alias("written"),
        )
        batches = self.spark.createDataFrame([(b,) for b in partition_values(self.spark, f"{self.path}/files", "batch")], "batch int")
        read = self.read()
        added = read.groupBy(F.col(batch_col).alias("batch")).agg(F.count(F.lit(1)).alias("added"))
        numbers = batches.join(held, "batch", "left").join(added, "batch", "left").join(self._per_key(read, listed, batches, batch_col), "batch", "left")
        return numbers.na.fill(0).select("batch", "added", "total", "files", "written", "files_per_key")

    def _per_key(self, read: DataFrame, listed: DataFrame, batches: DataFrame, batch_col: str) -> DataFrame:
        """The bounds of a file are keys of the table, so their places in the order of all keys tell how many lie between.
        Keys are numbered within groups that share their first characters, and the groups one after another."""
        since = read.groupBy(F.col(self.key).alias("key")).agg(F.min(batch_col).alias("since"))
        known = since.join(F.broadcast(batches), F.col("batch") >= F.col("since")).select("batch", "key", F.substring("key", 1, 3).alias("start"))
        groups = known.groupBy("batch", "start").agg(F.count(F.lit(1)).alias("n"))
        in_order = Window.partitionBy("batch").orderBy("start")
        groups = groups.select("batch", "start", (F.sum("n").over(in_order) - F.col("n")).alias("ahead"))
        place = F.row_number().over(Window.partitionBy("batch", "start").orderBy("key")) + F.col("ahead")
        placed = known.join(groups, ["batch", "start"]).select("batch", "key", place.alias("place"))
        ends = listed.select("batch", F.explode(F.array(F.struct(F.col("low").alias("key"), F.lit(-1).alias("sign")), F.struct(F.col("high").alias("key"), F.lit(1).alias("sign")))).alias("end"))
        ends = ends.select("batch", "end.key", "end.sign").join(placed, ["batch", "key"])
        # From the first to the last place of a file, both included.
        covered = ends.groupBy("batch").agg((F.sum(F.col("sign") * F.col("place")) + F.count_if(F.col("sign") == 1)).alias("covered"))
        keys = known.groupBy("batch").agg(F.count(F.lit(1)).alias("keys"))
        return covered.join(keys, "batch").select("batch", (F.col("covered") / F.col("keys")).alias("files_per_key"))

