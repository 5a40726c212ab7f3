"""Reading named tables and writing Parquet tables.

Tables live as Parquet under a directory, one ``<name>.parquet`` path per table. Jobs write their
own tables into a ``Workspace``: a fresh folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so nothing a job writes lands on a machine-local disk.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``df`` selected and cast by name into ``schema``'s order and types.

    Fields of structs are matched by name too, whatever their order; a missing one is an error.
    """
    return df.select(*[_by_name(df[f.name], df.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema.fields])


def _by_name(value: Column, given: T.DataType, wanted: T.DataType) -> Column:
    if not isinstance(wanted, T.StructType) or given.fieldNames() == wanted.fieldNames():
        return value.cast(wanted)
    fields = [_by_name(value[f.name], given[f.name].dataType, f.dataType).alias(f.name) for f in wanted.fields]
    return F.when(value.isNotNull(), F.struct(*fields))


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write: the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder, which also becomes its
    checkpoint directory; a cluster session without it is an error, because a machine-local
    folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


class Workspace:
    """A folder of tables written by one job run.

    Each workspace is a new, uniquely named folder, so a run never overwrites another run's
    tables; passing an existing ``path`` reopens it, which is how a stopped job resumes.
    """

    def __init__(self, spark: SparkSession, name: str = "run", path: str | None = None):
        self.spark = spark
        self.path = path or f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``write_table`` for a table that ``drop`` may delete later."""
        table = write_table(df, self.table(name))
        self._written.add(name)
        return table

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that no later step reads. Others are never touched."""
        for name in self._written.intersection(names):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.table(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The whole numbers that a table's folders ``<column>=<number>`` stand for, in order; read from the
    listing of ``path`` alone."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(n.removeprefix(f"{column}=")) for n in names if n.startswith(f"{column}="))


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values afterwards."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Timestamps written as INT64 microseconds carry usable min/max statistics (INT96 does not),
# which is what lets a reader skip files by time. Keys are long hex strings, which zstd halves and
# the default codec does not.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS", "spark.sql.parquet.compression.codec": "zstd"}


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] = (),
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet with microsecond timestamps.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps the others.
    """
    with session_conf(df.sparkSession, WRITE_SETTINGS):
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` as the whole of one partition, also when it has no rows."""
    write_parquet(df.drop(column), f"{path}/{column}={value}", mode="overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and return the table read back, which cuts the lineage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
