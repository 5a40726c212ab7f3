"""Per-file statistics and compaction of Parquet tables.

Spark exposes each row's source file through the hidden ``_metadata`` column, so file statistics
are an ordinary aggregation. File sizes come from a listing that never reads file contents, so
files with no rows are still reported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import write_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024


def listing(spark: SparkSession, path: str) -> DataFrame:
    """``file, bytes`` for every Parquet file under ``path`` (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file"), F.col("length").cast("long").alias("bytes"))
    )


def file_stats(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """One row per file: ``file, rows, bytes`` and ``min_<c>``/``max_<c>`` of each column.

    Bounds are NULL for a file without rows. The ``rows`` column sums to the table's row count.
    """
    data = spark.read.parquet(path)
    per_file = data.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[x for c in cols for x in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))],
    )
    out = listing(spark, path).join(per_file, "file", "left")
    names = [f"{m}_{c}" for c in cols for m in ("min", "max")]
    return out.select(
        "file", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "bytes", *names
    )


def compact(
    spark: SparkSession,
    path: str,
    out: str,
    partition_col: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a partitioned Parquet table into as few files per partition as fit the target.

    Each partition gets ``ceil(bytes / target)`` files, never more than it had. The rewrite goes
    to a new path, ``out``; the old files stay untouched until a reader is pointed at the new
    table, so readers never see a half-compacted table. Rows, columns and partitions are
    preserved exactly. The plan of files per partition comes from the file listing (metadata,
    one row per file), not from the data.
    """
    data = spark.read.parquet(path)
    ptype = data.schema[partition_col].dataType
    value = F.regexp_extract(F.col("file"), f"/{partition_col}=([^/]*)/", 1)
    files = (
        listing(spark, path)
        .select(F.when(value == "__HIVE_DEFAULT_PARTITION__", None).otherwise(value).cast(ptype).alias(partition_col), "bytes")
        .groupBy(partition_col)
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("bytes").alias("bytes"))
    )
    plan = {
        r[partition_col]: max(1, min(int(r["n_files"]), math.ceil(int(r["bytes"]) / target_bytes)))
        for r in files.collect()
    }
    rows, total = [], 0
    for value, n in plan.items():
        rows.append((value, total, n))
        total += n
    places = spark.createDataFrame(rows, T.StructType().add("__value", ptype).add("__first", T.IntegerType()).add("__files", T.IntegerType()))
    cols = data.columns
    spread = F.pmod(F.xxhash64(*[c for c in cols if c != partition_col]), F.col("__files")).cast("int")
    placed = data.join(places, F.col(partition_col).eqNullSafe(F.col("__value")), "left")
    # Each planned file is one task's partition, so no two of them merge.
    arranged = placed.repartitionById(max(total, 1), F.coalesce(F.col("__first") + spread, F.lit(0))).select(*cols)
    write_parquet(arranged, out, partition_by=(partition_col,))
    return spark.read.parquet(out).select(*cols)
