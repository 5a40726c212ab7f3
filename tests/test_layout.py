"""Z-order clustering, file statistics and compaction keep every row and read fewer files."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import at, history, image
from tidemark.operators.layout import zorder
from tidemark.sources import files
from tidemark.sources.tables import Workspace, write_parquet


def _history(spark, n=3000):
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        key = "%064x" % rnd.getrandbits(256)
        start = 1_688_169_600 + rnd.randint(0, 180 * 86400)
        rows.append(image(key, float(i % 50)) + (at(start), None if i % 3 else at(start + 3600), i % 3 != 0))
    return history(spark, rows)


def _bounds(path, col):
    out = []
    for f in sorted(glob.glob(f"{path}/*.parquet")):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.names.index(col)
        lo = min(meta.row_group(g).column(idx).statistics.min for g in range(meta.num_row_groups))
        hi = max(meta.row_group(g).column(idx).statistics.max for g in range(meta.num_row_groups))
        out.append((lo, hi))
    return out


def test_zorder_keeps_rows_and_lets_both_columns_prune(spark):
    hist = _history(spark)
    ws = Workspace(spark, "zorder-test")
    write_parquet(zorder(hist, ("trip_id", "valid_from"), 16), ws.table("h"))
    back = ws.read("h")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, hist.collect()))
    path = ws.table("h").removeprefix("file:")
    keys = _bounds(path, "trip_id")
    times = _bounds(path, "valid_from")
    assert len(keys) == 16
    probe = hist.orderBy("trip_id").collect()[1500]
    need_key = sum(lo <= probe.trip_id <= hi for lo, hi in keys)
    instant = probe.valid_from.replace(tzinfo=None)
    need_time = sum(lo.replace(tzinfo=None) <= instant for lo, _ in times)
    assert need_key < 16 and need_time < 16


def test_file_stats_and_compaction(spark):
    ws = Workspace(spark, "files-test")
    df = spark.range(4000).select(
        (F.col("id") % 3).cast("int").alias("batch_id"), F.col("id").alias("seq"), (F.col("id") * 7).alias("ts_ms")
    )
    path = ws.table("log")
    write_parquet(df.repartition(6), path, partition_by=("batch_id",))
    stats = files.file_stats(spark, path, ["ts_ms", "seq"])
    assert stats.agg(F.sum("rows")).first()[0] == 4000
    before = stats.count()
    out = files.compact(spark, path, ws.table("compacted"), "batch_id")
    assert sorted(map(tuple, out.select("seq", "ts_ms", "batch_id").collect())) == sorted(map(tuple, df.select("seq", "ts_ms", "batch_id").collect()))
    after = files.file_stats(spark, ws.table("compacted"), ["seq"]).count()
    assert after == 3 < before


def test_compaction_keeps_planned_files_apart(spark):
    ws = Workspace(spark, "split-test")
    df = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, 1).cast("int").alias("batch_id"), F.xxhash64("id").alias("seq"))
    write_parquet(df.repartition(12), ws.table("log"), partition_by=("batch_id",))
    target = 50_000
    out = files.compact(spark, ws.table("log"), ws.table("compacted"), "batch_id", target_bytes=target)
    assert out.exceptAll(df.select(*out.columns)).isEmpty() and out.count() == 40_000
    sizes = [r.bytes for r in files.listing(spark, ws.table("compacted")).collect()]
    assert 4 < len(sizes) <= 24 and max(sizes) < 1.2 * target
