"""Neighbour lookups across buckets match a plain per-key scan, also for one very hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.ordered import time_bucket, with_neighbours
from tidemark.sources.tables import session_conf


def test_neighbours_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    seq = 0
    for key, n in (("hot", 400), ("a", 3), ("b", 1), ("c", 25)):
        for _ in range(n):
            seq += 1
            rows.append((key, rnd.randint(0, 50) * 1000, seq, rnd.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "k string, t long, s long, v string")
    df = df.withColumn("b", time_bucket(F.col("t"), 3000)).repartition("k", "b")
    out = with_neighbours(df, ["k"], ["t", "s"], ["s", "v"], "b", prev="p", next="n")
    got = {(r.k, r.s): (r.p and (r.p.s, r.p.v), r.n and (r.n.s, r.n.v)) for r in out.collect()}

    want = {}
    by_key = {}
    for k, t, s, v in rows:
        by_key.setdefault(k, []).append((t, s, v))
    for k, items in by_key.items():
        items.sort()
        for i, (t, s, v) in enumerate(items):
            p = (items[i - 1][1], items[i - 1][2]) if i > 0 else None
            n = (items[i + 1][1], items[i + 1][2]) if i + 1 < len(items) else None
            want[(k, s)] = (p, n)
    assert got == want


def test_hot_key_is_spread_over_buckets(spark):
    # Adaptive execution would merge these tiny partitions into one; at scale it would not.
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(2000).select(F.lit("hot").alias("k"), (F.col("id") * 1000).alias("t"), F.col("id").alias("s"))
        df = df.withColumn("b", time_bucket(F.col("t"), 100_000)).repartition("k", "b")
        out = with_neighbours(df, ["k"], ["t", "s"], ["s"], "b", prev="p")
        per_task = out.groupBy(F.spark_partition_id().alias("pid")).count().collect()
        assert len(per_task) > 1
        assert max(r["count"] for r in per_task) < 2000
        assert out.where(F.col("p").isNull()).count() == 1
