"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import Workspace


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round takes the smallest root among a node's neighbours and then that root's own root, so
    the number of rounds grows with the logarithm of the longest path. Every round is written to the
    shared folder, so a lost executor repeats one round at most; the round before it is deleted then.
    """
    work = Workspace(links.sparkSession, "components")
    ends = F.explode(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x in "ab" for y in "ab"]))
    near = work.write(links.select(ends.alias("e")).select("e.*").distinct(), "near")
    roots = work.write(near.groupBy("node").agg(F.min("near").alias("root")), "0")
    for turn in range(1, 200):
        named = roots.select(F.col("node").alias("near"), "root")
        was = F.max(F.when(F.col("near") == F.col("node"), F.col("root"))).alias("was")
        hooked = near.join(named, "near").groupBy("node").agg(F.min("root").alias("root"), was)
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        now = hooked.join(jump, "root").select("node", F.least("root", "next").alias("root"), "was")
        now = work.write(now, str(turn))
        work.drop(str(turn - 1))
        if now.where("root <> was").isEmpty():
            work.drop("near")
            return now.select("node", "root")
        roots = now
    raise RuntimeError("components did not settle")
