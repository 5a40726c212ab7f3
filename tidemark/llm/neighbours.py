"""Finds near neighbours of vectors with a permutation index.

A vector is represented by the order of its distances to a set of pivot vectors. It is posted in the
inverted file of its nearest pivot. A query visits the files of its own nearest pivots, ranks the
vectors there by the footrule distance (how far apart the pivots stand in both orders), and compares
the best-ranked ones exactly. Files and queries meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import Workspace, write_table

PIVOTS = 256
FILE_BLOCK, QUERY_BLOCK = 1024, 256
# A query visits files until they hold this share of all vectors, and at least this many.
VISITED_SHARE, VISITED_LEAST = 0.6, 10_000
# Of each block, this share is compared exactly, and at least this many vectors.
COMPARED_SHARE, COMPARED_LEAST = 0.1, 64


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a finite vector other than zero. An id
    that occurs more than once stands for the smallest of its vectors."""
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("vector")).where("id is not null and vector is not null")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(~odd & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot in the order of distances from each vector."""
    far = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return far.argsort(1, kind="stable").argsort(1, kind="stable").astype(np.int16)


def _compare(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Each row holds a block of a file and a block of queries: the ``k`` best per query."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            ids, query_ids = np.asarray(row.ids), np.asarray(row.query_ids)
            x, q = (np.frombuffer(b"".join(v), np.float64).reshape(len(v), -1) for v in (row.vectors, row.query_vectors))
            rx, rq = (np.frombuffer(b"".join(v), np.int16).reshape(len(v), -1) for v in (row.ranks, row.query_ranks))
            compared = max(COMPARED_LEAST, k + 1, int(len(ids) * COMPARED_SHARE))
            # Of equally ranked vectors those with the smallest ids go first, so that ties end as promised.
            turn = ids.argsort(kind="stable").argsort()
            found = []
            for i in range(len(q)):
                near = np.arange(len(ids))
                if compared < len(ids):
                    near = np.argpartition(np.abs(rx - rq[i]).sum(1, dtype=np.int64) * len(ids) + turn, compared)[:compared]
                near = near[ids[near] != query_ids[i]]
                distance = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
                best = np.lexsort((ids[near], distance))[:k]
                found.append(pd.DataFrame({"query_id": query_ids[i], "id": ids[near[best]], "score": distance[best]}))
            yield pd.concat(found)


def nearest(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", pivots: int = PIVOTS
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (Euclidean distance) of the ``k``
    nearest vectors found for each row of ``queries``, which has the same columns as ``vectors``.

    A query's own id is no candidate. Ties go to the smaller id. Vectors that are null or zero, hold
    null or non-finite components, or have another length than most take no part, in either
    table; a query without candidates has no rows. Pivots are the vectors with the smallest hashes.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "neighbours")
    base = write_table(usable(vectors, id_col, vector_col), work.table("vectors"))
    id_type = base.schema["id"].dataType.simpleString()
    result = f"query_id {id_type}, id {id_type}, score double"
    lengths = base.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    picked = base.where(F.size("vector") == size).orderBy(F.xxhash64("vector"), "id").limit(pivots).collect()
    chosen = np.array([r["vector"] for r in picked], np.float64).reshape(len(picked), size)

    def posted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x = np.array(f["vector"].tolist(), np.float64).reshape(len(f), size)
            ranks = _ranks(x, chosen)
            order = ranks.argsort(1, kind="stable").astype(np.int32)
            yield pd.DataFrame({"id": f["id"], "order": list(order), "vector": [v.tobytes() for v in x], "ranks": [r.tobytes() for r in ranks]})

    schema = f"id {id_type}, `order` array<int>, vector binary, ranks binary"
    index = base.where(F.size("vector") == size).mapInPandas(posted, schema).withColumn("pivot", F.col("order")[0]).drop("order")
    index = write_table(index, work.table("index"))
    sizes = {r["pivot"]: r["count"] for r in index.groupBy("pivot").count().collect()}
    total = sum(sizes.values())
    wanted = max(VISITED_LEAST, VISITED_SHARE * total)

    def split(counts: dict[int, int], block: int):
        """The number of blocks of each pivot's rows, as a lookup."""
        pairs = [F.lit(x) for p, n in sorted(counts.items()) for x in (p, max(1, -(-n // block)))]
        return F.create_map(*pairs)[F.col("pivot")] if pairs else F.lit(1)

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.array([sizes.get(p, 0) for p in range(len(chosen))])
        for f in posted(frames):
            lists = []
            for order in f["order"]:
                stop = np.searchsorted(np.cumsum(held[order]), wanted) + 1
                lists.append([p for p in order[:stop].tolist() if held[p]])
            yield f.assign(order=lists)

    asked = usable(queries, id_col, vector_col).where(F.size("vector") == size).mapInPandas(visits, schema)
    asked = write_table(asked.withColumn("pivot", F.explode("order")).drop("order"), work.table("queries"))
    askers = {r["pivot"]: r["count"] for r in asked.groupBy("pivot").count().collect()}

    def blocks(rows: DataFrame, counts: dict[int, int], block: int, prefix: str) -> DataFrame:
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), split(counts, block)))
        members = F.collect_list(F.struct("id", "vector", "ranks"))
        grouped = dealt.groupBy("pivot", "block").agg(members.alias("m"))
        fields = (("ids", "id"), ("vectors", "vector"), ("ranks", "ranks"))
        return grouped.select("pivot", *[F.col(f"m.{field}").alias(prefix + name) for name, field in fields])

    met = blocks(index, sizes, FILE_BLOCK, "").join(blocks(asked, askers, QUERY_BLOCK, "query_"), "pivot")
    found = met.drop("pivot").mapInPandas(lambda frames: _compare(frames, k), result)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = found.withColumn("rank", best).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
