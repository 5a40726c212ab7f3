"""Batch merging for keys that end: a delete closes the current version, a later create opens a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.time import from_ms
from tidemark.spec import TRIPS, HistorySpec


def merge_closing_deleted(events: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """The history left by merging the batches of ``events`` one after another.

    ``events`` are usable changes and deletes (``normalize.changes`` with ``deletes=True``). In each
    batch a key's newest event so far (largest ``ts_ms``, then ``seq``) is applied, unless an earlier
    batch already brought it. A delete closes the current version, even one that starts at the same
    instant. A change opens a version when none is current; otherwise it closes the current version
    and opens the next one when it is later than its start and a tracked field differs.

    Events are first reduced to the newest one per key and batch, which combines before the shuffle,
    so what is gathered for a key is bounded by the number of batches and not by its events.
    """
    key = spec.key
    newest = F.max(F.struct("ts_ms", "seq", "op", "img")).alias("newest")
    per_batch = events.groupBy(key, "batch_id").agg(newest)
    per_key = per_batch.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("batch_id", "newest"))).alias("batches"))

    image = spec.image_type.simpleString()
    version = f"struct<img:{image},started:bigint,ended:bigint>"
    start = F.struct(
        F.lit(None).cast("struct<ts_ms:bigint,seq:bigint>").alias("applied"), F.array().cast(f"array<{version}>").alias("versions")
    )

    def apply_batch(state: Column, batch: Column) -> Column:
        event, versions = batch["newest"], state["versions"]
        at = F.struct(event["ts_ms"].alias("ts_ms"), event["seq"].alias("seq"))
        last = F.try_element_at(versions, F.lit(-1))
        is_new = state["applied"].isNull() | (at > state["applied"])
        is_open = last.isNotNull() & last["ended"].isNull()
        is_delete = event["op"] == "d"
        changed = differs([last["img"][c] for c in spec.tracked], [event["img"][c] for c in spec.tracked])
        closes = is_new & is_open & (is_delete | ((event["ts_ms"] > last["started"]) & changed))
        opens = is_new & ~is_delete & (~is_open | closes)

        ended = F.struct(last["img"].alias("img"), last["started"].alias("started"), event["ts_ms"].alias("ended"))
        opened = F.struct(event["img"].alias("img"), event["ts_ms"].alias("started"), F.lit(None).cast("long").alias("ended"))
        kept = F.when(closes, F.concat(F.slice(versions, 1, F.size(versions) - 1), F.array(ended))).otherwise(versions)
        return F.struct(
            F.when(is_new, at).otherwise(state["applied"]).alias("applied"),
            F.when(opens, F.concat(kept, F.array(opened))).otherwise(kept).alias("versions"),
        )

    merged = per_key.select(F.explode(F.aggregate("batches", start, apply_batch)["versions"]).alias("v"))
    return merged.select(
        *[F.col("v.img").getField(c).alias(c) for c in spec.image],
        from_ms("v.started").alias("valid_from"),
        from_ms("v.ended").alias("valid_to"),
        F.col("v.ended").isNull().alias("is_current"),
    ).select(*spec.history_columns)
