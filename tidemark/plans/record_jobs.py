"""Jobs for audits and corrections: what was published, what was lost, and what has been restated."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.time import epoch_ms
from tidemark.operators import asof, published, quality, repair
from tidemark.operators.normalize import changes, usable_change, usable_delete
from tidemark.plans import tables
from tidemark.plans.quality_jobs import tiling_report
from tidemark.sources.tables import Workspace, write_parquet, write_table
from tidemark.spec import TRIPS

# The months that fares are reported for, and the first one after them.
REPORT_MONTHS = [_dt.date(2024, m, 1) for m in range(1, 8)]


def history_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that the full history held after some landing batch, with the batches it stood for."""
    return published.published_versions(changes(tables.change_log(spark, data_dir)))


def lost_meter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes that the meters' capture lost, rebuilt from the images around each gap."""
    return repair.lost_events(tables.meter_log(spark, data_dir))


def repaired_legacy_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The legacy history repaired, and published as the table ``history`` once its checks pass.

    A failed check raises ``QualityGateError`` and publishes nothing."""
    ws = workspace or Workspace(spark, "repair")
    staged = write_table(repair.repaired_history(tables.legacy_history(spark, data_dir)), ws.table("staging/history"))
    quality.gate(quality.report([quality.history_checks(staged, min_rows=0), tiling_report(staged)]))
    write_parquet(staged, ws.table("history"))
    return ws.read("history").select(*staged.columns)


def fare_restatements(spark: SparkSession, data_dir: str, months: Sequence[_dt.date] = REPORT_MONTHS) -> DataFrame:
    """Trips and fares per pickup month and ZIP, as they stood when the month closed and as they stand now.

    ``months`` are first days of consecutive months; the last one only ends the month before it. A trip's states
    at all the month ends come from one aggregation over its events, without ordering them.
    """
    log = tables.change_log(spark, data_dir)
    image = F.when(F.col("op") != "d", F.struct("after.tpep_pickup_datetime", "after.pickup_zip", "after.fare_amount"))
    key = F.when(F.col("op") == "d", F.col("before.trip_id")).otherwise(F.col("after.trip_id")).alias("trip_id")
    event = log.where(usable_change() | usable_delete()).select(key, F.struct("ts_ms", "seq", image.alias("img")).alias("e"))
    starts = [epoch_ms(m) for m in months]
    closing = [F.max(F.when(F.col("e.ts_ms") < end, F.col("e"))).alias(f"at{i}") for i, end in enumerate(starts[1:])]
    states = event.groupBy("trip_id").agg(F.max("e").alias("final"), *closing)

    picked = []
    for i, month in enumerate(months[:-1]):
        for side, state in (("closing", f"at{i}"), ("final", "final")):
            picked.append(F.struct(F.lit(month).alias("month"), F.lit(side).alias("side"), F.col(f"{state}.img").alias("img")))
    rows = states.select(F.explode(F.array(*picked)).alias("s")).select("s.month", "s.side", "s.img.*")
    pickup = F.unix_millis("tpep_pickup_datetime")
    inside = F.lit(False)
    for month, start, end in zip(months, starts, starts[1:]):
        inside = inside | ((F.col("month") == F.lit(month)) & (pickup >= start) & (pickup < end))
    sides = []
    for side in ("closing", "final"):
        here = F.col("side") == side
        sides.append(F.count_if(here).cast("long").alias(f"{side}_trips"))
        sides.append(F.sum(F.when(here, F.coalesce("fare_amount", F.lit(0.0))).otherwise(0.0)).alias(f"{side}_fare"))
    return rows.where(inside).groupBy("month", "pickup_zip").agg(*sides)


def receipts_to_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt with its trip's values when it was issued, and whether they have changed since.

    Before a trip's first event its state is what that event found. A receipt without a known trip has no
    values and is not outdated."""
    receipts = tables.receipts(spark, data_dir).select("receipt_id", "trip_id", "issued_at").distinct()
    log = tables.change_log(spark, data_dir).where(usable_change() | usable_delete())
    is_delete = F.col("op") == "d"

    def values(image: str):
        return F.when(F.col(image).isNotNull(), F.struct(*[F.col(f"{image}.{c}") for c in TRIPS.tracked]))

    events = log.select(
        F.when(is_delete, F.col("before.trip_id")).otherwise(F.col("after.trip_id")).alias("trip_id"),
        "ts_ms",
        "seq",
        F.when(~is_delete, values("after")).alias("left"),
        values("before").alias("found"),
    )
    ends = events.groupBy("trip_id").agg(
        F.min(F.struct("ts_ms", "seq", "found")).alias("first"), F.max(F.struct("ts_ms", "seq", "left")).alias("last")
    )
    at = asof.newest_at(receipts, events, "trip_id", F.unix_millis("issued_at"), F.struct("left"), "state")
    known = at.join(ends, "trip_id", "left").select(
        *receipts.columns,
        F.when(F.col("state").isNotNull(), F.col("state.left")).otherwise(F.col("first.found")).alias("then"),
        F.col("last.left").alias("now"),
    )
    fields = [[F.col(side).getField(c) for c in TRIPS.tracked] for side in ("then", "now")]
    outdated = (F.col("then").isNull() != F.col("now").isNull()) | (F.col("then").isNotNull() & differs(*fields))
    return known.select(*receipts.columns, *[F.col("then").getField(c).alias(c) for c in TRIPS.tracked], outdated.alias("outdated"))
