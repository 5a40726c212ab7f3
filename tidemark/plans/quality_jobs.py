"""Quality reports and violation listings over the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS
from tidemark.operators import audit, quality
from tidemark.operators.normalize import flatten
from tidemark.plans import tables
from tidemark.operators.ordered import time_bucket, with_neighbours
from tidemark.plans.history_jobs import full_history
from tidemark.sources.tables import Workspace, write_parquet, write_table
from tidemark.spec import TRIPS


def batch_checks(
    log: DataFrame, silver: DataFrame, hist: DataFrame, *, real_changes: bool = True, previous_rows: int | None = None, min_rows: int = 2
) -> DataFrame:
    """The batch quality report over a change log, its silver table and a history.

    Checks, in order: single_current, envelope_schema, real_changes (optional, as feeds with
    deliberate no-op updates always fail it), flat_schema, closed_have_end, has_history, growth
    (at least ``min_rows`` rows, and no fewer than ``previous_rows`` when given).
    """
    h = quality.history_checks(hist, min_rows=min_rows, previous_rows=previous_rows)
    parts = [
        h.where(F.col("check") == "single_current"),
        quality.envelope_check(log),
    ]
    if real_changes:
        parts.append(quality.real_changes_check(log))
    parts += [
        quality.flat_check(silver),
        h.where(F.col("check") != "single_current"),
    ]
    return quality.report(parts)


def publish_if_passed(checks: DataFrame, hist: DataFrame, ws: Workspace) -> DataFrame:
    """Write the report of ``checks`` and, only when none failed, ``hist`` as the table ``history``.

    Returns the written report. A failed check leaves ``history`` as it was, so readers never see a
    batch that did not pass.
    """
    report = write_table(quality.report([checks]), ws.table("staging/report"))
    if report.where("status = 'fail'").isEmpty():
        write_parquet(hist, ws.table("history"))
    return report.select("check", "status", "observed")


def unit_tests(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The batch quality checks on the live change log, silver and the legacy history.

    The history is published in the workspace only when no check failed.
    """
    ws = workspace or Workspace(spark, "checks")
    feed = tables.change_feed(spark, data_dir)
    hist = tables.legacy_history(spark, data_dir)
    if quality.envelope_problems(feed):
        # Without the expected images nothing else can be checked.
        return publish_if_passed(quality.envelope_check(feed), hist, ws)
    log = tables.change_log(spark, data_dir)
    return publish_if_passed(batch_checks(log, flatten(log), hist), hist, ws)


def single_current_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.single_current_keys(tables.legacy_history(spark, data_dir))


def violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = tables.legacy_history(spark, data_dir)
    return quality.violation_rows(hist, quality.single_current_keys(hist))


def closed_without_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.closed_without_end(tables.legacy_history(spark, data_dir))


def interval_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.interval_problems(tables.legacy_history(spark, data_dir))


def tiling_breaks(hist: DataFrame) -> DataFrame:
    """Versions that are empty, or whose end is neither NULL nor the next version's start."""
    rows = hist.select(
        "*", time_bucket(F.unix_millis("valid_from"), DAY_MS).alias("__b"), F.col("valid_to").isNull().alias("__open")
    ).repartition(TRIPS.key, "__b")
    n = with_neighbours(rows, [TRIPS.key], ["valid_from", "__open", "valid_to"], ["valid_from"], "__b", next="__next")
    nxt = F.col("__next").getField("valid_from")
    bad = (F.col("valid_to") == F.col("valid_from")) | (
        F.col("valid_to").isNotNull() & ~F.col("valid_to").eqNullSafe(nxt)
    )
    return n.where(F.coalesce(bad, F.lit(False)))


def tiling_report(hist: DataFrame) -> DataFrame:
    """``tiling``: versions that break the rule of ``tiling_breaks``; fail when any."""
    return tiling_breaks(hist).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("tiling").alias("check"),
        F.when(F.col("n") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
        F.col("n").cast("long").alias("observed"),
    )


def gated_full_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Build the full history, check it, and publish it only when every check passes.

    The history is written to a staging table first, so the checks read exactly what would be
    published; on success it is written to ``history``. The report is returned either way.
    """
    ws = workspace or Workspace(spark, "gate")
    staged = ws.table("staging/history")
    write_parquet(full_history(spark, data_dir), staged)
    hist = spark.read.parquet(staged)
    checks = quality.history_checks(hist, has_history=False)
    out = quality.report(
        [
            checks.where(F.col("check") == "single_current"),
            checks.where(F.col("check") == "closed_have_end"),
            tiling_report(hist),
            checks.where(F.col("check") == "growth"),
        ]
    )
    return publish_if_passed(out, hist, ws)
