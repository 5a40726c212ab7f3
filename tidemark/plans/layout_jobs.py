"""Jobs that rewrite tables for faster reads: clustering and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import normalize
from tidemark.operators.layout import zorder
from tidemark.plans import tables
from tidemark.sources import files
from tidemark.sources.changelog import batch_ids
from tidemark.sources.clustered import ClusteredTable
from tidemark.sources.tables import Workspace, write_parquet
from tidemark.spec import TRIPS

CLUSTER_COLUMNS = ("trip_id", "valid_from")


def clustered_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None, n_files: int = 16) -> DataFrame:
    """Rewrite the legacy history as ``n_files`` files clustered on trip and validity start.

    Timestamps are stored as microseconds, so every file's min/max statistics on both columns
    let a reader skip files for a key lookup or an as-of read. Returns the table read back.
    """
    ws = workspace or Workspace(spark, "zorder")
    arranged = zorder(tables.legacy_history(spark, data_dir), CLUSTER_COLUMNS, n_files)
    write_parquet(arranged, ws.table("history"))
    return ws.read("history").select(*TRIPS.history_columns)


def compacted_log(spark: SparkSession, log_path: str, workspace: Workspace | None = None) -> DataFrame:
    """Compact a landed change log (partitioned by batch) into files near 128 MB.

    The compacted log is written next to the old one, which stays readable until then; returns
    the compacted log read back, in envelope column order.
    """
    ws = workspace or Workspace(spark, "compact")
    out = files.compact(spark, log_path, ws.table("bronze"), "batch_id")
    return out.select(*TRIPS.envelope_type.fieldNames())


def clustered_silver(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Append each landing batch to a silver table clustered on trips, and report per batch how the table grew, what
    was written for it and in how many files a trip can be."""
    ws = workspace or Workspace(spark, "clustered")
    log = tables.change_log(spark, data_dir)
    silver = normalize.flatten(log)
    stored = ClusteredTable(spark, ws.table("silver"), silver.schema, TRIPS.key)
    for batch in batch_ids(log):
        stored.append(normalize.flatten(log.where(F.col("batch_id") == batch)), batch)
    return stored.growth("batch_id").withColumnsRenamed({"batch": "batch_id", "files_per_key": "files_per_trip"})
