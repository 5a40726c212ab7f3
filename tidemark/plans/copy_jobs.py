"""Jobs that keep stored copies of a source table in step with its extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import tables
from tidemark.sources.extract_copy import ExtractCopy
from tidemark.sources.tables import Workspace
from tidemark.spec import TRIPS


def refreshed_copy(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Refresh a stored copy of the trips from each extract in turn: what every refresh changed, per pickup day."""
    ws = workspace or Workspace(spark, "copy")
    extracts = tables.snapshots(spark, data_dir)
    copy = ExtractCopy(spark, ws.table("trips"), TRIPS.image_type, TRIPS.key, "tpep_pickup_datetime")
    reports = []
    for run, date in enumerate(tables.snapshot_dates(extracts), 1):
        copy.refresh(extracts.where(F.col("snapshot_date") == F.lit(date)), run)
        reports.append(copy.changes_per_day(run).select(F.lit(date).alias("snapshot_date"), "*"))
    empty = spark.createDataFrame([], "snapshot_date date, day date, trips long, inserted long, deleted long, updated long")
    return reduce(DataFrame.unionByName, reports, empty)
