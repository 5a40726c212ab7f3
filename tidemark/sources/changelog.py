"""Landing batches into the change log (bronze).

The log is a Parquet table partitioned by ``batch_id``. Landing a batch writes its partition anew,
so landing it again replaces exactly its rows, also when none are left, and the log does not depend
on how often or in which order batches arrive. A batch whose envelope does not have
the expected fields is refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.quality import envelope_problems
from tidemark.sources.tables import conform, replace_partition, write_parquet
from tidemark.spec import TRIPS, HistorySpec

NOTICE = T.StructType().add("batch_id", T.IntegerType())


class EnvelopeError(ValueError):
    """A batch's envelope does not match the change-log schema; nothing was landed."""


def validate(batch: DataFrame, spec: HistorySpec = TRIPS) -> None:
    """Raise ``EnvelopeError`` unless the batch has the envelope columns and image fields."""
    problems = envelope_problems(batch, spec)
    if problems:
        raise EnvelopeError("; ".join(problems))


def land(batch: DataFrame, log_path: str, batch_id: int, spec: HistorySpec = TRIPS) -> None:
    """Validate one batch and write it as the log's ``batch_id`` partition, replacing it."""
    validate(batch, spec)
    rows = conform(batch, spec.envelope_type).where(F.col("batch_id") == F.lit(batch_id))
    replace_partition(rows, log_path, "batch_id", batch_id)


def land_all(feed: DataFrame, log_path: str, spec: HistorySpec = TRIPS) -> None:
    """Validate a feed and land all its batches in one pass, replacing those already in the log."""
    validate(feed, spec)
    rows = conform(feed, spec.envelope_type).where(F.col("batch_id").isNotNull())
    write_parquet(rows, log_path, mode="overwrite", partition_by=("batch_id",), dynamic=True)


def read_log(spark: SparkSession, log_path: str, spec: HistorySpec = TRIPS) -> DataFrame:
    """The landed change log, in envelope column order."""
    return conform(spark.read.parquet(log_path), spec.envelope_type)


def notices_of(log_path: str) -> str:
    """The folder beside a change log that holds a notice for each batch announced."""
    return f"{log_path.rstrip('/')}_notices"


def announce(spark: SparkSession, log_path: str, batch_id: int) -> None:
    """Tell the readers of a change log that a batch has landed whole. A notice is one file."""
    write_parquet(spark.createDataFrame([(batch_id,)], NOTICE).coalesce(1), notices_of(log_path), mode="append")


def batch_ids(feed: DataFrame) -> list[int]:
    """The distinct batch numbers of a feed, in order: one row per landing."""
    return sorted(r[0] for r in feed.select("batch_id").distinct().collect() if r[0] is not None)
