"""Small hand-built inputs: change-log rows and history rows for the trip row image."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.spec import TRIPS

UTC = dt.timezone.utc
PICKUP = dt.datetime(2024, 1, 1, 8, 0, tzinfo=UTC)
DROPOFF = dt.datetime(2024, 1, 1, 8, 30, tzinfo=UTC)


def image(key, fare=10.0, dist=2.0, pz="10001", dz="10020", pickup=PICKUP, dropoff=DROPOFF):
    return (key, pickup, dropoff, fare, dist, pz, dz)


def event(seq, batch, op, before, after, ts_ms):
    return (seq, batch, op, before, after, ts_ms)


def log(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TRIPS.envelope_type)


def history(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TRIPS.history_type)


def at(seconds: float) -> dt.datetime:
    """An instant given as epoch seconds, as an aware UTC datetime."""
    return dt.datetime.fromtimestamp(seconds, tz=UTC)


def as_tuples(df: DataFrame, cols=None) -> list[tuple]:
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        row = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v.replace(tzinfo=UTC)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=repr)
