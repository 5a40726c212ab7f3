"""Data-quality checks that gate each batch before its history is published.

Every check returns a one-row report ``(check, status, observed)`` with status ``pass``, ``fail``
or ``skip``; ``report`` unions them and ``gate`` raises when any failed. Checks that list
offending rows (``single_current_keys``, ``closed_without_end``, ``no_op_updates``) return them as
DataFrames so that ``violation_rows`` can show the full rows for debugging.

The history checks are computed together: one aggregation per key, then one global one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.compare import same
from tidemark.operators.normalize import one_per_seq
from tidemark.spec import TRIPS, HistorySpec

REPORT_TYPE = T.StructType(
    [
        T.StructField("check", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("observed", T.LongType(), True),
    ]
)


class QualityGateError(RuntimeError):
    """Raised when a batch fails a quality check; the batch must not be published."""


def _row(name: str, status: Column, observed: Column) -> list[Column]:
    return [F.lit(name).alias("check"), status.alias("status"), observed.cast("long").alias("observed")]


def _fail_if_positive(name: str, observed: Column) -> list[Column]:
    return _row(name, F.when(observed > 0, F.lit("fail")).otherwise(F.lit("pass")), observed)


def _literal(spark: SparkSession, name: str, status: str, observed: int) -> DataFrame:
    return spark.createDataFrame([(name, status, observed)], REPORT_TYPE)


def single_current_keys(history: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Keys whose number of current rows (repeats counted) is not exactly one.

    Output ``key, n_current, n_rows``; a NULL ``is_current`` does not count as current.
    """
    g = history.groupBy(spec.key).agg(
        F.count_if(F.col("is_current") == F.lit(True)).cast("long").alias("n_current"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )
    return g.where(F.col("n_current") != 1)


def violation_rows(rows: DataFrame, violations: DataFrame, key: str = "trip_id", order: Sequence[str] = ("valid_from",)) -> DataFrame:
    """All rows of the offending keys, ordered by key and then ``order``, for debugging."""
    keys = violations.select(key).distinct()
    return rows.join(keys, key, "left_semi").orderBy(key, *order)


def closed_without_end(history: DataFrame) -> DataFrame:
    """Rows flagged closed (``is_current`` false) that have no ``valid_to``."""
    return history.where((F.col("is_current") == F.lit(False)) & F.col("valid_to").isNull())


def no_op_update(spec: HistorySpec = TRIPS) -> Column:
    """An update whose images agree on every tracked field, NULL equal to NULL."""
    return (
        (F.col("op") == F.lit("u"))
        & F.col("before").isNotNull()
        & F.col("after").isNotNull()
        & same([F.col("before").getField(c) for c in spec.tracked], [F.col("after").getField(c) for c in spec.tracked])
    )


def no_op_updates(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Update events (one per ``seq``) that change no tracked field.

    Output ``seq, batch_id, key, carried_changed``: whether a carried field differs.
    """
    rows = one_per_seq(log.where(no_op_update(spec)))
    carried = ~same([F.col("before").getField(c) for c in spec.carried], [F.col("after").getField(c) for c in spec.carried])
    return rows.select("seq", "batch_id", F.col("after").getField(spec.key).alias(spec.key), carried.alias("carried_changed"))


def history_checks(
    history: DataFrame,
    spec: HistorySpec = TRIPS,
    *,
    min_rows: int = 2,
    previous_rows: int | None = None,
    has_history: bool = True,
) -> DataFrame:
    """``single_current``, ``closed_have_end``, ``has_history`` and ``growth`` in one pass.

    * single_current: keys without exactly one current row; fail when any.
    * closed_have_end: rows flagged closed with a NULL ``valid_to``; fail when any.
    * has_history: rows flagged closed; skipped when every row is current, failed when none.
    * growth: rows; fail below ``min_rows`` or below ``previous_rows`` when given.
    """
    per_key = history.groupBy(spec.key).agg(
        F.count_if(F.col("is_current") == F.lit(True)).alias("cur"),
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("is_current") == F.lit(False)) & F.col("valid_to").isNull()).alias("open_closed"),
        F.count_if(F.col("is_current") == F.lit(False)).alias("closed"),
    )
    tot = per_key.agg(
        F.count_if(F.col("cur") != 1).alias("bad_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("cur"), F.lit(0)).alias("cur"),
        F.coalesce(F.sum("open_closed"), F.lit(0)).alias("open_closed"),
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed"),
    )
    floor = max(min_rows, previous_rows or 0)
    growth_status = F.when(F.col("n") < F.lit(floor), F.lit("fail")).otherwise(F.lit("pass"))
    hist_status = (
        F.when(F.col("cur") == F.col("n"), F.lit("skip"))
        .when(F.col("closed") == 0, F.lit("fail"))
        .otherwise(F.lit("pass"))
    )
    rows = [
        F.struct(*_fail_if_positive("single_current", F.col("bad_keys"))),
        F.struct(*_fail_if_positive("closed_have_end", F.col("open_closed"))),
    ]
    if has_history:
        rows.append(F.struct(*_row("has_history", hist_status, F.col("closed"))))
    rows.append(F.struct(*_row("growth", growth_status, F.col("n"))))
    return tot.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def envelope_check(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """``envelope_schema``: images among ``before``/``after`` whose field names differ from the spec."""
    expected = set(spec.image)
    bad = 0
    types = {f.name: f.dataType for f in log.schema.fields}
    for image in ("before", "after"):
        t = types.get(image)
        names = set(t.fieldNames()) if isinstance(t, T.StructType) else None
        if names != expected:
            bad += 1
    return _literal(log.sparkSession, "envelope_schema", "fail" if bad else "pass", bad)


def envelope_problems(log: DataFrame, spec: HistorySpec = TRIPS) -> list[str]:
    """What is wrong with a change log's schema; empty when it can be landed."""
    problems = []
    types = {f.name: f.dataType for f in log.schema.fields}
    for c in ("seq", "batch_id", "op", "ts_ms"):
        if c not in types:
            problems.append(f"missing column {c}")
    for image in ("before", "after"):
        t = types.get(image)
        if not isinstance(t, T.StructType):
            problems.append(f"missing image {image}")
        elif set(t.fieldNames()) != set(spec.image):
            problems.append(f"{image} has fields {sorted(t.fieldNames())}, expected {sorted(spec.image)}")
    return problems


def flat_check(silver: DataFrame, spec: HistorySpec = TRIPS, allowed: Iterable[str] = ("seq", "batch_id")) -> DataFrame:
    """``flat_schema``: expected silver columns missing plus unexpected ones."""
    expected = set(spec.silver_order) | {"event_ts"}
    cols = set(silver.columns)
    observed = len(expected - cols) + len(cols - expected - set(allowed))
    return _literal(silver.sparkSession, "flat_schema", "fail" if observed else "pass", observed)


def real_changes_check(log: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """``real_changes``: distinct update events that change no tracked field; fail when any."""
    n = log.where(no_op_update(spec)).agg(F.count_distinct("seq").alias("n"))
    return n.select(*_fail_if_positive("real_changes", F.col("n")))


def report(checks: Sequence[DataFrame]) -> DataFrame:
    """All check rows in one report."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def gate(checks: DataFrame) -> list[tuple[str, str, int]]:
    """Collect a (small, one row per check) report and raise ``QualityGateError`` on a failure."""
    rows = [(r["check"], r["status"], r["observed"]) for r in checks.collect()]
    failed = [r for r in rows if r[1] == "fail"]
    if failed:
        raise QualityGateError("quality checks failed: " + ", ".join(f"{c} ({o})" for c, _, o in failed))
    return rows
