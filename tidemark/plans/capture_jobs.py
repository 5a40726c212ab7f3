"""Jobs that capture changes: from correction rules and from dated extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.time import epoch_ms
from tidemark.operators import capture
from tidemark.operators.capture import first_rule, image_of, rule_events, rule_matches, usable_rules
from tidemark.operators.history import current_rows
from tidemark.operators.keys import content_key
from tidemark.plans import tables
from tidemark.spec import TRIP_KEY_COLUMNS, TRIPS

EXTRACT_DAY = _dt.date(2024, 1, 1)


def _zip_text(df: DataFrame) -> dict:
    return {c: F.col(c).cast("string") for c in capture.RULE_CONDITIONS}


def rule_changes_for_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update events from the correction rules against the keyed fact table.

    Each distinct trip image that matches a usable rule yields one event from its first match;
    ZIPs of the fact table are integers and are matched and emitted as their plain text.
    """
    keyed = content_key(tables.trips(spark, data_dir), TRIP_KEY_COLUMNS)
    flat = keyed.select(
        "trip_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "fare_amount",
        "trip_distance",
        F.col("pickup_zip").cast("string").alias("pickup_zip"),
        F.col("dropoff_zip").cast("string").alias("dropoff_zip"),
    )
    rows = flat.select(image_of(flat).alias("img"), "pickup_zip", "dropoff_zip")
    rules = usable_rules(tables.corrections(spark, data_dir))
    winners = first_rule(rule_matches(rows, rules, _zip_text(rows)), ["img"])
    return rule_events(winners, "img")


def _current_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(tables.legacy_history(spark, data_dir)).distinct()
    rows = cur.select(F.struct(*cur.columns).alias("row"), image_of(cur).alias("img"), "pickup_zip", "dropoff_zip")
    rules = usable_rules(tables.corrections(spark, data_dir))
    return rule_matches(rows, rules, _zip_text(rows))


def rule_changes_for_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update events from the correction rules against the legacy history's current rows.

    Exact repeats count once; a key with several different current rows gets an event per row.
    """
    winners = first_rule(_current_with_rules(spark, data_dir), ["row", "img"])
    return rule_events(winners, "img")


def rules_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction rule: usable, current rows matched, rows won, and trips among those won.

    A row's matches are bounded by the number of rules, so ranking them per row is cheap.
    """
    rank = F.row_number().over(Window.partitionBy("row").orderBy("priority", "rule_id"))
    matches = _current_with_rules(spark, data_dir).withColumn("__won", rank == 1)
    won = F.col("__won")
    per_rule = matches.groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("long").alias("matched"),
        F.count_if(won).cast("long").alias("applied"),
        F.count_distinct(F.when(won, F.col("row.trip_id"))).cast("long").alias("trips"),
    )
    rules = tables.corrections(spark, data_dir)
    usable = usable_rules(rules).select("rule_id", F.lit(True).alias("usable"))
    out = rules.select("rule_id").join(usable, "rule_id", "left").join(per_rule, "rule_id", "left")
    return out.select(
        "rule_id",
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("matched", "applied", "trips")],
    )


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction rule: the normalized target column and the first problem found.

    Problems: ``unknown_field`` (not a tracked column once trimmed and lower-cased),
    ``delta_null``, ``not_normalized`` (the field needed trimming or lower-casing).
    """
    rules = tables.corrections(spark, data_dir)
    norm = F.lower(F.regexp_replace(F.col("field"), r"^\s+|\s+$", ""))
    field_norm = F.when(norm.isin(*TRIPS.tracked), norm)
    problem = (
        F.when(field_norm.isNull(), F.lit("unknown_field"))
        .when(F.col("delta").isNull(), F.lit("delta_null"))
        .when(F.col("field") != field_norm, F.lit("not_normalized"))
    )
    return rules.select("rule_id", field_norm.alias("field_norm"), problem.alias("problem"))


def apply_rules_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the correction rules into the legacy history, closing and reopening versions.

    Each current row takes its first matching usable rule. When the edited image differs and the
    rule's time is after the row's start, every copy of the row is closed at that time and one
    new current version opens with the edited image. All other rows pass unchanged. Copies are
    counted in the same aggregation that picks the rule, so no row is joined back.
    """
    hist = tables.legacy_history(spark, data_dir)
    cols = list(TRIPS.history_columns)
    not_current = hist.where(~F.col("is_current").eqNullSafe(F.lit(True)))
    grouped = current_rows(hist).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    rows = grouped.select(F.struct(*cols).alias("row"), "__copies", image_of(grouped).alias("img"), "pickup_zip", "dropoff_zip")
    rules = usable_rules(tables.corrections(spark, data_dir))
    j = first_rule(rule_matches(rows, rules, _zip_text(rows), how="left"), ["row", "__copies", "img"])
    new_img = capture.apply_rule(F.col("img"))
    t = F.timestamp_millis(F.col("rule_ts_ms"))
    closes = (
        F.col("rule_id").isNotNull()
        & (t > F.col("row.valid_from"))
        & differs([F.col("img").getField(c) for c in TRIPS.tracked], [new_img.getField(c) for c in TRIPS.tracked])
    )
    j = j.select("row", "__copies", F.coalesce(closes, F.lit(False)).alias("__close"), new_img.alias("__new"), t.alias("__t"))
    kept = j.select(
        *[F.col("row").getField(c).alias(c) for c in cols if c not in ("valid_to", "is_current")],
        F.when(F.col("__close"), F.col("__t")).otherwise(F.col("row.valid_to")).alias("valid_to"),
        F.when(F.col("__close"), F.lit(False)).otherwise(F.col("row.is_current")).alias("is_current"),
        F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("_"),
    ).drop("_")
    opened = j.where("__close").select(
        *[F.col("__new").getField(c).alias(c) for c in TRIPS.image],
        F.col("__t").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return not_current.select(*cols).unionByName(kept.select(*cols)).unionByName(opened)


def snapshot_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, update and delete events between consecutive extracts."""
    snaps = tables.snapshots(spark, data_dir)
    out = capture.snapshot_changes(snaps, tables.snapshot_dates(snaps))
    return out.select("snapshot_date", "trip_id", "op", "before", "after", "ts_ms")


def seed_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A starting change log from the first extract: one create per trip."""
    snaps = tables.snapshots(spark, data_dir)
    extract = snaps.where(F.col("snapshot_date") == F.lit(EXTRACT_DAY))
    return capture.seed_events(extract, epoch_ms(EXTRACT_DAY))
