"""The correction job on named catalog tables: facts, change log, silver and a history that later runs continue.

Every month of correction rules is one batch. A batch looks up each trip's present state (its current version,
else its fact), turns the rules into update events in the change log, flattens the log into silver and merges
the batch's changes into the stored history. The new history is written beside the old one, clustered and checked;
only then does the table's name point to it. Its folder is named after the batch, so the name says in one step
both what the history is and how far it has come, and a stopped run goes on where it stood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.time import utc_date
from tidemark.operators import capture, history, normalize, quality
from tidemark.operators.layout import zorder
from tidemark.plans import tables
from tidemark.plans.batch_flow import silver_changes
from tidemark.plans.log_jobs import keyed_trips
from tidemark.sources import catalog
from tidemark.sources.tables import Workspace, write_parquet
from tidemark.spec import TRIPS

ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class TableNames:
    facts: str = "trip_facts"
    log: str = "trip_change_log"
    silver: str = "trip_silver"
    history: str = "trip_versions"
    rejected: str = "trip_facts_rejected"

    def all(self) -> tuple[str, ...]:
        return self.facts, self.log, self.silver, self.history, self.rejected


def month_number(ts_ms: Column) -> Column:
    """The UTC month of an epoch-millisecond time, as a number like 202403."""
    day = utc_date(F.timestamp_millis(ts_ms))
    return (F.year(day) * 100 + F.month(day)).cast("int")


class CorrectionRuns:
    """Applies monthly correction rules to the trips, in named tables; see the module docstring.

    New tables are written below ``workspace``. Another run, also one with another workspace, continues the
    tables it finds under ``names``.
    """

    def __init__(self, spark: SparkSession, workspace: Workspace, names: TableNames = TableNames()):
        self.spark, self.ws, self.names = spark, workspace, names

    def reset(self) -> None:
        """Forget all tables of earlier runs; their files stay."""
        catalog.forget(self.spark, self.names.all())

    def load_facts(self, keyed: DataFrame) -> None:
        """Write the facts: repeated rows once, ZIPs as plain text. Keys that different rows share are
        set aside in the table of rejected keys, with the number of rows behind each."""
        image = capture.image_of(keyed)
        by_key = keyed.select(image.alias("img")).distinct().groupBy(F.col(f"img.{TRIPS.key}").alias("key"))
        write_parquet(by_key.agg(F.count(F.lit(1)).alias("n_rows"), F.min("img").alias("img")), self.ws.table("keys"), mode="overwrite")
        found = self.ws.read("keys")
        catalog.replace_table(found.where("n_rows = 1").select("img.*"), self.names.facts, self.ws.table("facts"))
        rejected = found.where("n_rows > 1").select(F.col("key").alias(TRIPS.key), "n_rows")
        catalog.replace_table(rejected, self.names.rejected, self.ws.table("rejected"))

    def last_batch(self) -> int:
        """The last batch that the stored history includes, 0 for none."""
        stored = catalog.location(self.spark, self.names.history)
        return int(stored.rstrip("/").rpartition("batch-")[2]) if stored else 0

    def states(self) -> DataFrame:
        """The image of every trip: its current version's, else its fact's."""
        facts = self.spark.table(self.names.facts)
        current = history.current_rows(self.spark.table(self.names.history))
        current = current.select(F.col(TRIPS.key), capture.image_of(current).alias("now"))
        both = facts.select(TRIPS.key, capture.image_of(facts).alias("fact")).join(current, TRIPS.key, "left")
        return both.select(F.coalesce("now", "fact").alias("img"))

    def events(self, rules: DataFrame, batch: int) -> DataFrame:
        """One update event for each trip whose first fitting rule changes its state."""
        rows = self.states().select("img", *[F.col(f"img.{c}").alias(c) for c in capture.RULE_CONDITIONS])
        matches = capture.rule_matches(rows, rules, {c: F.col(c) for c in capture.RULE_CONDITIONS})
        made = capture.rule_events(capture.first_rule(matches, ["img"]), "img", whole_zips=True)
        images = [[F.col(side).getField(c) for c in TRIPS.tracked] for side in ("before", "after")]
        number = F.monotonically_increasing_id() + F.lit(batch % 2048).cast("long") * F.lit(1 << 52)
        return made.where(differs(*images)).select(number.alias("seq"), F.lit(batch).alias("batch_id"), "op", "before", "after", "ts_ms")

    def apply(self, rules: DataFrame, batch: int) -> list[tuple[str, str, int]]:
        """Run one batch on top of the stored history, and publish the new one if it passes the checks."""
        spark, names = self.spark, self.names
        catalog.replace_named_partition(self.events(rules, batch), names.log, "batch_id", batch)
        silver = catalog.replace_table(normalize.flatten(spark.table(names.log)), names.silver, self.ws.table(f"silver/batch-{batch}"))
        changes = silver_changes(silver.where(F.col("batch_id") == batch))
        before = spark.table(names.history)
        n_before, n_changes = before.count(), changes.count()
        merged = history.merge_latest(before, history.latest_per_key(changes)).select(*TRIPS.history_columns)
        n_files = max(1, math.ceil((n_before + n_changes) / ROWS_PER_FILE))
        path = self.ws.table(f"history/batch-{batch}")
        # A run whose checks failed may have left this batch's folder behind.
        write_parquet(zorder(merged, (TRIPS.key, "valid_from"), n_files), path, mode="overwrite")
        written = spark.read.parquet(path)
        report = quality.gate(quality.history_checks(written, min_rows=0, previous_rows=n_before))
        catalog.point_to(spark, names.history, path)
        return report

    def run(self, corrections: DataFrame) -> DataFrame:
        """Apply the months of ``corrections`` that the stored history does not have yet, in order.

        A failed check raises ``QualityGateError`` and leaves the history as the batch before left it."""
        names, spec = self.names, TRIPS
        catalog.create_if_absent(self.spark, names.log, spec.envelope_type, self.ws.table("log"), "batch_id")
        catalog.create_if_absent(self.spark, names.history, spec.history_type, self.ws.table("history/batch-0"))
        rules = capture.usable_rules(corrections).withColumn("batch", month_number(F.col("ts_ms")))
        months = sorted(r.batch for r in rules.select("batch").distinct().collect())
        for batch in months:
            if batch > self.last_batch():
                self.apply(rules.where(F.col("batch") == batch), batch)
        return self.spark.table(names.history)


def correction_runs(spark: SparkSession, data_dir: str, workspace: Workspace | None = None, names: TableNames = TableNames()) -> DataFrame:
    """The whole job from an empty catalog: every version that the correction rules opened."""
    runs = CorrectionRuns(spark, workspace or Workspace(spark, "corrections"), names)
    runs.reset()
    runs.load_facts(keyed_trips(spark, data_dir))
    return runs.run(tables.corrections(spark, data_dir)).select(*TRIPS.history_columns)
