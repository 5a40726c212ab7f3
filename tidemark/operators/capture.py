"""Change capture: turning corrections and snapshots into change-log events.

* Correction rules are hand-typed bulk edits ("add 0.5 to the fare of trips picked up in
  10451"). ``rule_matches`` finds every (row, rule) match with an equi-join, ``first_rule`` picks
  each row's winning rule, and ``apply_rule`` computes the edited image.
* ``snapshot_changes`` derives create, update and delete events between consecutive extracts of
  a table, all pairs in one aggregation and without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.functions.text import double_text
from tidemark.functions.time import midnight_ms
from tidemark.spec import TRIPS, HistorySpec

# Rule columns that are match conditions; NULL in a rule matches any value.
RULE_CONDITIONS = ("pickup_zip", "dropoff_zip")


def normalized_field() -> Column:
    """A rule's target column: ``field`` trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(F.col("field")))


def usable_rules(rules: DataFrame, spec: HistorySpec = TRIPS) -> DataFrame:
    """Rules whose normalized field is a tracked column and whose delta is present."""
    norm = normalized_field()
    return rules.where(norm.isin(*spec.tracked) & F.col("delta").isNotNull()).withColumn("field_norm", norm)


def _probe_patterns(row_text: dict[str, Column]) -> Column:
    """Every wildcard pattern a row can be matched under, as an array of structs."""
    patterns = []
    for wild in product((False, True), repeat=len(RULE_CONDITIONS)):
        fields = []
        for c, w in zip(RULE_CONDITIONS, wild):
            fields.append(F.lit(w).alias(f"__any_{c}"))
            fields.append((F.lit("") if w else row_text[c]).alias(f"__val_{c}"))
        patterns.append(F.struct(*fields))
    return F.array(*patterns)


def rule_matches(rows: DataFrame, rules: DataFrame, row_text: dict[str, Column], how: str = "inner") -> DataFrame:
    """All (row, usable rule) pairs where each non-NULL rule condition equals the row's text.

    ``row_text`` maps each condition column to the row's value as text. A row is expanded into
    its ``2^k`` wildcard patterns and equi-joined with the rules, so matching never needs a
    cross join. Adaptive execution broadcasts the rules while they are small.
    Output: the row columns plus ``rule_id, priority, field_norm, delta, rule_ts_ms``. With
    ``how="left"`` a row without any match is kept once, with NULL rule columns.
    """
    probes = rows.select("*", F.explode(_probe_patterns(row_text)).alias("__p")).select(
        *rows.columns, "__p.*"
    )
    keyed = rules.select(
        "rule_id",
        "priority",
        "field_norm",
        "delta",
        F.col("ts_ms").alias("rule_ts_ms"),
        *[x for c in RULE_CONDITIONS for x in (F.col(c).isNull().alias(f"__any_{c}"), F.coalesce(F.col(c), F.lit("")).alias(f"__val_{c}"))],
    )
    on = [x for c in RULE_CONDITIONS for x in (f"__any_{c}", f"__val_{c}")]
    if how == "inner":
        return probes.join(keyed, on, "inner").drop(*on)
    # Only the all-wildcard pattern is kept for rows that match nothing.
    every = F.col("__any_" + RULE_CONDITIONS[0])
    for c in RULE_CONDITIONS[1:]:
        every = every & F.col("__any_" + c)
    hits = probes.join(keyed, on, "left").withColumn("__every", every).drop(*on)
    return hits.where(F.col("rule_id").isNotNull() | F.col("__every")).drop("__every")


def first_rule(matches: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Each row's first matching rule, by lowest priority and then lowest ``rule_id``.

    Rows kept without a match (``rule_matches(how="left")``) get NULL rule columns.
    """
    rule = F.struct("priority", "rule_id", "field_norm", "delta", "rule_ts_ms")
    best = F.min(F.when(F.col("rule_id").isNotNull(), rule)).alias("__r")
    return matches.groupBy(*identity).agg(best).select(*identity, "__r.*")


def _add_to_zip(z: Column, delta: Column, whole: bool) -> Column:
    """A ZIP read as a number plus ``delta``, printed without leading zeros; NULL stays NULL.

    With ``whole`` a fraction is cut off."""
    v = z.try_cast("double") + delta
    if whole:
        return v.cast("long").cast("string")
    return F.when(v == F.floor(v), v.cast("long").cast("string")).otherwise(double_text(v))


def apply_rule(image: Column, spec: HistorySpec = TRIPS, *, whole_zips: bool = False) -> Column:
    """The image with the rule's field (``field_norm``) increased by ``delta``.

    Doubles get ``delta`` added; string fields are read as numbers (ZIP codes). NULL stays NULL.
    """
    fields = []
    types = dict(zip(spec.image, spec.image_types))
    for c in spec.image:
        v = image.getField(c)
        if c in spec.tracked:
            moved = _add_to_zip(v, F.col("delta"), whole_zips) if types[c].simpleString() == "string" else v + F.col("delta")
            v = F.when(F.col("field_norm") == F.lit(c), moved).otherwise(v)
        fields.append(v.alias(c))
    return F.struct(*fields)


def rule_events(winners: DataFrame, image: str, spec: HistorySpec = TRIPS, *, whole_zips: bool = False) -> DataFrame:
    """Update events from rows and their winning rules: ``op, before, after, ts_ms, rule_id``."""
    return winners.select(
        F.lit("u").alias("op"),
        F.col(image).alias("before"),
        apply_rule(F.col(image), spec, whole_zips=whole_zips).alias("after"),
        F.col("rule_ts_ms").alias("ts_ms"),
        F.col("rule_id"),
    )


def image_of(df: DataFrame, spec: HistorySpec = TRIPS) -> Column:
    """The row-image struct of a flat row, each field cast to the image type."""
    return F.struct(*[F.col(c).cast(t).alias(c) for c, t in zip(spec.image, spec.image_types)])


def _fail_if_ambiguous(lo: Column, hi: Column, message: str) -> Column:
    """NULL, or a runtime error when a group holds more than one distinct image."""
    return F.when(lo.isNotNull() & ~lo.eqNullSafe(hi), F.raise_error(F.lit(message)))


def snapshot_changes(snapshots: DataFrame, dates: Sequence, spec: HistorySpec = TRIPS) -> DataFrame:
    """Create, update and delete events between each pair of consecutive extract dates.

    ``snapshots`` has ``snapshot_date`` and the image fields; exact repeats count once. A key only
    in the newer extract is a create, only in the older a delete, and in both an update when a
    tracked field differs (NULL equal to NULL); carried fields alone give no event. Output
    ``snapshot_date`` (the newer date), key, ``op``, ``before``, ``after``, ``ts_ms`` (the newer
    date's midnight UTC). Each extract row plays its roles in up to two pairs, so all pairs come
    from one aggregation on (pair, key). A key held twice with different values in one extract
    makes the job fail.
    """
    key = spec.key
    dates = sorted(dates)
    idx = F.lit(None).cast("int")
    for i, d in enumerate(dates):
        idx = F.when(F.col("snapshot_date") == F.lit(d), F.lit(i)).otherwise(idx)
    roles = F.array(
        F.struct(idx.alias("pair"), F.lit("new").alias("side")),
        F.struct((idx + 1).alias("pair"), F.lit("old").alias("side")),
    )
    n = len(dates)
    tagged = (
        snapshots.select(key, image_of(snapshots, spec).alias("img"), F.explode(roles).alias("r"))
        .where((F.col("r.pair") >= 1) & (F.col("r.pair") < n))
        .select(key, "img", "r.pair", "r.side")
    )
    old = F.when(F.col("side") == "old", F.col("img"))
    new = F.when(F.col("side") == "new", F.col("img"))
    g = tagged.groupBy("pair", key).agg(
        F.min(old).alias("old_lo"),
        F.max(old).alias("before"),
        F.min(new).alias("new_lo"),
        F.max(new).alias("after"),
    )
    msg = "an extract holds one key twice with different values"
    check = F.coalesce(
        _fail_if_ambiguous(F.col("old_lo"), F.col("before"), msg),
        _fail_if_ambiguous(F.col("new_lo"), F.col("after"), msg),
    )
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(
            differs([F.col("before").getField(c) for c in spec.tracked], [F.col("after").getField(c) for c in spec.tracked]),
            F.lit("u"),
        )
    )
    newer = F.lit(None).cast("date")
    for i, d in enumerate(dates):
        newer = F.when(F.col("pair") == F.lit(i), F.lit(d)).otherwise(newer)
    out = g.select(
        newer.alias("snapshot_date"),
        key,
        F.coalesce(check.cast("string"), op).alias("op"),
        "before",
        "after",
        midnight_ms(newer).alias("ts_ms"),
    )
    return out.where(F.col("op").isNotNull())


def seed_events(extract: DataFrame, ts_ms: int, spec: HistorySpec = TRIPS) -> DataFrame:
    """One create event per key of an extract, as a diff against an empty earlier snapshot.

    Output key, ``op`` 'c', ``before`` NULL, ``after`` the image, ``ts_ms``. Exact repeats count
    once; a key held twice with different values makes the job fail.
    """
    key = spec.key
    g = extract.groupBy(key).agg(
        F.min(image_of(extract, spec)).alias("lo"), F.max(image_of(extract, spec)).alias("after")
    )
    check = _fail_if_ambiguous(F.col("lo"), F.col("after"), "the extract holds one key twice with different values")
    return g.select(
        key,
        F.coalesce(check.cast("string"), F.lit("c")).alias("op"),
        F.lit(None).cast(spec.image_type).alias("before"),
        "after",
        F.lit(ts_ms).cast("long").alias("ts_ms"),
    )
