"""Canonical text, content keys and null-safe comparison."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.compare import differs, n_differ, same
from tidemark.functions.text import double_text, utc_text
from tidemark.operators.keys import content_key, key_collisions
from tidemark.sources.tables import session_conf

UTC = dt.timezone.utc


def test_double_text_is_shortest_round_trip(spark):
    values = [2.0, 12.5, -3.25, 0.0, 1e7, 1e-4, 1.5e-7, 123456789.125, 1e22, -2.5e-5, 0.001, 9999999.0, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text("x")).collect()]
    want = []
    for v in values:
        s = np.format_float_positional(v)
        want.append(s + "0" if s.endswith(".") else s)
    assert [float(g) for g in got] == values
    assert got == want


def test_utc_text_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 10, 1, 59, 59, 900000, tzinfo=UTC)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        with session_conf(spark, {"spark.sql.session.timeZone": zone}):
            got = [r[0] for r in df.select(utc_text("t")).collect()]
        assert got == ["2024-03-10 01:59:59", None]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_content_keys_match_hand_computed_digests(spark):
    t0 = dt.datetime(2023, 7, 1, 2, 17, 14, tzinfo=UTC)
    t1 = dt.datetime(2023, 7, 1, 2, 40, 0, tzinfo=UTC)
    schema = "p timestamp, d timestamp, dist double, fare double, pz int, dz int"
    rows = [(t0, t1, 2.0, 12.5, 7030, None), (t0, t1, 2.0, 12.5, None, 7030), (t0, None, 0.0, -3.25, 10019, 10019)]
    df = spark.createDataFrame(rows, schema)
    cols = ["p", "d", "dist", "fare", "pz", "dz"]
    plain = [r[0] for r in content_key(df, cols, "k").collect()]
    safe = [r[0] for r in content_key(df, cols, "k", null_safe=True).collect()]
    a, b = "2023-07-01 02:17:14", "2023-07-01 02:40:00"
    assert plain[0] == _sha(f"{a}|{b}|2.0|12.5|7030") == plain[1]
    assert plain[2] == _sha(f"{a}|0.0|-3.25|10019|10019")
    assert safe[0] == _sha(f"19:{a}|19:{b}|3:2.0|4:12.5|4:7030|N")
    assert safe[1] == _sha(f"19:{a}|19:{b}|3:2.0|4:12.5|N|4:7030")
    assert safe[0] != safe[1]


def test_key_is_first_column_and_repeats_keep_their_key(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    out = content_key(df, ["a", "b"], "k")
    assert out.columns == ["k", "a", "b"]
    keys = [r[0] for r in out.collect()]
    assert keys[0] == keys[1] != keys[2]


def test_key_collisions_tell_repeats_from_collisions(spark):
    rows = [("x", None, "y"), ("x", "y", None), ("x", "y", None), ("z", "z", "z"), ("q", "r", "s")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    keyed = content_key(df, ["a", "b", "c"], "k")
    got = sorted((r["n_rows"], r["n_variants"]) for r in key_collisions(keyed, "k", ["a", "b", "c"]).collect())
    assert got == [(3, 2)]
    repeats = content_key(spark.createDataFrame([("z", 1), ("z", 1)], "a string, b int"), ["a", "b"], "k")
    assert [(r["n_rows"], r["n_variants"]) for r in key_collisions(repeats, "k", ["a", "b"]).collect()] == [(2, 1)]


def test_null_safe_comparisons(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, None), (None, 1.0), (1.0, 2.0)], "a double, b double")
    got = df.select(same(["a"], ["b"]).alias("s"), differs(["a"], ["b"]).alias("d"), n_differ(["a", "a"], ["b", "b"]).alias("n")).collect()
    assert [(r.s, r.d, r.n) for r in got] == [(True, False, 0), (True, False, 0), (False, True, 2), (False, True, 2)]
    assert isinstance(df.select(n_differ(["a"], ["b"])).schema.fields[0].dataType, T.IntegerType)
    assert df.select(F.lit(1)).count() == 4
