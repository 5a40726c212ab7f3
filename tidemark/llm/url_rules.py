"""Judges urls by prefix rules with a sort-merge range join.

A url's host is written with its labels reversed (``org.example.blog.``), so a host and all its
subdomains are one interval of keys. Urls and rules are dealt into ranges of keys, a rule going to
every range that its interval meets; each range is sorted and swept once. The sweep keeps a stack of
the rules whose intervals hold the current key. Intervals nest, so the longest host is on top.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import Workspace, write_table

# Ranges are bounded by keys of this many urls, chosen by a hash of the url.
SAMPLE_ROWS = 10_000
ROWS_PER_RANGE = 200_000


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by range, key and kind (rules first): the urls with the rule that fits each."""
    stack: list[tuple[str, list[tuple[str, str, str]]]] = []
    now = None
    for frame in frames:
        found = []
        for at, key, is_url, host, path, action in zip(*(frame[c] for c in ("at", "key", "is_url", "host", "path", "action"))):
            if at != now:
                stack, now = [], at
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((path, host + path, action))
                continue
            fits = ((len(p), name, what) for p, name, what in chain.from_iterable(r for _, r in stack) if path.startswith(p))
            best = max(fits, key=lambda f: (len(f[1]), f[2] == "block"), default=(0, None, None))
            found.append(best[1:])
        urls = frame[frame["is_url"]]
        yield pd.DataFrame({"row": urls["row"], "rule": [f[0] for f in found], "action": [f[1] for f in found], "host": urls["host"], "path": urls["path"]})


def judge_urls(pages: DataFrame, rules: DataFrame, *, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule fits urls of its
    host and of all subdomains whose path starts with the rule's. The longest fitting rule decides,
    and ``block`` wins between equal ones. A url that no rule fits has a null ``rule`` and the
    verdict ``otherwise``; a null url, or one without ``://``, has an empty host and path. Rules with
    a null host, path or action are ignored.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("row"), F.col(url_col).cast("string").alias("url"))
    urls = urls.select("row", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = write_table(urls.withColumn("key", host_key(F.col("host"))), Workspace(spark, "urls").table("keys"))
    ranges = max(spark.sparkContext.defaultParallelism, -(-urls.count() // ROWS_PER_RANGE))
    order = F.concat("key", F.lit("\x00"), "path", F.lit("\x00"), F.coalesce(F.col("row").cast("string"), F.lit("")))
    picked = urls.select(order.alias("k")).orderBy(F.xxhash64("k")).limit(SAMPLE_ROWS).collect()
    keys = sorted((r["k"] for r in picked), key=lambda k: k.encode())
    bounds = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)} if keys else set(), key=lambda k: k.encode())

    def place(key: Column) -> Column:
        """How many range bounds are not after the key."""
        return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key)) if bounds else F.lit(0)

    used = rules.dropna(subset=["host", "path", "action"]).withColumn("key", host_key(F.lower("host"))).distinct()
    # The interval of a rule ends where the dot that closes its key would become a slash.
    last = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    spread = used.withColumn("at", F.explode(F.sequence(place(F.col("key")), place(last))))
    columns = ["at", "key", "is_url", "row", "host", "path", "action"]
    kind = urls.schema["row"].dataType
    both = urls.select("*", place(order).alias("at"), F.lit(True).alias("is_url"), F.lit(None).cast("string").alias("action")).select(*columns)
    both = both.unionAll(spread.select("*", F.lit(False).alias("is_url"), F.lit(None).cast(kind).alias("row")).select(*columns))
    swept = (
        both.repartition(ranges, "at").sortWithinPartitions("at", "key", "is_url")
        .mapInPandas(_sweep, f"row {kind.simpleString()}, rule string, action string, host string, path string")
    )
    return swept.select(F.col("row").alias(id_col), "host", "path", "rule", F.coalesce("action", F.lit(otherwise)).alias("verdict"))
