"""Finds passages that near-repeat across texts, with compact windows of min-hashes.

Every position of a text has the shingle of the words that start there, and several hash functions
order the shingles. All stretches of a text around a position in which that position's hash is the
smallest share a signature; the widest of them is a compact window, a node of the Cartesian tree over
the hashes. Only windows that can hold a passage of the wanted length are kept, about two per length.

Texts with the same signature are matched with the first text that has it, never with each other.
That text may hold only a part of what the others share, so every stretch of the wanted length in a
shared window is also matched with the first text that has this very stretch. No exact repeat is
missed that way, however many earlier texts hold parts of it. Where the matches of a pair of texts
overlap, both stretches are read again and compared shingle by shingle.

An edited repeat can still be hidden by a first text that has only a part of it. So what lies outside the
passages found is then matched by pairs of short runs of words, some way apart: for each pair, with the first text
that has both. Runs are picked by hash, so that texts with a common stretch pick the same ones. Only a text that
has every pair of a passage, but not enough of what lies between, can still hide it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Words, find_words, map_slices, mixed
from tidemark.llm.worker_memory import forget_shuffles
from tidemark.sources.tables import Workspace

WIDTH = 5
LEAST_WORDS = 50
# One agreeing hash function is enough to compare two texts: signatures of one passage can have
# different first texts, so asking for more would lose passages.
HASHES, ENOUGH = 3, 1
LEAST_SIMILARITY = 0.8
# Matches of one passage may shift by this many words, and edits may leave gaps of this many.
SLACK, GAP = 20, 12
# Words of a short run, and the neighbouring runs of which the one with the smallest hash is picked. A passage
# that is similar enough has 16 equal words in a row somewhere, which hold a picked run, and mostly several.
RUN, NEIGHBOURS = 9, 8
# Two runs stand for a passage if they start at least this many words apart. Closer ones are often just a common line.
APART = 16
# Stretches read from one text at a time.
READ = 32


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbouring values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def compact_windows(words: Words, hashes: int = HASHES, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """By window: the text, the hash function, the signature, and the first, smallest and last
    position in its text."""
    positions = least - WIDTH + 1
    n = len(words.hash)
    found: list[tuple[int, int, int, int, int, int]] = []
    if n < least:
        return tuple(np.zeros((6, 0), np.int64))
    shingles = words.runs(WIDTH)
    text = np.repeat(np.arange(words.n_texts), words.counts)
    last = words.first[1:] - WIDTH
    whole = np.arange(n - positions + 1) + positions - 1 <= last[text[: n - positions + 1]]
    for f in range(hashes):
        value = mixed(shingles ^ np.uint64(0xA5A5 + f)) | np.uint64(1)
        low = np.where(whole, _sliding(value, positions, np.minimum), np.uint64(0))
        edge = np.zeros(positions - 1, np.uint64)
        nodes = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), positions, np.maximum) == value)
        stack: list[list[int]] = []
        now = -1
        for at, v, t in zip(nodes.tolist(), value[nodes].tolist(), text[nodes].tolist()):
            if t != now:
                if stack:
                    found += [(now, f, w, a, c, int(last[now])) for w, a, c in stack]
                stack, now = [], t
            begin = int(words.first[t])
            while stack and stack[-1][0] > v:
                w, a, c = stack.pop()
                found.append((t, f, w, a, c, at - 1))
            stack.append([v, stack[-1][2] + 1 if stack else begin, at])
        found += [(now, f, w, a, c, int(last[now])) for w, a, c in stack]
    columns = [np.array(x, np.uint64 if i == 2 else np.int64) for i, x in enumerate(zip(*found))] or list(np.zeros((6, 0), np.int64))
    start = words.first[columns[0]]
    return columns[0], columns[1], columns[2].view(np.int64), *(c - start for c in columns[3:])


def _regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where windows of enough hash functions overlap, for each pair of texts."""
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            open_: list[dict] = []
            for m in sorted(row.matches, key=lambda m: m["at"]):
                shift = m["other"] - m["at"]
                low, high = m["at"] - m["before"], m["at"] + m["after"]
                home = next((r for r in open_ if abs(r["shift"] - shift) <= SLACK and low <= r["high"]), None)
                if home is None:
                    open_.append({"shift": shift, "least": shift, "most": shift, "low": low, "high": high, "f": {m["f"]}})
                else:
                    home.update(shift=shift, least=min(shift, home["least"]), most=max(shift, home["most"]))
                    home.update(low=min(low, home["low"]), high=max(high, home["high"]))
                    home["f"].add(m["f"])
            for r in open_:
                if len(r["f"]) >= ENOUGH:
                    out.append((row.id, row.first_id, r["low"], r["high"] + WIDTH, max(0, r["low"] + r["least"] - SLACK), r["high"] + r["most"] + SLACK + WIDTH))
        yield pd.DataFrame(out, columns=["id", "first_id", "low", "high", "first_low", "first_high"])


def picked_runs(words: Words) -> np.ndarray:
    """Where the runs of ``RUN`` words start that have the smallest hash of some ``NEIGHBOURS`` neighbouring runs."""
    n = len(words.hash) - RUN + 1
    if n < NEIGHBOURS:
        return np.zeros(0, np.int64)
    value = mixed(words.runs(RUN)[:n]) | np.uint64(1)
    text = np.repeat(np.arange(words.n_texts), words.counts)
    whole = text[: n - NEIGHBOURS + 1] == text[NEIGHBOURS + RUN - 2 :]
    low = np.where(whole, _sliding(value, NEIGHBOURS, np.minimum), np.uint64(0))
    edge = np.zeros(NEIGHBOURS - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), NEIGHBOURS, np.maximum) == value)


def _stretches(texts: DataFrame, shared: DataFrame, least: int) -> DataFrame:
    """The stretches of ``least`` words in the shared windows and the picked runs there, which have ``rest``,
    the number of words from their start to the end of the text."""
    reach = least - WIDTH
    spans = shared.groupBy("id").agg(F.collect_list(F.struct("f", "low", "at", "high")).alias("spans"))

    def stretches(part: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(part["text"], lower=True)
        flat = part["spans"].flatten()
        row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["spans"]).to_numpy(zero_copy_only=False))
        f, low, at, high = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4))
        # Rows that share an id can have texts of other lengths.
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, words.first[row] + np.minimum(low, words.counts[row]), 1)
        np.add.at(change, words.first[row] + np.minimum(high + 1, words.counts[row]), -1)
        picked = picked_runs(words)
        picked = picked[np.cumsum(change)[picked] > 0]
        home = np.searchsorted(words.first, picked, "right") - 1
        short = words.runs(RUN)[picked]
        # A line that a text repeats counts once, at its first place.
        once = np.sort(np.unique(mixed(short ^ mixed(home.astype(np.uint64))), return_index=True)[1])
        picked, home, short = picked[once], home[once], short[once]
        # The windows of one hash function hold every stretch once, at its smallest position.
        row, a, b = row[f == 0], np.maximum(low, at - reach)[f == 0], np.minimum(at, high - reach)[f == 0]
        sizes = np.maximum(0, np.minimum(b, words.counts[row] - least) - a + 1)
        start = np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        row = np.repeat(row, sizes)
        stretch = np.concatenate([words.runs(least)[words.first[row] + start], short]).view(np.int64)
        places = np.concatenate([start, picked - words.first[home]]).astype(np.int32)
        rest = np.concatenate([np.zeros(len(start)), words.first[home + 1] - picked]).astype(np.int32)
        ids = part["id"].take(pa.array(np.concatenate([row, home])))
        return pa.RecordBatch.from_arrays([ids, pa.array(stretch), pa.array(places), pa.array(rest, mask=rest == 0)], ["id", "stretch", "at", "rest"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(spans, "id").mapInArrow(map_slices(stretches, "text"), f"id {kind}, stretch long, at int, rest int")


def _equal_stretches(made: DataFrame, least: int) -> DataFrame:
    """Matches of each stretch of ``least`` words with the first text that has it. Stretches that are as
    far apart in both texts are one match."""
    made = made.where("rest is null")
    first = made.groupBy("stretch").agg(F.min(F.struct("id", "at")).alias("first"))
    same = made.join(first, "stretch").where(F.col("id") != F.col("first.id"))
    shifted = same.groupBy("id", F.col("first.id").alias("first_id"), (F.col("first.at") - F.col("at")).alias("shift"))
    found = shifted.agg(F.min("at").alias("at"), F.max("at").alias("last"))
    after = F.col("last") - F.col("at") + least - WIDTH
    match = F.struct(F.lit(0).alias("f"), "at", (F.col("at") + F.col("shift")).alias("other"), F.lit(0).alias("before"), after.alias("after"))
    return found.select("id", "first_id", match.alias("m"))


def _run_pairs(runs: DataFrame, least: int) -> DataFrame:
    """Two runs of a text that can lie in one passage: ``id``, ``run``, ``next`` and their places ``at`` and ``last``."""
    following = Window.partitionBy("id").orderBy("at").rangeBetween(APART, least - RUN)
    ahead = runs.withColumn("ahead", F.collect_list(F.struct("run", "at")).over(following))
    return ahead.withColumn("n", F.explode("ahead")).select("id", "run", F.col("n.run").alias("next"), "at", F.col("n.at").alias("last"))


def _hidden_matches(made: DataFrame, places: DataFrame, least: int, work: Workspace) -> DataFrame:
    """Matches of stretches of ``least`` words or more outside the passages ``places``: for any two
    picked runs that can lie in one passage, with the first text that has both as near to each other."""
    runs = made.where("rest > 0").select("id", F.col("stretch").alias("run"), "at", "rest")
    first = runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("run", "low")
    inside = places.groupBy("id").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("end"))).alias("inside"))
    before, after = F.filter("inside", lambda p: p["start"] <= F.col("at")), F.filter("inside", lambda p: p["start"] > F.col("at"))
    begin = F.coalesce(F.array_max(F.transform(before, lambda p: p["end"])), F.lit(0))
    end = F.coalesce(F.array_min(F.transform(after, lambda p: p["start"])), F.col("at") + F.col("rest"))
    left = runs.join(first, "run").where("low < id").join(inside, "id", "left").where((begin <= F.col("at")) & (end - begin >= least))
    two = work.write(_run_pairs(left.select("id", "run", "at"), least), "two")
    wanted = two.select("run").unionAll(two.select("next")).distinct()
    earlier = _run_pairs(runs.select("id", "run", "at").join(wanted, "run"), least)
    earlier = earlier.groupBy("run", "next").agg(F.min(F.struct("id", "at")).alias("first"))
    same = two.join(earlier, ["run", "next"]).where(F.col("first.id") < F.col("id"))
    # The passage can begin before the first run and end after the second.
    after = F.col("last") - F.col("at") + least
    match = F.struct(F.lit(0).alias("f"), "at", F.col("first.at").alias("other"), F.least("at", F.lit(least)).alias("before"), after.alias("after"))
    return same.select("id", F.col("first.id").alias("first_id"), match.alias("m"))


def _common(mine: np.ndarray, other: np.ndarray, least: int) -> Iterator[tuple[int, int, float]]:
    """Start, number of words and similarity of the passages of ``mine`` that ``other`` has too."""
    same = np.flatnonzero(np.isin(mine, other))
    joined: list[tuple[int, int, int]] = []
    for run in np.split(same, np.flatnonzero(np.diff(same) > 1) + 1) if len(same) else []:
        start, end, n = int(run[0]), int(run[-1]) + 1, len(run)
        # Neighbouring stretches are one passage while enough of the whole is the same.
        while joined and start - joined[-1][1] <= GAP and joined[-1][2] + n >= LEAST_SIMILARITY * (end - joined[-1][0]):
            start, _, more = joined.pop()
            n += more
        joined.append((start, end, n))
    for start, end, n in joined:
        if end - start + WIDTH - 1 >= least:
            yield start, end - start + WIDTH - 1, n / (end - start)


def _compared(texts: DataFrame, matches: DataFrame, least: int, work: Workspace, name: str) -> DataFrame:
    """The passages that the matched texts have in common: ``id``, ``first_id``, ``start``, ``n_words`` and
    ``similarity``, as the table ``name``."""
    kind = texts.schema["id"].dataType.simpleString()
    grouped = matches.groupBy("id", "first_id").agg(F.collect_list("m").alias("matches"))
    region = f"id {kind}, first_id {kind}, low int, high int, first_low int, first_high int"
    regions = grouped.mapInPandas(_regions, region).withColumn("pair", F.monotonically_increasing_id())
    regions = work.write(regions, f"{name}_regions")
    forget_shuffles(texts.sparkSession)

    mine = regions.select("id", F.struct("pair", F.lit(False).alias("first"), "low", "high").alias("span"))
    other = regions.select(F.col("first_id").alias("id"), F.struct("pair", F.lit(True).alias("first"), F.col("first_low").alias("low"), F.col("first_high").alias("high")).alias("span"))
    spans = mine.unionAll(other).groupBy("id").agg(F.collect_list("span").alias("spans"))
    some = F.transform(F.sequence(F.lit(1), F.size("spans"), F.lit(READ)), lambda at: F.slice("spans", at, READ))

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(part["text"], lower=True)
        runs, end = words.runs(WIDTH), words.first[1:] - WIDTH + 1
        flat = part["spans"].flatten()
        row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["spans"]).to_numpy(zero_copy_only=False))
        places = zip(words.first[row].tolist(), end[row].tolist(), flat.field(2).to_pylist(), flat.field(3).to_pylist())
        data = [runs[a + low : max(a + low, min(b, a + high - WIDTH + 1))].tobytes() for a, b, low, high in places]
        return pa.RecordBatch.from_arrays([flat.field(0), flat.field(1), pa.array(data, pa.binary())], ["pair", "first", "runs"])

    read = texts.join(spans, "id").select("text", F.explode(some).alias("spans"))
    runs = read.mapInArrow(map_slices(cut, "text"), "pair long, first boolean, runs binary")
    runs = work.write(runs, f"{name}_runs")
    forget_shuffles(texts.sparkSession)
    both = runs.where("not first").select("pair", F.col("runs").alias("mine")).join(
        runs.where("first").select("pair", F.col("runs").alias("other")), "pair"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for pair, x, y in zip(batch["pair"].to_pylist(), batch["mine"], batch["other"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                out += [(pair, *p) for p in _common(x, y, least)]
            columns = zip(*out) if out else ([], [], [], [])
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["pair", "start", "n_words", "similarity"])

    found = both.mapInArrow(compare, "pair long, start int, n_words int, similarity double").join(regions, "pair")
    places = found.select("id", "first_id", (F.col("start") + F.col("low")).alias("start"), "n_words", "similarity").distinct()
    places = work.write(places, name)
    work.drop(f"{name}_regions", f"{name}_runs")
    forget_shuffles(texts.sparkSession)
    return places


def repeated_passages(docs: DataFrame, *, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``least`` words that an earlier text has too, nearly or exactly.

    Returns ``id_col``, ``first_id`` (the text that keeps the passage), ``start`` (words before the
    passage), ``n_words`` and ``similarity`` (the share of the passage's shingles that both texts
    have). The earlier of two texts is the one with the smaller id. Words ignore the case of A to Z.
    Repeats within one text do not count, nor do rows that share an id; rows with a null id or text
    take no part.
    """
    work = Workspace(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    kind = texts.schema["id"].dataType.simpleString()

    def windows(part: pa.RecordBatch) -> pa.RecordBatch:
        text, f, signature, low, at, high = compact_windows(find_words(part["text"], lower=True), least=least)
        numbers = [pa.array(x.astype(np.int32)) for x in (f, low, at, high)]
        return pa.RecordBatch.from_arrays([part["id"].take(pa.array(text)), pa.array(signature), *numbers], ["id", "signature", "f", "low", "at", "high"])

    made = work.write(texts.mapInArrow(map_slices(windows, "text"), f"id {kind}, signature long, f int, low int, at int, high int"), "all")
    several = made.groupBy("signature").count().where("count > 1").select("signature")
    shared = work.write(made.join(several, "signature"), "windows")
    work.drop("all")
    forget_shuffles(docs.sparkSession)

    first = shared.groupBy("signature").agg(F.min(F.struct("id", "at", "low", "high")).alias("first"))
    pairs = shared.join(first, "signature").where(F.col("id") != F.col("first.id"))
    before = F.least(F.col("at") - F.col("low"), F.col("first.at") - F.col("first.low"))
    after = F.least(F.col("high") - F.col("at"), F.col("first.high") - F.col("first.at"))
    match = F.struct("f", "at", F.col("first.at").alias("other"), before.alias("before"), after.alias("after"))
    pairs = pairs.where(before + after + 1 >= least - WIDTH + 1).select("id", F.col("first.id").alias("first_id"), match.alias("m"))
    made = work.write(_stretches(texts, shared, least), "stretches")
    places = _compared(texts, pairs.unionAll(_equal_stretches(made, least)), least, work, "found")
    work.drop("windows")
    hidden = _compared(texts, _hidden_matches(made, places, least, work), least, work, "hidden")
    work.drop("stretches", "two")
    return places.unionAll(hidden).distinct().withColumnRenamed("id", id_col)


def without_passages(docs: DataFrame, passages: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of the texts; texts without any stay as they are."""
    spans = passages.groupBy(id_col).agg(F.collect_list(F.struct("start", "n_words")).alias("cut_spans"))
    rows = docs.join(spans.withColumnRenamed(id_col, "cut_id"), F.col(id_col) == F.col("cut_id"), "left").drop("cut_id")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    names = docs.columns

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(part[text_col])
        data, texts = words.data.tobytes(), []
        for i, (text, spans) in enumerate(zip(part[text_col].to_pylist(), part["cut_spans"].to_pylist())):
            if text is not None and spans:
                at, kept, a = int(words.offsets[i]), [], int(words.first[i])
                for start, end in sorted((a + s["start"], a + s["start"] + s["n_words"]) for s in spans):
                    end = min(end, int(words.first[i + 1]))
                    if start < end and words.end[end - 1] > at:
                        kept.append(data[at : max(at, int(words.start[start]))])
                        at = int(words.end[end - 1])
                text = b"".join([*kept, data[at : int(words.offsets[i + 1])]]).decode()
            texts.append(text)
        columns = [pa.array(texts, pa.string()) if c == text_col else part[c] for c in names]
        return pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(map_slices(cut, text_col), fields)
