"""Finds groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two sets that are similar enough share one of their first few shingles in any fixed order, the
prefix. Texts with the same prefix and set size form one group, which is posted once under each shingle of
its prefix. Pairs of groups are filtered by size and by the place of the common shingle; only the members of
the groups left are compared. Shingles are ordered by hash, except that widespread ones come last, most
frequent at the end, so that prefixes hold shingles that few texts have.

Texts in a large set of near copies would make a link with each other one. Only the groups of linked texts are
asked for, so each group is first compared with one hub per shared shingle, for a few rounds with changing
hubs. The first hubs are the groups that share most with others: copies are closer to their original than to each
other. Then every pair of groups that share a prefix shingle and are not yet linked as a whole is compared, so
no link that would join two is missed. A bitmap of each set rules out most pairs that are too different
before their sets are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.text_arrays import find_words, map_slices, mixed, shingle_sets, slices
from tidemark.llm.worker_memory import forget_shuffles
from tidemark.sources.tables import Workspace

WIDTH, PERCENT = 5, 80
# Widespread shingles put at the end of the order, at most. The list is sent to all tasks (8 bytes each); it
# steers the work only, and any list gives the same result.
WIDESPREAD = 1 << 18
HUB_ROUNDS = 3
# Bits of a set's bitmap, a multiple of 64.
BITS = 256
# Shingles counted together before those seen once are dropped.
COUNTED = 4 << 20


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _key(shingles: np.ndarray) -> np.uint64:
    """A hash of a set or sequence of shingles."""
    place = np.arange(len(shingles), dtype=np.uint64)
    return mixed(np.array([mixed(shingles + place * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles fall on it, as 64-bit words. A shingle that
    only one of two sets has changes one bit, so bitmaps differ in no more bits than the sets in shingles."""
    odd = np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.uint64)


def widespread_shingles(texts: DataFrame, width: int, work: Workspace, most: int = WIDESPREAD) -> np.ndarray:
    """The shingles that the most texts have, rarest first: all that reach the lowest count with which they
    are at most ``most``. All texts are counted, in blocks; a shingle that only one text of a block
    has is not counted there. The counts become the table ``counts`` of ``work``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([_signed(found[n > 1]), pa.array(n[n > 1])], ["shingle", "n"])

        for part in slices(batches, "text"):
            sets = {_key(s): s for s in shingle_sets(find_words(part["text"], lower=True), width)}
            held += sets.values()
            if sum(map(len, held)) > COUNTED:
                yield counted()
                held.clear()
        if held:
            yield counted()

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = work.write(counts, "counts")
    # Counts in classes of about a tenth, so that few rows come here and no task sorts shingles.
    level = F.floor(F.log(F.col("n").cast("double")) * 10)
    levels = sorted(((r.level, r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    total, least = 0, None
    for at, size in levels:
        total += size
        if total > most:
            break
        least = at
    if least is None:
        return np.zeros(0, np.uint64)
    top = counts.where(level >= least).toArrow().sort_by([("n", "ascending"), ("shingle", "descending")])
    return top["shingle"].to_numpy().astype(np.int64).view(np.uint64).copy()


def _prefixes(texts: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    """``id``, ``n``, ``set_key``, ``group_key``, ``bits`` and ``prefix`` of each text."""
    late = widespread_shingles(texts, width, work)
    order = np.argsort(late)
    shared = texts.sparkSession.sparkContext.broadcast((late[order], order.astype(np.int64)))

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        known, place = shared.value
        sizes, keys, groups, bits, prefixes = [], [], [], [], []
        for s in shingle_sets(find_words(part["text"], lower=True), width):
            size = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            at = np.minimum(np.searchsorted(known, s), max(0, len(known) - 1))
            common = known[at] == s if len(known) else np.zeros(len(s), bool)
            first = s[~common][:size]
            if len(first) < size:
                rest = s[common][np.argsort(place[at[common]])]
                first = np.concatenate([first, rest[: size - len(first)]])
            sizes.append(len(s))
            keys.append(_key(s))
            groups.append(_key(np.append(first, np.uint64(len(s)))))
            bits.append(_bitmap(s))
            prefixes.append(first)
        ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(prefixes).astype(np.uint64)))
        words = np.arange(len(bits) + 1, dtype=np.int32) * (BITS // 64)
        maps = pa.ListArray.from_arrays(pa.array(words), _signed(np.concatenate(bits)))
        columns = [part["id"], pa.array(sizes, pa.int64()), _signed(np.array(keys, np.uint64)), _signed(np.array(groups, np.uint64)), maps, lists]
        return pa.RecordBatch.from_arrays(columns, ["id", "n", "set_key", "group_key", "bits", "prefix"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, set_key long, group_key long, bits array<long>, prefix array<long>"
    return texts.mapInArrow(map_slices(step, "text"), schema)


def _alike(percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can be similar enough if the shingle at place ``at`` of
    one and ``other_at`` of the other is their first common one: at most what follows is common."""
    most = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("other_at"))
    return (100 + percent) * most >= percent * (F.col("n") + F.col("m"))


def _few_bits_differ(percent: int) -> Column:
    """Whether sets with the bitmaps ``bits`` and ``other_bits`` can be similar enough."""
    differ = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(BITS // 64))
    return (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set keys whose sets are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                good.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after more links: only the groups that the links join are worked on."""
    for end in "ab":
        known = roots.select(F.col("node").alias(end), "root")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    merged = components(links)
    moved = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
    old = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return old.unionByName(merged.join(roots.select("node"), "node", "left_anti"))


def similar_texts(
    docs: DataFrame, *, width: int = WIDTH, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Words ignore the case of A to Z. A text's set holds its distinct ``width``-word shingles, or its
    whole word sequence if that is shorter. Two texts are linked when the common shingles are at
    least ``percent`` percent of all their shingles. ``component_id`` is the smallest id that links
    lead to, the row's own included. Null texts and texts without words have no shingles and no
    links. Repeated rows are linked copies; a null id never becomes a ``component_id`` unless the row
    has no linked row with an id.
    """
    work = Workspace(docs.sparkSession, "similar")

    def stored(df: DataFrame, name: str, *done: str) -> DataFrame:
        """``df`` written as a table; the tables ``done`` and the shuffles of finished steps are not needed after that."""
        table = work.write(df, name)
        work.drop(*done)
        forget_shuffles(docs.sparkSession)
        return table

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    full = stored(_prefixes(texts, width, percent, work), "prefixes", "counts")
    all_sets = stored(full.select("id", "n", "set_key"), "rows")
    full = full.where("n > 0")

    # Groups are posted under the shingles of their prefix that other groups have too. A group whose members are
    # all linked has their root; another one has none.
    lowest, highest = F.min("root"), F.max("root")
    root = F.when(lowest == highest, lowest).alias("root")
    groups = full.withColumn("root", F.col("set_key")).groupBy("group_key").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), root)
    posted = groups.select("group_key", "n", "root", F.posexplode("prefix").alias("at", "shingle"))
    several = posted.groupBy("shingle").agg(F.count(F.lit(1)).alias("shared")).where("shared > 1")
    posts = stored(posted.join(several, "shingle"), "posts")
    members = full.groupBy("group_key", "set_key").agg(F.first("n").alias("n"), F.first("bits").alias("bits"), F.min("id").alias("id"))
    met = posts.select("group_key").unionAll(members.groupBy("group_key").count().where("count > 1").select("group_key"))
    members = stored(members.join(met.distinct(), "group_key"), "members", "prefixes")

    # The sets of one text for each of them.
    one = members.select("set_key", "id")

    def sets_of(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(find_words(part["text"], lower=True), width))
        data = pa.array([s.tobytes() for s in sets], pa.binary())
        return pa.RecordBatch.from_arrays([part["set_key"], _signed(np.array([_key(s) for s in sets], np.uint64)), data], ["set_key", "found", "shingles"])

    read = texts.join(one, texts["id"].eqNullSafe(one["id"])).select("set_key", "text")
    made = read.mapInArrow(map_slices(sets_of, "text"), "set_key long, found long, shingles binary")
    sets = made.where("set_key = found").select("set_key", "shingles").dropDuplicates(["set_key"])
    sets = stored(sets, "sets")

    roots = None
    members = members.select("group_key", "set_key", "n", "bits", F.col("set_key").alias("root"))
    for turn in range(HUB_ROUNDS + 1):
        # The bitmap of a group with one member stands for the whole group.
        whole = members.groupBy("group_key").agg(root, F.when(F.count(F.lit(1)) == 1, F.first("bits")).alias("bits"))
        mixed_groups = whole.where("root is null").select("group_key", F.col("group_key").alias("other"))
        if turn:
            # Shingles whose groups are all linked by now are done with.
            now = posts.drop("root").join(whole if turn == HUB_ROUNDS else whole.drop("bits"), "group_key")
            states = now.groupBy("shingle").agg(lowest.alias("low"), highest.alias("high"), F.count("root").alias("rooted"), F.count(F.lit(1)).alias("all"))
            open_ = states.where("low <> high or rooted < all").select("shingle")
            posts = stored(now.join(open_, "shingle"), f"posts{turn}", f"posts{turn - 1}" if turn > 1 else "posts")
        if turn < HUB_ROUNDS:
            ranked = posts.withColumn("h", F.xxhash64(F.lit(turn), "group_key"))
            if not turn:
                reach = posts.groupBy("group_key").agg((-F.sum("shared")).alias("h"))
                ranked, posts = posts.join(reach, "group_key"), posts.drop("shared")
            first = F.min(F.struct("h", "group_key", "n", "root", "at"))
            others = ranked.groupBy("shingle").agg(first.alias("hub")).select("shingle", "hub.*")
        else:
            # Groups within a shingle's largest root are met from the other side, never with each other.
            sizes = posts.where("root is not null").groupBy("shingle", "root").count()
            largest = sizes.groupBy("shingle").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
            others = posts.join(largest, "shingle", "left").where("root is null or root <> largest")
        names = {"group_key": "other", "n": "m", "root": "other_root", "at": "other_at", "bits": "other_bits"}
        others = others.select("shingle", *[F.col(c).alias(name) for c, name in names.items() if c in others.columns])
        # A hub is met at any common shingle, since each meeting is a chance to be linked early.
        alike = 100 * F.least("n", "m") >= percent * F.greatest("n", "m") if turn < HUB_ROUNDS else _alike(percent) & F.coalesce(_few_bits_differ(percent), F.lit(True))
        apart = ~F.coalesce(F.col("root") == F.col("other_root"), F.lit(False)) & (F.col("group_key") != F.col("other"))
        near = posts.join(others, "shingle").where(apart & alike).select("group_key", "other").unionAll(mixed_groups).distinct()

        across = members
        if turn < HUB_ROUNDS:
            hub = F.min(F.struct(F.xxhash64(F.lit(turn), "set_key").alias("h"), "set_key", "n", "bits", "root"))
            across = members.groupBy("group_key").agg(hub.alias("hub")).select("group_key", "hub.*")
        names = {"group_key": "other", "set_key": "other_set", "n": "m", "bits": "other_bits", "root": "other_root"}
        across = across.select(*[F.col(c).alias(name) for c, name in names.items()])
        pairs = near.join(members, "group_key").join(across, "other").where((F.col("root") != F.col("other_root")) & _few_bits_differ(percent))
        pairs = pairs.select(F.least("set_key", "other_set").alias("a"), F.greatest("set_key", "other_set").alias("b")).distinct()
        links = stored(_similar(pairs, sets, percent), f"links{turn}")
        roots = components(links) if roots is None else _joined(roots, links)
        work.drop(f"links{turn}")
        if turn < HUB_ROUNDS:
            named = members.drop("root").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
            members = stored(named.withColumn("root", F.coalesce("root", "set_key")), f"members{turn}", f"members{turn - 1}" if turn else "members")
    work.drop("sets", f"posts{HUB_ROUNDS}", f"members{HUB_ROUNDS - 1}")

    rows = all_sets.select("id", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key"))
    rows = rows.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    named = rows.join(least, "root", "left")
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
