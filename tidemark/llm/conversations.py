"""Repairs the turn structure of conversations at the least cost.

A conversation should have an optional system turn and then user and assistant turns by turns. Blank and
repeated turns must go; other turns can be kept, given another role or deleted, and empty turns can be
put in. Each choice is an arc of a small graph with whole-number costs: a node says how many turns are
dealt with and which role came last.

Shortest paths are found by auction. Every node has a price, at most its distance to the end. A path grows
from the start along the cheapest arc while the prices agree with it; otherwise the last node's price
rises and the path draws back. At the end every arc of every shortest path is tight, that is, its cost is the
difference of its ends' prices, so the cheapest edits that come first in the alphabet can be read off.

Conversations are worked on in blocks of up to 64 turns, in parallel. What one task gets of a whole
conversation is one short row for each block, so a very long one does no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.tables import Workspace, write_table

RECAST, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\v\f\r"
# Turns in a block, as a power of two.
BLOCK_BITS = 6

# What came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
# The role that a new or recast turn gets after each of these, and what is missing at the end.
FOLLOWS = (USER, USER, ASSISTANT, USER)
MISSING = (0, 2, 1, 0)
LEGAL = ("su", "ua", "au")
KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

# A turn's code: b blank, d repeated, else s, u, a or o for its role, in upper case if cut short. Copies of it
# that follow at once are counted with it.
Turns = tuple[tuple[str, int], ...]
Arc = tuple[int, int, str]


def _graph(turns: Turns, ends: tuple[int | None, ...]) -> list[list[Arc]]:
    """Arcs (to, cost, edits) of each node; node ``4 * i + s`` has ``i`` turns behind it and ``s`` last.

    The node after all others is the end; ``ends`` has the cost of getting there from each last role,
    None where that is not allowed. Arcs to nodes that do not lead to the end are left out."""
    end = 4 * len(turns) + 4
    arcs: list[list[Arc]] = [[] for _ in range(end + 1)]
    useful = [False] * end + [True]
    for last, cost in enumerate(ends):
        if cost is not None:
            arcs[end - 4 + last].append((end, cost, ""))
            useful[end - 4 + last] = True
    for i in range(len(turns) - 1, -1, -1):
        code, copies = turns[i]
        more, rest = DELETE * (copies - 1), "D" * (copies - 1)
        for last in range(4):
            out = [(4 * i + 4 + last, DELETE + more, "D" + rest)]
            if code not in "bd":
                cut = TRUNCATED * code.isupper()
                kept = KEEPS.get(code.lower(), {}).get(last)
                if kept:
                    out.append((4 * i + 4 + kept, cut + more, "K" + rest))
                if not kept or kept != FOLLOWS[last]:
                    out.append((4 * i + 4 + FOLLOWS[last], RECAST + cut + more, "R" + rest))
            arcs[4 * i + last] = [a for a in out if useful[a[0]]]
            useful[4 * i + last] = bool(arcs[4 * i + last])
        # Users and assistants lead to each other, so one that is useful makes all useful.
        for last in (ASSISTANT, USER, SYSTEM, START):
            if useful[4 * i + USER] or useful[4 * i + ASSISTANT]:
                arcs[4 * i + last].append((4 * i + FOLLOWS[last], INSERT, "I"))
                useful[4 * i + last] = True
    return arcs


def auction(arcs: list[list[Arc]], prices: list[int], origin: int) -> int:
    """The distance from ``origin`` to the last node. ``prices`` are raised in place; no price may exceed an
    arc's cost and the price at its other end, before and after."""
    path, end = [origin], len(arcs) - 1
    while (node := path[-1]) != end:
        best, to = min([(cost + prices[to], to) for to, cost, _ in arcs[node]])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(to)
    return prices[origin]


@lru_cache(1 << 14)
def distances(turns: Turns) -> tuple[int | None, ...]:
    """The least cost of dealing with ``turns`` from each last role before to each last role after them."""
    found: list[list[int | None]] = [[None] * 4 for _ in range(4)]
    for after in range(4):
        arcs = _graph(turns, tuple(0 if s == after else None for s in range(4)))
        prices = [0] * len(arcs)
        for before in range(4):
            if arcs[before]:
                found[before][after] = auction(arcs, prices, before)
    return tuple(x for row in found for x in row)


@lru_cache(1 << 14)
def first_edits(turns: Turns, ends: tuple[int, ...]) -> tuple[tuple[str, int], ...]:
    """For each last role before ``turns``: of the cheapest edits the first in the alphabet, and the last
    role after them. ``ends`` is what each last role costs from there on."""
    arcs = _graph(turns, ends)
    end, prices, found = len(arcs) - 1, [0] * len(arcs), []
    for before in range(4):
        auction(arcs, prices, before)
        # A tight arc can still lead astray, where prices have not risen to the distance.
        leads, stack = {end: True}, [before]
        while stack:
            tight = [to for to, cost, _ in arcs[stack[-1]] if prices[stack[-1]] == cost + prices[to]]
            unknown = [to for to in tight if to not in leads]
            if unknown:
                stack += unknown
            else:
                node = stack.pop()
                leads[node] = node == end or any(leads[to] for to in tight)
        node, edits = before, []
        while node < end - 4:
            edit, node = min((e, to) for to, cost, e in arcs[node] if prices[node] == cost + prices[to] and leads[to])
            edits.append(edit)
        found.append(("".join(edits), node % 4))
    return tuple(found)


def _rows(df: DataFrame, work: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """``df`` with every row replaced by the rows that ``work`` makes of it."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([made for row in batch.to_pylist() for made in work(row)], arrow)

    return df.mapInArrow(run, schema)


def _turns(block: dict) -> Turns:
    return tuple((t["code"], t["copies"]) for t in block["turns"])


def _measured(block: dict) -> Iterator[dict]:
    """A block with its distances, and what is needed of it to compare neighbouring turns."""
    turns = block["turns"]
    pairs = [a["initial"] + b["initial"] for a, b in zip(turns, turns[1:])]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    yield {
        **block,
        "distances": list(distances(_turns(block))),
        "first": turns[0]["initial"],
        "last": turns[-1]["initial"],
        "illegal": sum(p not in LEGAL for p in pairs) + sum(t["copies"] - 1 for t in turns),
        "least_turn": min(numbers, default=None),
        "most_turn": max(numbers, default=None),
        "n_turns": len(set(numbers)),
    }


def _priced(conversation: dict) -> Iterator[dict]:
    """What the rest of the conversation costs after each block, and facts about the whole of it."""
    blocks = conversation["blocks"]
    illegal = sum(b["illegal"] for b in blocks) + sum(a["last"] + b["first"] not in LEGAL for a, b in zip(blocks, blocks[1:]))
    numbered = [b for b in blocks if b["n_turns"]]
    n_turns = sum(b["n_turns"] for b in numbered) - sum(a["most_turn"] == b["least_turn"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1]["most_turn"] - numbered[0]["least_turn"] + 1 - n_turns if numbered else 0
    prices, made = [INSERT * m for m in MISSING], []
    for b in reversed(blocks):
        made.append((b["head"], prices))
        rows = [b["distances"][4 * s : 4 * s + 4] for s in range(4)]
        prices = [min(c + p for c, p in zip(row, prices) if c is not None) for row in rows]
    for head, ahead in made:
        yield {"head": head, "ahead": ahead, "cost": prices[START], "illegal": illegal, "gaps": gaps}


def _traced(block: dict) -> Iterator[dict]:
    """The edits of a block and the last role after them, for each last role before it."""
    # Only differences between the prices matter, and small ones are met again more often.
    least = min(block["ahead"])
    found = first_edits(_turns(block), tuple(p - least for p in block["ahead"]))
    yield {"head": block["head"], "edits": [e for e, _ in found], "after": [s for _, s in found]}


def _followed(conversation: dict) -> Iterator[dict]:
    """The last role before each block, and the turns missing after the last one."""
    last, blocks = START, conversation["blocks"]
    for i, b in enumerate(blocks, 1):
        before, last = last, b["after"][last]
        yield {"head": b["head"], "before": before, "missing": MISSING[last] if i == len(blocks) else 0}


def _applied(block: dict) -> Iterator[dict]:
    """The turns that a block's edits leave: ``place`` and ``step`` order them."""
    edits, at, last = block["edits"], 0, block["before"]
    for t in [*block["turns"], None]:
        step = 0
        while at < len(edits) and edits[at] == "I":
            last = FOLLOWS[last]
            place = t["place"] if t else block["turns"][-1]["place"]
            yield {"place": place, "step": step if t else step + len(edits), "edit": "I", "new_role": ROLES[last]}
            at, step = at + 1, step + 1
        if t:
            if edits[at] != "D":
                last = KEEPS[t["initial"]][last] if edits[at] == "K" else FOLLOWS[last]
                yield {"place": t["place"], "step": step, "edit": edits[at], "new_role": None if edits[at] == "K" else ROLES[last]}
            at += t["copies"]


def repair_conversations(
    turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A summary of every conversation, and the turns of the repaired ones.

    The summary has ``id_col``, ``gaps`` (missing turn numbers between the least and the greatest), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``: a letter for each edit in order, K kept, R recast, D deleted, I
    put in. The repaired turns have ``id_col``, ``place`` and ``step``, which order them, ``edit``, ``role`` and
    ``text``.

    A turn is repeated if an earlier one of its conversation has the same role and text. A turn is cut short
    if its last character other than white space is none of ``.!?``. Turns go by number, those without one first; equal
    numbers by role and text. A null text is blank; a null role is never kept. Rows with a null id are one
    conversation. An empty table gives two empty ones.
    """
    work = Workspace(turns.sparkSession, "conversations")
    named = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    )
    rows = named.groupBy("id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    # Neighbouring ranges keep a long conversation in order although many tasks share it.
    ranged = rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("id", "turn", "role", "text")
    placed = write_table(ranged.withColumn("place", F.monotonically_increasing_id()), work.table("placed"))

    said = F.sha2(F.col("text").cast("binary"), 256)
    firsts = placed.groupBy("id", "role", said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    written = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    cut_short = ~F.right(written, F.lit(1)).isin(".", "!", "?")
    code = F.when(written == "", "b").when(F.col("is_first").isNull(), "d").when(cut_short, F.upper(role)).otherwise(role)
    marked = placed.join(firsts, "place", "left").select("id", "place", "turn", "copies", initial.alias("initial"), code.alias("code"))

    turn = F.struct("place", "turn", "initial", "code", "copies")
    is_blank, is_repeat = F.col("code") == "b", F.col("code") == "d"
    blocks = marked.groupBy("id", F.shiftright("place", BLOCK_BITS)).agg(
        F.min("place").alias("head"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum(F.when(is_blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(is_repeat, F.col("copies")).when(is_blank, 0).otherwise(F.col("copies") - 1)).alias("duplicate"),
        F.count_if(F.col("code").isin("S", "U", "A", "O")).alias("truncated"),
    )
    kind = named.schema["id"].dataType.simpleString()
    block = f"id {kind}, head long, turns array<{marked.select(turn.alias('t')).schema['t'].dataType.simpleString()}>"
    facts = "distances array<int>, first string, last string, illegal long, least_turn long, most_turn long, n_turns long"
    blocks = blocks.select("id", "head", "turns", "blank", "duplicate", "truncated")
    blocks = write_table(_rows(blocks, _measured, f"{block}, blank long, duplicate long, truncated long, {facts}"), work.table("blocks"))

    def by_conversation(parts: DataFrame, *columns: str) -> DataFrame:
        return parts.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("head", *columns))).alias("blocks")).select("blocks")

    edges = by_conversation(blocks, "distances", "first", "last", "illegal", "least_turn", "most_turn", "n_turns")
    priced = write_table(_rows(edges, _priced, "head long, ahead array<long>, cost long, illegal long, gaps long"), work.table("priced"))
    plain = blocks.select("id", "head", "turns", "blank", "duplicate", "truncated")
    traced = _rows(plain.join(priced, "head").select("head", "turns", "ahead"), _traced, "head long, edits array<string>, after array<int>")
    traced = write_table(traced, work.table("traced"))
    followed = _rows(by_conversation(traced.join(blocks.select("id", "head"), "head"), "after"), _followed, "head long, before int, missing int")
    edits = F.concat(F.get("edits", "before"), F.repeat(F.lit("I"), "missing"))
    chosen = write_table(traced.join(followed, "head").select("head", "before", edits.alias("edits")), work.table("chosen"))

    edited = plain.join(chosen, "head")
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("head", "edits"))), lambda b: b["edits"]), "")
    summary = edited.join(priced, "head").groupBy(F.col("id").alias(id_col)).agg(
        F.max("gaps").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.max("illegal").alias("illegal"),
        F.max("cost").alias("cost"),
        audit.alias("audit"),
    )
    left = _rows(edited.select("turns", "before", "edits"), _applied, "place long, step int, edit string, new_role string")
    repaired = left.join(placed, "place").select(
        F.col("id").alias(id_col),
        "place",
        "step",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return summary, repaired
