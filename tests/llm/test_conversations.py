"""Repairing conversations against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from tidemark.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def repaired_by_hand(rows) -> tuple:
    """The least (cost, audit) and what is left, by trying all edits cheapest first."""
    seen, faults = set(), []
    for role, text in rows:
        words = (text or "").strip(" \t\n\v\f\r")
        faults.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, left = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return tuple(faults.count(f) for f in "bdt"), cost, audit, list(left)
        if (i, last) in done:
            continue
        done.add((i, last))
        new = FOLLOWS[last]
        heapq.heappush(heap, (cost + 3, audit + "I", i, new, (*left, (NAMES[new], ""))))
        if i < len(rows):
            (role, text), more = rows[i], 3 * (faults[i] == "t")
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, left))
            if faults[i] not in ("b", "d"):
                first = (role or "")[:1]
                if first == new or (first == "s" and last == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, first, (*left, (role, text))))
                heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, new, (*left, (NAMES[new], text))))


def test_random_conversations_equal_a_search_of_all_edits(spark):
    draw = random.Random(2)
    conversations = {}
    for conv in [None, *range(60)]:
        # The last ones span several blocks.
        size = draw.randint(1, 12) if conv is None or conv < 55 else draw.randint(100, 200)
        roles = ["user", "assistant", "system", None, "tool"]
        turns = [(draw.choices(roles, [6, 6, 1, 1, 1])[0], draw.choice([None, " \n", "Yes.", "No", f"Why {draw.random()}? "])) for _ in range(size)]
        conversations[conv] = [(t, *turn) for t, turn in enumerate(turns)]
        if conv is not None and conv % 7 == 0:
            conversations[conv] += [conversations[conv][-1]] * 3
    rows = [(conv, *turn, 0) for conv, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in summary.collect()}
    left: dict = {conv: [] for conv in conversations}
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.step)):
        left[r.conv_id].append((r.role, r.text))
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        got = found[conv]
        faults, cost, audit, rest = repaired_by_hand([t[1:] for t in turns])
        assert ((got.blank, got.duplicate, got.truncated), got.cost, got.audit, left[conv]) == (faults, cost, audit, rest), conv
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(turns, turns[1:])]
        assert got.gaps == 0 and got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_gaps_missing_numbers_and_empty_table(spark):
    rows = [(1, 5, "user", "Hi."), (1, 9, "assistant", "Ho."), (1, None, "system", "Be kind."), (2, None, "user", "Hi.")]
    summary, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.gaps, r.audit, r.cost) for r in summary.collect()}
    assert got == {1: (3, "KKK", 0), 2: (0, "KI", 3)}
    summary, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert summary.collect() == [] and repaired.collect() == []
