"""Packs tokenized documents into as few fixed-size training sequences as possible.

``tokenized_pieces`` turns documents into pieces of token ids no longer than a sequence, and
``pack`` places any rows that have a length. Rows are dealt at random into groups of bounded size,
each group is packed on its own, and the rows of all underfull sequences are then packed once more,
so what a group leaves over is not lost.

Within a group, a best-fit pass is followed by a local search among the underfull sequences: a row
moves to a fuller sequence, or one or two rows of an emptier sequence are exchanged for one smaller
row of a fuller one. Every step raises the sum of squared fills, so it ends, and the emptiest
sequences run dry.
"""

from __future__ import annotations

import json
import math
import unicodedata
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.merges import Merges, Ragged
from tidemark.llm.text_arrays import Words, find_words, map_slices
from tidemark.llm.word_memo import WordMemo
from tidemark.llm.worker_memory import forget_shuffles, kept_in_worker
from tidemark.sources.tables import Workspace, write_table

# Rows packed together in one task.
GROUP_ROWS = 16_384
# The local search compares this many underfull sequences with the emptiest one at a time.
NEIGHBOURS = 64


# A word may be cut between a letter and one of these without changing its tokens.
STOPS = b".,;:!?"


class WordEncoder:
    """Token ids of texts, for tokenizers that lower case, cut at white space and between letters
    and other characters, and merge the bytes of each word with a mark at its end.

    Each distinct word is encoded once. Words of letters alone are merged side by side; all others,
    and every word of a tokenizer of another make, go through the library one by one.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.merges = None
        spec = json.loads(content)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        model = spec["model"]
        if steps == ["NFC", "Replace", "Lowercase"] and model["type"] == "BPE" and model["end_of_word_suffix"] == "</w>":
            ids = model["vocab"]
            pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
            merged = [ids[a + b] for a, b in pairs]
            self.merges = Merges(
                np.array([ids[a] for a, _ in pairs]), np.array([ids[b] for _, b in pairs]), np.array(merged), np.arange(len(pairs))
            )
            letters = [self._byte_letter(b) for b in range(256)]
            self.inner = np.array([ids[c] for c in letters])
            self.last = np.array([ids[c + "</w>"] for c in letters])
        self.memo = WordMemo(self._learn, self._forget)
        self._forget()

    @staticmethod
    def _byte_letter(byte: int) -> str:
        """The printable letter that stands for a byte in the vocabulary: itself if it is visible in
        Latin-1, else the next free one from 256 on."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        return chr(byte) if byte in shown else chr(256 + sum(b not in shown for b in range(byte)))

    def _forget(self) -> None:
        self.ids = Ragged()

    def _learn(self, words: Words, places: np.ndarray) -> None:
        texts = [w.decode() for w in words.texts(places)]
        plain = np.array([self.merges is not None and t.isalpha() and "\u03a3" not in t for t in texts])
        lines = unicodedata.normalize("NFC", "\n".join([t for t, p in zip(texts, plain) if p])).lower() + "\n"
        data = np.frombuffer(lines.encode(), np.uint8)
        breaks = np.flatnonzero(data == 10)
        sizes = np.diff(breaks, prepend=-1) - 1 if plain.any() else np.zeros(0, np.int64)
        if plain.any():
            symbols = self.inner[data]
            symbols[breaks - 1] = self.last[data[breaks - 1]]
            found = self.merges.apply(np.delete(symbols, breaks), sizes)
        else:
            found = Ragged()
        rest = [t for t, p in zip(texts, plain) if not p]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        found.extend(np.array([i for ids in encoded for i in ids], np.int64), np.array([len(x) for x in encoded], np.int64))
        place = np.argsort(np.argsort(~plain, kind="stable"), kind="stable")
        self.ids.extend(found.joined(place), found.sizes(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many each text has."""
        words = find_words(texts, apart=STOPS)
        numbers = self.memo.number(words)
        ends = np.concatenate([[0], np.cumsum(self.ids.sizes(numbers))])[words.first]
        return self.ids.joined(numbers), np.diff(ends)


@kept_in_worker
def word_encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, *, size: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut into pieces of at most ``size``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids`` (unsigned 32-bit little-endian, the layout of token files). The
    tokenizer must split at white space. A null or empty text is one piece that holds the end id
    alone; repeated rows are separate documents.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = word_encoder(content.value).encode(part["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        counts = counts + 1
        pieces = -(-counts // size)
        row = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * size
        length = np.minimum(size, counts[row] - start)
        ends = np.concatenate([[0], np.cumsum(length)]) * 4
        packed = pa.Array.from_buffers(
            pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.tobytes())]
        )
        columns = [part["id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), packed]
        return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(map_slices(step, "text"), schema).withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Rows (by position) per sequence: each row, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(rooms, (n, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > n:
            insort(rooms, (room - n, b))
    return bins


def _exchange(give: list[int], take: list[int], room: int, lengths: np.ndarray) -> tuple[list[int], list[int]] | None:
    """Rows of the emptier sequence ``give`` and of the fuller ``take`` to exchange so that
    ``take`` grows the most within its ``room``: none, or one, of its rows for one or two."""
    sizes = [int(lengths[i]) for i in give]
    offers = sorted(
        [(n, (a,)) for a, n in enumerate(sizes)]
        + [(n + m, (a, b)) for a, n in enumerate(sizes) for b, m in enumerate(sizes[:a])]
    )
    best, found = 0, None
    for back, n in [((), 0), *(((k,), int(lengths[i])) for k, i in enumerate(take))]:
        at = bisect_left(offers, (n + room + 1,)) - 1
        if at >= 0 and offers[at][0] - n > best:
            best, found = offers[at][0] - n, (offers[at][1], back)
    return found and ([give[a] for a in found[0]], [take[k] for k in found[1]])


def search(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Moves and exchanges rows among underfull sequences while that fills the fuller of two."""
    fill = [int(lengths[b].sum()) for b in bins]
    underfull = sorted((b for b in range(len(bins)) if fill[b] < size), key=lambda b: fill[b])
    while len(underfull) > 1:
        low, changed = underfull[0], False
        for high in reversed(underfull[-NEIGHBOURS:]):
            while high != low and bins[low] and fill[high] < size:
                swap = _exchange(bins[low], bins[high], size - fill[high], lengths)
                if swap is None:
                    break
                out, back = swap
                grown = int(lengths[out].sum() - lengths[back].sum())
                bins[low] = [i for i in bins[low] if i not in out] + back
                bins[high] = [i for i in bins[high] if i not in back] + out
                fill[low], fill[high], changed = fill[low] - grown, fill[high] + grown, True
        if not changed or not bins[low]:
            underfull.remove(low)
        underfull = sorted((b for b in underfull if fill[b] < size), key=lambda b: fill[b])
    return [b for b in bins if b]


def _packed(rows: pd.DataFrame, size: int, high_bits: int) -> pd.DataFrame:
    lengths = rows["length"].to_numpy()
    sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    full = np.zeros(len(rows), bool)
    for number, members in enumerate(search(best_fit(lengths, size), lengths, size)):
        sequence[members] = high_bits + number
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
        full[members] = lengths[members].sum() == size
    return rows.assign(sequence_id=sequence, offset=offset, full=full)


def pack(pieces: DataFrame, *, size: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with the sequence each row is in (``sequence_id``) and its place there (``offset``).

    Rows need a ``length`` from 0 to ``size``; other columns are carried along, and columns that are
    already named ``sequence_id`` or ``offset`` are replaced. Offsets in a sequence have no gaps. An
    empty table gives an empty table; equal rows are placed separately.
    """
    forget_shuffles(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    work = Workspace(pieces.sparkSession, "packing")
    numbered = pieces.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("row_number"))
    rows = write_table(numbered, work.table("rows"))
    # Only lengths are dealt to the groups; what else a row carries is joined at the end.
    lengths = rows.select("row_number", F.col("row.length").cast("long").alias("length"))

    def packed(lengths: DataFrame, turn: int) -> DataFrame:
        groups = max(1, math.ceil(lengths.count() / group_rows))
        dealt = lengths.withColumn("deal", F.pmod(F.xxhash64("row_number"), F.lit(groups)))

        def one(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            return _packed(group.drop(columns="deal"), size, (turn << 61) + (int(key[0]) << 20))

        return dealt.groupBy("deal").applyInPandas(one, f"{_ddl(lengths)}, sequence_id long, offset long, full boolean")

    first = write_table(packed(lengths, 0), work.table("first"))
    again = packed(first.where(~F.col("full")).select("row_number", "length"), 1)
    places = first.where("full").unionByName(again).select("row_number", "sequence_id", "offset")
    return rows.join(places, "row_number").select("row.*", "sequence_id", "offset")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def sequences(packed: DataFrame) -> DataFrame:
    """Each sequence's token ids in order, from packed pieces that still carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.transform(parts, lambda p: p["ids"]).alias("ids"))
