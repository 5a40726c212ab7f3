"""Counts the tokens of texts with a finite-state transducer compiled from a merge vocabulary.

A merge tokenizer's result is the only way to cut a text into pieces such that each neighbouring
pair of pieces, encoded on its own, stays that pair. So the last token of every prefix of a text
follows from the last tokens of shorter prefixes, and reading one more character is a step of a
deterministic transducer:

* A state is the set of places where a longer piece could still start, each with the trie node
  reached since, the token that ended there, and how many fewer tokens the prefix had there.
* A transition is annotated with the change in the number of tokens (it can be negative, when a
  character lets earlier pieces merge).

States and transitions are compiled when first met and kept for the process. Texts are cut into
chunks of fixed length which are read side by side. From the first boundary in a chunk that no
piece can span, the state is known whatever came before, so the chunk's state map is constant
from there; the parts before it are composed with the preceding chunks' maps in a prefix scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.piece_model import SPACE, PieceModel, piece_model, read_model
from tidemark.llm.text_arrays import map_slices

CHUNK = 256
# Compiled states are dropped and compiled anew beyond this number, to bound a process's memory.
MAX_STATES = 400_000

PAD, UNKNOWN = 0, 1  # symbols: no character; then characters of 1 to 4 bytes that no piece has
FIRST_KNOWN = UNKNOWN + 4
START = 0

# An edge is one integer: its key (state and symbol), the next state, and the change in the number
# of tokens plus NO_CHANGE.
KEY_SHIFT, STATE_SHIFT = 28, 8
STATE_MASK, CHANGE_MASK, NO_CHANGE = (1 << 20) - 1, 255, 128


class Transducer:
    """Reads texts as arrays of symbols; see the module's description."""

    def __init__(self, model: PieceModel):
        self.model = model
        chars = sorted({c for p in model.scores for c in p if c in model.scores})
        self.n_symbols = FIRST_KNOWN + len(chars)
        self.symbol_of = np.full(0x110000, UNKNOWN + 3, np.int16)
        for size, top in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self.symbol_of[:top] = UNKNOWN + size - 1
        code = {c: FIRST_KNOWN + i for i, c in enumerate(chars)}
        for c, s in code.items():
            self.symbol_of[ord(c)] = s
        self.symbol_of[ord(" ")] = code[SPACE]
        # A trie of the pieces, and the pairs of neighbouring symbols that some piece has.
        self.child: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, str] = {}
        self.joined = np.zeros(self.n_symbols**2, bool)
        self.symbols_to: list[tuple[int, ...]] = [()]
        for p in model.scores:
            if any(c not in code for c in p) or model.merged(p) != [p]:
                continue
            node, symbols = 0, [code[c] for c in p]
            for s in symbols:
                if (node, s) not in self.child:
                    self.child[node, s] = len(self.symbols_to)
                    self.symbols_to.append((*self.symbols_to[node], s))
                node = self.child[node, s]
            self.token_at[node] = p
            for a, b in zip(symbols, symbols[1:]):
                self.joined[a * self.n_symbols + b] = True
        self.path = {p: node for node, p in self.token_at.items()}
        self.stays: dict[tuple[str, str], bool] = {}
        self.relevant: dict[tuple[str, int], str] = {}
        self.endings: dict[str, list[int]] = {}
        self.clear()

    def clear(self) -> None:
        """Forgets all compiled states but the start."""
        self.states = [((0, "", 0),)]
        self.number = {self.states[0]: START}
        self.n_edges = 0
        self._table(1 << 16)

    def _table(self, size: int) -> None:
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.edges = np.full(size, -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state, and the change in the number of tokens."""
        if symbol == PAD:
            return START, 0
        if symbol < FIRST_KNOWN:
            return START, symbol - UNKNOWN + 1
        grown, found = [], None
        for node, before, fewer in self.states[state]:
            node = self.child.get((node, symbol))
            if node is None:
                continue
            before = self._relevant(before, node)
            grown.append((node, before, fewer))
            token = self.token_at.get(node)
            if found is None and token is not None and self._stays(before, token):
                found = (token, fewer + 1)
        token, change = found
        items = (*((n, b, f - change) for n, b, f in grown), (0, token, 0))
        if items not in self.number:
            self.number[items] = len(self.states)
            self.states.append(items)
        return self.number[items], change

    def _relevant(self, before: str, node: int) -> str:
        """``before``, or nothing if it can merge with no piece that goes through ``node``. States
        that differ only in such tokens are one state."""
        if not before or (before, node) in self.relevant:
            return self.relevant.get((before, node), "")
        found = ""
        if before not in self.endings:
            self.endings[before] = [self.path[e] for e in self.model.last_parts(before) if e in self.path]
        for at in self.endings[before]:
            for s in self.symbols_to[node]:
                at = self.child.get((at, s))
                if at is None or at in self.token_at:
                    break
            if at is not None:
                found = before
                break
        self.relevant[before, node] = found
        return found

    def _stays(self, left: str, right: str) -> bool:
        if not left:
            return True
        if (left, right) not in self.stays:
            self.stays[left, right] = self.model.merged(left + right) == [left, right]
        return self.stays[left, right]

    def _insert(self, edges: np.ndarray) -> None:
        """Adds edges to the hash table, growing it so that at most half of it is filled."""
        self.n_edges += len(edges)
        if self.n_edges * 2 > len(self.edges):
            edges = np.concatenate([self.edges[self.edges >= 0], edges])
            self._table(len(self.edges) * 4)
        slots = self._slots(edges >> KEY_SHIFT)
        while len(edges):
            free = self.edges[slots] < 0
            self.edges[slots[free]] = edges[free]
            left = self.edges[slots] != edges
            slots, edges = (slots[left] + 1) & (len(self.edges) - 1), edges[left]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The edge of each key, -1 where it is not compiled yet."""
        slots = self._slots(keys)
        edges = self.edges[slots]
        open_ = np.flatnonzero((edges >> KEY_SHIFT != keys) & (edges >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.edges) - 1)
            edges[open_] = found = self.edges[slots[open_]]
            open_ = open_[(found >> KEY_SHIFT != keys[open_]) & (found >= 0)]
        return edges

    def _read(self, symbols: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads the rows of ``symbols`` from ``states``: the last states, and the tokens added."""
        counts = np.zeros(len(states), np.int64)
        for row in symbols:
            keys = states * self.n_symbols + row
            edges = self._find(keys)
            new = np.flatnonzero(edges < 0)
            if len(new):
                made = np.unique(keys[new])
                self._insert(np.array([self._edge(k) for k in made.tolist()], np.int64))
                edges[new] = self._find(keys[new])
            states = (edges >> STATE_SHIFT) & STATE_MASK
            counts += edges & CHANGE_MASK
        return states, counts - len(symbols) * NO_CHANGE

    def _edge(self, key: int) -> int:
        state, change = self._compile(*divmod(key, self.n_symbols))
        return key << KEY_SHIFT | state << STATE_SHIFT | change + NO_CHANGE

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.states) > MAX_STATES:
            self.clear()
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        if not lengths.sum():
            return np.zeros(len(texts), np.int64)
        joined = "".join([SPACE + t for t in texts if t])
        symbols = self.symbol_of[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        n_chunks = -(-lengths // CHUNK)
        text_of = np.repeat(np.arange(len(texts)), n_chunks)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(n_chunks) - n_chunks, n_chunks)
        begin = starts[text_of] + nth * CHUNK
        size = np.minimum(CHUNK, lengths[text_of] - nth * CHUNK)

        cut = np.ones(len(symbols) + 1, bool)  # no piece spans the place before this symbol
        cut[1:-1] = ~self.joined[symbols[:-1] * self.n_symbols + symbols[1:]]
        cut[starts[lengths > 0]] = True
        places = np.flatnonzero(cut)
        head = np.minimum(places[np.searchsorted(places, begin)] - begin, size)

        at = np.arange(CHUNK)[:, None]
        block = np.where(at < size, symbols[np.minimum(begin + at, len(symbols) - 1)], PAD)
        exits, counts = self._read(np.where(at >= head, block, PAD), np.full(len(begin), START))
        # Compose: a chunk's head is read from the exit state of the chunk before it, as soon as
        # that is known. It is known at once where that chunk holds a boundary.
        known = head < size
        waiting = np.flatnonzero(head > 0)
        while len(waiting):
            now = waiting[known[waiting - 1]]
            longest = int(head[now].max())
            states, more = self._read(np.where(at[:longest] < head[now], block[:longest, now], PAD), exits[now - 1])
            counts[now] += more
            through = ~known[now]
            exits[now[through]], known[now[through]] = states[through], True
            waiting = np.setdiff1d(waiting, now, assume_unique=True)
        return np.bincount(text_of, counts, len(texts)).astype(np.int64)


_transducers: dict[bytes, Transducer] = {}


def transducer(proto: bytes) -> Transducer:
    """The process's transducer for a model file's content."""
    if proto not in _transducers:
        _transducers[proto] = Transducer(piece_model(proto))
    return _transducers[proto]


def count_tokens(
    docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    Counts equal those of the SentencePiece library for the model without begin and end tokens. A
    null text counts as empty: 0 bytes, 0 tokens. Repeated rows give repeated results, a null id
    stays null, and other columns are ignored.
    """
    proto = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = transducer(proto.value).count(pc.fill_null(part["text"], "").to_pylist())
        size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
        return pa.RecordBatch.from_arrays([part["id"], size, pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counted = rows.mapInArrow(map_slices(step, "text"), schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
