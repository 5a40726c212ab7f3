"""Encodes texts into word pieces with merge dropout, and decodes them without loss.

A merge tokenizer keeps an agenda of candidate merges and applies the best first. Here each
candidate is skipped with a given probability, decided by a hash of the seed, the row and the word's
place in its text, so each occurrence of a word is segmented on its own, and alike in every run with
that seed. What is remembered of a word is its result for a given set of skipped merges. Characters outside the
vocabulary, and the character that marks spaces, are written as bytes, so decoding gives back the
very text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.merges import IntMap, Merges, Ragged, Skip
from tidemark.llm.piece_model import SPACE, PieceModel, piece_model, read_model
from tidemark.llm.text_arrays import Words, hash_spans, map_slices, mixed, raw_bytes
from tidemark.llm.worker_memory import kept_in_worker, release

# Results remembered by a worker process before it starts anew.
REMEMBERED = 60_000
# Longer words (in bytes), and words whose skipped merges are not all found after so many looks, are
# merged for their one occurrence. This saves time and never changes a result.
LONG_WORD, LOOKS = 40, 4
# Bytes of text encoded and ids decoded at a time, which bounds a worker's memory.
ENCODED_BYTES, DECODED_IDS = 1 << 19, 250_000


@dataclass
class SpacedWords(Words):
    """Words with the spaces before them; ``opens`` marks the first of each text."""

    opens: np.ndarray


def spaced_words(texts: pa.Array) -> SpacedWords:
    """The words of each text. Hashes also tell whether a word is the first of its text."""
    data, offsets = raw_bytes(texts)
    space = data == 32
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[offsets] = True
    start = np.flatnonzero(begins[:-1])
    end = np.append(start[1:], len(data))[: len(start)]
    opens = np.isin(start, offsets)
    return SpacedWords(data, offsets, np.searchsorted(start, offsets), start, end, mixed(hash_spans(data, start, end) + opens), opens)


class Encoder:
    """Ids of texts for one model, dropout probability and seed."""

    def __init__(self, model: PieceModel, dropout: float, seed: int):
        self.model, self.dropout, self.seed = model, dropout, seed
        ids = model.ids
        pairs = [(ids[p[:k]], ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        left, right, merged = (np.array(x) for x in zip(*pairs))
        order = {i: r for r, (_, i) in enumerate(sorted((-model.scores[p], i) for p, i in ids.items()))}
        self.merges = Merges(left, right, merged, np.array([order[i] for i in merged.tolist()]))
        self.symbol = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1 and p != SPACE:
                self.symbol[ord(p)] = i
        self.symbol[32] = ids[SPACE]
        self.bytes = np.array(model.byte_ids)
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.candidates = IntMap(), Ragged(), Ragged()

    def _merge(self, words: SpacedWords, places: np.ndarray, skips: Skip | None) -> np.ndarray:
        """Merges the words at the given places and returns the numbers of the results. With
        ``skips``, the candidate merges that were not skipped are kept too."""
        lengths = words.end[places] - words.start[places]
        before = np.cumsum(lengths) - lengths
        data = words.data[np.repeat(words.start[places] - before, lengths) + np.arange(lengths.sum())]
        row = np.repeat(np.arange(len(places)), lengths)[(data & 0xC0) != 0x80]
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        symbols = self.symbol[characters].astype(np.int64)
        unknown = symbols < 0
        if unknown.any():
            own = characters[unknown]
            repeats = np.ones(len(symbols), np.int64)
            repeats[unknown] += (own >= 0x80).astype(np.int64) + (own >= 0x800) + (own >= 0x10000)
            symbols, row = np.repeat(symbols, repeats), np.repeat(row, repeats)
            symbols[symbols < 0] = self.bytes[np.frombuffer(own.tobytes().decode("utf-32-le").encode(), np.uint8)]
        sizes = np.bincount(row, minlength=len(places))
        # A text's first word gets the mark of a space that the text does not have.
        opens = words.opens[places]
        starts = np.cumsum(sizes) - sizes
        symbols = np.insert(symbols, starts[opens], self.symbol[32])
        sizes = sizes + opens
        rows, met = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

        def skip(row: np.ndarray, end: np.ndarray, merge: np.ndarray) -> np.ndarray:
            candidate = (end.astype(np.uint64) << np.uint64(32)) ^ merge.astype(np.uint64)
            left_out = skips(places[row], candidate)
            rows.append(row[~left_out])
            met.append(candidate[~left_out])
            return left_out

        found = self.merges.apply(symbols, sizes, skip if skips else None)
        numbers = len(self.ids.start) - 1 + np.arange(len(places))
        self.ids.extend(found.flat, np.diff(found.start))
        row = np.concatenate(rows)
        self.candidates.extend(np.concatenate(met).view(np.int64)[np.argsort(row, kind="stable")], np.bincount(row, minlength=len(places)))
        return numbers

    def _numbers(self, words: SpacedWords, draws: np.ndarray) -> np.ndarray:
        """The number of each word's result when the merges are skipped that its draws tell."""
        limit = np.uint64(int(self.dropout * 2**63) * 2)

        def drawn(place: np.ndarray, candidate: np.ndarray) -> np.ndarray:
            return mixed(draws[place] ^ candidate) < limit

        numbers, state = np.zeros(len(draws), np.int64), words.hash.copy()
        long = (words.end - words.start > LONG_WORD) & bool(self.dropout)
        open_, alone = np.flatnonzero(~long), np.flatnonzero(long)
        skipped_at, skipped = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for _ in range(LOOKS):
            found = self.known.find(state[open_])
            missing = open_[found < 0]
            if len(missing):
                keys, first = np.unique(state[missing], return_index=True)
                chosen = np.zeros(len(draws), bool)
                chosen[missing[first]] = True
                own = chosen[skipped_at]
                left_out = IntMap()
                pairs = np.unique(mixed(skipped[own] ^ mixed(skipped_at[own].astype(np.uint64) + np.uint64(1))))
                left_out.add(pairs, np.arange(len(pairs)))

                def known_skips(place: np.ndarray, candidate: np.ndarray) -> np.ndarray:
                    return left_out.find(mixed(candidate ^ mixed(place.astype(np.uint64) + np.uint64(1)))) >= 0

                self.known.add(keys, self._merge(words, missing[first], known_skips if self.dropout else None))
                found = self.known.find(state[open_])
            numbers[open_] = found
            # Merges that this result made although the draws skip them.
            place, candidate = np.repeat(open_, self.candidates.sizes(found)), self.candidates.joined(found).view(np.uint64)
            more = drawn(place, candidate)
            place, candidate = place[more], candidate[more]
            np.add.at(state, place, mixed(candidate + np.uint64(1)))
            skipped_at, skipped = np.concatenate([skipped_at, place]), np.concatenate([skipped, candidate])
            open_ = np.unique(place)
            if not len(open_):
                break
        alone = np.concatenate([alone, open_])
        if len(alone):
            numbers[alone] = self._merge(words, alone, drawn)
        return numbers

    def encode(self, texts: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many each text has. ``rows`` has a hash of
        each text's row."""
        if len(self.ids.start) > REMEMBERED:
            self._forget()
        words = spaced_words(texts)
        place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], words.counts)
        keys = mixed(rows.view(np.uint64) ^ mixed(np.array([self.seed % 2**64], np.uint64) + np.uint64(1)))
        numbers = self._numbers(words, mixed(np.repeat(keys, words.counts) + place.astype(np.uint64)))
        ends = np.concatenate([[0], np.cumsum(self.ids.sizes(numbers))])[words.first]
        return self.ids.joined(numbers), np.diff(ends)


@kept_in_worker
def _encoder(proto: bytes, dropout: float, seed: int) -> Encoder:
    return Encoder(piece_model(proto), dropout, seed)


@kept_in_worker
def _piece_bytes(proto: bytes) -> Ragged:
    """What each id stands for in a text."""
    model = piece_model(proto)
    of_byte = {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
    plain = [of_byte.get(i, p.replace(SPACE, " ").encode() if p in model.scores else b"") for i, p in enumerate(model.pieces)]
    return Ragged(np.frombuffer(b"".join(plain), np.uint8), np.array([len(p) for p in plain]))


def encode(
    docs: DataFrame,
    model_path: str,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """``docs`` with the ids of its texts in ``ids_col`` (an array, which replaces a column of that name).

    Each candidate merge is skipped with probability ``dropout``, for each occurrence of a word on its
    own; only rows with equal id and text are segmented alike. With 0 the ids are those of the
    SentencePiece library, except for texts that hold the space mark itself. An empty text has no
    ids and a null text has null.
    """
    proto = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    rows = docs.select(*[c for c in docs.columns if c != ids_col])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        *columns, keys = part.columns
        ids, counts = _encoder(proto.value, dropout, seed).encode(part[text_col], keys.to_numpy())
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)), mask=part[text_col].is_null())
        return pa.RecordBatch.from_arrays([*columns, lists], [*part.schema.names[:-1], ids_col])

    keyed = rows.select("*", F.xxhash64(id_col, text_col).alias("row_hash"))
    return keyed.mapInArrow(map_slices(step, text_col, ENCODED_BYTES), f"{fields}, `{ids_col}` array<int>")


def decode(encoded: DataFrame, model_path: str, *, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the texts that ``ids_col`` stands for in ``text_col``, null for null ids."""
    proto = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))
    rows = encoded.select(*[c for c in encoded.columns if c != text_col])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

    def texts(lists: pa.Array) -> pa.Array:
        table = _piece_bytes(proto.value)
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        data = table.joined(ids).astype(np.uint8).tobytes()
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(table.sizes(ids))])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        # Every text got a space in front.
        whole = [data[a + 1 : b].decode() for a, b in zip(ends, ends[1:])]
        return pa.array([t if ok else None for t, ok in zip(whole, lists.is_valid().to_pylist())], pa.string())

    def run(batches):
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch[ids_col]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + DECODED_IDS, "right")))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, texts(part[ids_col])], [*batch.schema.names, text_col])
                start = stop
        release()

    return rows.mapInArrow(run, f"{fields}, `{text_col}` string")
