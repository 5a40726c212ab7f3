"""Identifies the language of texts with unigram models over a fixed vocabulary of word pieces.

A language gives each piece a probability. A word can be cut into pieces in many ways, and its
probability is the sum over all of them, found with the forward algorithm, so no single
segmentation is preferred. The piece probabilities are fitted with the matching expected counts
(forward-backward) on a bounded sample of labelled texts.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.merges import IntMap
from tidemark.llm.piece_model import SPACE, piece_model, read_model
from tidemark.llm.samples import labelled_sample
from tidemark.llm.text_arrays import Words, find_words, map_slices, mixed
from tidemark.llm.word_memo import WordMemo
from tidemark.llm.worker_memory import kept_in_worker

UNKNOWN_LANGUAGE = "und"
LONGEST_PIECE = 10
ROUNDS = 3
# Labelled texts per language that the probabilities are fitted on, at most.
PER_LANGUAGE = 1_000
# A letter outside the vocabulary, and the mass kept for pieces that a language was never seen with.
RARE, UNSEEN = 1e-7, 1e-6
# Words are cut at these, so that a word is known whatever mark follows it.
MARKS = b".,;:!?#$%&*()|<>\"/"
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")


class Lattice:
    """All segmentations of words into pieces of one vocabulary."""

    def __init__(self, proto: bytes):
        pieces = {p.lstrip(SPACE) for p in piece_model(proto).scores}
        self.pieces = sorted(p for p in pieces if _LETTERS.fullmatch(p) and p == p.lower() and len(p) <= LONGEST_PIECE)
        codes, sizes = self._codes(self.pieces)
        self.map = IntMap()
        self.map.add(self._spans(codes, int(sizes.max()))[np.arange(len(sizes)), sizes - 1, 0], np.arange(len(sizes)))

    @staticmethod
    def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(w) for w in words], np.int64)
        grid = np.zeros((len(words), int(sizes.max(initial=1))), np.uint64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        grid[np.arange(grid.shape[1]) < sizes[:, None]] = letters
        return grid, sizes

    @staticmethod
    def _spans(codes: np.ndarray, longest: int) -> np.ndarray:
        """Hashes of the ``k + 1`` letters from each place, indexed by word, k and place."""
        out = np.zeros((len(codes), longest, codes.shape[1]), np.uint64)
        running = np.zeros_like(codes)
        for k in range(min(longest, codes.shape[1])):
            width = codes.shape[1] - k
            running[:, :width] = mixed(running[:, :width] * np.uint64(0x100000001B3) + codes[:, k:] + np.uint64(1))
            out[:, k, :width] = running[:, :width]
        return out

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece on each span (-1: none, and the last index for single unknown letters)."""
        codes, sizes = self._codes(words)
        found = self.map.find(self._spans(codes, LONGEST_PIECE).reshape(-1)).reshape(len(words), LONGEST_PIECE, -1)
        ends = np.arange(codes.shape[1]) + np.arange(1, LONGEST_PIECE + 1)[:, None]
        found[ends[None] > sizes[:, None, None]] = -1
        single = found[:, 0]
        single[(single < 0) & (np.arange(codes.shape[1]) < sizes[:, None])] = len(self.pieces)
        return found, sizes

    def forward(self, edges: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The summed probability of all segmentations up to each place, by word, place and
        language. ``chance`` has a row per piece, one for unknown letters and a last row of zeros."""
        n, longest, width = edges.shape
        total = np.zeros((n, width + 1, chance.shape[1]))
        total[:, 0] = 1
        for end in range(1, width + 1):
            for k in range(min(longest, end)):
                total[:, end] += total[:, end - k - 1] * chance[edges[:, k, end - k - 1]]
        return total

    def log_chance(self, words: list[str], chance: np.ndarray) -> np.ndarray:
        """The log-probability of each word (of at most 30 letters at a time) by language."""
        parts = [(i, w[a : a + 30]) for i, w in enumerate(words) for a in range(0, len(w), 30)]
        out = np.zeros((len(words), chance.shape[1]))
        parts.sort(key=lambda p: len(p[1]))
        for a in range(0, len(parts), 4096):
            rows, texts = zip(*parts[a : a + 4096])
            edges, sizes = self.edges(list(texts))
            np.add.at(out, list(rows), np.log(self.forward(edges, chance)[np.arange(len(sizes)), sizes]))
        return out

    def expected(self, words: list[str], times: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each word counted ``times`` times."""
        edges, sizes = self.edges(words)
        ahead = self.forward(edges, chance)[:, :, 0]
        n, longest, width = edges.shape
        behind = np.zeros((n, width + 1))
        behind[np.arange(n), sizes] = 1
        counts = np.zeros(len(chance))
        weight = times / ahead[np.arange(n), sizes]
        for start in range(width - 1, -1, -1):
            for k in range(min(longest, width - start)):
                part = chance[edges[:, k, start], 0] * behind[:, start + k + 1]
                behind[:, start] += part
                np.add.at(counts, edges[:, k, start], part * ahead[:, start] * weight)
        return counts[:-2]


@kept_in_worker
def lattice(proto: bytes) -> Lattice:
    return Lattice(proto)


def _letters(words: list[bytes]) -> list[str]:
    return ["".join(_LETTERS.findall(w.decode().lower())) for w in words]


class Scorer:
    """Log-probabilities of texts by language, remembering those of words."""

    def __init__(self, proto: bytes, chance: np.ndarray):
        self.lattice, self.chance = lattice(proto), chance
        self.memo = WordMemo(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros((0, self.chance.shape[1] + 1))

    def _learn(self, words: Words, places: np.ndarray) -> None:
        texts = _letters(words.texts(places))
        sizes = np.array([[len(t)] for t in texts], float)
        self.known = np.concatenate([self.known, np.hstack([self.lattice.log_chance(texts, self.chance), sizes])])

    def score(self, texts: pa.Array) -> np.ndarray:
        """By text: the log-probability in each language, then the number of letters."""
        words = find_words(texts, lower=True, apart=MARKS)
        numbers = self.memo.number(words)
        total = np.concatenate([np.zeros((1, self.known.shape[1])), np.cumsum(self.known[numbers], axis=0)])
        return total[words.first[1:]] - total[words.first[:-1]]


@kept_in_worker
def _scorer(content: bytes) -> Scorer:
    return Scorer(*pickle.loads(content))


def fit(sample: DataFrame, languages: list[str], proto: bytes, *, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities by language from ``text`` and ``label``, with two more rows: unknown
    letters, and zeros. What reaches the driver is one number per piece and language."""
    spark = sample.sparkSession
    size = len(lattice(proto).pieces)
    pieces = spark.sparkContext.broadcast(proto)
    chance = np.full((size + 2, len(languages)), 1 / (size + 1))
    chance[-1] = 0
    for _ in range(rounds):
        now = spark.sparkContext.broadcast(chance)

        def count(part: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for k, name in enumerate(languages):
                words = find_words(part["text"].filter(pc.equal(part["label"], name)), lower=True, apart=MARKS)
                _, first, times = np.unique(words.hash, return_index=True, return_counts=True)
                texts = _letters(words.texts(first))
                usable = sorted((len(t), t, n) for t, n in zip(texts, times.tolist()) if 0 < len(t) <= 30)
                total = np.zeros(size)
                for a in range(0, len(usable), 4096):
                    _, some, n = zip(*usable[a : a + 4096])
                    total += lattice(pieces.value).expected(list(some), np.array(n), now.value[:, [k]])
                seen = np.flatnonzero(total)
                out.append((np.full(len(seen), k), seen, total[seen]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["language", "piece", "n"])

        counts = sample.mapInArrow(map_slices(count, "text"), "language long, piece long, n double")
        found = counts.groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        chance[:-2] = UNSEEN
        chance[found["piece"], found["language"]] += found["n"]
        chance[:-2] /= chance[:-2].sum(0)
        chance[:-2] = np.maximum(chance[:-2], RARE)
        chance[-2] = RARE
    return chance


def identify_language(
    docs: DataFrame,
    labels: DataFrame,
    model_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_language: int = PER_LANGUAGE,
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``labels`` (``id``, ``label``) names the languages of some documents; the model is fitted on at
    most ``per_language`` of them per language, taking only their texts. ``score`` is the posterior
    of the predicted language, each language being equally likely beforehand; ties go to the first
    in alphabetical order. A text that is null or has no letter, and every text when there are no
    labels, is ``und`` with score 0.
    """
    spark = docs.sparkSession
    proto = read_model(model_path)
    names = labels.where(F.col("label").isNotNull()).select("label").distinct()
    languages = sorted(r["label"] for r in names.collect())
    sample = labelled_sample(docs, labels, languages, id_col=id_col, text_col=text_col, per_class=per_language) if languages else None
    chance = fit(sample, languages, proto) if languages else np.ones((len(lattice(proto).pieces) + 2, 1))
    model = spark.sparkContext.broadcast(pickle.dumps((proto, chance)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    options = np.array(languages or [UNKNOWN_LANGUAGE], object)

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _scorer(model.value).score(part["text"])
        logs = found[:, :-1] - found[:, :-1].max(1, keepdims=True)
        known = (found[:, -1] > 0.5) & bool(languages)
        score = np.where(known, 1 / np.exp(logs).sum(1), 0.0)
        names = np.where(known, options[logs.argmax(1)], UNKNOWN_LANGUAGE)
        return pa.RecordBatch.from_arrays([part["id"], pa.array(names, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(map_slices(step, "text"), schema).withColumnRenamed("id", id_col)
