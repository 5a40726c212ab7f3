"""Scores texts for toxicity by how much better a dictionary of toxic text compresses them.

Two zstandard dictionaries are built from labelled texts: one of the words typical of toxic texts,
one of the most frequent other words. Each word of a text is a window that is compressed with both.
A window counts as a hit when the toxic dictionary saves at least ``margin`` bytes over the other.
The margin, and the probability that goes with a number of hits, are calibrated on the same sample.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import PER_CLASS, labelled_sample
from tidemark.llm.text_arrays import Words, find_words, map_slices
from tidemark.llm.word_memo import WordMemo
from tidemark.llm.worker_memory import kept_in_worker

MARKS = b".,;:!?#$%&*()|<>\"/"
MARGINS = (2, 3, 4, 5)
MOST_HITS = 5
# Dictionary words: the log of how much more frequent, and that times the number of texts.
LEAST_ODDS, LEAST_WEIGHT = 3.0, 15.0
ORDINARY_WORDS, TOXIC_WORDS = 3000, 1000
# zstandard leaves very short inputs alone and does not index the last bytes of a dictionary.
TAIL = b"0" * 40


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    margin: int
    chance: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=6, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False,
    )
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=shared)


class Windows:
    """Bytes saved by the toxic dictionary in each word, remembered by word."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.memo = WordMemo(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.saved = np.zeros(0, np.int64)

    def _learn(self, words: Words, places: np.ndarray) -> None:
        windows = [b" " + w.lower() + b" " + TAIL for w in words.texts(places)]
        saved = [len(self.ordinary.compress(w)) - len(self.toxic.compress(w)) for w in windows]
        self.saved = np.concatenate([self.saved, np.array(saved, np.int64)])

    def hits(self, texts: pa.Array, margin: int) -> np.ndarray:
        words = find_words(texts, lower=True, apart=MARKS)
        numbers = self.memo.number(words)
        hit = self.saved[numbers] >= margin
        total = np.concatenate([[0], np.cumsum(hit)])
        return np.minimum(total[words.first[1:]] - total[words.first[:-1]], MOST_HITS)


@kept_in_worker
def _windows(toxic: bytes, ordinary: bytes) -> Windows:
    return Windows(toxic, ordinary)


def _texts_per_word(part: pa.RecordBatch) -> pa.RecordBatch:
    """The number of toxic and of other texts that hold each word."""
    words = find_words(part["text"], lower=True, apart=MARKS)
    text = np.repeat(np.arange(words.n_texts), words.counts)
    toxic = part["label"].to_numpy(zero_copy_only=False)[text] == 1
    pairs = np.unique(np.stack([words.hash, text.astype(np.uint64)]), axis=1, return_index=True)[1]
    _, first, which = np.unique(words.hash[pairs], return_index=True, return_inverse=True)
    names = [w.lower() for w in words.texts(pairs[first])]
    counts = [np.bincount(which, toxic[pairs] == y, len(first)).astype(np.int64) for y in (True, False)]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *map(pa.array, counts)], ["word", "toxic", "other"])


def fit(sample: DataFrame) -> ToxicityModel:
    """A model from ``text`` and ``label`` (1: toxic). The driver gets at most a few thousand words
    and a table of hit counts."""
    totals = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    counted = sample.mapInArrow(map_slices(_texts_per_word, "text"), "word binary, toxic long, other long")
    words = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = F.log((F.col("toxic") + 0.5) / (n1 + 1)) - F.log((F.col("other") + 0.5) / (n0 + 1))
    scored = words.withColumn("odds", odds).withColumn("weight", odds * F.col("toxic"))
    typical = (F.col("odds") >= LEAST_ODDS) & (F.col("weight") >= LEAST_WEIGHT)
    toxic = scored.where(typical).orderBy(F.desc("weight"), "word").limit(TOXIC_WORDS).collect()
    ordinary = scored.where(~typical & (F.col("other") > 0)).orderBy(F.desc("other"), "word").limit(ORDINARY_WORDS).collect()
    # zstandard prefers what stands last, so the most telling words go there.
    made = [b" " + b" ".join(bytes(r["word"]) for r in reversed(rows)) + b" " + b"1" * 16 for rows in (toxic, ordinary)]

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        hits = [_windows(*made).hits(part["text"], m) for m in MARGINS]
        return pa.RecordBatch.from_arrays([part["label"].cast(pa.int64()), *map(pa.array, hits)], ["label", *map(str, MARGINS)])

    hits = sample.mapInArrow(map_slices(count, "text"), "label long, " + ", ".join(f"`{m}` long" for m in MARGINS))
    table = hits.groupBy("label", *map(str, MARGINS)).count().toPandas()
    best = None
    for m in MARGINS:
        by = [np.bincount(t[str(m)], t["count"], MOST_HITS + 1) for t in (table[table["label"] == y] for y in (0, 1))]
        # More hits never mean a lower chance: each level pools with the ones above that fall short.
        raw = (by[1] + 0.5 * (n1 + 1) / (n0 + n1 + 2)) / (by[0] + by[1] + 0.5)
        chance = np.maximum.accumulate(raw)
        fit_quality = (by[1] * np.log(chance) + by[0] * np.log1p(-np.minimum(chance, 1 - 1e-9))).sum()
        if best is None or fit_quality > best[0]:
            best = (fit_quality, m, tuple(np.clip(chance, 0, 1).tolist()))
    return ToxicityModel(*made, best[1], best[2])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", per_class: int = PER_CLASS
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) in place of any
    columns of these names.

    ``labels`` (``id``, ``label`` with 1 for toxic) marks some documents; at most ``per_class`` of
    each class are used. A null or empty text has no hits and gets the score that goes with none.
    Without labels of both classes nothing is told apart and all rows get the same score.
    """
    sample = labelled_sample(docs, labels, [0, 1], id_col=id_col, text_col=text_col, per_class=per_class)
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps(fit(sample)))
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    rows = docs.select(*kept)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", score double"

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        m = pickle.loads(model.value)
        hits = _windows(m.toxic, m.ordinary).hits(part[text_col], m.margin)
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(np.array(m.chance)[hits])], [*part.schema.names, "score"])

    return rows.mapInArrow(map_slices(step, text_col), schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
