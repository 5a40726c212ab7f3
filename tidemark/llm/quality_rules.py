"""Learns a short, readable list of rules that tell low-quality texts by their statistics.

Rules are learned by sequential covering. Each rule grows by adding the threshold condition that
gains most on one part of the labelled texts, is pruned back on the other part, and the texts it
covers are set aside before the next rule is learned. The list becomes one Spark conditional
expression over the statistics, so applying it needs no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import PER_CLASS, labelled_sample
from tidemark.llm.text_arrays import Words, find_words, map_slices, mixed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
# Rules stop when a new one is right less often than this on the texts it was pruned on, or covers
# fewer texts than this.
LEAST_PRECISION, LEAST_COVERED = 0.8, 5
MOST_RULES, MOST_CONDITIONS = 12, 4
THRESHOLDS = 32


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends]
    return np.diff(total)


def _repeated(words: Words, width: int = 3) -> np.ndarray:
    """Whether each word is in a run of ``width`` words that its text has at least twice."""
    place = np.flatnonzero(words.whole_runs(width))
    text = np.repeat(np.arange(words.n_texts), words.counts)
    keys = mixed(words.runs(width)[place] ^ mixed(text[place].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hash) + width, bool)
    for k in range(width):
        covered[place[again] + k] = True
    return covered[: len(words.hash)]


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """By text: the lines that have a word, and those among them equal to an earlier one."""
    total, again = np.zeros(words.n_texts, np.int64), np.zeros(words.n_texts, np.int64)
    data = words.data.tobytes()
    for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        lines = [line for line in data[a:b].split(b"\n") if line.strip(b" \t\v\f\r")]
        total[i], again[i] = len(lines), len(lines) - len(set(lines))
    return total, again


def text_counts(part: pa.Array) -> list[np.ndarray]:
    """The columns ``COUNTS`` of each text."""
    words = find_words(part)
    letters = (words.data & 0xC0) != 0x80
    inside = np.concatenate([[0], np.cumsum(letters)])
    chars = np.concatenate([[0], np.cumsum(inside[words.end] - inside[words.start])])
    lines, again = _lines(words)
    return [
        words.counts,
        np.diff(chars[words.first]),
        _per_text(_SYMBOL[words.data], words.offsets),
        again,
        _per_text(_repeated(words), words.first),
        lines,
    ]


def with_counts(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``COUNTS``, which replace columns of the same names.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts the characters
    in words, ``n_symbols`` the characters ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word
    that equal an earlier line, and ``n_repeat_words`` the words in runs of three that the text has
    at least twice. A null or empty text has only zeros.
    """
    rows = docs.select(*[c for c in docs.columns if c not in COUNTS])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = [pa.array(c.astype(np.int64)) for c in text_counts(part[text_col])]
        return pa.RecordBatch.from_arrays([*part.columns, *counts], [*part.schema.names, *COUNTS])

    return rows.mapInArrow(map_slices(step, text_col), ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))


def features() -> dict[str, Column]:
    """What rules may test: shares and means, which do not depend on a text's length."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_words": F.col("n_repeat_words") / n,
        "words_per_line": F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, columns: dict[str, Column]) -> Column:
        c = columns[self.feature]
        return c > self.threshold if self.above else c <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for c in rule:
        out &= c.holds(values)
    return out


def _grown(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """A conjunction that covers as many low-quality texts and as few others as it can."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < MOST_CONDITIONS and (~bad[inside]).any():
        p0, n0 = bad[inside].sum(), inside.sum()
        best, found = 0.0, None
        for name, v in values.items():
            for t in np.unique(np.quantile(v[inside], np.linspace(0, 1, THRESHOLDS + 1))).tolist():
                for above in (True, False):
                    c = Condition(name, above, t)
                    now = inside & c.holds(values)
                    p, n = bad[now].sum(), now.sum()
                    gain = p * (math.log2(p / n) - math.log2(p0 / n0)) if p else 0.0
                    if gain > best + 1e-9:
                        best, found = gain, c
        if found is None:
            break
        # The threshold moves halfway to the next value, so that texts just beyond it are not caught.
        beyond = values[found.feature][inside]
        beyond = beyond[beyond > found.threshold]
        found = replace(found, threshold=float((found.threshold + beyond.min(initial=np.inf)) / 2) if len(beyond) else found.threshold)
        kept = (c for c in rule if (c.feature, c.above) != (found.feature, found.above))
        rule, inside = (*kept, found), inside & found.holds(values)
    return rule


def _pruned(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The start of ``rule`` that tells the texts of another part apart best."""

    def worth(r: Rule) -> float:
        now = _covered(r, values)
        return (2 * bad[now].sum() - now.sum()) / max(1, now.sum())

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules for low quality. Every third text is kept for pruning."""
    prune = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and (bad & left & ~prune).any():
        part = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
        rule = _grown(*part(left & ~prune))
        rule = _pruned(rule, *part(left & prune)) if (left & prune).any() else rule
        now = _covered(rule, values) & left
        if not rule or now.sum() < LEAST_COVERED or bad[now].mean() < LEAST_PRECISION:
            break
        if (now & prune).any() and bad[now & prune].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~now
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a row of counts, null if none does."""
    columns = features()
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for c in rule:
            test &= c.column(columns)
        out = F.when(test, F.lit(i)).otherwise(out)
    return out


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", per_class: int = PER_CLASS) -> list[Rule]:
    """Rules learned from ``labels`` (``id``, ``label``: 1 good, 0 low quality). Only the statistics of
    at most ``per_class`` texts of each class reach the driver."""
    sample = labelled_sample(docs, labels, [0, 1], id_col=id_col, text_col=text_col, per_class=per_class)
    counted = with_counts(sample).select(*[c.alias(n) for n, c in features().items()], "label", F.xxhash64("text").alias("h"))
    rows = counted.toPandas().sort_values(["h", "label"], ignore_index=True)
    return learn_rules({n: rows[n].to_numpy() for n in features()}, (rows["label"] == 0).to_numpy())


def judge(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", per_class: int = PER_CLASS,
    least_words: int = 50, most_repeated: int = 50,
) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``least_words`` words or more than ``most_repeated``
    percent of their words repeated, so null and empty texts fail. ``rule`` is the number of the
    first learned rule that covers the text; ``kept`` is true if neither applies. Without labels of
    low quality there are no learned rules.
    """
    rules = fit(docs, labels, id_col=id_col, text_col=text_col, per_class=per_class)
    counted = with_counts(docs.drop("base_failed", "rule", "kept"), text_col=text_col)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
