"""Words and shingles of many texts at once, as numpy arrays over an Arrow string column.

Words are the maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. A word's hash depends on its bytes alone, so equal words have equal hashes in
every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.worker_memory import release

# Text handled in one step, in bytes. A longer single text is one step of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offsets at which each text starts (a null is
    an empty text); the last offset is the total."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = np.frombuffer(texts.buffers()[1], kind)[texts.offset]
    return np.frombuffer(texts.buffers()[2], np.uint8)[first : first + offsets[-1]], offsets


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, which does not depend on where the span lies."""
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    codes *= _powers(len(data), _BASE)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    return mixed((total[end] - total[start]) * _powers(len(data), pow(_BASE, -1, 2**64))[start])


@dataclass
class Words:
    """``first[d]`` to ``first[d + 1]`` are the words of text ``d``; word ``i`` spans the bytes
    ``start[i]`` to ``end[i]`` of ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def texts(self, places: np.ndarray) -> list[bytes]:
        """The words at the given places."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.start[places].tolist(), self.end[places].tolist())]

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, width: int) -> np.ndarray:
        """The hash of the ``width`` words from each word on; those that would leave the word's
        text are to be ignored (see ``whole_runs``)."""
        n = len(self.hash)
        out = np.zeros(n, np.uint64)
        for k in range(width):
            out[: n - k] = (out[: n - k] ^ self.hash[k:]) * np.uint64(_BASE + 2 * k)
            out ^= out >> np.uint64(29)
        return mixed(out)

    def whole_runs(self, width: int) -> np.ndarray:
        """Whether ``width`` words of the same text start at each word."""
        last = np.repeat(self.first[1:], self.counts)
        return np.arange(len(self.hash)) + width <= last


def find_words(texts: pa.Array, lower: bool = False, apart: bytes = b"") -> Words:
    """The words of each text. With ``lower``, hashes ignore the case of A to Z. Words are also cut
    between an ASCII letter and a character of ``apart``."""
    data, offsets = raw_bytes(texts)
    n = len(data)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    if apart and n > 1:
        kind = np.zeros(256, np.int8)
        kind[[*range(65, 91), *range(97, 123)]], kind[list(apart)] = 1, 2
        edge[1:-1] |= kind[data[:-1]] + kind[data[1:]] == 3
    before = np.concatenate([[False], inside[:-1]]) if n else inside
    after = np.concatenate([inside[1:], [False]]) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, hash_spans(data, start, end, lower))


def shingle_sets(words: Words, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes. A text with fewer
    words has its whole word sequence as its only shingle; one without words has none."""
    runs = words.runs(width)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            short = np.uint64(b - a)
            for h in words.hash[a:b]:
                short = mixed(np.array([short ^ h]) * np.uint64(_BASE))[0]
            yield np.array([short])
        else:
            yield np.zeros(0, np.uint64)


def map_slices(step: Callable[[pa.RecordBatch], pa.RecordBatch], column: str, size: int = SLICE_BYTES):
    """A function for ``DataFrame.mapInArrow`` that applies ``step`` to slices of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, size):
            yield step(part)
        release()

    return run
