"""Applies a merge vocabulary to many short strings side by side, as numpy arrays.

Each row of symbols merges its best-ranked neighbouring pair, leftmost on ties, until none is left,
which is what a merge tokenizer does with an agenda of candidate merges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Skip = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
NEVER = np.iinfo(np.int32).max


class IntMap:
    """A growing hash map from 64-bit keys to integers from 0, read and filled with whole arrays."""

    def __init__(self):
        self.size = 0
        self._table(1 << 16)

    def _table(self, slots: int) -> None:
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.full(slots, -1, np.int64)
        self.shift = np.uint64(65 - slots.bit_length())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds distinct keys that are not in the map."""
        self.size += len(keys)
        if self.size * 2 > len(self.keys):
            used = self.values >= 0
            keys, values = np.concatenate([self.keys[used], keys]), np.concatenate([self.values[used], values])
            self._table(1 << (self.size * 4).bit_length())
        slots, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            at = slots[waiting]
            _, first = np.unique(at, return_index=True)
            first = first[self.values[at[first]] < 0]
            self.keys[at[first]], self.values[at[first]] = keys[waiting[first]], values[waiting[first]]
            waiting = np.delete(waiting, first)
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for those not in the map."""
        slots = self._slots(keys)
        values = self.values[slots]
        open_ = np.flatnonzero((values >= 0) & (self.keys[slots] != keys))
        while len(open_):
            slots[open_] = at = (slots[open_] + 1) & (len(self.keys) - 1)
            values[open_] = self.values[at]
            open_ = open_[(self.values[at] >= 0) & (self.keys[at] != keys[open_])]
        return values


class Ragged:
    """A growing list of integer arrays, kept flat."""

    def __init__(self, flat: np.ndarray | None = None, sizes: np.ndarray | None = None):
        self.flat, self.start = np.zeros(0, np.int64), np.zeros(1, np.int64)
        if flat is not None:
            self.extend(flat, sizes)

    def extend(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.flat = np.concatenate([self.flat, flat])

    def sizes(self, numbers: np.ndarray) -> np.ndarray:
        return self.start[numbers + 1] - self.start[numbers]

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The arrays of the given numbers, one after the other."""
        sizes = self.sizes(numbers)
        before = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(self.start[numbers] - before, sizes) + np.arange(sizes.sum())]


class Merges:
    """``left`` and ``right`` merge into ``merged`` with priority ``rank`` (the lowest goes first)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray):
        self.map = IntMap()
        keys, first = np.unique(self._keys(left, right), return_index=True)
        # Merges go by their place in the order; those of one rank make the same symbol.
        _, made_by, turn = np.unique(rank, return_index=True, return_inverse=True)
        self.map.add(keys, turn[first])
        self.merged = merged[made_by].astype(np.int32)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def apply(self, symbols: np.ndarray, sizes: np.ndarray, skip: Skip | None = None) -> Ragged:
        """Each string's symbols after all merges; string ``i`` is the next ``sizes[i]`` symbols.

        ``skip(row, end, merge)`` tells which candidate merges to leave out: ``row`` is the string's
        place, ``end`` the number of its original symbols from the start of the right part on, and
        ``merge`` the place of the merge in the order of all.
        """
        given = Ragged(symbols, sizes)
        order = np.argsort(sizes, kind="stable")
        parts, start = [], 0
        while start < len(order):
            # Strings of like size share a grid of bounded area.
            area = np.arange(1, len(order) - start + 1) * (sizes[order[start:]] + 1)
            stop = start + max(1, int(np.searchsorted(area, 1 << 17)))
            rows = order[start:stop]
            parts.append(self._block(rows, sizes[rows], given.joined(rows), skip))
            start = stop
        if not parts:
            return given
        merged = Ragged(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        back = np.argsort(order, kind="stable")
        return Ragged(merged.joined(back), merged.sizes(back))

    def _block(self, row, sizes, symbols, skip) -> tuple[np.ndarray, np.ndarray]:
        width = int(sizes.max()) + 1
        grid = np.full((len(row), width), -1, np.int32)
        columns = np.arange(width)
        grid[columns < sizes[:, None]] = symbols
        after = np.maximum(sizes[:, None] - columns, 0).astype(np.int32)  # original symbols from each place on

        def candidates(r: np.ndarray, c: np.ndarray) -> np.ndarray:
            a, b = grid[r, c], grid[r, c + 1]
            found = np.full(len(r), NEVER, np.int64)
            both = np.flatnonzero((a >= 0) & (b >= 0))
            known = self.map.find(self._keys(a[both], b[both]))
            real, known = both[known >= 0], known[known >= 0]
            if skip is not None:
                met = ~skip(row[r[real]], after[r[real], c[real] + 1], known)
                real, known = real[met], known[met]
            found[real] = known
            return found

        r, c = np.divmod(np.arange(len(row) * (width - 1)), max(1, width - 1))
        merge = np.full((len(row), width), NEVER, np.int32)
        merge[r, c] = candidates(r, c)
        done = np.full_like(grid, -1)
        place = np.arange(len(row))
        while True:
            at = merge.argmin(1)
            best = merge[np.arange(len(at)), at]
            going, ended = np.flatnonzero(best < NEVER), np.flatnonzero(best == NEVER)
            done[place[ended], :width] = grid[ended]
            if not len(going):
                return done[done >= 0], (done >= 0).sum(1)
            at, place, row, best = at[going], place[going], row[going], best[going]
            # Every string left loses a symbol: the gap of the right part closes, and a column fewer is needed.
            columns = columns[:-1]
            take = going[:, None] * width + columns + (columns > at[:, None])
            grid, after, merge = (np.take(x, take) for x in (grid, after, merge))
            width -= 1
            r = np.arange(len(at))
            grid[r, at] = self.merged[best]
            merge[r, at] = candidates(r, at)
            left = np.flatnonzero(at > 0)
            merge[left, at[left] - 1] = candidates(left, at[left] - 1)
