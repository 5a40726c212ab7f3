"""Rewriting text while remembering where every character came from.

A transducer turns whatever fits a regular pattern into something else. It reads a text once from left to
right and gives the new text with the places it changed, so that a span found in the new text can be
mapped back to the old one. Transducers can be chained.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

# (start, end, output): what a part of a text turns into.
Change = tuple[int, int, str]


@dataclass(frozen=True)
class Rewritten:
    """A rewritten text. The i-th change put ``new_starts[i]:new_ends[i]`` in the place of ``old[i]``."""

    text: str
    new_starts: list[int] = field(default_factory=list)
    new_ends: list[int] = field(default_factory=list)
    old: list[tuple[int, int]] = field(default_factory=list)

    def changed(self, start: int, end: int) -> bool:
        """Whether a change lies in the span of the new text."""
        return bisect_left(self.new_starts, end) > bisect_right(self.new_ends, start)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the old text that a non-empty span of the new one came from."""
        return self._old(start)[0], self._old(end - 1)[1]

    def _old(self, at: int) -> tuple[int, int]:
        # The last change that starts at or before the character, leaving out those that put in nothing.
        i = bisect_right(self.new_starts, at) - 1
        if i < 0:
            return at, at + 1
        if at < self.new_ends[i]:
            return self.old[i]
        shifted = at - self.new_ends[i] + self.old[i][1]
        return shifted, shifted + 1


class Transducer:
    """``changes`` lists, from left to right, what a match of ``pattern`` turns into.

    A pattern that starts with a set of characters is by far the fastest; case is not ignored."""

    def __init__(self, pattern: str, changes: Callable[[re.Match], Iterable[Change]]):
        self._pattern, self._changes = re.compile(pattern), changes

    def __call__(self, text: str) -> Rewritten:
        parts, out = [], Rewritten(text)
        done = length = 0
        for match in self._pattern.finditer(text):
            for start, end, new in self._changes(match):
                parts += [text[done:start], new]
                length += start - done
                out.new_starts.append(length)
                length += len(new)
                out.new_ends.append(length)
                out.old.append((start, end))
                done = end
        if not out.old:
            return out
        return Rewritten("".join([*parts, text[done:]]), out.new_starts, out.new_ends, out.old)


def becomes(new: str) -> Callable[[re.Match], list[Change]]:
    """The whole match turns into ``new``, together with a space on either side."""

    def change(match: re.Match) -> list[Change]:
        start, end = match.span()
        return [(start - (match.string[start - 1 : start] == " "), end + (match.string[end : end + 1] == " "), new)]

    return change
