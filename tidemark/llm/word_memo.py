"""Remembers, within a worker process, what was computed for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidemark.llm.merges import IntMap
from tidemark.llm.text_arrays import Words


class WordMemo:
    """Numbers distinct words in the order they are first met, by their 64-bit hashes.

    ``learn`` is called with the words and the places of the new ones, and must append what it
    computes for them to its own storage, in that order. When ``most`` words are known, ``forget`` is called and numbering
    starts anew, which bounds a process's memory whatever the text.
    """

    def __init__(self, learn: Callable[[Words, np.ndarray], None], forget: Callable[[], None], most: int = 600_000):
        self.learn, self.forget, self.most = learn, forget, most
        self._clear()

    def _clear(self) -> None:
        self.known = IntMap()

    def number(self, words: Words) -> np.ndarray:
        """The number of each word, after learning those not met before."""
        if self.known.size > self.most:
            self.forget()
            self._clear()
        numbers = self.known.find(words.hash)
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            hashes, first = np.unique(words.hash[missing], return_index=True)
            self.learn(words, missing[first])
            self.known.add(hashes, np.arange(self.known.size, self.known.size + len(hashes)))
            numbers[missing] = self.known.find(words.hash[missing])
        return numbers
