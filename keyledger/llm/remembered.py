"""Ids of the words that a worker has met, so that a tokenizer sees each common word once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, compress

import numpy as np

# Beyond this many words, the rare ones are forgotten, which bounds a worker's memory.
REMEMBERED_WORDS = 500_000


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``bounds[i]:bounds[i + 1]`` of ``values`` for every chosen i; returns the result
    and its own bounds."""
    lengths = bounds[chosen + 1] - bounds[chosen]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return values[np.repeat(bounds[chosen] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class _Numbered(dict):
    """Numbers words as they are first looked up."""

    def __init__(self, words=()) -> None:
        super().__init__(zip(words, range(len(words))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class RememberedWords:
    """Looks up the ids of words; ``encode`` gets new words and returns their ids and bounds."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = REMEMBERED_WORDS):
        self._encode, self._most = encode, most
        self._words = _Numbered()
        self._ids, self._bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        self._uses = np.zeros(0, dtype=np.int64)

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that are split into words, one after another, and each text's bounds in them."""
        ids, ends = self.ids_of_words(chain.from_iterable(texts))
        return ids, ends[np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))]

    def ids_of_words(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words, one after another, and each word's bounds in them."""
        if len(self._words) > self._most:
            self._forget_rare()
        numbers = np.fromiter(map(self._words.__getitem__, words), dtype=np.int64)
        if self._words.new:
            ids, bounds = self._encode(self._words.new)
            self._words.new = []
            self._bounds = np.concatenate((self._bounds, bounds[1:] + len(self._ids)))
            self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
        uses = np.bincount(numbers, minlength=len(self._words))
        uses[:len(self._uses)] += self._uses
        self._uses = uses
        return gather(self._ids, self._bounds, numbers)

    def _forget_rare(self) -> None:
        least = 2
        while (self._uses >= least).sum() > self._most // 2:
            least *= 2
        keep = self._uses >= least
        self._words = _Numbered(list(compress(self._words, keep)))
        self._ids, self._bounds = gather(self._ids, self._bounds, np.flatnonzero(keep))
        self._uses = self._uses[keep] // 2
