"""A suffix automaton over the words of several texts: reads a stream of words and knows at every word the
longest stretch, ending there, that occurs in one of the texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any


class SuffixAutomaton:
    """Every run of words of every item added is a path from state 0. Runs that end at the same places in
    the items share a state; ``_link`` leads to the state of the longest shorter suffix."""

    def __init__(self, window: int):
        self.window = window
        self._next: list[dict[int, int]] = [{}]
        self._length = [0]
        self._link = [-1]
        self._items: dict[int, dict[int, set]] = {}  # state: {run length: items with that run as a window}

    def add(self, items: Iterable[tuple[Any, Sequence[int]]]) -> None:
        """Add (item id, word codes). An item's windows are its runs of ``window`` words, or all its words if
        it has fewer."""
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in items:
            size, state, length = min(self.window, len(words)), 0, 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size:
                    self._items.setdefault(self._state_of(state, size), {}).setdefault(size, set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        known = self._next[last].get(word)
        if known is not None:
            return known if self._length[known] == self._length[last] + 1 else self._split(last, word, known)
        state = self._new({}, self._length[last] + 1)
        at = last
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = state
            at = self._link[at]
        if at < 0:
            self._link[state] = 0
        else:
            target = self._next[at][word]
            exact = self._length[target] == self._length[at] + 1
            self._link[state] = target if exact else self._split(at, word, target)
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` that are reached through ``at`` a state of their own."""
        short = self._new(dict(self._next[target]), self._length[at] + 1)
        self._link[short], self._link[target] = self._link[target], short
        while at >= 0 and self._next[at].get(word) == target:
            self._next[at][word] = short
            at = self._link[at]
        return short

    def _new(self, following: dict[int, int], length: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(0)
        return len(self._next) - 1

    def _state_of(self, state: int, size: int) -> int:
        while self._length[self._link[state]] >= size:
            state = self._link[state]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Read one word: the state and the length of the longest stretch that now matches."""
        while state and word not in self._next[state]:
            state = self._link[state]
            length = self._length[state]
        following = self._next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def matches(self, words: Sequence[int]) -> tuple[list[tuple[int, int]], set]:
        """The stretches of ``words`` covered by windows, as (start, end) in order without overlap, and the
        items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            at, longest = state, 0
            while at:
                for size, owners in self._items.get(at, {}).items():
                    if size <= length:
                        items |= owners
                        longest = max(longest, size)
                at = self._link[at]
            if longest:
                start = end - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items
