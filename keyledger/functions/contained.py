"""Finds which of many texts occur within a string, in one pass over the string."""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def first_contained(texts: dict[str, int]) -> Callable[[Column], Column]:
    """A function of a text column that gives the smallest number among the ``texts`` occurring in it, null if none does.

    An Aho-Corasick automaton reads each string once, however many texts there are; every Python worker builds its own.
    The empty text occurs in every string.
    """
    built = []

    def automaton() -> ahocorasick.Automaton:
        if not built:
            built.append(ahocorasick.Automaton())
            for text, number in texts.items():
                if text:
                    built[0].add_word(text, number)
            built[0].make_automaton()
        return built[0]

    everywhere = [texts[""]] if "" in texts else []

    @F.pandas_udf("int")
    def smallest(strings: pd.Series) -> pd.Series:
        search = automaton().iter if any(texts) else lambda _: ()
        return pd.Series([None if s is None else min([n for _, n in search(s)] + everywhere, default=None) for s in strings],
                         dtype="Int32")

    return smallest
