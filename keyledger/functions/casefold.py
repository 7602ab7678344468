"""Whole-string equality that ignores case, character by character.

Two strings match when they have the same length and each pair of characters is equal, or equal after
upper-casing both, or equal after lower-casing those upper-cased characters. So ``ſ`` matches ``s``, the
Kelvin sign matches ``k``, ``İ`` and ``ı`` match ``i``, and ``ß`` does not match ``ss``. Spark's ``lower``,
``upper`` and the ``UTF8_LCASE`` collation map whole strings (``ß`` becomes ``SS``, ``İ`` becomes two
characters), so they disagree on such input. Here every character is replaced by its fold with ``translate``,
in the JVM, and folded strings are compared or joined as they are. Characters above U+FFFF are pairs of UTF-16
units that have no case, so they match only themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_char(char: str) -> str:
    """Lower case of the upper case, leaving out mappings to several characters (but for ``İ``, which is ``i``)."""
    upper = char.upper() if len(char.upper()) == 1 else char
    lower = upper.lower()
    return lower if len(lower) == 1 else "i" if upper == "İ" else upper


_FOLDS = {c: _fold_char(c) for c in map(chr, range(0x10000)) if not "\ud800" <= c <= "\udfff" and _fold_char(c) != c}
_FROM, _TO = "".join(_FOLDS), "".join(_FOLDS.values())


def fold_case(text: Column | str) -> Column:
    """``text`` with every character folded: two strings match ignoring case when their folds are equal."""
    return F.translate(F.col(text) if isinstance(text, str) else text, _FROM, _TO)


def equals_ignore_case(text: Column | str, literal: str) -> Column:
    """True when ``text`` equals ``literal`` ignoring case; false (never null) for a null ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    folded = literal.translate(str.maketrans(_FOLDS))
    # the length comes first, so long texts are not folded
    return F.coalesce((F.length(text) == len(literal)) & (fold_case(text) == F.lit(folded)), F.lit(False))
