"""Record keys as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(key: Column | str) -> Column:
    """Key bytes read as UTF-8, each invalid sequence replaced by U+FFFD; null stays null.

    Two different byte keys can give one text key (``61 FF`` and ``61 FE`` both read as ``a`` + U+FFFD),
    as a Java string decoder reads them. A plain cast would keep them apart.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(key.cast("string"))
