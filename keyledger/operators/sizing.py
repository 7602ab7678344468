"""Size checks before a table is broadcast, brought to the driver or shuffled."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table broadcast to every task without a shuffle: rows, and bytes of its text and binary columns.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20
# Bytes of rows that one task sorts, and what a column's value takes in a row besides its text or bytes.
PART_BYTES = 32 << 20
VALUE_BYTES = 16


def _volume(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df``, and bytes of its text and binary columns. Every task sends one row of totals."""
    sizes = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    total = df.agg(F.count("*").alias("rows"), F.sum(sum(sizes, F.lit(0)).cast("bigint")).alias("bytes")).first()
    return total["rows"], total["bytes"] or 0


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (default ``BROADCAST_MAX_ROWS``) and few enough bytes."""
    rows, size = _volume(df)
    return rows <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows) and size <= BROADCAST_MAX_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when ``is_small``, else unchanged (a shuffle join)."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def parts(df: DataFrame) -> int:
    """How many partitions ``df`` needs so that a task's memory doesn't grow with the table; at least one for each core."""
    rows, size = _volume(df)
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil((size + rows * VALUE_BYTES * len(df.columns)) / PART_BYTES))
