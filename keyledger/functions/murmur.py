"""The hash by which Kafka's own producers choose a record's partition."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of 32-bit MurmurHash2 and the seed that the producers use.
_FACTOR = np.uint32(0x5BD1E995)
_SEED = np.uint32(0x9747B28C)


def murmur2(keys: pa.Array) -> np.ndarray:
    """32-bit MurmurHash2 of every (non-null) key, all keys at once, four bytes at a time."""
    _, offsets, data = keys.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[keys.offset:keys.offset + len(keys) + 1]
    data = np.append(np.frombuffer(data or b"", dtype=np.uint8), np.zeros(4, dtype=np.uint8)).astype(np.uint32)
    at, left = offsets[:-1].copy(), np.diff(offsets)
    hashes = _SEED ^ left.astype(np.uint32)
    while (left >= 4).any():
        on = np.flatnonzero(left >= 4)
        word = sum(data[at[on] + i] << np.uint32(8 * i) for i in range(4)) * _FACTOR
        word = (word ^ word >> np.uint32(24)) * _FACTOR
        hashes[on] = hashes[on] * _FACTOR ^ word
        at[on] += 4
        left[on] -= 4
    rest = sum(np.where(left > i, data[np.minimum(at + i, len(data) - 1)] << np.uint32(8 * i), 0) for i in range(3))
    hashes = np.where(left > 0, (hashes ^ rest.astype(np.uint32)) * _FACTOR, hashes)
    hashes = (hashes ^ hashes >> np.uint32(13)) * _FACTOR
    return hashes ^ hashes >> np.uint32(15)


def producer_partition(key: Column | str, partitions: int) -> Column:
    """The partition that a producer gives a record with this key; null for a null key."""
    @F.pandas_udf("int")
    def partition(keys: pd.Series) -> pd.Series:
        found = pd.Series(None, index=keys.index, dtype="Int32")
        known = keys.notna()
        if known.any():
            found[known] = ((murmur2(pa.array(keys[known], pa.binary())) & np.uint32(0x7FFFFFFF)) % partitions).astype(np.int32)
        return found
    return partition(key)
