"""Simple-8b: unsigned integers packed into 64-bit words, as many to a word as their size allows.

The top four bits of a word (its selector) say how many values it holds and how many bits each has; the other
60 bits hold the values, the first one lowest. Selector 0 is an escape: the next word is one value in full.
Values are coded in blocks of ``BLOCK``, so that many blocks can be packed or unpacked at once and a reader
can start at any of them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values per word and bits per value, by selector.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = np.array([64, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SHIFT = np.uint64(60)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), values, side="right").astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For a word that would start at each value: the selector that packs the most values."""
    best = np.where(bits <= 60, 1, 0).astype(np.uint8)
    widest = {1: np.concatenate((bits, np.zeros(64, dtype=np.uint8)))}
    for selector in range(2, len(COUNTS)):
        n = int(COUNTS[selector])
        half = min(m for m in widest if 2 * m >= n)
        step = n - half  # two overlapping stretches cover n values
        widest[n] = widest[half].copy()
        np.maximum(widest[half][:-step], widest[half][step:], out=widest[n][:-step])
        best[widest[n][:len(bits)] <= BITS[selector]] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code values in blocks of ``BLOCK`` (the last may be shorter); returns the words and, for each block, how
    many words it takes."""
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    padded = np.zeros((blocks, BLOCK + 64), dtype=np.uint64)  # no word looks past its block
    flat = np.zeros(blocks * BLOCK, dtype=np.uint64)
    flat[:len(values)] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    width, padded = padded.shape[1], padded.ravel()
    selectors = _selectors(_bit_lengths(padded))
    ends = np.arange(blocks) * width + np.minimum(BLOCK, len(values) - np.arange(blocks) * BLOCK)
    at, owner, starts, owners = np.arange(blocks) * width, np.arange(blocks), [], []
    while len(at):
        starts.append(at)
        owners.append(owner)
        at = at + COUNTS[selectors[at]]
        inside = at < ends[owner]
        at, owner = at[inside], owner[inside]
    starts, owners = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(starts)
    starts, owners = starts[order], owners[order]
    chosen = selectors[starts]
    places = np.cumsum(1 + (chosen == 0)) - 1 - (chosen == 0)
    words = np.zeros(int((1 + (chosen == 0)).sum()), dtype=np.uint64)
    words[places] = chosen.astype(np.uint64) << _SHIFT
    words[places[chosen == 0] + 1] = padded[starts[chosen == 0]]
    for selector in np.unique(chosen[chosen > 0]):
        mine = chosen == selector
        total = np.zeros(int(mine.sum()), dtype=np.uint64)
        for i in range(COUNTS[selector]):
            total |= padded[starts[mine] + i] << np.uint64(i * BITS[selector])
        words[places[mine]] |= total
    return words, np.bincount(owners, weights=1 + (chosen == 0), minlength=blocks).astype(np.int64)


def unpack(words: np.ndarray, block_words: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values of whole blocks; only the last block may hold fewer than ``BLOCK``."""
    selectors = (words >> _SHIFT).astype(np.int64)
    starts = np.ones(len(words), dtype=bool)
    # a word after an escape is a value, whatever its top bits say; escapes are rare, so walk them in order
    for i in np.flatnonzero(selectors == 0):
        if starts[i] and i + 1 < len(words):
            starts[i + 1] = False
    places = np.flatnonzero(starts)
    selectors = selectors[places]
    block = np.searchsorted(np.cumsum(block_words), places, side="right")
    held = COUNTS[selectors]
    before = np.cumsum(held) - held
    first = np.searchsorted(block, np.arange(len(block_words)))
    target = before - before[first][block] + block * BLOCK
    out = np.zeros(len(block_words) * BLOCK + 64, dtype=np.uint64)
    ends = (block + 1) * BLOCK
    for selector in np.unique(selectors):
        mine = selectors == selector
        at, to, end = places[mine], target[mine], ends[mine]
        if selector == 0:
            out[to] = words[at + 1]
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for i in range(COUNTS[selector]):
            inside = to + i < end  # the last word of a block is padded with zeros
            out[to[inside] + i] = (words[at[inside]] >> np.uint64(i * BITS[selector])) & mask
    return out[:count]
