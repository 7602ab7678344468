"""Words of Arrow text columns as flat numpy arrays: where each word lies, a 64-bit hash of each word, and
hashes of runs of consecutive words.

Everything works on the column's UTF-8 bytes at once, so no Python object is made per word. Hashes depend
only on the words, never on the batch or the process, so they can be compared across a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def _separators(codes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(codes)] = False
    return table


# A byte is part of a word unless it separates words. Bytes of multi-byte characters are always word bytes.
WHITE_SPACE = _separators([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = _separators([c for c in range(0x80) if not chr(c).isalnum()])

# Upper-case ASCII letters to lower case; every other byte stays.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers; the same prefix for every ``n``."""
    step = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(step + np.uint64(seed)) | np.uint64(1)


_BYTE_CODES = constants(256, 11)
_PLACES = constants(1 << 12, 12)


class Words:
    """The words of some documents: ``starts`` and ``ends`` are byte positions in ``data``, and document
    ``i`` holds the words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        self.data = data
        inside = word_bytes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a document starts (or the last one ends) here
        edge[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self._inside = inside

    def __len__(self) -> int:
        return len(self.starts)

    def document_ends(self) -> np.ndarray:
        """For each word, the index after the last word of its document."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """A 64-bit hash per word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        global _PLACES
        longest = int((self.ends - self.starts).max())
        if longest > len(_PLACES):
            _PLACES = constants(1 << longest.bit_length(), 12)
        data = _LOWER[self.data] if ignore_case else self.data
        lengths = np.diff(np.append(self.starts, len(data)))
        place = np.arange(self.starts[0], len(data)) - np.repeat(self.starts, lengths)
        place[~self._inside[self.starts[0]:]] = 0
        codes = _BYTE_CODES[data[self.starts[0]:]] * _PLACES[place]
        codes[~self._inside[self.starts[0]:]] = 0
        return mix(np.add.reduceat(codes, self.starts - self.starts[0]))


def run_hashes(words: np.ndarray, n: int, seed: int = 21) -> np.ndarray:
    """A hash for every run of ``n`` consecutive word hashes; entry ``i`` covers words ``i`` to ``i + n - 1``.
    Runs may cross documents: callers keep those that end within their document."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(constants(n, seed)):
        total += words[i:i + count] * factor
    return mix(total)


def text_slices(column, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``limit`` bytes (one document at least).

    Yields (first row, row after the last, UTF-8 bytes, document offsets into them). Null reads as empty.
    """
    for chunk, first in _chunks(column):
        text = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(text):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield first + at, first + end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


def _chunks(column) -> Iterator[tuple[pa.Array, int]]:
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            yield chunk, first
        first += len(chunk)


def cut_words(words: Words, offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents' bytes without the words marked ``gone`` and the white space after each of them;
    returns the bytes left and their document offsets."""
    if not gone.any():
        return words.data, offsets
    edge = np.zeros(len(words.data) + 1, dtype=np.int64)
    # up to the next word, or to the end of the document after its last word
    document = np.searchsorted(words.bounds, np.arange(len(words)), side="right") - 1
    until = np.minimum(np.append(words.starts[1:], len(words.data)), offsets[document + 1])
    np.add.at(edge, words.starts[gone], 1)
    np.add.at(edge, until[gone], -1)
    keep = np.cumsum(edge)[:-1] == 0
    return words.data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def replace_text(column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A text column of ``column``'s type and nulls, holding the given bytes cut at ``offsets``."""
    text = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(np.ascontiguousarray(data)))
    if column.null_count:
        text = pc.if_else(column.is_null(), pa.scalar(None, text.type), text)
    return text.cast(column.type)
