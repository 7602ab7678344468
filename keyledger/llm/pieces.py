"""SentencePiece BPE encoding and decoding of text columns, with the ids of the sentencepiece library.

Only distinct words are encoded: a worker keeps the ids of the words it has seen, and a document's ids are
gathered from them. New words are merged together in rounds over flat arrays: every word finds the best pair
it holds (the leftmost of equals), all words merge theirs at once, and words without a pair left drop out.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyledger.llm.remembered import RememberedWords, gather

SPACE = "▁"
# Longer words are merged one by one, as every round looks at all of a word's symbols.
LONG_WORD = 96
_WORD = re.compile("%s(%s*[^%s]*)" % (SPACE, SPACE, SPACE))
_NONE = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        spec = proto.normalizer_spec
        known = {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not spec.add_dummy_prefix
                or spec.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix
                or not proto.trainer_spec.byte_fallback or any(p.type not in known for p in proto.pieces)
                or any(SPACE in p.lstrip(SPACE) for p in normal)):
            raise ValueError("only BPE models with byte fallback, a space before each text and no pieces across "
                             "words can be used")
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self._load_merges(proto, normal)
        self._load_surfaces(proto, kinds)
        self._remembered = RememberedWords(lambda words: self._encode_words([SPACE + w for w in words]))

    def _load_merges(self, proto, normal: dict[str, int]) -> None:
        """Symbols are the normal pieces and any further characters that occur in them."""
        self._symbols = dict(normal)
        for char in sorted(set("".join(normal)) - set(normal)):
            self._symbols[char] = len(proto.pieces) + len(self._symbols) - len(normal)
        self._width = len(proto.pieces) + len(self._symbols) - len(normal) + 1  # the last symbol never merges
        order = {s: i for i, s in enumerate(sorted({proto.pieces[i].score for i in normal.values()}, reverse=True))}
        merges = sorted((self._symbols[p[:k]] * self._width + self._symbols[p[k:]], order[proto.pieces[i].score], i)
                        for p, i in normal.items() for k in range(1, len(p))
                        if p[:k] in self._symbols and p[k:] in self._symbols)
        self._pairs, self._ranks, self._merged = (np.array(x, dtype=np.int64) for x in (
            zip(*merges) if merges else ([-1], [0], [0])))

    def _load_surfaces(self, proto, kinds) -> None:
        text = []
        for p in proto.pieces:
            text.append(b"" if p.type == kinds.CONTROL else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                        else (proto.trainer_spec.unk_surface if p.type == kinds.UNKNOWN
                              else p.piece.replace(SPACE, " ")).encode())
        self._surface = np.frombuffer(b"".join(text), dtype=np.uint8)
        self._surface_bounds = np.concatenate(([0], np.cumsum([len(t) for t in text])))
        self._silent = np.array([p.type == kinds.CONTROL for p in proto.pieces])
        self._spaced = np.array([p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and each text's bounds in them. Null reads as empty."""
        texts = [self._normalize(text) if text else "" for text in texts]
        return self._remembered.ids([_WORD.findall(t) if SPACE * 2 in t else t.split(SPACE)[1:] for t in texts])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        symbol, lone = self._symbols.get, self._width - 1
        lengths = np.fromiter(map(len, words), dtype=np.int64)
        text = "".join(words)
        # characters are kept beside the symbols: those that are no symbol are written as bytes
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        kinds, which = np.unique(chars, return_inverse=True)
        symbols = np.array([symbol(chr(c), lone) for c in kinds.tolist()], dtype=np.int64)[which]
        owner = np.repeat(np.arange(len(words)), lengths)
        long = lengths > LONG_WORD
        short = ~long[owner]
        done = self._merge_rounds(symbols[short], chars[short], owner[short])
        for i in np.flatnonzero(long):
            at = owner == i
            left = self._merge_long(symbols[at].tolist(), chars[at].tolist())
            done.append((*map(np.array, left), np.full(len(left[0]), i)))
        symbols, chars, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        symbols, chars, owner = symbols[order], chars[order], owner[order]
        lone = symbols >= len(self._silent)
        if lone.any():
            raw = [[self._bytes[b] for b in chr(c).encode()] for c in chars[lone].tolist()]
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[lone] = [len(r) for r in raw]
            symbols, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
            symbols[np.repeat(lone, sizes)] = list(chain.from_iterable(raw))
        return symbols.astype(np.int32), np.searchsorted(owner, np.arange(len(words) + 1))

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (none if it is no piece), and the place of its merge."""
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._ranks[at], _NONE), at

    def _merge_rounds(self, symbols, chars, owner) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge all words (runs of equal ``owner``) until no pair is left. The same three columns come back,
        in parts: words leave in the round in which they end."""
        out = [(symbols[:0], chars[:0], owner[:0])]
        ranks = np.full(len(symbols), _NONE)  # of the pair that starts at each symbol
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self._look_up(symbols[inner], symbols[inner + 1])[0]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            ended = best == _NONE
            if ended.any():
                stay = np.repeat(~ended, sizes)
                out.append((symbols[~stay], chars[~stay], owner[~stay]))
                symbols, chars, owner, ranks = symbols[stay], chars[stay], owner[stay], ranks[stay]
                best, sizes = best[~ended], sizes[~ended]
                if not len(symbols):
                    break
            candidates = np.flatnonzero(ranks == np.repeat(best, sizes))
            owners = owner[candidates]
            at = candidates[np.concatenate(([True], owners[1:] != owners[:-1]))]  # the leftmost of each word
            symbols[at] = self._merged[self._look_up(symbols[at], symbols[at + 1])[1]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, chars, owner, ranks = symbols[keep], chars[keep], owner[keep], ranks[keep]
            changed = np.concatenate((at, at[at > 0] - 1))
            ranks[changed] = _NONE
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._look_up(symbols[changed], symbols[changed + 1])[0]
        return out

    def _merge_long(self, symbols: list[int], chars: list[int]) -> tuple[list[int], list[int]]:
        """The same merges for one long word, with a heap of its pairs."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        ranks, at = self._look_up(np.array(symbols[:-1]), np.array(symbols[1:]))
        heap = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in
                enumerate(zip(ranks.tolist(), self._merged[at].tolist())) if r != _NONE]
        heapify(heap)

        def push(i: int, j: int) -> None:
            rank, at = self._look_up(np.array([symbols[i]]), np.array([symbols[j]]))
            if rank[0] != _NONE:
                heappush(heap, (int(rank[0]), i, symbols[i], symbols[j], int(self._merged[at[0]])))

        while heap:
            _, i, left, right, merged = heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue  # one of the two has merged otherwise
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
                push(i, after[j])
            if before[i] >= 0:
                push(before[i], i)
        left = [i for i, s in enumerate(symbols) if s >= 0]
        return [symbols[i] for i in left], [chars[i] for i in left]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of runs of ids. Bytes that are not UTF-8 become U+FFFD, one each."""
        if self._silent[ids].any():
            return [self._decode_with_controls(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        data, ends = gather(self._surface, self._surface_bounds, ids)
        starts = ends[bounds[:-1]]
        some = bounds[1:] > bounds[:-1]
        starts[some] += self._spaced[ids[bounds[:-1][some]]]
        data = data.tobytes()
        return [data[a:b].decode("utf-8", "each_byte") for a, b in zip(starts.tolist(), ends[bounds[1:]].tolist())]

    def _decode_with_controls(self, ids: np.ndarray) -> str:
        """Control pieces have no text, but no character reaches across them."""
        text = ""
        for run in np.split(ids, np.flatnonzero(self._silent[ids])):
            run = run[~self._silent[run]]
            if len(run):
                data = gather(self._surface, self._surface_bounds, run)[0].tobytes()
                text += data[0 if text else int(self._spaced[run[0]]):].decode("utf-8", "each_byte")
        return text


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _added(df: DataFrame, column: str, kind: str):
    df = df.drop(column)
    schema = df.withColumn(column, F.lit(None).cast(kind)).schema
    return df, schema, to_arrow_schema(schema)


def _small(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def encode_pieces(docs: DataFrame, model_file: str, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of ``text``, without begin or end ids, as ``column`` (array of int; replaces one
    of that name). A null text has no ids. The model is read here and sent to the tasks."""
    model = Path(model_file).read_bytes()
    docs, schema, arrow = _added(docs, column, "array<int>")
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in chain.from_iterable(map(_small, batches)):
            ids, bounds = coder.encode(batch.column(text_at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)
                 .cast(arrow.field(column).type)], schema=arrow)
    return docs.mapInArrow(run, schema)


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text that the column ``ids`` stands for, as ``column``. Null ids give an empty text."""
    model = Path(model_file).read_bytes()
    docs, schema, arrow = _added(docs, column, "string")
    ids_at = docs.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in chain.from_iterable(map(_small, batches)):
            lists = batch.column(ids_at)
            bounds = np.concatenate(([0], np.cumsum(
                lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)))
            texts = coder.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, arrow.field(column).type)], schema=arrow)
    return docs.mapInArrow(run, schema)
