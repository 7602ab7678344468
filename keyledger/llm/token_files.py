"""Token ids of documents as binary files for training readers.

Files follow each other in ascending document id. Layout of a file, all numbers little-endian:

    Simple-8b words (uint64) of all ids, in blocks of 1,024 ids (see simple8b.py)
    uint64 per block: the number of its first word
    int64 per document: its id
    uint64 per document: the number of ids up to its end, counted within the file
    four uint64: words, blocks, documents, ids; then the 8 bytes "S8BIDS01"

A reader that wants ids m to n finds their blocks by division and their place from the block offsets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.files import new_file, reading, writing
from keyledger.llm.remembered import RememberedWords, gather
from keyledger.llm.simple8b import BLOCK, pack, unpack
from keyledger.llm.words import text_slices

MAGIC = b"S8BIDS01"
# A word of its own that is coded as one id; texts that hold it are coded without the memory of words.
_MARK = "\0"
# The library is quickest on texts of about so many words.
_WORDS_AT_ONCE = 100
_IDS_AT_ONCE = BLOCK * 256
_TEXT_AT_ONCE = 2 << 20
_LETTERS = np.isin(np.arange(256), np.frombuffer(ascii_letters.encode(), dtype=np.uint8))


def _bytes(text: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and the offsets of its rows in them."""
    _, offsets, data = text.buffers()
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8),
            np.frombuffer(offsets, dtype=np.int32)[text.offset:text.offset + len(text) + 1])


class WordTokenizer:
    """Encodes texts with the tokenizers library, but each distinct word once, and words that differ only in case or in the
    punctuation after them from the same parts.

    For tokenizers that drop white space and case, and never join words across white space or letters with the
    punctuation after them.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self._mark = self._encode([_MARK])
        if len(self._mark) != 1 or self._encode(["a b\nc"]) != self._encode(["a", "b", "c"]):
            raise ValueError("this tokenizer does not code words one by one")
        ends = [*punctuation, punctuation]
        if self._encode(["The" + end for end in ends]) != self._encode([part for end in ends for part in ("the", end)]):
            raise ValueError("this tokenizer does not code words apart from their case and the punctuation after them")
        # These are found as they are written, also within a word.
        self._added = [t.content.encode().lower().decode() for t in self._library.get_added_tokens_decoder().values()]
        self._remembered = RememberedWords(self._encode_words)

    def _encode(self, texts: list[str]) -> list[int]:
        return [i for coded in self._library.encode_batch_fast(texts, add_special_tokens=False) for i in coded.ids]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and each text's bounds in them. Null reads as empty."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.string()).fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary).dictionary_encode()
        ids, bounds = self._remembered.ids_of_words(parts.dictionary.to_numpy(zero_copy_only=False))
        ids, bounds = gather(ids, bounds, parts.indices.to_numpy())
        ids, bounds = gather(ids, bounds[::2], words.indices.to_numpy())
        return ids, bounds[np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy(), dtype=np.int64)))]

    def _parts(self, words: pa.StringArray) -> pa.StringArray:
        """Two parts for each word: the punctuation at its end, if a letter stands before it, and what stands before that.
        ASCII parts are in lower case."""
        data, offsets = _bytes(words)
        ends = offsets[:-1] + pc.binary_length(pc.ascii_rtrim(words, characters=punctuation)).to_numpy()
        # Letters up to U+00FF only: others may turn into a letter and a mark, which belongs to the punctuation.
        last, before = data[np.maximum(ends - 1, 0)], data[np.maximum(ends - 2, 0)]
        letter = _LETTERS[last] | (before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
        lower = pc.ascii_lower(words)
        whole = ~letter | (ends == offsets[:-1])
        for token in self._added:
            whole |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        cuts = np.append(np.column_stack((offsets[:-1], np.where(whole, offsets[1:], ends))).ravel(), offsets[-1])
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts.astype(np.int32)), words.buffers()[2])
        # Marks may join letters of one case only, so words that are not ASCII keep theirs.
        return pc.if_else(pc.and_(pc.string_is_ascii(parts), np.repeat(~whole, 2)), pc.ascii_lower(parts), parts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [w if _MARK not in w else "" for w in words]
        ids = np.array(self._encode([(" %s " % _MARK).join([*plain[at:at + _WORDS_AT_ONCE], ""])
                                     for at in range(0, len(plain), _WORDS_AT_ONCE)]), dtype=np.int64)
        marks = np.flatnonzero(ids == self._mark[0])
        ids, bounds = np.delete(ids, marks), np.concatenate(([0], marks - np.arange(len(marks))))
        odd = [i for i, w in enumerate(words) if _MARK in w]
        if odd:
            parts = np.split(ids, bounds[1:-1])
            for i in odd:
                parts[i] = np.array(self._encode([words[i]]), dtype=np.int64)
            ids, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return ids, bounds


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class _Writer:
    """One file, written block by block."""

    def __init__(self, out):
        self._out = out
        self._rest = np.zeros(0, dtype=np.int64)
        self._block_words: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.ids = 0

    def add(self, documents: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        self._documents.append(documents)
        self._lengths.append(np.diff(bounds))
        self.ids += len(ids)
        self._rest = np.concatenate((self._rest, ids))
        if len(self._rest) >= _IDS_AT_ONCE:
            self._write(len(self._rest) // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        words, sizes = pack(self._rest[:count])
        self._rest = self._rest[count:]
        self._block_words.append(sizes)
        self._out.write(words.astype("<u8").tobytes())

    def close(self) -> None:
        self._write(len(self._rest))
        sizes = np.concatenate(self._block_words)
        documents = np.concatenate(self._documents)
        for table in (np.cumsum(sizes) - sizes, documents, np.cumsum(np.concatenate(self._lengths)),
                      np.array([sizes.sum(), len(sizes), len(documents), self.ids])):
            self._out.write(table.astype("<i8").tobytes())
        self._out.write(MAGIC)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Encode ``text`` of all ``docs``, put ``end_id`` after each document, and write the ids below ``folder``
    (a new folder), in ascending ``doc_id``. A null text has only its end id; rows without an id are left out.

    ``folder``/index is a Parquet table that names the files and their first documents. Only files in it
    count, so a task that had to run again does no harm.
    """
    definition = Path(tokenizer_file).read_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b.slice(at, end - at) for b in batches for at, end, _, _ in text_slices(b.column(1), _TEXT_AT_ONCE))
        first = next(batches, None)
        if first is None:
            return
        tokenizer, path = _tokenizer(definition), new_file(folder + "/data", ".s8b")
        with writing(path) as out:
            writer = _Writer(out)
            for batch in chain([first], batches):
                ids, bounds = tokenizer.encode(batch.column(1))
                writer.add(batch.column(0).to_numpy(), np.insert(ids, bounds[1:], end_id),
                           bounds + np.arange(len(bounds)))
            writer.close()
        yield pa.record_batch({"file": [path], "first_doc": first.column(0).slice(0, 1), "n_ids": [writer.ids]})

    (docs.select("doc_id", "text").where("doc_id is not null")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "file string, first_doc long, n_ids long").write.parquet(folder + "/index"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start in ((f, s) for b in batches for f, s in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
        with reading(path) as source:
            size = source.size()
            source.seek(size - 40)
            tail = source.read(40)
            if tail[32:] != MAGIC:
                raise ValueError("not a file of token ids: %s" % path)
            words, blocks, documents, ids = np.frombuffer(tail[:32], dtype="<i8").tolist()
            source.seek(words * 8)
            tables = np.frombuffer(source.read((blocks + 2 * documents) * 8), dtype="<i8")
            offsets = np.append(tables[:blocks], words)
            names, ends = tables[blocks:blocks + documents], tables[blocks + documents:]
            at = 0
            while at < documents:
                begin = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, begin + _IDS_AT_ONCE, side="right")))
                low, high = begin // BLOCK, -(-int(ends[to - 1]) // BLOCK)
                source.seek(int(offsets[low]) * 8)
                coded = np.frombuffer(source.read(int(offsets[high] - offsets[low]) * 8), dtype="<u8")
                values = unpack(coded, np.diff(offsets[low:high + 1]), min(high * BLOCK, ids) - low * BLOCK)
                bounds = np.concatenate(([begin], ends[at:to]))
                yield pa.record_batch({
                    "doc_id": names[at:to], "start": start + bounds[:-1],
                    "ids": pa.ListArray.from_arrays(pa.array(bounds - begin, pa.int32()),
                                                    values[begin - low * BLOCK:].astype(np.int32))})
                at = to


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` from files that
    ``write_token_files`` wrote."""
    index = spark.read.schema("file string, first_doc long, n_ids long").parquet(folder + "/index")
    # one row per file, so the running total is small
    before = F.sum("n_ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    files = index.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    parts = spark.sparkContext.defaultParallelism
    return files.repartition(max(parts, index.count())).mapInArrow(_read, "doc_id long, start long, ids array<int>")
