"""Finds and removes passages of test items (benchmark questions, held-out texts) in training documents.

Words are runs of ASCII letters, digits and all characters above U+007F, with A-Z read as a-z. A window is
``window`` consecutive words of an item (all its words if it has fewer); every document word inside an
occurrence of a window is a hit. The items' windows sit in a suffix automaton that each task streams its
documents through, so documents are never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyledger.llm.automaton import SuffixAutomaton
from keyledger.llm.words import (NOT_ALPHANUMERIC, Words, cut_words, replace_text, run_hashes, text_slices)

# One automaton holds items of about this many words (some 50 MB); more items make more automata, and the
# documents are streamed through one after the other.
BLOCK_WORDS = 100_000
_FOUND = ("n_words", "hit_spans", "item_ids")


class ItemBlock:
    """Some items: their automaton, and their short word runs, which tell quickly where to use it."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int):
        self.automaton = SuffixAutomaton(window)
        self.automaton.add(items)
        self.least = min(window, min(len(words) for _, words in items))
        self.gram = min(3, self.least)
        grams = [run_hashes(np.array(words, dtype=np.uint64), self.gram, seed=31) for _, words in items]
        self.grams = np.unique(np.concatenate(grams))
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[self.grams & np.uint64((1 << 20) - 1)] = True

    def stretches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document, first word, word after the last) wherever a window could lie: all its short runs must
        be known."""
        grams = run_hashes(hashes, self.gram, seed=31)
        known = self.present[grams & np.uint64((1 << 20) - 1)]
        at = np.flatnonzero(known)
        known[at] = self.grams[np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)] == grams[at]
        known &= np.arange(len(grams)) + self.gram <= words.document_ends()[:len(grams)]
        at = np.flatnonzero(known)
        if not len(at):
            return
        documents = np.searchsorted(words.bounds, at, side="right") - 1
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(documents) > 0)) + 1
        firsts, lasts = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(at)])) - 1
        ends = at[lasts] + self.gram
        for i in np.flatnonzero(ends - at[firsts] >= self.least):
            yield int(documents[firsts[i]]), int(at[firsts[i]]), int(ends[i])


def item_blocks(items: DataFrame, window: int) -> Iterator[ItemBlock]:
    """The items (``item_id``, ``text``) in blocks of bounded size, read partition by partition."""
    block: list[tuple[int, list[int]]] = []
    size = 0
    for row in items.select("item_id", "text").toLocalIterator():
        for _, _, data, offsets in text_slices(pa.array([row["text"]], pa.string())):
            words = Words(data, offsets, NOT_ALPHANUMERIC).hashes(ignore_case=True).tolist()
            if words:
                block.append((row["item_id"], words))
                size += len(words)
        if size >= BLOCK_WORDS:
            yield ItemBlock(block, window)
            block, size = [], 0
    if block:
        yield ItemBlock(block, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(blocks, text_at: int, schema: pa.Schema):
    """Fill the last three columns (word count, hit spans, item ids), adding to what they hold already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = blocks.value if blocks else None
        for batch in batches:
            counts: list[np.ndarray] = []
            found: dict[int, tuple[list, set]] = {}
            for first, _, data, offsets in text_slices(batch.column(text_at)):
                words = Words(data, offsets, NOT_ALPHANUMERIC)
                counts.append(np.diff(words.bounds))
                if not block:
                    continue
                hashes = words.hashes(ignore_case=True)
                for document, start, end in block.stretches(words, hashes):
                    spans, items = block.automaton.matches(hashes[start:end].tolist())
                    start -= int(words.bounds[document])
                    known = found.setdefault(first + document, ([], set()))
                    known[0].extend((start + a, start + b) for a, b in spans)
                    known[1].update(items - {None})
            spans, items = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            if found:
                spans, items = spans.to_pylist(), items.to_pylist()
                for i, (more, ids) in found.items():
                    spans[i] = [{"start": a, "end": b} for a, b in
                                _merged(more + [(s["start"], s["end"]) for s in spans[i]])]
                    items[i] = sorted(ids.union(items[i]))
            total = np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)
            columns = [*batch.columns[:-3], pa.array(total), spans, items]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
                schema=schema)
    return run


def find_items(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word numbers, end excluded, in order) and ``item_ids``
    (sorted, each once) of the test items found in ``text``.

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``. Null and empty texts have no words, as
    items they match nothing. An item without an id counts as a hit but is not listed. Columns of ``docs``
    named like the added ones are replaced.
    """
    context = docs.sparkSession.sparkContext
    out = docs.drop(*_FOUND).withColumns({
        "n_words": F.lit(None).cast("long"), "hit_spans": F.array().cast("array<struct<start:int,end:int>>"),
        "item_ids": F.array().cast("array<%s>" % dict(items.dtypes)["item_id"])})
    schema = out.schema
    for field in schema.fields:
        field.nullable = True
    text_at = out.columns.index("text")
    blocks = [context.broadcast(b) for b in item_blocks(items, window)] or [None]
    for block in blocks:
        out = out.mapInArrow(_scan(block, text_at, to_arrow_schema(schema)), schema)
    return out


def hit_words():
    """Column: the number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(share: int = 20):
    """Column: at least one word in ``share`` is a hit."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))


def _cut_spans(text_at: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(text_at)):
                part = batch.slice(first, end - first)
                words = Words(data, offsets, NOT_ALPHANUMERIC)
                gone = np.zeros(len(words), dtype=bool)
                for document, spans in enumerate(part.column(part.num_columns - 1).to_pylist()):
                    for span in spans or []:
                        gone[words.bounds[document] + span["start"]:words.bounds[document] + span["end"]] = True
                columns = part.columns[:-1]
                columns[text_at] = replace_text(columns[text_at], *cut_words(words, offsets, gone))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
    return run


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20,
                  longest: int | None = None) -> DataFrame:
    """``docs`` without the documents in which at least one word in ``share`` belongs to a test item.

    With ``longest``, the documents that stay also lose every matching span of more than that many words.
    Otherwise they keep their text, which may quote an item in passing.
    """
    kept = find_items(docs, items, window).where(~is_contaminated(share))
    columns = [c for c in docs.columns if c not in _FOUND]
    if longest is None:
        return kept.select(*columns)
    kept = kept.select(*columns, F.filter("hit_spans", lambda s: s["end"] - s["start"] > longest).alias("_cut"))
    schema = kept.drop("_cut").schema
    return kept.mapInArrow(_cut_spans(columns.index("text"), to_arrow_schema(schema)), schema)
