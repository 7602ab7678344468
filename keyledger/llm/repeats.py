"""Removal of passages that an earlier document already holds (or that repeat within one document).

A window is ``length`` consecutive words. Every window whose words also start earlier, in a document with a
smaller id or further up in the same one, is cut; what remains of each document keeps its own spacing.

How it works, seed and extend:

1. Winnowing picks one seed per window: the smallest hash among its short word runs. Neighbouring windows
   share seeds, so a document has about one seed for seven words, and equal windows have equal seeds.
2. A seed's context is the stretch of words its windows cover. Seeds are matched on seed and context; where
   an earlier document has both, all windows of the seed repeat, and the match extends over all of them.
3. Where a seed occurs in several contexts, at the rims of repeated passages, its windows are compared one
   by one. Windows, seeds and contexts are judged on the input, never on what is left of it.

No group grows with a popular passage: each batch of documents settles its own repeats and asks the rest of
the corpus once per distinct context, so a key has at most as many rows as there are batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyledger.llm.words import WHITE_SPACE, Words, cut_words, mix, replace_text, run_hashes, text_slices
from keyledger.session import new_work_dir

SEED_WORDS = 6


class Windows:
    """All windows of some documents, grouped into runs that share a seed."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.words = Words(data, offsets, WHITE_SPACE)
        self.length = length
        hashes = self.words.hashes()
        count = max(0, len(hashes) - length + 1)
        whole = np.arange(count) + length <= self.words.document_ends()[:count]
        self.starts = np.flatnonzero(whole)
        self.documents = np.searchsorted(self.words.bounds, self.starts, side="right") - 1
        self.hashes = run_hashes(hashes, length)[self.starts]
        if not len(self.starts):
            self.runs = self.seeds = self.contexts = self.run_starts = np.zeros(0, dtype=np.int64)
            return
        grams = run_hashes(hashes, min(SEED_WORDS, length), seed=22)
        spans = np.lib.stride_tricks.sliding_window_view(grams, length - min(SEED_WORDS, length) + 1)
        places = np.arange(count) + spans.argmin(axis=1)
        places = places[self.starts]
        new = np.concatenate(([True], (places[1:] != places[:-1]) | (self.documents[1:] != self.documents[:-1])))
        self.run_starts = np.flatnonzero(new)
        self.runs = np.cumsum(new) - 1
        lasts = np.append(self.run_starts[1:], len(new)) - 1
        self.seeds = grams[places[self.run_starts]]
        # the first and the last window overlap or touch, so together they name every word of the run
        self.contexts = mix(self.hashes[self.run_starts] + mix(self.hashes[lasts] + (lasts - self.run_starts)
                                                               .astype(np.uint64)))

    def run_numbers(self) -> np.ndarray:
        """For each run its number within its document."""
        documents = self.documents[self.run_starts]
        return np.arange(len(documents)) - np.searchsorted(documents, documents)

    def window_numbers(self) -> np.ndarray:
        """For each window the number of its first word within its document."""
        return self.starts - self.words.bounds[self.documents]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the row before."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _own_keys(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Keys that no other row shares: rows that need no answer spread evenly under them."""
    return mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(numbers.astype(np.uint64)))


_SEED_SCHEMA = "place long, context long, doc_id long, number int, first_doc long, open boolean"
_WINDOW_SCHEMA = "place long, context long, doc_id long, number int, first_doc long"


def _seed_rows(seeds, contexts, ids, numbers) -> pa.RecordBatch:
    """One row per distinct seed, context and document of a batch.

    Within a batch only the smallest document id of a context asks about it; later ones are settled. A seed
    with several contexts in the batch is ``open``; its rows are spread by context, and one row without a
    document tells the other batches so.
    """
    order = np.lexsort((numbers, ids, contexts, seeds))
    seeds, contexts, ids, numbers = seeds[order], contexts[order], ids[order], numbers[order]
    keep = _changes(seeds, contexts, ids)
    seeds, contexts, ids, numbers = seeds[keep], contexts[keep], ids[keep], numbers[keep]
    leads = _changes(seeds, contexts)
    first = ids[np.flatnonzero(leads)][np.cumsum(leads) - 1]
    new_seed = _changes(seeds)
    kinds = np.add.reduceat(leads.astype(np.int64), np.flatnonzero(new_seed)) if len(seeds) else leads
    several = (kinds > 1)[np.cumsum(new_seed) - 1] if len(seeds) else leads
    place = np.where(leads, np.where(several, mix(seeds + mix(contexts)), seeds), _own_keys(ids, numbers))
    told = np.flatnonzero(new_seed & several)
    blank = pa.nulls(len(told), pa.int64())
    return pa.record_batch({
        "place": pa.array(np.concatenate((_signed(place), _signed(seeds[told])))),
        "context": pa.concat_arrays([pa.array(_signed(contexts)), blank]),
        "doc_id": pa.concat_arrays([pa.array(ids), blank]),
        "number": pa.concat_arrays([pa.array(numbers.astype(np.int32)), pa.nulls(len(told), pa.int32())]),
        "first_doc": pa.concat_arrays([pa.array(first), blank]),
        "open": pa.array(np.concatenate((several, np.ones(len(told), dtype=bool)))),
    })


def _find_seeds(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = []
            for first, _, data, offsets in text_slices(batch.column(1)):
                w = Windows(data, offsets, length)
                if len(w.starts):
                    parts.append((w.seeds, w.contexts, ids[first + w.documents[w.run_starts]], w.run_numbers()))
            if parts:
                yield _seed_rows(*(np.concatenate(p) for p in zip(*parts)))
    return run


def _open_windows(length: int):
    """The windows of open seeds: a document's smallest id per window asks, the others are settled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = []
            for first, end, data, offsets in text_slices(batch.column(1)):
                w = Windows(data, offsets, length)
                if not len(w.starts):
                    continue
                chosen = _marked_runs(w, batch.column(2).slice(first, end - first))[w.runs]
                second = run_hashes(w.words.hashes(), length, seed=23)[w.starts]
                parts.append((w.hashes[chosen], second[chosen], ids[first + w.documents[chosen]],
                              w.window_numbers()[chosen]))
            if not parts:
                continue
            keys, second, ids_, numbers = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((numbers, ids_, second, keys))
            keys, second, ids_, numbers = keys[order], second[order], ids_[order], numbers[order]
            keep = _changes(keys, second, ids_)
            keys, second, ids_, numbers = keys[keep], second[keep], ids_[keep], numbers[keep]
            leads = _changes(keys, second)
            first_doc = ids_[np.flatnonzero(leads)][np.cumsum(leads) - 1]
            yield pa.record_batch({
                "place": _signed(np.where(leads, keys, _own_keys(ids_, numbers))), "context": _signed(second),
                "doc_id": ids_, "number": numbers.astype(np.int32), "first_doc": first_doc})
    return run


def _marked_runs(w: Windows, marks: pa.Array) -> np.ndarray:
    """Which runs the documents' mark lists name (by run number; negative marks name windows)."""
    hit = np.zeros(len(w.run_starts), dtype=bool)
    documents, numbers = _flat(marks)
    first_run = np.searchsorted(w.documents[w.run_starts], np.arange(len(w.words.bounds)))
    numbers, documents = numbers[numbers >= 0], documents[numbers >= 0]
    runs = first_run[documents] + numbers
    hit[runs[runs < first_run[documents + 1]]] = True
    return hit


def _flat(marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(marks)), lengths), marks.flatten().to_numpy(zero_copy_only=False)


def repeated_words(w: Windows, marks: pa.Array) -> np.ndarray:
    """A flag per word: it lies in a window that starts earlier in the corpus or in its own document."""
    repeated = _marked_runs(w, marks)[w.runs] if len(w.starts) else np.zeros(0, dtype=bool)
    documents, numbers = _flat(marks)
    if (numbers < 0).any():
        words = w.words.bounds[documents] - numbers - 1
        repeated |= np.isin(w.starts, words[numbers < 0])
    order = np.argsort(w.hashes + mix(w.documents.astype(np.uint64)), kind="stable")
    again = ~_changes(w.hashes[order], w.documents[order])
    repeated[order[again]] = True
    depth = np.zeros(len(w.words) + 1, dtype=np.int64)
    np.add.at(depth, w.starts[repeated], 1)
    np.add.at(depth, w.starts[repeated] + w.length, -1)
    return np.cumsum(depth)[:-1] > 0


def _cut(length: int, text_at: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(batch.num_columns - 1)
            for first, end, data, offsets in text_slices(batch.column(text_at)):
                w = Windows(data, offsets, length)
                gone = repeated_words(w, marks.slice(first, end - first))
                part = batch.slice(first, end - first)
                total = np.diff(w.words.bounds)
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[w.words.bounds])
                columns = part.columns[:-1]
                columns[text_at] = replace_text(columns[text_at], *cut_words(w.words, offsets, gone))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total), pa.array(removed)], schema=schema)
    return run


def cut_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` (``doc_id`` long, ``text`` string, any other columns) with every repeated window cut from
    ``text``, plus ``n_words`` and ``n_removed`` (words before, and words cut).

    Words are runs of anything but ASCII white space. A null text has no words and stays null; texts shorter
    than ``length`` words are never cut. Equal ids must mean equal rows: such copies get the same result,
    and neither repeats the other. A row whose id is null is only compared with itself. Columns of ``docs``
    named like the two added ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    seeds = texts.mapInArrow(_find_seeds(length), _SEED_SCHEMA)
    place, context = Window.partitionBy("place"), Window.partitionBy("place", "context")
    marks = (seeds
             .withColumn("first_doc", F.min("first_doc").over(context))
             .withColumn("open", F.max("open").over(place)
                         | F.coalesce(F.min("context").over(place) != F.max("context").over(place), F.lit(False)))
             .where("doc_id is not null and (open or first_doc < doc_id)")
             .select("doc_id", "number", (F.col("first_doc") < F.col("doc_id")).alias("repeated")))
    folder = new_work_dir(spark, "seed_marks")
    marks.write.parquet(folder)
    marks = spark.read.schema("doc_id long, number int, repeated boolean").parquet(folder)

    rims = marks.where("not repeated").groupBy("doc_id").agg(F.collect_list("number").alias("marks"))
    windows = (texts.join(rims, "doc_id").select("doc_id", "text", "marks")
               .mapInArrow(_open_windows(length), _WINDOW_SCHEMA)
               .withColumn("first_doc", F.min("first_doc").over(context))
               .where("first_doc < doc_id").select("doc_id", (-F.col("number") - 1).alias("number")))
    found = (marks.where("repeated").select("doc_id", "number").unionByName(windows)
             .groupBy("doc_id").agg(F.collect_list("number").alias("_marks"))
             .withColumnRenamed("doc_id", "_marked_doc"))
    joined = docs.join(found, docs["doc_id"] == found["_marked_doc"], "left").select(
        *(docs[c] for c in docs.columns), found["_marks"])
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    for field in out.fields:
        field.nullable = True
    return joined.mapInArrow(_cut(length, docs.columns.index("text"), to_arrow_schema(out)), out)
