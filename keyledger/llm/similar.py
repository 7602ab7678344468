"""Similarity join of documents on the Jaccard index of their word shingles.

Words are runs of letters, digits and characters above U+007F, ignoring the case of A-Z; a shingle is five
consecutive words (all words of a shorter text). Documents with equal shingle sets form a class; only one
representative of each class is compared, so copies cost nothing.

Representatives that agree in a band of MinHash values form coarse groups. Within a group, pairs compare
their MinHash values a few at a time and are dropped once the posterior probability that they reach the
threshold is negligible; the rest are verified on their whole shingle sets.

Dissimilar documents that share a template can be chained into a coarse group that grows with the corpus. A
group of more than a few blocks is therefore divided first: its documents meet only those of the same band, and
only pairs that survive the comparison of MinHash values hold a group together. What is still large consists
of near copies. Groups are cut into blocks of bounded size, and every pair of blocks is a task of its own. Pairs
never leave a task: it returns one row per document, with the number of its links and one link to the
smallest document it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.components import connected_components
from keyledger.llm.words import NOT_ALPHANUMERIC, Words, constants, mix, run_hashes, text_slices
from keyledger.session import new_work_dir

SHINGLE_WORDS = 5
HASHES = 128
# Four values a band: two documents with similarity 0.8 share none of the 32 bands once in 10^7 times.
BAND = 4
# A pair is dropped when its posterior probability of reaching the threshold is below this.
TOLERANCE = 1e-9
_COMPARED_AT_ONCE = 16
# A block holds about so many documents and shingles at most (one document at least).
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 19
# A group of up to so many blocks is compared whole: its documents are sent to so many tasks at most, which costs less than
# the joins that divide it.
WHOLE_BLOCKS = 8
# Where only MinHash values are compared, a block holds about so many documents.
BAND_DOCUMENTS = 8192
# Texts are looked up in a bitmap of so many bits before they are shuffled. 4 MB: of the texts that aren't needed, 3% pass if
# a million are.
FILTER_BITS = 1 << 25


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and the documents' offsets into them."""
    words = Words(data, offsets, NOT_ALPHANUMERIC)
    hashes, counts = words.hashes(ignore_case=True), np.diff(words.bounds)
    runs = run_hashes(hashes, SHINGLE_WORDS)
    at = np.flatnonzero(np.arange(len(runs)) + SHINGLE_WORDS <= words.document_ends()[:len(runs)])
    shingles, documents = [runs[at]], [np.searchsorted(words.bounds, at, side="right") - 1]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            shingles.append(run_hashes(hashes, n, seed=100 + n)[words.bounds[short]])
            documents.append(short)
    shingles, documents = np.concatenate(shingles), np.concatenate(documents)
    order = np.lexsort((shingles, documents))
    shingles, documents = shingles[order], documents[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (documents[1:] != documents[:-1])
    return shingles[new], np.searchsorted(documents[new], np.arange(len(offsets)))


def min_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash values (documents x ``HASHES``) of non-empty shingle sets."""
    out = np.empty((len(bounds) - 1, HASHES), dtype=np.uint32)
    for i, factor in enumerate(constants(HASHES, 41)):
        out[:, i] = np.minimum.reduceat((shingles * factor) >> np.uint64(32), bounds[:-1])
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document with words: two hashes that name its shingle set, its size, and its band keys."""
    seeds = np.arange(HASHES // BAND, dtype=np.uint64)
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(data, offsets)
            some = np.flatnonzero(np.diff(bounds))
            if not len(some):
                continue
            bounds = np.append(bounds[some], len(shingles))
            values = min_hashes(shingles, bounds).astype(np.uint64).reshape(len(some), -1, BAND)
            keys = mix((values * constants(BAND, 42)).sum(axis=2, dtype=np.uint64) + mix(seeds))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(first, end - first).take(pa.array(some)),
                "set1": np.add.reduceat(mix(shingles), bounds[:-1]).view(np.int64),
                "set2": np.add.reduceat(mix(shingles ^ np.uint64(0x5555555555555555)), bounds[:-1]).view(np.int64),
                "size": np.diff(bounds),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(some) + 1) * keys.shape[1], pa.int32()), keys.ravel().view(np.int64))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (second column) by its shingle set."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(data, offsets)
            part = batch.slice(first, end - first)
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), sets, *part.columns[2:]],
                                             names=["doc_id", "shingles", *part.schema.names[2:]])


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (second column), which has words, by its MinHash values."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            values = min_hashes(*shingle_sets(data, offsets))
            yield pa.record_batch({"doc_id": batch.column(0).slice(first, end - first),
                                   "values": pa.array([row.tobytes() for row in values], pa.binary())})


@lru_cache
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """After 16, 32, ... compared values: how many must agree for the pair to stay.

    With a uniform prior on the similarity s, m agreeing values of n give s >= t the posterior probability
    P(Binomial(n + 1, t) <= m).
    """
    least = []
    for n in range(_COMPARED_AT_ONCE, HASHES + 1, _COMPARED_AT_ONCE):
        m = posterior = 0
        while True:
            posterior += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if posterior >= tolerance or m > n:
                break
            m += 1
        least.append(m)
    return tuple(least)


def _pairs(values: np.ndarray, row: int, others: np.ndarray, threshold: float) -> np.ndarray:
    """Of ``others``, the documents that ``row`` may reach the threshold with."""
    matches = np.zeros(len(others), dtype=np.int64)
    for i, least in enumerate(least_matches(threshold)):
        at = slice(i * _COMPARED_AT_ONCE, (i + 1) * _COMPARED_AT_ONCE)
        matches += (values[others, at] == values[row, at]).sum(axis=1)
        stay = matches >= least
        others, matches = others[stay], matches[stay]
        if not len(others):
            break
    return others


def _smallest_connected(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while len(left):
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _connect(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Link the documents of a band that may reach the threshold, directly or over others, to one of them."""
        ids = table["class_id"].to_numpy()
        values = np.frombuffer(b"".join(table["values"].to_pylist()), dtype=np.uint32).reshape(len(ids), HASHES)
        left, linked_to = np.arange(len(ids)), np.arange(len(ids))
        while len(left):
            first, left = left[0], left[1:]
            reached = [first]
            while reached and len(left):
                found = _pairs(values, reached.pop(), left, threshold)
                linked_to[found] = first
                left = np.setdiff1d(left, found, assume_unique=True)
                reached.extend(found)
        some = linked_to != np.arange(len(ids))
        return pa.table({"doc_id": ids[some], "linked_to": ids[linked_to[some]]})
    return run


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``doc_id`` is no ``class_id`` of ``wanted``, and with all others. Few documents
    are compared at all, so the join that follows has far less to shuffle."""
    place = F.pmod(F.xxhash64("class_id"), F.lit(FILTER_BITS))
    bitmap = (wanted.select(place.alias("place")).groupBy(F.expr("place div 64").alias("row"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")))
    at = F.pmod(F.xxhash64(texts["doc_id"]), F.lit(FILTER_BITS))
    held = F.getbit(bitmap["bits"], (at % 64).cast("int")) == 1
    return texts.join(F.broadcast(bitmap), (F.floor(at / 64) == bitmap["row"]) & held, "left_semi")


def _divided(texts: DataFrame, bands: DataFrame, large: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``component``: the groups that the documents ``large`` (``class_id``) form when only pairs that may
    reach the threshold hold them together. Documents without such a pair are left out."""
    texts = _likely(texts, large)
    values = (texts.join(large, texts["doc_id"] == large["class_id"]).select("doc_id", "text").dropDuplicates(["doc_id"])
              .mapInArrow(_values, "doc_id long, values binary").withColumnRenamed("doc_id", "class_id"))
    held = bands.join(large, "class_id")
    blocks = (held.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", F.ceil(F.col("n") / BAND_DOCUMENTS).cast("int").alias("blocks")))
    placed = (held.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("class_id", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (placed.join(values, "class_id").groupBy("band", "low", "high")
             .applyInArrow(_connect(threshold), "doc_id long, linked_to long"))
    return connected_components(links)


def _verify(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links among the documents of two blocks (or within one, if both are the same)."""
        table = table.combine_chunks().sort_by("doc_id")
        ids, copies, blocks = (table[c].to_numpy() for c in ("doc_id", "copies", "block"))
        sets = table["shingles"].combine_chunks()
        bounds = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))))
        shingles = sets.flatten().to_numpy().view(np.uint64)
        values, sizes = min_hashes(shingles, bounds), np.diff(bounds)
        codes = np.unique(shingles, return_inverse=True)[1]
        seen = np.zeros(len(shingles), dtype=bool)
        links = np.zeros(len(ids), dtype=np.int64)
        left, right = [], []
        within = table["low"][0].as_py() == table["high"][0].as_py()
        for row in range(len(ids) - 1):
            others = np.arange(row + 1, len(ids))
            others = _pairs(values, row, others if within else others[blocks[others] != blocks[row]], threshold)
            if not len(others):
                continue
            own = codes[bounds[row]:bounds[row + 1]]
            seen[own] = True
            lengths = sizes[others]
            starts = np.cumsum(lengths) - lengths
            members = np.arange(lengths.sum()) + np.repeat(bounds[others] - starts, lengths)
            common = np.add.reduceat(seen[codes[members]].astype(np.int64), starts)
            seen[own] = False
            others = others[common >= threshold * (lengths + sizes[row] - common) - 1e-9]
            links[row] += copies[others].sum()
            links[others] += copies[row]
            left.append(np.full(len(others), row))
            right.append(others)
        left, right = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (left, right))
        some = links > 0
        return pa.table({"doc_id": ids[some], "links": links[some],
                         "linked_to": ids[_smallest_connected(len(ids), left, right)][some]})
    return run


def _blocks(members: DataFrame) -> DataFrame:
    """``component`` and the number of blocks it takes."""
    return members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text`` string): ``doc_id``, ``class_id`` (smallest id
    with the same shingle set), ``n_links`` (other documents with a Jaccard index of ``threshold`` or more,
    copies included) and ``group_id`` (smallest id reachable over links).

    A text without words (null, empty, only punctuation) links with nothing. Rows with a null id, and rows
    beyond the first of a repeated id, are left out of the comparison; a null id gets null ids back.
    Thresholds under 0.8 find fewer of their pairs, as the bands are set for 0.8.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similar")
    texts = docs.select("doc_id", "text")
    (texts.where("doc_id is not null")
     .mapInArrow(_sketches, "doc_id long, set1 long, set2 long, size long, bands array<long>")
     .write.parquet(folder + "/sketches"))
    sketches = spark.read.schema("doc_id long, set1 long, set2 long, size long, bands array<long>").parquet(
        folder + "/sketches")
    (sketches.groupBy("set1", "set2")
     .agg(F.min("doc_id").alias("class_id"), F.count_distinct("doc_id").alias("copies"),
          F.first("size").alias("size"), F.first("bands").alias("bands"))
     .write.parquet(folder + "/classes"))
    classes = spark.read.schema(
        "set1 long, set2 long, class_id long, copies long, size long, bands array<long>").parquet(folder + "/classes")

    bands = classes.select("class_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("class_id").alias("smallest"), F.max("class_id").alias("largest"))
    shared = shared.where("smallest < largest").select("band", "smallest")
    coarse = connected_components(bands.join(shared, "band").select("class_id", "smallest"))
    (coarse.join(classes, coarse["node"] == classes["class_id"]).select("class_id", "component", "copies", "size")
     .write.parquet(folder + "/members"))
    members = spark.read.schema("class_id long, component long, copies long, size long").parquet(folder + "/members")
    large = members.join(_blocks(members).where(F.col("blocks") > WHOLE_BLOCKS), "component")
    if not large.isEmpty():
        divided = _divided(texts, bands, large.select("class_id"), threshold)
        members = members.join(_blocks(members).where(F.col("blocks") <= WHOLE_BLOCKS), "component").drop("blocks").unionByName(
            members.drop("component").join(divided.withColumnRenamed("node", "class_id"), "class_id"))
    placed = (members.join(_blocks(members), "component")
              .withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int")))
    # Ids of equal rows: any one of the texts will do.
    texts = _likely(texts, members)
    sets = (texts.join(placed, texts["doc_id"] == placed["class_id"]).dropDuplicates(["doc_id"])
            .select("doc_id", "text", "component", "copies", "block", "blocks")
            .mapInArrow(_sets, "doc_id long, shingles array<long>, component long, copies long, block int, blocks int"))
    pairs = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("blocks", "other"))
    (pairs.groupBy("component", "low", "high")
     .applyInArrow(_verify(threshold), "doc_id long, links long, linked_to long").write.parquet(folder + "/links"))
    links = spark.read.schema("doc_id long, links long, linked_to long").parquet(folder + "/links")

    groups = connected_components(links.select("doc_id", "linked_to"))
    found = (classes.select("set1", "set2", "class_id", "copies")
             .join(links.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("links").alias("links")), "class_id", "left")
             .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left"))
    found = (sketches.select("doc_id", "set1", "set2").distinct().join(found, ["set1", "set2"])
             .select(F.col("doc_id").alias("_id"), "class_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class_id").alias("group_id")))
    ids = docs.select("doc_id")
    return ids.join(found, ids["doc_id"] == found["_id"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("group_id", "doc_id").alias("group_id"))


def keep_one_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller id, directly or over others."""
    groups = similar_documents(docs, threshold).where("group_id < doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)
