"""A quality score for documents, learned from labelled ones.

The features are shares and rates of a text's bytes, words and lines (``FEATURES``); language, source and id
are not among them. The model is an additive one (``additive.py``), so each feature's effect can be read off
its lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyledger.llm.additive import AdditiveModel
from keyledger.llm.words import WHITE_SPACE, Words, mix, run_hashes, text_slices

FEATURES = (
    "words (log)", "bytes per word", "longest word (log)", "capitals per ASCII letter", "digits per byte",
    "ASCII punctuation per byte", "non-ASCII per byte", "sentence ends per word", "lines per word",
    "words ending in punctuation", "words without letters", "words equal to the one before",
    "distinct words", "repeated runs of three words",
)
# Labelled rows a model learns from at most: those whose ids have the smallest hashes.
TRAINING_ROWS = 20_000

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _CAPITAL | ((_CODES >= 97) & (_CODES <= 122))
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_PUNCTUATION = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT
_HIGH = _CODES >= 128
_END = np.isin(_CODES, [ord(c) for c in ".!?"])
_NEW_LINE = _CODES == 10


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The features of some documents, one row each; zeros where a text has no words."""
    words = Words(data, offsets, WHITE_SPACE)
    hashes, document = words.hashes(), np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))

    def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds]).astype(float)

    def share_of_repeats(keys: np.ndarray, owners: np.ndarray, count: np.ndarray) -> np.ndarray:
        order = np.argsort(keys + mix(owners.astype(np.uint64)), kind="stable")
        keys, owners = keys[order], owners[order]
        again = (keys[1:] == keys[:-1]) & (owners[1:] == owners[:-1])
        return np.bincount(owners[1:][again], minlength=len(count)) / np.maximum(count, 1)

    count, size = np.diff(words.bounds).astype(float), np.maximum(np.diff(offsets), 1)
    some = np.maximum(count, 1)
    lengths = words.ends - words.starts
    longest = np.zeros(len(count))
    np.maximum.at(longest, document, lengths)
    in_bytes = {name: per_document(table[data], offsets) for name, table in {
        "capital": _CAPITAL, "letter": _LETTER, "digit": _DIGIT, "punctuation": _PUNCTUATION, "high": _HIGH,
        "end": _END, "line": _NEW_LINE}.items()}
    letters = np.concatenate(([0], np.cumsum((_LETTER | _HIGH)[data])))
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    runs = run_hashes(hashes, 3)
    whole = np.arange(len(runs)) + 3 <= words.document_ends()[:len(runs)]
    return np.column_stack([
        np.log1p(count), per_document(lengths, words.bounds) / some, np.log1p(longest),
        in_bytes["capital"] / np.maximum(in_bytes["letter"], 1), in_bytes["digit"] / size,
        in_bytes["punctuation"] / size, in_bytes["high"] / size, in_bytes["end"] / some, in_bytes["line"] / some,
        per_document(_PUNCTUATION[data[words.ends - 1]], words.bounds) / some,
        per_document(letters[words.ends] == letters[words.starts], words.bounds) / some,
        per_document(same, words.bounds) / some,
        1 - share_of_repeats(hashes, document, count),
        share_of_repeats(runs[whole], document[:len(runs)][whole], count)])


def is_held_out(column: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            rows = text_features(data, offsets)
            yield pa.record_batch({
                "quality": batch.column(0).slice(first, end - first),
                "features": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), rows.ravel())})


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``, without the held-out
    ids. Rows with a null id or label are skipped. At most ``rows`` labels are used."""
    sample = (labels.where(~is_held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # broadcast: its size is bounded by ``rows``
    learned = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
               .mapInArrow(_features, "quality int, features array<double>").toArrow())
    features = learned["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return AdditiveModel().fit(features.reshape(-1, len(FEATURES)), learned["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``: the probability that ``text`` is good, between 0 and 1. A null text scores
    like an empty one. A column of ``docs`` named ``score`` is replaced."""
    docs = docs.drop("score")
    schema = docs.withColumn("score", F.lit(None).cast("double")).schema
    arrow, text_at = to_arrow_schema(schema), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_features(data, offsets))
                      for _, _, data, offsets in text_slices(batch.column(text_at))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], schema=arrow)
    return docs.mapInArrow(run, schema)
