"""Jobs over a folder of corpus tables (``documents``, ``benchmark``, ``pages``, ``embeddings``, ``labels``,
``conversations``, one Parquet table each): each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.archive import read_archives, write_archives
from keyledger.llm.centroids import cluster_vectors
from keyledger.llm.decontaminate import find_items, hit_words, is_contaminated
from keyledger.llm.extract import main_text
from keyledger.llm.licenses import scan_licenses
from keyledger.llm.perspectives import rotate_perspectives
from keyledger.llm.pieces import decode_pieces, encode_pieces
from keyledger.llm.quality import fit_quality, is_held_out, score_quality
from keyledger.llm.repeats import cut_repeated_passages
from keyledger.llm.similar import similar_documents
from keyledger.llm.token_files import read_token_files, write_token_files
from keyledger.llm.vectors import near_vectors
from keyledger.session import new_work_dir

_WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet("%s/%s.parquet" % (folder.rstrip("/"), name))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in 13-word windows of benchmark items, which items those are,
    and whether the document counts as contaminated (one word in twenty)."""
    found = find_items(_table(spark, folder, "documents").select("doc_id", "text"),
                       _table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many go because their 20-word window starts earlier in the corpus, and a
    digest of the words that stay, joined by single spaces."""
    cut = cut_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _WHITE_SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its class of equal texts, how many documents share at least 0.8 of their five-word
    shingles with it, and the group of documents these links connect."""
    return similar_documents(_table(spark, folder, "documents"))


GOOD_SCORE = 0.3


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that its text is good, and whether its label was kept from the model."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its SentencePiece ids and digests of the ids and of the text decoded from
    them."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model)
                          .drop("text"), model)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        ids = memoryview(lists.flatten().to_numpy().astype("<u4")).cast("B")
        ends = [0, *pa.compute.cumulative_sum(lists.value_lengths().cast(pa.int64())).to_pylist()]
        yield pa.record_batch({
            "doc_id": batch.column(0), "start": batch.column(1), "n_tokens": lists.value_lengths().cast(pa.int64()),
            "ids_crc32": [crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]})


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' word-piece ids to Simple-8b files, reads them back, and returns where each
    document's ids start, how many there are, and their checksum."""
    target = new_work_dir(spark, "token_files")
    write_token_files(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), target)
    return read_token_files(spark, target).mapInArrow(
        _id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives, reads them back, and returns what each page's record says: its
    payload's size and digest, and which page holds the payload where it is stored once for several."""
    target = new_work_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), target)
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its main text and how many characters that has."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others of its label have a cosine of 0.98 or more with it, the group these links
    connect, and whether it is the one of its group to keep."""
    return near_vectors(_table(spark, folder, "embeddings"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation written out once for each of its speakers, with the stretches to learn from."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, its cluster and squared distance from the cluster's centroid, in whole numbers, with the sums of
    these distances and a digest of the centroid."""
    found = cluster_vectors(_table(spark, folder, "embeddings"))
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(numbers, 256)).drop("centroid")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses that its text names, where the commonest phrases stand, and how surely it states a
    license."""
    found = scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        *[F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")], "score")
